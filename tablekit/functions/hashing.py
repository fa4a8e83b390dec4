"""Keyed pseudo-random numbers that depend only on a key and a seed.

A row's number is the first 8 hex digits of ``md5("<seed>:<key>")`` read as an unsigned
32-bit integer and divided by 2^32. It does not depend on partitioning, task order or retries,
so samples and splits built on it are the same on every run and every cluster size, and
repeated rows with one key are always kept or dropped together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_unit(key: Column, seed: int | str = 0) -> Column:
    """A number in [0, 1) fixed by ``key`` (rendered as text) and ``seed``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)
