"""Text helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def piece(text: Column, separator: str, index: int) -> Column:
    """Element ``index`` (0-based) of ``text`` split on the literal ``separator``; null if absent."""
    return F.get(F.split(text, re.escape(separator)), index)


def plain_decimal(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else null (empty, N/A, null)."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def strip_space(text: Column) -> Column:
    """``text`` without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
