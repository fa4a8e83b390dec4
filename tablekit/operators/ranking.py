"""Top-k with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with ``rank_col`` 1..k in front.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of k rows per
    partition, never a full sort. Only the k winners reach the single-partition window that
    numbers them. ``order`` should be total for a stable result.
    """
    winners = df.orderBy(*order).limit(k)
    numbered = winners.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *[F.col(f"`{c}`") for c in df.columns])
