"""Reproducible samples and splits keyed on a column.

Unlike ``DataFrame.sample`` and ``randomSplit``, whose result changes with partitioning, these
decide per key with :func:`tablekit.functions.hashing.keyed_unit`, so the outcome is the same
for any layout, on retries, and on every cluster size. Both are narrow: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.hashing import keyed_unit


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int | str = 0) -> DataFrame:
    """Rows whose keyed number is below ``fraction``."""
    return df.where(keyed_unit(F.col(key), seed) < F.lit(float(fraction)))


def keyed_part(
    key: Column,
    weights: Sequence[float],
    names: Sequence[str] = ("train", "test"),
    seed: int | str = 0,
) -> Column:
    """Name of the part a key falls in: the first whose cumulative normalised weight exceeds u."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    u = keyed_unit(key, seed)
    expr = None
    cumulative = 0.0
    for weight, name in zip(weights[:-1], names[:-1]):
        cumulative += weight / total
        expr = F.when(u < F.lit(cumulative), F.lit(name)) if expr is None else expr.when(u < F.lit(cumulative), F.lit(name))
    last = F.lit(names[-1])
    return last if expr is None else expr.otherwise(last)


def keyed_split(
    df: DataFrame, key: str, weights: Sequence[float], seed: int | str = 0
) -> list[DataFrame]:
    """Disjoint parts of ``df`` that together cover it, in the order of ``weights``."""
    names = [str(i) for i in range(len(weights))]
    part = keyed_part(F.col(key), weights, names, seed)
    return [df.where(part == F.lit(name)) for name in names]
