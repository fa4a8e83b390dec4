"""Per-group approximate distinct counts and quantiles with mergeable sketches, split for hot
groups.

Both run in two aggregation levels. First, every (group, salt) builds a sketch, where the salt
is the input partition id modulo ``salts``: each task contributes one partial sketch per
group, and a group holding a large share of the rows has its sketches merged by ``salts``
reducers instead of one. Second, the few sketches of each group are merged and read. The
sketches are fixed-size and mergeable (DataSketches HLL and KLL), so nothing grows with the
rows of a group, and small groups are kept exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _salted(df: DataFrame, salts: int) -> DataFrame:
    # The input partition id is stable across task retries for a given scan.
    return df.withColumn("_salt", F.spark_partition_id() % F.lit(int(salts)))


def row_key(*columns: str) -> Column:
    """A 64-bit key for a tuple of columns; nulls in different positions give different keys."""
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.xxhash64(*parts)


def distinct_estimate_per_group(
    df: DataFrame, group: str, key: Column, output: str, lg_k: int = 14, salts: int = 64
) -> DataFrame:
    """Estimated distinct ``key`` values per ``group`` (HLL; relative error about 1.04 / 2^(lg_k/2))."""
    partial = _salted(df, salts).groupBy(group, "_salt").agg(F.hll_sketch_agg(key, lg_k).alias("_sketch"))
    merged = partial.groupBy(group).agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select(group, F.hll_sketch_estimate("_sketch").cast("long").alias(output))


def quantiles_per_group(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[tuple[float, str]],
    k: int = 2000,
    salts: int = 64,
) -> DataFrame:
    """Approximate quantiles of a whole-number ``value`` per ``group``: one output column per
    (quantile, name). Each estimate is a value of the group; with ``k`` = 2000 its rank is
    within about 0.2% of the exact rank, and groups of fewer than ``k`` values are exact.
    Null values are ignored."""
    valued = _salted(df.where(F.col(value).isNotNull()), salts)
    partial = valued.groupBy(group, "_salt").agg(
        F.kll_sketch_agg_bigint(F.col(value).cast("long"), k).alias("_sketch")
    )
    merged = partial.groupBy(group).agg(F.kll_merge_agg_bigint("_sketch", k).alias("_sketch"))
    return merged.select(
        group, *[F.kll_sketch_get_quantile_bigint("_sketch", F.lit(float(q))).alias(name) for q, name in quantiles]
    )
