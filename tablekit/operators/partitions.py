"""Partition layout of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: ``partition int, rows bigint``; one small aggregation."""
    return (
        df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def spread_rows(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` partitions (a full shuffle)."""
    return df.repartition(partitions)
