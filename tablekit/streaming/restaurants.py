"""Both restaurant feeds normalised as their records arrive and appended to one shared table.

The two streams are unioned into one query writing Spark's Parquet file sink, whose commit log
makes the append exactly once across restarts. Rows of one feed never change rows of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablekit.operators.reshape import conform
from tablekit.plans.restaurants import (
    MERGE_RESTAURANT_FEEDS_SQL,
    RESTAURANT_SCHEMA,
    conform_flat,
    normalize_flat,
    normalize_nested,
)
from tablekit.session import fresh_dir
from tablekit.streaming.sources import FLAT_FEED_SCHEMA, NESTED_FEED_SCHEMA, parquet_stream, run_until_caught_up, table_files

SHARED_COLUMNS = ["datasetId", "name", "city", "state", "type", "geoX", "geoY", "county", "id"]
# The declared schema of the shared streaming table.
SHARED_SCHEMA = StructType([RESTAURANT_SCHEMA[c] for c in SHARED_COLUMNS])


def restaurant_feeds_stream(
    spark: SparkSession,
    flat_dir: str,
    nested_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    flat_pattern: str | None = None,
    nested_pattern: str | None = None,
    flat_county: str = "Wake",
    nested_county: str = "Durham",
) -> DataFrame:
    """Process all available feed files and return the shared table."""
    flat = parquet_stream(spark, flat_dir, FLAT_FEED_SCHEMA, flat_pattern)
    nested = parquet_stream(spark, nested_dir, NESTED_FEED_SCHEMA, nested_pattern)
    shared = conform(conform_flat(normalize_flat(flat, flat_county)), SHARED_SCHEMA).unionByName(
        conform(normalize_nested(nested, nested_county), SHARED_SCHEMA)
    )
    run_until_caught_up(shared.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint_dir)
    return spark.read.schema(SHARED_SCHEMA).parquet(table_dir)


def run_restaurant_feeds_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "restaurant-feeds-stream")
    return restaurant_feeds_stream(
        spark, table_files(tables_dir, "restaurant_flat"), table_files(tables_dir, "restaurant_nested"),
        f"{work}/restaurants", f"{work}/checkpoint",
    )


# After both feeds are consumed the shared table holds the merged rows.
RESTAURANT_FEEDS_STREAM_SQL = f"""
SELECT {", ".join(SHARED_COLUMNS)} FROM ({MERGE_RESTAURANT_FEEDS_SQL})
"""
