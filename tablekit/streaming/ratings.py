"""Rating lines ingested as they arrive: typed rows appended to a rating table, lines that do not
parse appended to a quarantine table with their text.

Both tables are Spark file sinks, whose commit log makes every append exactly once across
failures and restarts; readers see only committed batches. The two sinks are two streaming
queries over the same source, each with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.plans.ratings import PARSED_RATINGS_SQL, parse_rating_lines, parsed_ratings, quarantined_lines
from tablekit.session import fresh_dir
from tablekit.streaming.sources import TEXT_LINE_SCHEMA, parquet_stream, run_until_caught_up, table_files

# The tables as written.
RATING_TABLE_SCHEMA = "userId int, movieId int, rating float, timestamp bigint"
QUARANTINE_TABLE_SCHEMA = "value string"


def rating_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    ratings_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Process all available line files; return the rating table and the quarantine table."""

    def lines() -> DataFrame:
        return parquet_stream(spark, source_dir, TEXT_LINE_SCHEMA, pattern, max_files_per_trigger)

    outputs = [
        (parsed_ratings(parse_rating_lines(lines())), ratings_dir, "ratings"),
        (quarantined_lines(parse_rating_lines(lines())), quarantine_dir, "quarantine"),
    ]
    for table, path, name in outputs:
        writer = table.writeStream.format("parquet").option("path", path).outputMode("append")
        run_until_caught_up(writer, f"{checkpoint_dir}/{name}")
    ratings = spark.read.schema(RATING_TABLE_SCHEMA).parquet(ratings_dir)
    quarantine = spark.read.schema(QUARANTINE_TABLE_SCHEMA).parquet(quarantine_dir)
    return ratings, quarantine


def run_rating_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "rating-ingest-stream")
    ratings, _ = rating_ingest_stream(
        spark, table_files(tables_dir, "rating_lines"), f"{work}/ratings", f"{work}/quarantine",
        f"{work}/checkpoint",
    )
    return ratings


# After all lines are consumed the rating table equals the batch parse.
RATING_INGEST_STREAM_SQL = PARSED_RATINGS_SQL
