"""A per-customer-and-state order summary kept current while order files arrive.

The running sums live in Spark's state store, keyed by (firstName, lastName, state). The query
runs in update mode: each micro-batch appends only the groups whose totals changed, with their
full current totals, under ``batch_id=<id>``, so a batch writes in proportion to what changed,
not to the number of groups. Nothing is ever overwritten or removed. Readers take each group's
row from its latest batch; a batch that runs again after a failure appends identical rows,
which resolve to the same answer, so the result is exactly once. The checkpoint ensures every
input file is counted in exactly one committed batch. Late rows need no watermark: the groups
are not windows in time, so a late row simply updates its group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.plans.orders import CUSTOMER_STATE, ORDER_SUMMARY_SQL
from tablekit.session import fresh_dir
from tablekit.streaming.sources import ORDER_LINE_SCHEMA, parquet_stream, run_until_caught_up, table_files


def running_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*CUSTOMER_STATE).agg(
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(F.col("revenue").cast("long")).alias("total_revenue"),
        F.count("revenue").alias("revenues"),
    )


def summary_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        *CUSTOMER_STATE,
        "total_quantity",
        "total_revenue",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("revenues")).alias("avg_revenue"),
    )


def order_summary_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process all order files available in ``source_dir`` and return the summary table.

    Call again with the same ``checkpoint_dir`` after more files arrive (or after a stop) to
    bring the table up to date.
    """
    orders = parquet_stream(spark, source_dir, ORDER_LINE_SCHEMA, pattern, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = summary_from_totals(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        changed.write.mode("append").partitionBy("batch_id").parquet(table_dir)

    writer = running_totals(orders).writeStream.outputMode("update").foreachBatch(write)
    run_until_caught_up(writer, checkpoint_dir)
    return latest_summary(spark, table_dir)


def _resolve(changes: DataFrame) -> DataFrame:
    """Each group's row with the greatest ``batch_id`` (ties are identical rows)."""
    values = [c for c in changes.columns if c not in CUSTOMER_STATE and c != "batch_id"]
    latest = F.max_by(F.struct(*values, "batch_id"), F.col("batch_id"))
    return changes.groupBy(*CUSTOMER_STATE).agg(latest.alias("_latest")).select(*CUSTOMER_STATE, "_latest.*")


def latest_summary(spark: SparkSession, table_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Each group's totals from the latest batch that changed it.

    One aggregation over the appended changes, with a map-side partial step; rows a re-run
    batch appended twice are identical and resolve to the same values. With ``snapshot_dir``
    (written by :func:`compact_summary`), only the batches after the snapshot are read from the
    change log, by partition pruning, and resolved together with the snapshot.
    """
    changes = spark.read.parquet(table_dir)
    if snapshot_dir is not None:
        snapshot = spark.read.parquet(snapshot_dir)
        upto = snapshot.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            changes = snapshot.unionByName(changes.where(F.col("batch_id") > F.lit(upto)))
    return _resolve(changes).drop("batch_id")


def compact_summary(spark: SparkSession, table_dir: str, snapshot_dir: str, previous_snapshot: str | None = None) -> int:
    """Write the resolved summary as a new snapshot table and return the last batch it covers.

    Each row keeps the batch that last changed it. Later reads pass the snapshot to
    :func:`latest_summary`. Nothing is removed: retiring old change batches is left to the
    table's owner.
    """
    changes = spark.read.parquet(table_dir)
    if previous_snapshot is not None:
        snapshot = spark.read.parquet(previous_snapshot)
        upto = snapshot.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            changes = snapshot.unionByName(changes.where(F.col("batch_id") > F.lit(upto)))
    resolved = _resolve(changes).cache()
    try:
        resolved.write.parquet(snapshot_dir)
        last = resolved.agg(F.max("batch_id")).first()[0]
    finally:
        resolved.unpersist()
    return -1 if last is None else int(last)


def run_order_summary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_dir(spark, "order-summary-stream")
    return order_summary_stream(
        spark, table_files(tables_dir, "shop_orders"), f"{work}/summary", f"{work}/checkpoint"
    )


# After all rows are consumed the table equals the batch summary.
ORDER_SUMMARY_STREAM_SQL = ORDER_SUMMARY_SQL
