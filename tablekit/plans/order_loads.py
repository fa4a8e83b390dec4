"""A stored order table that grows by deliveries, divided by month.

Each load of a delivery adds files of its own below the months that it has orders of, and files of
other months and deliveries are never touched. A list of finished loads says which ones count: of each
delivery, the last. So a delivery can be loaded again with other rows, a load that breaks off changes
nothing, and readers skip the files of replaced loads without opening them. One load runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.plans.orders import utc_month

LOADS_SCHEMA = "delivery string, load bigint"


def create_order_table(spark: SparkSession, table_dir: str, schema: StructType) -> None:
    """A new table without orders; ``schema`` is that of the deliveries."""
    stored = StructType(list(schema.fields)).add("order_month", "date").add("load", "long")
    spark.createDataFrame([], stored).write.partitionBy("order_month", "load").parquet(f"{table_dir}/orders")
    spark.createDataFrame([], LOADS_SCHEMA).write.parquet(f"{table_dir}/loads")


def load_delivery(orders: DataFrame, table_dir: str, delivery: str) -> None:
    """Add a delivery's rows, in place of those that an earlier load of it brought.

    Rows belong to the UTC month of their ``timestamp``, also if they arrive late.
    """
    spark = orders.sparkSession
    last = spark.read.schema(LOADS_SCHEMA).parquet(f"{table_dir}/loads").agg(F.max("load")).first()[0]
    load = 0 if last is None else last + 1
    rows = orders.withColumns({"order_month": utc_month(F.col("timestamp")), "load": F.lit(load).cast("long")})
    # Few files for each month, and several for a month with many rows.
    rows.hint("rebalance", "order_month").write.mode("append").partitionBy("order_month", "load").parquet(f"{table_dir}/orders")
    finished = spark.createDataFrame([(delivery, load)], LOADS_SCHEMA)
    finished.coalesce(1).write.mode("append").parquet(f"{table_dir}/loads")


def read_loaded_orders(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The orders of the last load of every delivery, with ``order_month``; ``schema`` is that of the deliveries."""
    loads = spark.read.schema(LOADS_SCHEMA).parquet(f"{table_dir}/loads")
    current = loads.groupBy("delivery").agg(F.max("load").alias("load")).select("load")
    stored = StructType(list(schema.fields)).add("order_month", "date").add("load", "long")
    return spark.read.schema(stored).parquet(f"{table_dir}/orders").join(current, "load", "left_semi").drop("load")


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Rows, quantity and revenue of every month with orders."""
    return orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("quantity").alias("total_quantity"), F.sum("revenue").alias("total_revenue")
    )
