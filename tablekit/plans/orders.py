"""Order-line analytics: per customer-and-state summaries, state totals, top customers.

The input is a table of order lines ``firstName, lastName, state, quantity, revenue,
timestamp``. A customer is the exact (firstName, lastName) pair; nulls are group values.

All aggregations use partial (map-side) aggregation before the shuffle, so a customer or state
that holds a large share of the rows collapses to one partial row per input partition and does
not overload a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.positional import running_max_before
from tablekit.operators.ranking import top_k
from tablekit.operators.sketches import distinct_estimate_per_group, quantiles_per_group, row_key
from tablekit.sources.files import read_table

CUSTOMER = ["firstName", "lastName"]
CUSTOMER_STATE = ["firstName", "lastName", "state"]


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order lines table with its stored types."""
    return read_table(spark, tables_dir, "shop_orders")


def _exact_mean(total: F.Column, count: F.Column) -> F.Column:
    # The 64-bit sum divided by the count: exact up to the final rounding, unlike a running
    # floating-point mean, and null when the group has no values.
    return F.try_divide(total.cast("double"), count)


def order_summary(orders: DataFrame) -> DataFrame:
    """Total quantity, total revenue and mean revenue per (firstName, lastName, state)."""
    return (
        orders.groupBy(*CUSTOMER_STATE)
        .agg(
            F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
            F.sum(F.col("revenue").cast("long")).alias("total_revenue"),
            F.count("revenue").alias("_revenues"),
        )
        .select(
            *CUSTOMER_STATE,
            "total_quantity",
            "total_revenue",
            _exact_mean(F.col("total_revenue"), F.col("_revenues")).alias("avg_revenue"),
        )
    )


# Spark SQL text of the same summary, run over a registered view.
ORDER_SUMMARY_SPARK_SQL = """
SELECT firstName, lastName, state,
       SUM(CAST(quantity AS BIGINT)) AS total_quantity,
       SUM(CAST(revenue AS BIGINT)) AS total_revenue,
       TRY_DIVIDE(CAST(SUM(CAST(revenue AS BIGINT)) AS DOUBLE), COUNT(revenue)) AS avg_revenue
FROM {view}
GROUP BY firstName, lastName, state
"""


def order_summary_sql(spark: SparkSession, orders: DataFrame, view: str = "shop_orders") -> DataFrame:
    """The order summary expressed in SQL over ``orders`` registered as temporary view ``view``."""
    orders.createOrReplaceTempView(view)
    return spark.sql(ORDER_SUMMARY_SPARK_SQL.format(view=view))


def orders_per_state(orders: DataFrame) -> DataFrame:
    """Row count and 64-bit quantity and revenue totals per exact state value (null included)."""
    return orders.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(F.col("revenue").cast("long")).alias("total_revenue"),
    )


def distinct_customers(orders: DataFrame) -> DataFrame:
    """Distinct exact (firstName, lastName) pairs."""
    return orders.select(*CUSTOMER).distinct()


def customers_in_several_states(orders: DataFrame, at_least: int = 2) -> DataFrame:
    """Customers with ``at_least`` distinct non-null states, with their number of states.

    The (customer, state) pairs are de-duplicated first, with a map-side partial aggregation,
    so a customer with millions of rows in one state contributes one row per partition.
    """
    return (
        orders.where(F.col("state").isNotNull())
        .select(*CUSTOMER, "state")
        .distinct()
        .groupBy(*CUSTOMER)
        .agg(F.count(F.lit(1)).alias("n_states"))
        .where(F.col("n_states") >= at_least)
    )


def top_customers_by_revenue(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total revenue, ties by name; with their row count."""
    per_customer = (
        orders.groupBy(*CUSTOMER)
        .agg(
            F.sum(F.col("revenue").cast("long")).alias("total_revenue"),
            F.count(F.lit(1)).alias("n_orders"),
        )
        .where(F.col("total_revenue").isNotNull())
    )
    order = [F.desc("total_revenue"), F.asc_nulls_first("firstName"), F.asc_nulls_first("lastName")]
    return top_k(per_customer, order, k).select("rank", *CUSTOMER, "total_revenue", "n_orders")


def approx_distinct_customers_per_state(orders: DataFrame, lg_k: int = 14, salts: int = 64) -> DataFrame:
    """Estimated distinct customers per state (HLL sketches, relative error about 0.8%).

    Built per (state, input partition modulo ``salts``) and merged per state, so a state with a
    large share of the rows is merged by many reducers; each sketch has a fixed size, whatever
    the number of customers. A customer is the exact name pair, nulls included.
    """
    return distinct_estimate_per_group(
        orders, "state", row_key(*CUSTOMER), "est_customers", lg_k=lg_k, salts=salts
    )


def approx_revenue_quantiles_per_state(orders: DataFrame, k: int = 2000, salts: int = 64) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-null revenue per state.

    Each estimate is a revenue value of the state whose rank is within about 0.2% of the exact
    rank (a tenth of a 1% budget); states with fewer than ``k`` values are exact. Mergeable KLL
    sketches are built per (state, input partition modulo ``salts``) and merged per state, so a
    hot state is never merged by one reducer.
    """
    return quantiles_per_group(
        orders, "state", "revenue", [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")], k=k, salts=salts
    )


def utc_month(epoch_seconds: F.Column) -> F.Column:
    """First day of the UTC month of an epoch-seconds value, independent of the session time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(epoch_seconds / 86400).cast("int"))
    return F.trunc(day, "month")


def monthly_revenue_per_state(orders: DataFrame) -> DataFrame:
    """Order rows, total quantity and total revenue per state and UTC month of the order time.

    Late rows count in the month of their own timestamp, whenever they arrive.
    """
    return orders.groupBy("state", utc_month(F.col("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(F.col("revenue").cast("long")).alias("total_revenue"),
    )


def late_order_rows_per_state(orders: DataFrame) -> DataFrame:
    """Rows per state that arrived late: their order time is earlier than the latest order time
    of any row before them in file order. Also the largest such delay in seconds.

    ``orders`` must be the file-source DataFrame, whose stored order is the arrival order.
    """
    marked = running_max_before(orders, "timestamp", "_latest_before")
    delay = F.col("_latest_before") - F.col("timestamp")
    return marked.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(delay > 0).alias("late_rows"),
        F.max(F.when(delay > 0, delay)).alias("max_delay_seconds"),
    )


def run_late_order_rows_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_order_rows_per_state(read_orders(spark, tables_dir))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers by the UTC month of their first order, and how many order again in later months.

    One shuffle gathers the distinct months of each customer, which are few however many orders
    there are; everything after works on months.
    """
    customers = orders.groupBy("firstName", "lastName").agg(F.collect_set(utc_month(F.col("timestamp"))).alias("months"))
    months = customers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in the cohort's own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_customers",
        (F.col("active_customers") / size).alias("retention"),
    )


def run_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(read_orders(spark, tables_dir))


def run_monthly_revenue_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue_per_state(read_orders(spark, tables_dir))


def run_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_summary(read_orders(spark, tables_dir))


def run_order_summary_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_summary_sql(spark, read_orders(spark, tables_dir))


def run_orders_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_per_state(read_orders(spark, tables_dir))


def run_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_customers(read_orders(spark, tables_dir))


def run_customers_in_several_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_in_several_states(read_orders(spark, tables_dir))


def run_top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_by_revenue(read_orders(spark, tables_dir))


def run_approx_distinct_customers_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers_per_state(read_orders(spark, tables_dir))


def run_approx_revenue_quantiles_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_revenue_quantiles_per_state(read_orders(spark, tables_dir))


# DuckDB statements of the same answers, over views named after the tables.
ORDER_SUMMARY_SQL = """
SELECT firstName, lastName, state,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue,
       CAST(SUM(revenue) AS DOUBLE) / COUNT(revenue) AS avg_revenue
FROM shop_orders
GROUP BY firstName, lastName, state
"""

ORDERS_PER_STATE_SQL = """
SELECT state, COUNT(*) AS n,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM shop_orders
GROUP BY state
"""

DISTINCT_CUSTOMERS_SQL = """
SELECT DISTINCT firstName, lastName FROM shop_orders
"""

CUSTOMERS_IN_SEVERAL_STATES_SQL = """
SELECT firstName, lastName, COUNT(DISTINCT state) AS n_states
FROM shop_orders
GROUP BY firstName, lastName
HAVING COUNT(DISTINCT state) >= 2
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH per_customer AS (
  SELECT firstName, lastName, CAST(SUM(revenue) AS BIGINT) AS total_revenue, COUNT(*) AS n_orders
  FROM shop_orders GROUP BY firstName, lastName
  HAVING COUNT(revenue) > 0
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, firstName ASC NULLS FIRST,
                                        lastName ASC NULLS FIRST) AS INTEGER) AS rank,
       firstName, lastName, total_revenue, n_orders
FROM per_customer
ORDER BY total_revenue DESC, firstName ASC NULLS FIRST, lastName ASC NULLS FIRST
LIMIT 10
"""

MONTHLY_REVENUE_PER_STATE_SQL = """
SELECT state,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS DATE) AS month,
       COUNT(*) AS n,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(SUM(revenue) AS BIGINT) AS total_revenue
FROM shop_orders
GROUP BY 1, 2
"""

# Late rows in stored order, for a single-file table given by path ({orders}): a view over the
# file does not expose the stored row number.
LATE_ORDER_ROWS_PER_STATE_SQL = """
WITH o AS (
  SELECT state, timestamp,
         MAX(timestamp) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM read_parquet('{orders}', file_row_number = true)
)
SELECT state, COUNT(*) AS n,
       COUNT(*) FILTER (WHERE latest_before > timestamp) AS late_rows,
       MAX(latest_before - timestamp) FILTER (WHERE latest_before > timestamp) AS max_delay_seconds
FROM o GROUP BY state
"""

# Exact values the approximate jobs estimate, for checking their error bounds.
EXACT_DISTINCT_CUSTOMERS_PER_STATE_SQL = """
SELECT state, COUNT(DISTINCT (firstName, lastName)) AS exact_customers
FROM shop_orders GROUP BY state
"""

CUSTOMER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT firstName, lastName,
         CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS DATE) AS month
  FROM shop_orders WHERE timestamp IS NOT NULL
), c AS (
  SELECT month, MIN(month) OVER (PARTITION BY firstName, lastName) AS cohort_month FROM m
), a AS (
  SELECT cohort_month, month, COUNT(*) AS active_customers FROM c GROUP BY ALL
)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       MAX(active_customers) FILTER (month = cohort_month) OVER (PARTITION BY cohort_month) AS cohort_size,
       active_customers, active_customers / cohort_size AS retention
FROM a
"""
