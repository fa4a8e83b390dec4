"""One master list of customers from the many spellings of their names in the orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import strip_space
from tablekit.plans.orders import read_orders
from tablekit.session import fresh_dir


def name_key(text: F.Column) -> F.Column:
    """Texts that differ in case and outer white space only have equal keys."""
    return F.upper(strip_space(text))


def customer_spellings(orders: DataFrame) -> DataFrame:
    """Orders per exact name pair and state, with the keys of the customer: a small fraction of the orders."""
    grouped = orders.groupBy("firstName", "lastName", name_key(F.col("state")).alias("state"))
    totals = grouped.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.min("timestamp").alias("first_order"),
        F.max("timestamp").alias("last_order"),
    )
    return totals.withColumns({"first_key": name_key(F.col("firstName")), "last_key": name_key(F.col("lastName"))})


def customer_master(orders: DataFrame, output_dir: str) -> DataFrame:
    """One row per customer, and a table that maps every spelling of a name to its customer.

    Names are one customer's if they differ in case and outer white space only. The customer goes by
    the spelling with most orders, and lives in the state with most orders; ties go to the first in
    code point order. The spellings are written to ``output_dir/spellings``: ``firstName`` and
    ``lastName`` as in the orders, ``first_key`` and ``last_key`` of the customer, and ``n_orders``.
    """
    keys = ["first_key", "last_key"]
    spellings = customer_spellings(orders)
    totals = {"total_revenue": F.sum, "first_order": F.min, "last_order": F.max}
    # One struct per state keeps the state counts beside the totals, so the orders are read once.
    states = F.collect_list(F.when(F.col("state").isNotNull(), F.struct("state", "n_orders"))).alias("states")
    pairs = spellings.groupBy("firstName", "lastName", *keys).agg(
        F.sum("n_orders").alias("n_orders"), *[f(c).alias(c) for c, f in totals.items()], states
    )
    pairs.write.parquet(f"{output_dir}/spellings")
    pairs = orders.sparkSession.read.parquet(f"{output_dir}/spellings")
    customers = pairs.groupBy(*keys).agg(
        F.min(F.struct(-F.col("n_orders"), "firstName", "lastName")).alias("best"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.sum("n_orders").alias("n_orders"),
        *[f(c).alias(c) for c, f in totals.items()],
    )
    by_state = pairs.select(*keys, F.inline("states").alias("state", "n")).groupBy(*keys, "state").agg(F.sum("n").alias("n"))
    homes = by_state.groupBy(*keys).agg(F.min(F.struct(-F.col("n"), "state")).alias("home"))
    return customers.join(homes, keys, "left").select(
        *keys,
        F.col("best.firstName").alias("first_name"),
        F.col("best.lastName").alias("last_name"),
        "n_spellings",
        "n_orders",
        "total_revenue",
        F.col("home.state").alias("home_state"),
        "first_order",
        "last_order",
    )


def run_customer_master(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return customer_master(read_orders(spark, tables_dir), output_dir or fresh_dir(spark, "customers"))


CUSTOMER_MASTER_SQL = r"""
WITH o AS (
  SELECT *, upper(regexp_replace(firstName, '^\s+|\s+$', '', 'g')) AS first_key,
         upper(regexp_replace(lastName, '^\s+|\s+$', '', 'g')) AS last_key,
         upper(regexp_replace(state, '^\s+|\s+$', '', 'g')) AS state_key
  FROM shop_orders
), names AS (
  SELECT first_key, last_key, firstName, lastName, COUNT(*) AS n FROM o GROUP BY first_key, last_key, firstName, lastName
  QUALIFY ROW_NUMBER() OVER (PARTITION BY first_key, last_key ORDER BY n DESC, firstName, lastName) = 1
), homes AS (
  SELECT first_key, last_key, state_key, COUNT(*) AS n FROM o WHERE state_key IS NOT NULL GROUP BY first_key, last_key, state_key
  QUALIFY ROW_NUMBER() OVER (PARTITION BY first_key, last_key ORDER BY n DESC, state_key) = 1
), totals AS (
  SELECT first_key, last_key, COUNT(DISTINCT (firstName, lastName)) AS n_spellings, COUNT(*) AS n_orders,
         CAST(SUM(revenue) AS BIGINT) AS total_revenue, MIN(timestamp) AS first_order, MAX(timestamp) AS last_order
  FROM o GROUP BY ALL
)
SELECT first_key, last_key, firstName AS first_name, lastName AS last_name, n_spellings, n_orders, total_revenue,
       state_key AS home_state, first_order, last_order
FROM totals JOIN names USING (first_key, last_key) LEFT JOIN homes USING (first_key, last_key)
"""
