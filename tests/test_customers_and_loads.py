"""The customer list and deliveries of orders, partly on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tablekit.plans import customers, order_loads
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_master(spark, request, tmp_path, folder):
    tables, out = request.getfixturevalue(folder), str(tmp_path / "customers")
    found = customers.run_customer_master(spark, tables, out)
    assert_matches_sql(found, tables, customers.CUSTOMER_MASTER_SQL)
    orders, spellings = spark.read.parquet(f"{tables}/shop_orders.parquet"), spark.read.parquet(f"{out}/spellings")
    pairs = orders.select("firstName", "lastName").distinct()
    assert spellings.count() == pairs.count() == pairs.join(spellings, ["firstName", "lastName"]).count()
    assert spellings.join(found, ["first_key", "last_key"], "left_anti").count() == 0


def test_deliveries(spark, tmp_path):
    day, path = 86400, str(tmp_path / "orders")
    table = lambda *rows: spark.createDataFrame(rows, "item string, quantity int, revenue long, timestamp long")
    first = table(("a", 1, 5, 0), ("a", 1, 5, 0), ("b", None, None, 40 * day))
    order_loads.create_order_table(spark, path, first.schema)
    read = lambda: sorted((r.item, str(r.order_month)) for r in order_loads.read_loaded_orders(spark, path, first.schema).collect())
    assert read() == []
    order_loads.load_delivery(first, path, "monday")
    order_loads.load_delivery(table(("a", 1, 5, 0), ("late", 2, 7, 31 * day - 1)), path, "tuesday")
    expected = [("a", "1970-01-01")] * 3 + [("b", "1970-02-01"), ("late", "1970-01-01")]
    assert read() == expected
    # Loaded again without its row of February.
    order_loads.load_delivery(first.where("item = 'a'"), path, "monday")
    assert read() == [x for x in expected if x[0] != "b"]
    # A load that broke off leaves files, but is not in the list.
    first.withColumns({"order_month": F.lit("1970-01-01"), "load": F.lit(99)}).write.mode("append").partitionBy("order_month", "load").parquet(f"{path}/orders")
    assert read() == [x for x in expected if x[0] != "b"]
    order_loads.load_delivery(first.limit(0), path, "tuesday")
    totals = order_loads.monthly_totals(order_loads.read_loaded_orders(spark, path, first.schema)).collect()
    assert [tuple(r)[1:] for r in totals] == [(2, 2, 10)]
