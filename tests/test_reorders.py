"""The prediction of further orders: held-back accuracy, and what the model may see."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablekit.plans import reorders
from tablekit.plans.orders import read_orders


def _pairs_in_order(rows):
    """Share of pairs of a customer who ordered again and one who did not that are ranked rightly."""
    again = [r.probability for r in rows if r.ordered_again]
    gone = [r.probability for r in rows if not r.ordered_again]
    return sum((a > b) + 0.5 * (a == b) for a in again for b in gone) / (len(again) * len(gone))


def test_held_back_customers(spark, sf001, tmp_path):
    orders, path = read_orders(spark, sf001), str(tmp_path / "model")
    found = reorders.reorder_prediction(orders, path).collect()
    cut = reorders.latest_order(orders) - 90 * 86400
    known = orders.where(F.col("timestamp") <= cut).select("firstName", "lastName").distinct().count()
    assert len(found) == len({(r.firstName, r.lastName) for r in found}) == known
    held_back = [r for r in found if r.is_test]
    assert 0.25 < len(held_back) / known < 0.35
    assert _pairs_in_order(held_back) > 0.75
    # Later orders count by their existence alone.
    later = F.col("timestamp") > cut
    changed = orders.withColumns({
        "quantity": F.when(later, 99).otherwise(F.col("quantity")),
        "revenue": F.when(later, None).otherwise(F.col("revenue")),
        "state": F.when(later, "??").otherwise(F.col("state")),
    })
    again = {(r.firstName, r.lastName): r for r in reorders.reorder_prediction(changed, str(tmp_path / "other")).collect()}
    assert all(abs(again[r.firstName, r.lastName].probability - r.probability) < 1e-6 for r in found)
    # The stored model scores all customers as of today.
    today = reorders.predict_reorders(orders, path)
    assert today.count() == orders.select("firstName", "lastName").distinct().count()
    assert today.where("probability between 0 and 1").count() == today.count()


def test_nothing_to_learn(spark, tmp_path):
    table = lambda *rows: spark.createDataFrame(rows, "firstName string, lastName string, timestamp long")
    day = 86400
    assert reorders.reorder_prediction(table(("a", "x", 0)).limit(0), str(tmp_path / "a")).count() == 0
    # Made-up customers who all return.
    rows = [(name, "x", time * day) for name in "abcdefgh" for time in (0, 200)]
    found = reorders.reorder_prediction(table(*rows), str(tmp_path / "b")).collect()
    assert [(r.ordered_again, r.probability) for r in found] == [(True, 1.0)] * 8


def test_after_an_observation(spark, tmp_path):
    """Counting rows while they are written changes the session; scoring must still work."""
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("rows")).collect()
    assert counted.get["rows"] == 3
    # Made-up customers of whom every second one returns.
    rows = [(f"n{n}", "x", time * 86400) for n in range(60) for time in ((0, 200) if n % 2 else (0,))]
    orders = spark.createDataFrame(rows, "firstName string, lastName string, timestamp long")
    found = reorders.reorder_prediction(orders, str(tmp_path / "model")).collect()
    assert len(found) == 60 and all(0 <= r.probability <= 1 for r in found)
