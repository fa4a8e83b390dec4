import math

from pyspark.sql import functions as F

from tablekit.operators.sketches import distinct_estimate_per_group, quantiles_per_group, row_key


def test_hot_group_over_many_partitions(spark):
    # Rows made up for the test: group "hot" holds most of them, spread over 24 partitions.
    df = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, "cold").when(F.col("id") % 100 == 1, None).otherwise("hot").alias("g"),
        (F.col("id") % 5000).alias("k"),
        ((F.col("id") * 7919) % 10007).alias("v"),
    ).repartition(24)
    got = {r.g: r.n for r in distinct_estimate_per_group(df, "g", row_key("k"), "n").collect()}
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.count_distinct("k").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n, (g, got[g], n)
    qs = quantiles_per_group(df, "g", "v", [(0.5, "p50"), (0.99, "p99")]).collect()
    values = {r.g: sorted(r.v) for r in df.groupBy("g").agg(F.collect_list("v").alias("v")).collect()}
    for r in qs:
        v = values[r.g]
        for q, est in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert min(abs(x - math.ceil(q * len(v))) for x in ranks) <= 0.01 * len(v)


def test_small_groups_are_exact(spark):
    # Rows made up for the test, with repeats and a null group.
    rows = [("a", 1), ("a", 2), ("a", 2), ("b", 5), (None, 3), (None, 3)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(3)
    got = {r.g: r.n for r in distinct_estimate_per_group(df, "g", row_key("v"), "n").collect()}
    assert got == {"a": 2, "b": 1, None: 1}
    med = {r.g: r.p50 for r in quantiles_per_group(df, "g", "v", [(0.5, "p50")]).collect()}
    assert med == {"a": 2, "b": 5, None: 3}
