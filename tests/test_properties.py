"""Properties of keyed splits and samples, over generated keys, weights and layouts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekit.functions.hashing import keyed_unit
from tablekit.operators.sampling import keyed_part, keyed_sample, keyed_split

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    keys=st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=1, max_size=60),
    weights=st.lists(st.floats(min_value=0.01, max_value=5.0), min_size=1, max_size=4),
    partitions=st.integers(min_value=1, max_value=7),
    seed=st.integers(min_value=0, max_value=1000),
)
def test_split_is_disjoint_complete_and_layout_free(spark, keys, weights, partitions, seed):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i int")
    parts = [sorted(r.i for r in p.collect()) for p in keyed_split(df, "k", weights, seed)]
    flat = sorted(i for p in parts for i in p)
    assert flat == list(range(len(keys)))
    again = [sorted(r.i for r in p.collect()) for p in keyed_split(df.repartition(partitions), "k", weights, seed)]
    assert again == parts
    # Repeated keys always land in the same part.
    part_of = {}
    names = [str(n) for n in range(len(weights))]
    for r in df.select("k", keyed_part(F.col("k"), weights, names, seed).alias("p")).collect():
        assert part_of.setdefault(r.k, r.p) == r.p


@SETTINGS
@given(
    keys=st.lists(st.integers(min_value=0, max_value=10**9), min_size=1, max_size=80),
    fraction=st.floats(min_value=0.0, max_value=1.0),
)
def test_sample_matches_its_definition(spark, keys, fraction):
    import hashlib

    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = sorted(r.k for r in keyed_sample(df, "k", fraction, seed=7).collect())
    want = sorted(k for k in keys if int(hashlib.md5(f"7:{k}".encode()).hexdigest()[:8], 16) / 2**32 < fraction)
    assert got == want


def test_unit_interval_bounds(spark):
    df = spark.range(2000).select(keyed_unit(F.col("id"), "s").alias("u"))
    row = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert 0.0 <= row[0] and row[1] < 1.0 and abs(row[2] - 0.5) < 0.05
