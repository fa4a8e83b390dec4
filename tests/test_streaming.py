"""Streaming jobs equal their batch counterparts, also across a stop and restart."""

import os

from pyspark.sql import functions as F

from tablekit.plans import orders, ratings, restaurants
from tablekit.streaming import orders as orders_stream
from tablekit.streaming import ratings as ratings_stream
from tablekit.streaming import restaurants as feeds_stream
from tablekit.streaming.orders import order_summary_stream
from tablekit.streaming.ratings import rating_ingest_stream
from tablekit.streaming.restaurants import SHARED_COLUMNS, restaurant_feeds_stream
from tablekit.sources.files import read_table
from tests.oracle import assert_same_rows


def _split_into_files(df, folder, parts):
    # Rows cut into several files, written one by one as if they arrived over time.
    chunks = df.randomSplit([1.0] * parts, seed=3)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"batch-{i:02d}"))
    return [os.path.join(folder, f"batch-{i:02d}") for i in range(parts)]


def _arrive(paths, inbox):
    # Move finished files into the watched folder (a rename, as a real producer would do).
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.rename(os.path.join(p, name), os.path.join(inbox, os.path.basename(p) + "-" + name))


def test_order_summary_stream_restart(spark, sf001, tmp_path):
    staged, inbox = str(tmp_path / "staged"), str(tmp_path / "inbox")
    os.makedirs(inbox)
    source = orders.read_orders(spark, sf001)
    paths = _split_into_files(source, staged, 4)
    table, checkpoint = str(tmp_path / "summary"), str(tmp_path / "ck")
    _arrive(paths[:2], inbox)
    first = order_summary_stream(spark, inbox, table, checkpoint, max_files_per_trigger=1)
    assert first.count() > 0
    _arrive(paths[2:], inbox)
    # Restart with the same checkpoint: only the new files are added.
    final = order_summary_stream(spark, inbox, table, checkpoint, max_files_per_trigger=1)
    assert_same_rows(final.select(*orders.order_summary(source).columns), orders.order_summary(source).toPandas())


def test_rating_ingest_stream_restart(spark, sf001, tmp_path):
    staged, inbox = str(tmp_path / "staged"), str(tmp_path / "inbox")
    os.makedirs(inbox)
    lines = ratings.read_rating_lines(spark, sf001)
    paths = _split_into_files(lines, staged, 3)
    out = tmp_path / "out"
    args = (str(out / "ratings"), str(out / "quarantine"), str(out / "ck"))
    _arrive(paths[:1], inbox)
    rating_ingest_stream(spark, inbox, *args)
    _arrive(paths[1:], inbox)
    got, bad = rating_ingest_stream(spark, inbox, *args)
    parsed = ratings.parse_rating_lines(lines)
    assert_same_rows(got, ratings.parsed_ratings(parsed).toPandas())
    assert sorted(r.value for r in bad.collect()) == sorted(r.value for r in ratings.quarantined_lines(parsed).collect())


def test_restaurant_feeds_stream(spark, sf001, tmp_path):
    table = restaurant_feeds_stream(
        spark, sf001, sf001, str(tmp_path / "table"), str(tmp_path / "ck"),
        flat_pattern="restaurant_flat.parquet", nested_pattern="restaurant_nested.parquet",
    )
    merged = restaurants.run_merge_restaurant_feeds(spark, sf001).select(*SHARED_COLUMNS)
    assert_same_rows(table, merged.toPandas())
    # A second run over the same checkpoint adds nothing.
    again = restaurant_feeds_stream(
        spark, sf001, sf001, str(tmp_path / "table"), str(tmp_path / "ck"),
        flat_pattern="restaurant_flat.parquet", nested_pattern="restaurant_nested.parquet",
    )
    assert again.count() == merged.count()
    assert read_table(spark, sf001, "restaurant_flat").count() + read_table(spark, sf001, "restaurant_nested").count() == merged.count()
    assert table.where(F.col("county").isNull()).count() == 0


def test_latest_summary_resolves_changes(spark, tmp_path):
    from tablekit.streaming.orders import latest_summary

    # A change log made up for the test: batch 1 appended twice, as after a re-run.
    schema = "firstName string, lastName string, state string, total_quantity bigint, total_revenue bigint, avg_revenue double, batch_id bigint"
    rows = [
        ("A", "B", "QX", 1, 10, 10.0, 0),
        ("A", "B", None, 2, 20, 20.0, 0),
        ("A", "B", "QX", 3, 30, 15.0, 1),
        ("A", "B", "QX", 3, 30, 15.0, 1),
        ("C", "D", "PD", 5, 50, 50.0, 1),
    ]
    spark.createDataFrame(rows, schema).write.partitionBy("batch_id").parquet(str(tmp_path / "log"))
    got = sorted((tuple(r) for r in latest_summary(spark, str(tmp_path / "log")).collect()), key=str)
    assert got == sorted([("A", "B", "QX", 3, 30, 15.0), ("A", "B", None, 2, 20, 20.0), ("C", "D", "PD", 5, 50, 50.0)], key=str)


def test_update_mode_writes_only_changed_groups(spark, tmp_path):
    # Order lines made up for the test: the second file touches one of three groups.
    schema = "firstName string, lastName string, state string, quantity int, revenue long, timestamp long"
    inbox = tmp_path / "inbox"
    first = [("A", "B", "QX", 1, 10, 1), ("C", "D", "PD", 2, 20, 2), ("E", "F", "TZ", 3, 30, 3)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(str(inbox / "part-0"))
    table, checkpoint = str(tmp_path / "summary"), str(tmp_path / "ck")
    order_summary_stream(spark, str(inbox / "part-0"), table, checkpoint)
    spark.createDataFrame([("A", "B", "QX", 4, 40, 4)], schema).coalesce(1).write.parquet(str(tmp_path / "staged"))
    _arrive([str(tmp_path / "staged")], str(inbox / "part-0"))
    final = order_summary_stream(spark, str(inbox / "part-0"), table, checkpoint)
    per_batch = {r.batch_id: r["count"] for r in spark.read.parquet(table).groupBy("batch_id").count().collect()}
    assert per_batch == {0: 3, 1: 1}
    got = {(r.firstName, r.state): (r.total_quantity, r.total_revenue) for r in final.collect()}
    assert got == {("A", "QX"): (5, 50), ("C", "PD"): (2, 20), ("E", "TZ"): (3, 30)}


def test_compacted_snapshot_plus_later_changes(spark, tmp_path):
    from tablekit.streaming.orders import compact_summary, latest_summary

    # A change log made up for the test, written in three batches.
    schema = "firstName string, lastName string, state string, total_quantity bigint, total_revenue bigint, avg_revenue double, batch_id bigint"
    log = str(tmp_path / "log")
    batches = [
        [("A", "B", "QX", 1, 10, 10.0, 0), ("C", "D", None, 2, 20, 20.0, 0)],
        [("A", "B", "QX", 3, 30, 15.0, 1)],
        [("C", "D", None, 5, 50, 25.0, 2), ("E", "F", "PD", 1, 1, 1.0, 2)],
    ]
    for rows in batches[:2]:
        spark.createDataFrame(rows, schema).write.mode("append").partitionBy("batch_id").parquet(log)
    last = compact_summary(spark, log, str(tmp_path / "snap"))
    assert last == 1
    spark.createDataFrame(batches[2], schema).write.mode("append").partitionBy("batch_id").parquet(log)
    with_snapshot = latest_summary(spark, log, str(tmp_path / "snap"))
    direct = latest_summary(spark, log)
    want = sorted([("A", "B", "QX", 3, 30, 15.0), ("C", "D", None, 5, 50, 25.0), ("E", "F", "PD", 1, 1, 1.0)], key=str)
    assert sorted((tuple(r) for r in with_snapshot.collect()), key=str) == want
    assert sorted((tuple(r) for r in direct.collect()), key=str) == want


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    jobs = [
        (("shop_orders",), orders_stream.run_order_summary_stream, orders.run_order_summary),
        (("rating_lines",), ratings_stream.run_rating_ingest_stream, ratings.run_parse_rating_lines),
        (("restaurant_flat", "restaurant_nested"), feeds_stream.run_restaurant_feeds_stream, restaurants.run_merge_restaurant_feeds),
    ]
    for tables, streamed, batch in jobs:
        for table in tables:
            read_table(spark, sf0001, table).repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
        expected = batch(spark, sf0001).count()
        assert expected > 0
        assert streamed(spark, str(tmp_path)).count() == expected
        assert streamed(spark, sf0001).count() == expected
