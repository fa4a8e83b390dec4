import math

import pytest
from pyspark.sql import functions as F

from tablekit.operators.positional import zip_by_position
from tablekit.plans import interactions
from tablekit.sources.files import table_path
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_zip_matches_stored_order(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sql = interactions.ZIP_FEATURES_LABELS_SQL.format(
        features=table_path(tables, "interaction_features"), labels=table_path(tables, "interaction_labels")
    )
    assert_matches_sql(interactions.run_zip_features_labels(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_assemble_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(
        interactions.run_assemble_interaction_features(spark, tables), tables, interactions.ASSEMBLE_INTERACTION_FEATURES_SQL
    )


def _write_files(spark, folder, name, chunks, schema):
    # Several files per table, named so that name order differs from size order.
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}/part-{i:03d}")
    return spark.read.parquet(*[f"{folder}/{name}/part-{i:03d}" for i in range(len(chunks))])


def test_zip_across_files_and_splits(spark, tmp_path):
    # Feature and label rows made up for the test; values encode the expected pairing.
    feats = [
        [("train", 0.0), ("test", 100.0), ("train", 1.0)],
        [("train", 2.0)] * 1 + [("train", 3.0), ("test", 101.0), ("train", 4.0), ("train", 5.0), ("test", 102.0)],
        [("test", 103.0)],
    ]
    labs = [
        [("test", 1100), ("train", 1000)],
        [("train", 1001), ("train", 1002), ("test", 1101), ("train", 1003)],
        [("train", 1004), ("train", 1005), ("test", 1102), ("test", 1103)],
    ]
    f = _write_files(spark, tmp_path, "f", feats, "split string, x double")
    l = _write_files(spark, tmp_path, "l", labs, "split string, y long")
    got = sorted((r.split, r.row_index, r.x, r.y) for r in zip_by_position(f, l, "split").collect())
    assert got == sorted(
        [("train", i, float(i), 1000 + i) for i in range(6)] + [("test", i, 100.0 + i, 1100 + i) for i in range(4)]
    )


def test_zip_with_small_pieces(spark, sf001):
    # Pieces of 7 rows: many windows per file split, the same positions as one window per split.
    features = spark.read.parquet(table_path(sf001, "interaction_features"))
    labels = spark.read.parquet(table_path(sf001, "interaction_labels"))
    whole = sorted(tuple(r) for r in zip_by_position(features, labels, "split").collect())
    pieces = sorted(tuple(r) for r in zip_by_position(features, labels, "split", chunk_rows=7).collect())
    assert pieces == whole


def test_zip_keeps_null_group(spark, tmp_path):
    f = _write_files(spark, tmp_path, "f", [[(None, 1.0), ("a", 2.0), (None, 3.0)]], "split string, x double")
    l = _write_files(spark, tmp_path, "l", [[("a", 20), (None, 10), (None, 30)]], "split string, y long")
    got = sorted(((r.split or ""), r.row_index, r.x, r.y) for r in zip_by_position(f, l, "split").collect())
    assert got == [("", 0, 1.0, 10), ("", 1, 3.0, 30), ("a", 0, 2.0, 20)]


def test_zip_fails_on_unequal_counts(spark, tmp_path):
    f = _write_files(spark, tmp_path, "f", [[("train", 1.0), ("train", 2.0)]], "split string, x double")
    l = _write_files(spark, tmp_path, "l", [[("train", 1)]], "split string, y long")
    with pytest.raises(ValueError, match="row counts differ"):
        zip_by_position(f, l, "split")


def test_null_feature_fails(spark):
    # A feature row made up for the test, with a null minutes value.
    df = spark.createDataFrame([("train", 1.0, None, 1, 1, 1, 1.0)], "split string, visits double, minutes double, pages long, age_days long, mobile int, score double")
    with pytest.raises(Exception):
        interactions.assemble_interaction_features(df).collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forest_regression_laws(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pairs = interactions.run_zip_features_labels(spark, tables)
    run = interactions.fit_forest_regression(pairs)
    res = interactions.forest_regression_rmse(run).first()
    test_labels = pairs.where(F.col("split") == "test")
    assert res.test_rows == test_labels.count()
    preds = interactions.forest_regression_predictions(run).collect()
    assert res.rmse == pytest.approx(math.sqrt(sum((p.prediction - p.label) ** 2 for p in preds) / len(preds)))
    train = [r.n_interactions for r in pairs.where(F.col("split") == "train").select("n_interactions").collect()]
    mean_train = sum(train) / len(train)
    spread = math.sqrt(sum((p.label - mean_train) ** 2 for p in preds) / len(preds))
    assert 0 <= res.rmse < spread
    assert all(min(train) <= p.prediction <= max(train) for p in preds)
    assert len({p.row_index for p in preds}) == len(preds)


def test_forest_from_four_files(spark, sf001, tmp_path):
    """Features and labels of both parts in CSV files give the same pairs as the tables."""
    features, labels = interactions.read_features(spark, sf001), interactions.read_labels(spark, sf001)
    files = []
    for part in ("train", "test"):
        for name, table in (("features", features), ("labels", labels)):
            path = str(tmp_path / f"{part}_{name}")
            table.where(F.col("split") == part).drop("split").coalesce(1).write.csv(path, header=True)
            files.append(path)
    pairs = interactions.pairs_from_files(spark, (files[0], files[1]), (files[2], files[3]))
    expected = interactions.zip_features_labels(features, labels)
    columns = ["split", "row_index", "visits", "n_interactions"]
    assert sorted(map(tuple, pairs.select(columns).collect())) == sorted(map(tuple, expected.select(columns).collect()))
