"""Point models: exact answers against DuckDB, trained models against their laws."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablekit.ml.vectors import parse_libsvm_lines, with_features
from tablekit.plans import clustering, naive_bayes, points, trees
from tests.oracle import assert_matches_sql

EXACT = [
    (points.run_read_libsvm_points, points.READ_LIBSVM_POINTS_SQL),
    (points.run_index_point_labels, points.INDEX_POINT_LABELS_SQL),
    (points.run_index_point_categoricals, points.INDEX_POINT_CATEGORICALS_SQL),
    (naive_bayes.run_naive_bayes_weights, naive_bayes.NAIVE_BAYES_WEIGHTS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_libsvm_edge_lines(spark):
    # LIBSVM lines made up for the test, including a blank line and irregular spacing.
    lines = spark.createDataFrame([("5 1:2 3:4.5",), ("7.0",), ("   ",), ("1  2:1\t4:0.5",)], "value string")
    got = [tuple(r) for r in parse_libsvm_lines(lines).collect()]
    assert got == [(5.0, 4, [0, 2], [2.0, 4.5]), (7.0, 4, [], []), (1.0, 4, [1, 3], [1.0, 0.5])]
    sized = parse_libsvm_lines(lines, size=10).first()
    assert sized.size == 10


def test_weights_equal_mllib(spark, sf001):
    pts = points.run_read_libsvm_points(spark, sf001)
    featured = with_features(pts)
    labels = points.fit_label_indexer(featured)
    model = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=1.0).fit(labels.transform(featured))
    theta = model.theta.toArray()
    pi = model.pi.toArray()
    got = naive_bayes.naive_bayes_weights(pts).collect()
    position = {float(t): i for i, t in enumerate(labels.labels)}
    assert len(got) == theta.size
    for r in got:
        c = position[r.label]
        assert r.log_prior == pytest.approx(pi[c], rel=1e-9)
        assert r.log_weight == pytest.approx(theta[c, r.slot], rel=1e-9)


def test_negative_feature_fails(spark):
    # Made-up points, one with a negative feature value.
    lines = spark.createDataFrame([("1 1:2",), ("3 2:-1",)], "value string")
    with pytest.raises(Exception, match="negative feature value"):
        naive_bayes.naive_bayes_weights(parse_libsvm_lines(lines)).collect()
    with pytest.raises(Exception, match="negative feature value"):
        naive_bayes.fit_naive_bayes(parse_libsvm_lines(lines))


def _majority_share(df, col="label"):
    counts = [r["count"] for r in df.groupBy(col).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_naive_bayes_laws(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pts = points.run_read_libsvm_points(spark, tables)
    total = pts.count()
    run = naive_bayes.fit_naive_bayes(pts)
    acc = naive_bayes.naive_bayes_accuracy(run).first()
    assert acc.train_rows + acc.test_rows == total
    assert abs(acc.test_rows / total - 0.4) < 0.12
    assert acc.accuracy > _majority_share(run.test)
    preds = naive_bayes.naive_bayes_predictions(run).collect()
    assert len(preds) == acc.test_rows
    labels = [float(x) for x in run.model.stages[0].labels]
    hits = 0
    for r in preds:
        assert math.isclose(sum(r.probability), 1.0, abs_tol=1e-9)
        assert r.prediction == labels[int(np.argmax(r.probability))]
        hits += r.prediction == r.label
    assert hits / len(preds) == pytest.approx(acc.accuracy)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_tree_laws(spark, request, folder):
    tables = request.getfixturevalue(folder)
    run = trees.fit_tree_regression(points.run_read_libsvm_points(spark, tables))
    res = trees.tree_regression_rmse(run).first()
    preds = trees.tree_regression_predictions(run).collect()
    assert res.test_rows == len(preds)
    assert res.rmse == pytest.approx(math.sqrt(sum((p.prediction - p.label) ** 2 for p in preds) / len(preds)))
    train_labels = [r.label for r in run.train.select("label").collect()]
    mean_train = sum(train_labels) / len(train_labels)
    spread = math.sqrt(sum((p.label - mean_train) ** 2 for p in preds) / len(preds))
    assert 0 <= res.rmse < spread
    assert len({p.prediction for p in preds}) <= 32
    assert all(min(train_labels) <= p.prediction <= max(train_labels) for p in preds)
    leaves = trees.tree_leaf_profile(run).collect()
    assert sum(r.n for r in leaves) == res.test_rows
    weighted = sum(r.n * r.mean_label for r in leaves) / res.test_rows
    assert weighted == pytest.approx(sum(p.label for p in preds) / len(preds))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forest_laws(spark, request, folder):
    tables = request.getfixturevalue(folder)
    run = trees.fit_forest_classification(points.run_read_libsvm_points(spark, tables))
    res = trees.forest_classification_error(run).first()
    assert 0 <= res.accuracy <= 1 and res.test_error == pytest.approx(1 - res.accuracy)
    assert res.accuracy > _majority_share(run.test)
    preds = trees.forest_classification_predictions(run).collect()
    texts = {str(float(r.label)) for r in run.test.select("label").distinct().collect()} | set(run.model.stages[0].labels)
    assert all(p.predictedLabel in texts for p in preds)
    assert sum(p.predictedLabel == str(p.label) for p in preds) / len(preds) == pytest.approx(res.accuracy)
    leaves = trees.forest_leaf_profile(run).collect()
    per_tree = {}
    for r in leaves:
        per_tree[r.tree] = per_tree.get(r.tree, 0) + r.n
    assert set(per_tree) == set(range(20))
    assert all(n == res.test_rows for n in per_tree.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_kmeans_laws(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pts = points.run_read_libsvm_points(spark, tables)
    run = clustering.fit_kmeans(pts)
    result = clustering.cluster_points(spark, run).orderBy("cluster").collect()
    assert [r.cluster for r in result] == [0, 1]
    assert sum(r.size for r in result) == pts.count()
    assert -1 <= result[0].silhouette <= 1 and result[0].silhouette == result[1].silhouette
    rows = run.assigned.select("prediction", F.col("features")).collect()
    centers = [np.array(r.center) for r in result]
    for c in range(2):
        members = [r.features.toArray() for r in rows if r.prediction == c]
        if members:
            assert np.allclose(np.mean(members, axis=0), centers[c], rtol=1e-6, atol=1e-9)
    for r in rows:
        d = [np.sum((r.features.toArray() - c) ** 2) for c in centers]
        assert d[r.prediction] <= min(d) + 1e-9
    assigned = clustering.kmeans_assignments(run)
    assert assigned.columns == ["label", "indices", "values", "prediction"]
    assert assigned.count() == pts.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_label_table_matches_model_indexer(spark, request, folder):
    tables = request.getfixturevalue(folder)
    pts = points.run_read_libsvm_points(spark, tables)
    table = sorted((r.label_index, r.label_text) for r in points.index_point_labels(pts).collect())
    indexer = points.fit_label_indexer(pts.withColumn("label_text", points.label_text(pts["label"])), "label_text")
    assert [t for _, t in table] == list(indexer.labels)
    assert [i for i, _ in table] == [float(i) for i in range(len(table))]


def test_wide_points_stay_sparse(spark):
    # Made-up points with few values in very many slots.
    lines = spark.range(200).selectExpr("concat(id % 2, ' ', 1 + id, ':1 ', 2000000 - id, ':2.5') AS value")
    found = with_features(parse_libsvm_lines(lines))
    vectors = [row.features for row in found.collect()]
    assert all(v.size == 2_000_000 and len(v.indices) == 2 for v in vectors)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exported_tree_predicts_like_the_fitted_one(spark, request, tmp_path, folder):
    points_read = points.run_read_libsvm_points(spark, request.getfixturevalue(folder))
    run = trees.fit_tree_regression(points_read)
    rows = trees.export_tree_model(run, str(tmp_path / "tree")).collect()
    assert len(rows) == points_read.count()
    assert all(r.document_prediction == r.model_prediction for r in rows)
    assert 1 < len({r.document_prediction for r in rows}) <= 32


def test_forest_of_two_labels_after_an_observation(spark):
    """Counting rows while they are written changes the session; the forest must still predict."""
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    # Made-up points whose label follows from their second slot.
    lines = spark.range(200).selectExpr("concat(id % 2, ' 1:', id % 7, ' 2:', 5 * (id % 2) + id % 3) AS value")
    run = trees.fit_forest_classification(parse_libsvm_lines(lines))
    found = trees.forest_classification_predictions(run).collect()
    assert found and all(float(r.predictedLabel) == r.label for r in found)
