"""The pruned search for the largest dot products against all products, on made-up factors."""

import numpy as np
import pytest

from tablekit.ml import top_scores
from tablekit.ml.top_scores import search_blocks


def factors(count, seed):
    """Factors whose lengths differ as widely as those of popular and rare items."""
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, 6)) * rng.lognormal(0, 1, size=(count, 1))).astype(np.float32)


def test_search_blocks_skips_what_cannot_win():
    x, y = factors(500, 1), factors(5000, 2)
    y = y[np.argsort(-np.linalg.norm(y, axis=1))]
    scores, places, products = search_blocks(x.astype(float), y.astype(float), 10)
    every = x.astype(float) @ y.astype(float).T
    assert np.allclose(scores, -np.sort(-every, axis=1)[:, :10])
    assert np.allclose(np.take_along_axis(every, places, 1), scores)
    assert products < 0.5 * every.size


def test_search_blocks_looks_at_few_numbers_again(monkeypatch):
    """Only products above a vector's worst are sorted, and left-out partners are never among the best."""
    rng = np.random.default_rng(1)
    x, y = (rng.normal(size=(n, 6)).astype(np.float32) for n in (600, 20_000))
    y = y[np.argsort(-np.linalg.norm(y, axis=1))]
    sizes, partition = [], np.argpartition
    monkeypatch.setattr(np, "argpartition", lambda a, *rest, **more: sizes.append(a.size) or partition(a, *rest, **more))
    every = x.astype(float) @ y.astype(float).T
    known = np.repeat(np.arange(600), 3), np.argsort(-every, axis=1)[:, :3].ravel()
    scores, places, products = search_blocks(x, y, 10, known)
    assert sum(sizes) < 0.25 * products
    assert np.allclose(scores, -np.sort(-every, axis=1)[:, 3:13], rtol=1e-12)
    assert np.allclose(np.take_along_axis(every, places, 1), scores, rtol=1e-12)


def test_only_better_scores_are_looked_for():
    x, y = factors(50, 1).astype(float), factors(900, 2).astype(float)
    y = y[np.argsort(-np.linalg.norm(y, axis=1))]
    ranked = -np.sort(-(x @ y.T), axis=1)
    scores, places, _ = search_blocks(x, y, 10, least=(ranked[:, 2] + ranked[:, 3]) / 2)
    assert np.allclose(scores[:, :3], ranked[:, :3]) and (scores[:, 3:] == -np.inf).all() and (places[:, 3:] == -1).all()


@pytest.mark.parametrize("head", [65_536, 64])
def test_top_scores(spark, monkeypatch, head):
    monkeypatch.setattr(top_scores, "HEAD", head)
    monkeypatch.setattr(top_scores, "BLOCK", 16)
    monkeypatch.setattr(top_scores, "OPEN", 50)
    x, y = factors(120, 3), factors(700, 4)
    x[0] = 0
    rng = np.random.default_rng(5)
    left_out = [sorted(rng.choice(900, n % 40, replace=False).tolist()) for n in range(120)]
    left_out[7], left_out[8] = list(range(700)), None
    rows = [(i, v, n) for i, (v, n) in enumerate(zip(x.tolist(), left_out))]
    vectors = spark.createDataFrame(rows, "id int, features array<float>, seen array<int>").repartition(3)
    partners = spark.createDataFrame([(i, v) for i, v in enumerate(y.tolist())], "id int, features array<float>").repartition(5)
    every = x.astype(float) @ y.astype(float).T
    for without in (None, "seen"):
        found = {r.id: r.best for r in top_scores.top_scores(vectors, partners, 10, without).collect()}
        assert found.keys() == set(range(120))
        for i, best in found.items():
            allowed = sorted(set(range(700)) - set(left_out[i] or [] if without else []))
            assert len({b.id for b in best}) == len(best) and {b.id for b in best} <= set(allowed)
            assert np.allclose([b.score for b in best], np.sort(every[i, allowed])[::-1][:10], rtol=1e-5, atol=1e-5)
            assert np.allclose([b.score for b in best], every[i, [b.id for b in best]], rtol=1e-5, atol=1e-5)
    assert all(r.best == [] for r in top_scores.top_scores(vectors, partners.limit(0)).collect())


def test_many_partners_are_tried_in_one_pass(spark):
    """Up to 262,144 partners are sent to every task, so that no blocks of vectors have to meet."""
    made_up = spark.range(70_000).selectExpr("int(id) AS id", "array(float(cos(id)), float(sin(id))) AS features")
    found = top_scores.top_scores(made_up.limit(20), made_up, 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan and "Union" not in plan
    assert all(abs(r.best[0].score - 1) < 1e-5 for r in found.collect())
