"""Groups of similar vectors against all products, on vectors made up for the tests."""

import numpy as np
import pytest

from tablekit.llm import embedding_copies


def groups(rows):
    """Links of each row to others, and the smallest id that it reaches."""
    usable = [i for i, (_, x, label) in enumerate(rows) if label is not None and x and None not in x and np.isfinite(x).all() and any(x)]
    linked = {i: set() for i in range(len(rows))}
    for label, size in {(rows[i][2], len(rows[i][1])) for i in usable}:
        own = np.array([i for i in usable if rows[i][2] == label and len(rows[i][1]) == size])
        x = np.array([rows[i][1] for i in own], np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, near in zip(own.tolist(), x @ x.T >= 0.98):
            linked[a] |= {int(b) for b in own[near]} - {a}
    least = [row[0] for row in rows]
    changed = True
    while changed:
        new = [min([least[i], *(least[j] for j in linked[i])]) for i in linked]
        changed, least = new != least, new
    return {row[0]: (len(linked[i]), least[i]) for i, row in enumerate(rows)}


def made_up(dimensions, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(900, dimensions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x[rng.integers(0, 60, 300)] + rng.normal(size=(300, dimensions)) * 0.1 / dimensions**0.5
    crowd = x[0] + rng.normal(size=(200, dimensions)) * 0.1 / dimensions**0.5
    x = np.concatenate([x, near, crowd, x[:20] * 3])
    rows = [(i, v, i * i % 3) for i, v in enumerate(x.astype(np.float32).tolist())]
    zero = [0.0] * dimensions
    odd = [None, [], zero, [None, *zero[1:]], [float("nan"), *zero[1:]], [float("inf"), *zero[1:]], [1.0], [2.0]]
    rows += [(5000 + i, v, 0) for i, v in enumerate(odd)] + [(6000, x[0].tolist(), None), (6001, x[0].tolist(), None)]
    return rows + [(7000 + i, rows[5][1], 1) for i in range(40)]


@pytest.mark.parametrize(("dimensions", "cell", "largest", "tile"), [(8, 40, 100, 64), (48, 60, 4000, 4096)])
def test_embedding_copies(spark, monkeypatch, dimensions, cell, largest, tile):
    for name, value in (("CELL", cell), ("LARGEST", largest), ("TILE", tile)):
        monkeypatch.setattr(embedding_copies, name, value)
    rows = made_up(dimensions, dimensions)
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, label int, key string")
    found = embedding_copies.embedding_copies(table.repartition(4)).collect()
    assert sorted(row.vec_id for row in found) == sorted(row[0] for row in rows)
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)
    expected = groups(rows)
    got = {row.vec_id: (row.n_links, row.component_id) for row in found}
    if dimensions <= 9:  # borders are as wide as the largest linked angle
        assert got == expected
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in expected.values())


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_copies.embedding_copies(table).count() == 0
