"""Exact and near copies against brute force, on rows made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from tablekit.llm import exact_copies, near_copies

WORDS = "alpha Beta gamma delta epsilon zeta eta theta iota kappa".split()
LONG = " ".join(WORDS[i * i % 10] for i in range(3000))
ROWS = [
    (1, "Same TEXT"), (2, "same text"), (3, "SAME text"), (4, None), (5, ""), (6, " \n"), (7, "Étude"),
    (8, "étude"), (9, LONG), (10, LONG + " more"), (11, LONG.upper()), (12, "one"), (12, "one"), (None, "one"),
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("hot", [1000, 2])
@pytest.mark.parametrize("keep", ["min", "max"])
def test_exact_copies(spark, monkeypatch, hot, keep):
    monkeypatch.setattr(exact_copies, "HOT_ROWS", hot)
    table = spark.createDataFrame([(*row, "x") for row in ROWS], "doc_id long, text string, size string")
    found = exact_copies.exact_copies(table, keep=keep).collect()
    assert len(found) == len(ROWS)
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(doc_id)
    for row in found:
        own = groups[row.text_sha256]
        best = {"min": min, "max": max}[keep](i for i in own if i is not None)
        assert (row.keep_id, row.group_size, row.kept) == (best, len(own), row.doc_id == best)
    kept = exact_copies.without_exact_copies(table)
    assert kept.columns == table.columns
    assert kept.count() == len(groups)
    assert exact_copies.exact_copies(table.limit(0)).count() == 0


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum((sum(h >> bit & 1 for h in hashes) * 2 > len(hashes)) << bit for bit in range(64))


def components(prints):
    """The smallest place that each place reaches over links of 4 bits or fewer."""
    names = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if names[i] != names[j] and (prints[i] ^ prints[j]).bit_count() <= 4:
                low, high = sorted((names[i], names[j]))
                names = [low if name == high else name for name in names]
    return names


def test_near_copies(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string")
    prints = [fingerprint(text) for _, text in ROWS]
    expected = set()
    for (doc_id, _), own, name in zip(ROWS, prints, components(prints)):
        reached = [i for (i, _), other in zip(ROWS, components(prints)) if other == name and i is not None]
        expected.add((doc_id, f"{own:016x}", min(reached)))
    found = near_copies.near_copies(table).collect()
    assert len(found) == len(ROWS)
    assert set(map(tuple, found)) == expected
    assert near_copies.without_near_copies(table).count() == len(set(components(prints)))
    assert near_copies.near_copies(table.limit(0)).count() == 0


def test_work_follows_the_number_of_fingerprints():
    groups = [near_copies.group_count(10**n) for n in range(3, 12)]
    assert groups == sorted(groups) and groups[0] < groups[-1]


@pytest.mark.parametrize("groups", [6, 8])
def test_crowded_cells_lose_no_link(spark, monkeypatch, groups):
    monkeypatch.setattr(near_copies, "TILE", 16)
    rng = np.random.default_rng(0)
    prints = np.repeat(rng.integers(0, 2**63, 6, dtype=np.uint64), 40)
    for _ in range(3):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints), dtype=np.uint64)
    prints = np.unique(np.concatenate([prints, rng.integers(0, 2**63, 100, dtype=np.uint64)]))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    found = {}
    for node, component in map(tuple, near_copies.fingerprint_classes(table, groups).collect()):
        found.setdefault(component, set()).add(node)
    expected = {}
    for own, name in zip(prints.view(np.int64).tolist(), components(prints.tolist())):
        expected.setdefault(name, set()).add(own)
    assert sorted(map(sorted, found.values())) == sorted(sorted(x) for x in expected.values() if len(x) > 1)
