"""Repeated passages against brute force, on rows made up for the test."""

import random

import pyarrow as pa
import pytest

from tablekit.llm import repeated_passages
from tablekit.llm.repeated_passages import LENGTH, without_repeated_passages


def brute_force(texts):
    places = {}
    for number, data in enumerate(texts):
        for start in range(len(data) - LENGTH + 1):
            places.setdefault(data[start : start + LENGTH], []).append((number, start))
    gone = [[False] * len(data) for data in texts]
    for found in places.values():
        for number, start in found if len(found) > 1 else ():
            gone[number][start : start + LENGTH] = [True] * LENGTH
    kept = [bytes(b for b, g in zip(data, own) if not g) for data, own in zip(texts, gone)]
    return kept, [sum(b and not a for a, b in zip([False, *own], own)) for own in gone]


@pytest.mark.parametrize("crowd", [1_000_000, 300])
def test_repeated_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rng = random.Random(5)

    def words(count):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 8))) for _ in range(count))

    shared, other = words(90), words(50)
    texts = [words(rng.randint(0, 80)) + shared[rng.randint(0, 60) : rng.randint(250, 450)] + words(40) for _ in range(12)]
    texts += [other + shared, shared + other, "a" * 199, "a" * 200, "b" * 201, "b" * 450, "xyz" * 150, "q" * 250 + words(9)]
    texts += [None, "", "short", "short", texts[0], words(3000), words(60) + shared[:200], words(60) + other[:199]]
    rows = list(enumerate(texts)) + [(None, texts[1])]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept, spans = brute_force([(text or "").encode() for _, text in rows])
    found = {row.doc_id: row for row in without_repeated_passages(table).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), left, count in zip(rows, kept, spans):
        row = found[doc_id]
        assert (row.n_bytes, row.n_spans, bytes(row.kept)) == (len((text or "").encode()), count, left), doc_id
    assert without_repeated_passages(table.limit(0)).count() == 0


def test_groups_longer_than_a_task_holds(monkeypatch):
    """A group that comes in many batches gives the same ranges as in one."""
    strings = [bytes([65 + n % 7]) * LENGTH for n in range(40)] + [b"z" * LENGTH]
    columns = {
        "group": pa.array([3] * 41), "key": pa.array(range(41)), "size": pa.array([LENGTH] * 41, pa.int32()),
        "first": pa.array([0] * 41), "end": pa.nulls(41, pa.int64()), "passage": pa.array(strings),
    }
    rows = pa.RecordBatch.from_pydict(columns)

    def keys():
        found = repeated_passages._find_repeats(rows.slice(start, 2) for start in range(0, 41, 2))
        return {key for batch in found for key in batch["key"].to_pylist()}

    assert keys() == set(range(40))
    monkeypatch.setattr(repeated_passages, "CROWD", 5)
    assert keys() == set(range(40))
