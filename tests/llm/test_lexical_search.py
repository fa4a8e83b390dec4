"""The search by shared terms against a plain one, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from tablekit.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_search(documents, items, best):
    docs = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    docs = [(doc_id, found) for doc_id, found in docs if found]
    n, length = len(docs), sum(found.total() for _, found in docs)
    held = Counter(term for _, found in docs for term in found)
    rows = set()
    for item_id, text in items:
        scored = []
        for doc_id, found in docs:
            mean = 50 + 50 * found.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * mean))
                for t in set(terms(text)) if found[t]
            )
            if score > 0:
                scored.append((-score, doc_id))
        rows |= {(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scored)[:best], 1)}
    return rows


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_search_documents(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "FIRST", 3)
    monkeypatch.setattr(lexical_search, "SUMS", 500)
    draw = random.Random(1)
    words = ["Été", "naïve", "ÉTÉ", "42", "日本", "x_y", "can't"] + [f"word{i}" for i in range(40)]
    text = lambda n: draw.choice(" .\n_").join(draw.choices(words, weights=range(1, len(words) + 1), k=n))
    documents = [(i, text(draw.randint(1, 60))) for i in range(200)]
    documents += [(i + 500, documents[i][1]) for i in range(30)] + [(900, None), (901, ""), (902, " .\x00_"), (903, text(5000))]
    items = [(i, text(draw.randint(1, 20))) for i in range(40)] + [(50, None), (51, "?!"), (52, "unknown")]
    table = spark.createDataFrame([(*row, "x") for row in documents], "doc_id long, text string, score string").repartition(5)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.search_documents(table, benchmark, best=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = list(map(tuple, found.collect()))
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_search(documents, items, 7)
    assert lexical_search.search_documents(table.limit(0), benchmark).count() == 0
    assert lexical_search.search_documents(table, benchmark.limit(0)).count() == 0


def test_shared_sums_stand_once():
    sums = lexical_search.SharedSums([{b"a", b"b", b"c", b"d"}, {b"a", b"b", b"c", b"e"}, {b"a", b"b", b"c"}])
    # a + b, then (a + b) + c, and the two terms that only one search has.
    assert [len(level) for level in sums.levels] == [1, 1]
    assert len(sums.parts) == 5
