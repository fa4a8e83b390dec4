"""The documents that match texts best by the words they have in common.

Many searches are answered together. Sums of term scores that several searches need are found
first: each search is a list of terms, and neighbours that stand in several lists become one new
term, again and again. The result is a graph in which every shared sum stands once. A task works
out its sums for a group of documents at a time, each from two earlier ones, and a search only adds
up the few sums that are left in its list.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.arrow import slices
from tablekit.session import fresh_dir

#: Documents that are returned for each search.
BEST = 50
#: Bytes of search texts that are answered in one pass over the documents.
BLOCK_BYTES = 1 << 20
#: One in so many documents is searched first, for scores that the best documents have at least.
FIRST = 64
#: Sums that a task holds at a time.
SUMS = 4_000_000

#: Letters and digits stay, A-Z in lower case; other ASCII characters become spaces.
_PLAIN = bytes(
    ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256)
)


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order: runs of ASCII letters, digits and any other characters
    beyond ASCII, with only A-Z in lower case."""
    return text.translate(_PLAIN).split()


class SharedSums:
    """The graph of sums behind a list of searches, each given as a set of terms.

    Sums are numbered: first come the terms themselves, then the sums of each level, whose rows in
    ``levels`` name the two earlier sums that they consist of. ``parts`` has the sums that are left
    for each search, one search after the other from ``starts`` on.
    """

    def __init__(self, searches: list[set[bytes]]):
        uses = Counter(term for terms in searches for term in terms)
        first = {term: number for number, terms in reversed(list(enumerate(searches))) for term in terms}
        # Terms that occur in the same searches stand together.
        order = sorted(uses, key=lambda term: (-uses[term], first[term], term))
        self.terms = {term: number for number, term in enumerate(order)}
        lists = [sorted(self.terms[term] for term in terms) for terms in searches]
        self.size = len(order)
        self.levels: list[np.ndarray] = []
        while True:
            pairs = Counter(pair for parts in lists for pair in zip(parts, parts[1:]))
            new: dict[tuple[int, int], int] = {}
            for parts in lists:
                place = 0
                while place + 1 < len(parts):
                    pair = (parts[place], parts[place + 1])
                    if pairs[pair] > 1:
                        parts[place : place + 2] = [new.setdefault(pair, self.size + len(new))]
                    place += 1
            if not new:
                break
            self.levels.append(np.array(list(new)))
            self.size += len(new)
        self.parts = np.array([part for parts in lists for part in parts], np.int64)
        self.starts = np.cumsum([0, *map(len, lists[:-1])])

    def scores(self, sums: np.ndarray) -> np.ndarray:
        """The score of every search (rows) for every document (columns).

        ``sums`` has a row for each sum, of which those of the terms are filled in.
        """
        done = len(self.terms)
        for level in self.levels:
            np.add(sums[level[:, 0]], sums[level[:, 1]], out=sums[done : done + len(level)])
            done += len(level)
        return np.add.reduceat(sums[self.parts], self.starts, axis=0)


class _Best:
    """The best documents of each search so far; equal scores go to the smaller id."""

    def __init__(self, floor: np.ndarray, best: int):
        self.floor, self.best = np.maximum(floor, 1), best
        self.rows = np.zeros((3, 0), np.int64)  # search, score, document

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        search, place = np.nonzero(scores >= self.floor[:, None])
        self.rows = np.concatenate([self.rows, [search, scores[search, place], documents[place]]], axis=1)
        if self.rows.shape[1] > 4 * self.best * len(self.floor):
            self.cut()

    def cut(self) -> None:
        search, score, document = self.rows
        self.rows = self.rows[:, np.lexsort([document, -score, search])]
        begins = np.searchsorted(self.rows[0], np.arange(len(self.floor)))
        place = np.arange(self.rows.shape[1]) - begins[self.rows[0]]
        last = self.rows[:, place == self.best - 1]
        self.floor[last[0]] = last[1]
        self.rows = self.rows[:, place < self.best]


def _postings(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Documents that have terms, with their number of terms and the searched ones among them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                    words = terms_of(text or b"")
                    if words:
                        numbers = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
                        found, times = np.unique(numbers[numbers >= 0], return_counts=True)
                        rows.append((doc_id, len(words), found.tobytes(), times.astype(np.int32).tobytes()))
                types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
                columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "times"])

    return documents.mapInArrow(find, "doc_id long, length long, terms binary, times binary")


def _document_counts(postings: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms, np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32)
            counts += np.bincount(found, minlength=terms)
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], ["term", "n"])

    counts = np.zeros(terms, np.int64)
    found = postings.select("terms").mapInArrow(count, "term long, n long")
    for term, n in found.groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return counts


def _search(
    postings: DataFrame, ids: list[int | None], sums: SharedSums, weights: np.ndarray,
    documents: int, length: int, best: int, floor: np.ndarray,
) -> DataFrame:
    """The best documents of each search, those of every task together."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, step = _Best(floor.copy(), best), max(1, SUMS // sums.size)
        for batch in batches:
            for part in (batch.slice(first, step) for first in range(0, batch.num_rows, step)):
                terms, times = (
                    [np.frombuffer(x, np.int32) for x in part.column(c).to_pylist()] for c in ("terms", "times")
                )
                place = np.repeat(np.arange(len(terms)), list(map(len, terms)))
                mean = 50 + (50 * part.column("length").to_numpy() * documents) // length
                term, tf = np.concatenate(terms), np.concatenate(times).astype(np.int64)
                held = np.zeros((sums.size, len(terms)), np.int64)
                held[term, place] = weights[term] * ((10**9 * tf) // (1000 * tf + 20 * mean[place]))
                found.add(sums.scores(held), part.column("doc_id").to_numpy(zero_copy_only=False))
        found.cut()
        search, score, document = found.rows
        columns = [pa.array([ids[x] for x in search], pa.int64()), pa.array(document), pa.array(score)]
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    rows = postings.mapInArrow(search, "item_id long, doc_id long, score long")
    return rows.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)


def _blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[dict[int | None, set[bytes]]]:
    """The terms of each search that has any, in blocks of about ``BLOCK_BYTES`` of text."""
    items = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for number in range(blocks):
        found: dict[int | None, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toLocalIterator():
            found.setdefault(row.id, set()).update(terms_of((row.text or "").encode()))
        if any(found.values()):
            yield {key: terms for key, terms in found.items() if terms}


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    best: int = BEST,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``best`` documents for each item, by the terms that both hold.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A term counts more the fewer
    documents hold it, and the more often it occurs in the document for its length. Only scores
    above 0 count; of equal ones, the smaller ``doc_id`` comes first. Null and empty texts match
    nothing. Rows that share an item id are one item. Repeated documents are ranked like any others;
    a document without an id is left out, but counts in the statistics. Other columns are ignored.

    Documents are read once for each ``BLOCK_BYTES`` of item texts. Each task returns the best of
    its documents. To keep those few on a large cluster, one document in ``FIRST`` is searched ahead:
    a document that scores less than its 50th best can't be among the best of all.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items, item_id_column, item_text_column):
        ids, sums, path = list(block), SharedSums(list(block.values())), fresh_dir(spark, "postings")
        _postings(rows, sums.terms).write.parquet(path)
        postings = spark.read.parquet(path)
        n, length = postings.agg(F.count(F.lit(1)), F.sum("length")).first()
        if not n:
            continue
        counts = _document_counts(postings, len(sums.terms)).tolist()
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in counts], np.int64)
        known = postings.where("doc_id is not null")
        floor = np.zeros(len(ids), np.int64)
        ahead = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST)) == 0)
        places = {key: place for place, key in enumerate(ids)}
        for row in _search(ahead, ids, sums, weights, n, length, best, floor).where(F.col("rank") == best).collect():
            floor[places[row.item_id]] = row.score
        found = _search(known, ids, sums, weights, n, length, best, floor)
        result = result.unionByName(found.select("item_id", "rank", "doc_id", "score"))
    return result


def run_search_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 best documents for each item of the benchmark table."""
    documents, items = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return search_documents(documents, items)
