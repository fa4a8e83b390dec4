"""Passages of benchmark items in documents, found although some characters differ."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from tablekit.llm.arrow import slices, text_column

#: Edits that an item may have undergone, as a part of its length.
EDITS = 0.05
#: Items, and bytes of their texts, that one pass over the documents looks for; more take more passes.
BLOCK, BLOCK_BYTES = 10_000, 8 << 20
#: Shorter items have to occur exactly, as whole words.
SHORTEST = 30
#: Characters of scripts that put no spaces between words: any place in them may end a word.
_UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain_text(texts: pa.Array) -> pa.Array:
    """Letters and digits in lower case, with one space in place of anything between them."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " "), " ")


def passage_distance(item: str, text: str) -> int:
    """The fewest edits that turn the item into some passage of the text.

    Myers' method: the differences of neighbouring cells in a column of the distance table are
    kept as the bits of two integers, so that a character of the text takes a few operations.
    """
    where: dict[str, int] = {}
    for place, character in enumerate(item):
        where[character] = where.get(character, 0) | 1 << place
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less = every, 0
    distance = best = len(item)
    for character in text:
        same = where.get(character, 0)
        across = (((same & more) + more) ^ more) | same | less
        up = less | ~(across | more)
        down = more & across
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
            best = min(best, distance)
        up, down = up << 1, down << 1
        same |= less
        more = (down | ~(same | up)) & every
        less = up & same & every
    return best


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a passage of a plain text begins and ends where words do."""
    return (start == 0 or text[start - 1] == " " or bool(_UNSPACED.match(text[start]))) and (
        end == len(text) or text[end] == " " or bool(_UNSPACED.match(text[end - 1]))
    )


class PassageFinder:
    """Finds items in plain texts.

    An item with up to k edits keeps one of k + 1 pieces unchanged, so that pieces found exactly
    lead to every place where the distance has to be measured. Short items are found exactly, and
    ``common`` ones only in texts that hold nothing else.
    """

    def __init__(self, items: list[str], common: frozenset[str] = frozenset(), edits: float = EDITS):
        import ahocorasick

        self.items = items
        self.allowed = [int(len(item) * edits) for item in items]
        self.whole: dict[str, list[int]] = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            if len(item) < SHORTEST:
                self.whole.setdefault(item, []).append(number)
                if item and item not in common:
                    pieces.setdefault(item, []).append((number, len(item)))
                continue
            cuts = np.linspace(0, len(item), self.allowed[number] + 2).astype(int).tolist()
            for first, end in zip(cuts, cuts[1:]):
                pieces.setdefault(item[first:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()
        self.distance = lru_cache(10_000)(passage_distance)  # common passages are measured once

    def find(self, text: str) -> dict[int, int]:
        """The numbers of the items in a text and their distances."""
        found = {number: 0 for number in self.whole.get(text, ()) if text}
        if not len(self.pieces):
            return found
        seen = set()
        for last, places in self.pieces.iter(text):
            for number, end in places:
                start = last + 1 - end
                if found.get(number) == 0 or (number, start) in seen:
                    continue
                item, allowed = self.items[number], self.allowed[number]
                if len(item) < SHORTEST:
                    if _stands_alone(text, start, last + 1):
                        found[number] = 0
                    continue
                seen.add((number, start))
                if text.startswith(item, max(start, 0)):
                    found[number] = 0
                    continue
                passage = text[max(0, start - allowed) : start + len(item) + allowed]
                distance = self.distance(item, passage)
                if distance <= min(allowed, found.get(number, allowed)):
                    found[number] = distance
        return found


def _blocks(benchmark: DataFrame, id_column: str, text_column_name: str) -> Iterator[list[tuple]]:
    """Ids and texts of the items with text, at most about ``BLOCK`` and ``BLOCK_BYTES`` at a time."""
    items = benchmark.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column_name).alias("text")
    ).where("text is not null")
    count, size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(count // BLOCK, size // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    for number in range(blocks):
        rows = [tuple(row) for row in items.where(block == number).distinct().collect()]
        if rows:
            yield list(zip([x[0] for x in rows], plain_text(pa.array([x[1] for x in rows])).to_pylist()))


def _common_items(texts: DataFrame, items: list[str], most_holders: int | None) -> frozenset[str]:
    """The short items that more than so many of the texts (column ``text``) hold."""
    short = sorted({item for item in items if 0 < len(item) < SHORTEST})
    if not short or most_holders is None:
        return frozenset()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, counts = PassageFinder(short), Counter()
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                for text in plain_text(text_column(part, "text")).to_pylist():
                    counts.update(finder.find(text).keys())
        columns = [pa.array(list(x), pa.int64()) for x in (counts.keys(), counts.values())]
        yield pa.RecordBatch.from_arrays(columns, ["item", "n"])

    counts = dict(map(tuple, texts.mapInArrow(count, "item long, n long").groupBy("item").agg(F.sum("n")).collect()))
    return frozenset(short[number] for number, n in counts.items() if n > most_holders)


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column_name: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    most_holders: int | None = None,
) -> DataFrame:
    """The documents that hold a benchmark item, with up to 5 % of its characters edited.

    Returns one row per document and item: ``doc_id``, ``item_id`` and ``edits``, the distance of
    the nearest passage. Case, punctuation and white space do not count. Documents without a leak
    give no row. Null and empty texts and items match nothing. Items of fewer than 30 characters have
    to occur exactly, as whole words. They may be phrases that anyone could write; those that more than
    ``most_holders`` documents hold then only match documents that hold nothing else. Repeated rows are
    searched like any other.
    """
    ddl = "doc_id long, item_id long, edits long"
    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column_name).alias("text")
    )

    def search(items: list[tuple]) -> DataFrame:
        common = _common_items(rows.select("text"), [text for _, text in items], most_holders)

        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder([text for _, text in items], common)
            for batch in batches:
                for part in slices(batch, "text", 4 << 20):
                    texts = plain_text(text_column(part, "text")).to_pylist()
                    found = [
                        (doc_id, items[number][0], edits)
                        for doc_id, text in zip(part.column("doc_id").to_pylist(), texts)
                        for number, edits in finder.find(text).items()
                    ]
                    columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

        return rows.mapInArrow(leaks, ddl)

    found = documents.sparkSession.createDataFrame([], ddl)
    for items in _blocks(benchmark, item_id_column, item_text_column):
        found = found.unionByName(search(items))
    return found


def _holds_any(items: list[str], common: frozenset[str]) -> Callable[[Column], Column]:
    """A function that tells whether a text holds one of the items."""
    finders: list[PassageFinder] = []

    @arrow_udf(BooleanType())
    def holds_any(texts: pa.Array) -> pa.Array:
        if not finders:
            finders.append(PassageFinder(items, common))
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = (plain_text(text_column(part, "text")) for part in slices(batch, "text", 4 << 20))
        return pa.array([bool(finders[0].find(x)) for part in parts for x in part.to_pylist()], pa.bool_())

    return holds_any


def without_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column_name: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    most_holders: int | None = None,
) -> DataFrame:
    """The documents that hold no benchmark item, by the rules of :func:`benchmark_leaks`.

    All columns are returned unchanged.
    """
    kept, texts = documents, documents.select(F.col(text_column_name).alias("text"))
    for block in _blocks(benchmark, item_id_column, item_text_column):
        items = [text for _, text in block]
        kept = kept.where(~_holds_any(items, _common_items(texts, items, most_holders))(F.col(text_column_name)))
    return kept


def run_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds an item of the benchmark table."""
    documents, benchmark = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_leaks(documents, benchmark)
