"""Token ids of documents in compressed binary shards, with access to single documents.

A shard holds the ids of consecutive documents, in ascending order of document id. Its ids are
compressed with a grammar: pairs of symbols that occur often are replaced by a new symbol, again
and again, and the shard stores the pair behind each new symbol (the rules) and the number of ids
it stands for. A pair never reaches over the end of a document, so that each document can be
expanded by itself. Shards are rows of a Parquet table with these columns:

``part``, ``shard``: the order of shards; ``first``: ids before the shard in its part;
``doc_ids``, ``doc_tokens``: documents and their numbers of ids; ``doc_symbols``: their numbers of
symbols; ``symbols``: unsigned integers of ``width`` bytes; ``base``: the first symbol that is no
id; ``rules``: pairs of unsigned 32-bit symbols, for ``base``, ``base + 1`` and so on;
``rule_lengths``: ids that each of them stands for. Integers are little-endian.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrow import ranges, slices, text_column
from tablekit.llm.tokens import encoder, vocabulary_path
from tablekit.session import fresh_dir

#: Ids after which a shard is closed, at the end of a document.
SHARD_IDS = 2_000_000
#: Pairs that a pass over a shard replaces at most, and how often such a pair occurs.
PAIRS, FREQUENT = 4000, 16
#: Bits of the slots that tell rare pairs.
SLOT_BITS = 20
#: Places that are looked at together, which bounds the memory beside the symbols.
PLACES = 1 << 17

SHARD = pa.schema(
    [
        ("part", pa.int32()),
        ("shard", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("doc_symbols", pa.list_(pa.int64())),
        ("width", pa.int32()),
        ("symbols", pa.binary()),
        ("base", pa.int64()),
        ("rules", pa.binary()),
        ("rule_lengths", pa.binary()),
    ]
)
SHARD_DDL = (
    "part int, shard int, first long, doc_ids array<long>, doc_tokens array<long>, "
    "doc_symbols array<long>, width int, symbols binary, base long, rules binary, "
    "rule_lengths binary"
)
DOCUMENT_DDL = "part int, doc_id long, start long, n_tokens long, ids binary"


def _candidates(symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places of the pairs that may be frequent: hashed slots tell which can't be."""
    slot = symbols[:-1] * np.uint32(0x9E3779B1)
    slot += symbols[1:] * np.uint32(0x85EBCA6B)
    slot >>= np.uint32(32 - SLOT_BITS)
    often = np.bincount(slot[~last[:-1]], minlength=1 << SLOT_BITS) >= FREQUENT
    return _chosen_places(len(slot), lambda part: often[slot[part]] & ~last[:-1][part])


def _chosen_places(count: int, chosen: Callable[[slice], np.ndarray]) -> np.ndarray:
    """Those of so many places that ``chosen`` tells, which sees a part of them at a time."""
    parts = [slice(first, min(first + PLACES, count)) for first in range(0, count, PLACES)]
    found = [(np.flatnonzero(chosen(part)) + part.start).astype(np.int32) for part in parts]
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def _frequent_pairs(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chooses among the pairs at these places, given as numbers of 64 bits.

    Returns places that don't overlap, the number of each one's pair, the pairs, and those that are
    frequent but have to wait.
    """
    ordered = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else at
    counts = np.diff(first, append=len(ordered))
    frequent = np.flatnonzero(counts >= FREQUENT)
    top = frequent
    if len(top) > PAIRS:
        top = np.sort(top[np.argpartition(-counts[top], PAIRS)[:PAIRS]])
    chosen, frequent = ordered[first[top]], ordered[first[frequent]]
    del ordered
    if not len(chosen):
        return at[:0], at[:0], chosen, chosen
    # A small table finds most pairs; those that share a slot in it are searched.
    slots = ((chosen * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    table = np.full(1 << 16, -1, np.int32)
    table[slots] = np.arange(len(chosen))
    shared = np.zeros(1 << 16, bool)
    shared[slots[table[slots] != np.arange(len(chosen))]] = True
    found = []
    for first in range(0, len(at), PLACES):
        some = keys[first : first + PLACES]
        slot = (some * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
        which = table[slot]
        there = np.flatnonzero(which >= 0)
        some, which, slot = some[there], which[there], slot[there]
        again = np.flatnonzero(shared[slot])
        which[again] = np.minimum(np.searchsorted(chosen, some[again]), len(chosen) - 1)
        same = chosen[which] == some
        found.append((at[first : first + PLACES][there[same]], which[same]))
    at, which = (np.concatenate(x) for x in zip(*found))
    # Of places that follow each other directly, every second one is taken.
    begins = np.diff(at, prepend=-2) != 1
    order = np.arange(len(at), dtype=np.int32)
    free = (order - np.maximum.accumulate(np.where(begins, order, 0))) & 1 == 0
    at, which = at[free], which[free]
    # Pairs that lost most places to others wait. Half of all places are taken, so some pair stays.
    used = np.bincount(which, minlength=len(chosen)) >= FREQUENT // 4
    kept = used[which]
    return at[kept], (np.cumsum(used) - 1)[which[kept]], chosen[used], frequent


def compress(ids: np.ndarray, doc_tokens: np.ndarray) -> dict:
    """The shard's columns that hold the grammar of these ids, in which no pair is frequent.

    After the first pass only pairs with a new symbol can have become frequent, so that only these
    are counted, and those that were frequent before.
    """
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(doc_tokens) - 1] = True
    base = int(symbols.max()) + 1
    rules, at = [np.zeros(0, np.uint64)], _candidates(symbols, last)
    while len(at):
        keys = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        at, which, pairs, frequent = _frequent_pairs(keys, at)
        if not len(at):
            break
        new = base + sum(map(len, rules))
        rules.append(pairs)
        del keys
        symbols[at] = new + which
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        # Two symbols share a bit if either is new (2 and 4), or if they may be a pair that was frequent (1).
        left, right = np.full(new + len(pairs), 4, np.uint8), np.full(new + len(pairs), 2, np.uint8)
        left[frequent >> np.uint64(32)] |= 1
        right[frequent & np.uint64(0xFFFFFFFF)] |= 1
        left[new:] |= 2
        right[new:] |= 4
        at = _chosen_places(
            len(symbols) - 1, lambda part: (left[symbols[:-1][part]] & right[symbols[1:][part]] != 0) & ~last[:-1][part]
        )
    found = np.concatenate(rules)
    rules = np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
    lengths = np.ones(base + len(rules), np.uint32)
    for number, (left, right) in enumerate(rules.tolist(), base):
        lengths[number] = lengths[left] + lengths[right]
    width = 2 if base + len(rules) <= 1 << 16 else 4
    return {
        "doc_symbols": np.diff(np.flatnonzero(last), prepend=-1),
        "width": width,
        "symbols": symbols.astype(f"<u{width}").tobytes(),
        "base": base,
        "rules": rules.astype("<u4").tobytes(),
        "rule_lengths": lengths[base:].astype("<u4").tobytes(),
    }


class Grammar:
    """Expands the symbols of a shard."""

    def __init__(self, base: int, rules: bytes, rule_lengths: bytes):
        pairs = np.frombuffer(rules, "<u4").reshape(-1, 2)
        self.base = base
        self.lengths = np.frombuffer(rule_lengths, "<u4").astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids = np.empty(int(self.lengths.sum()), np.uint32)
        starts, lengths = self.starts.tolist(), self.lengths.tolist()
        for number, pair in enumerate(pairs.tolist()):
            at = starts[number]
            for symbol in pair:
                if symbol < base:
                    self.ids[at] = symbol
                    at += 1
                else:
                    first, count = starts[symbol - base], lengths[symbol - base]
                    self.ids[at : at + count] = self.ids[first : first + count]
                    at += count

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that these symbols stand for."""
        symbols = symbols.astype(np.int64)
        rule = np.flatnonzero(symbols >= self.base)
        lengths = np.ones(len(symbols), np.int64)
        lengths[rule] = self.lengths[symbols[rule] - self.base]
        ends = np.cumsum(lengths)
        ids = np.repeat(symbols.astype(np.uint32), lengths)
        into = ranges((ends - lengths)[rule], lengths[rule])
        ids[into] = self.ids[ranges(self.starts[symbols[rule] - self.base], lengths[rule])]
        return ids


def write_token_shards(
    documents: DataFrame,
    path: str,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column_name: str = "text",
    end_id: int = 1,
) -> None:
    """Tokenises documents and writes their ids to a new table of shards at ``path``.

    Documents are ordered by id; those without an id come first, and rows with equal ids are
    ordered by their texts. A null or empty text holds its end id only. Other columns are
    ignored. An empty table gives a table without shards.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = encoder(vocabulary), TaskContext.get().partitionId()
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        number = first = 0

        def close() -> pa.RecordBatch:
            nonlocal number, first, held
            tokens = np.concatenate([x[1] for x in held])
            grammar = compress(np.concatenate([x[2] for x in held]), tokens)
            row = {"part": part, "shard": number, "first": first, "doc_tokens": tokens, **grammar}
            row["doc_ids"] = [doc_id for x in held for doc_id in x[0]]
            number, first, held = number + 1, first + int(tokens.sum()), []
            pa.default_memory_pool().release_unused()
            return pa.RecordBatch.from_pylist([row], schema=SHARD)

        for batch in batches:
            for cut in slices(batch, "text", 2 << 20):
                ids, lengths = words.encode(text_column(cut, "text"), end_id)
                held.append((cut.column("doc_id").to_pylist(), lengths, ids))
                if sum(len(x[2]) for x in held) >= SHARD_IDS:
                    yield close()
        if held:
            yield close()

    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column_name).alias("text")
    )
    ordered = rows.repartitionByRange("doc_id", F.octet_length("text")).sortWithinPartitions(
        "doc_id", F.octet_length("text"), "text"
    )
    ordered.mapInArrow(shards, SHARD_DDL).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a table of shards: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols = np.frombuffer(row["symbols"], f"<u{row['width']}")
                ids = Grammar(row["base"], row["rules"], row["rule_lengths"]).expand(symbols)
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                cuts = [ids[end - n : end].astype("<u4").tobytes() for n, end in zip(lengths, ends)]
                columns = [
                    pa.array(np.full(len(ends), row["part"], np.int32)),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["first"] + ends - lengths),
                    pa.array(lengths),
                    pa.array(cuts, pa.binary()),
                ]
                names = ["part", "doc_id", "start", "n_tokens", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    shards = spark.read.parquet(path)
    # One row for each part: as many as the table was written with tasks.
    sizes = shards.groupBy("part").agg(
        F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")
    )
    before, parts = 0, []
    for part, n in sorted(map(tuple, sizes.collect())):
        parts.append((part, before))
        before += n
    starts = spark.createDataFrame(parts, "part int, before long")
    return (
        shards.mapInArrow(expand, DOCUMENT_DDL)
        .join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
    )


def run_token_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as shards and reads them back, with a checksum in place of the ids."""
    path = fresh_dir(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{tables}/documents.parquet"), path, vocabulary_path())
    return read_token_shards(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
