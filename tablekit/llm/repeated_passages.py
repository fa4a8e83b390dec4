"""Removal of byte passages that occur more than once in a corpus.

A byte goes if it lies in a string of 200 bytes that also starts anywhere else. Comparing all such
strings would mean a hash for every byte, so they are sorted into groups first: each string is named
after its anchor, the piece of 32 bytes in it with the smallest hash. Equal strings have equal
anchors at the same place, and strings that follow each other mostly share theirs. Only anchors that
occur twice lead to texts that are compared, group by group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.arrow import ranges, slices
from tablekit.session import fresh_dir

#: Bytes of a repeated string, and of the piece that anchors it.
LENGTH, PIECE = 200, 32
#: Strings of one anchor that travel together; with more, each string travels by its own hash.
CROWD = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_PLACE = np.uint64((1 << 28) - 1)


class _Hashes:
    """Hashes of all strings of a length in some bytes, from sums over their beginnings."""

    values = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
                steps = np.full(len(data) + 1, base, np.uint64)
                steps[0] = 1
                setattr(_Hashes, name, np.cumprod(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        if isinstance(starts, slice):
            ends = slice(length, len(self.sums))
            starts = slice(0, len(self.sums) - length)
        else:
            ends = starts + length
        found = (self.sums[ends] - self.sums[starts]) * self.inverse[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(29))


def _anchors(data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: text, first string, number of strings, anchor's hash."""
    windows = np.maximum(sizes - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(sizes)), windows)
    within = ranges(np.zeros(len(sizes), np.int64), windows)
    if not len(text):
        return text, within, within, np.zeros(0, np.uint64)
    pieces = _Hashes(data).of(slice(None), PIECE)
    least = (pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64)
    width, whole = 1, LENGTH - PIECE + 1
    while width < whole:
        step = min(width, whole - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least[within + (np.cumsum(sizes) - sizes)[text]] & _PLACE).astype(np.int64)
    begins = np.flatnonzero(np.diff(place, prepend=-1) != 0)
    return text[begins], within[begins], np.diff(begins, append=len(place)), pieces[place[begins]]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "data", 1 << 20):
            data = part.column("data")
            sizes = pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64)
            text, first, count, anchor = _anchors(np.frombuffer(b"".join(data.to_pylist()), np.uint8), sizes)
            chosen = pa.array(text)
            columns = [part.column("key").take(chosen), part.column("size").take(chosen), first, count, anchor.view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["key", "size", "first", "count", "anchor"]
            )


def _strings(data: np.ndarray, begins: np.ndarray, counts: np.ndarray, group: np.ndarray | None, *of_run: np.ndarray) -> np.ndarray:
    """Every string of the given runs, one column each: group, hash, key, size, start.

    ``of_run`` holds the key, the size and the first string of each run. Without groups, each
    string is a group of its own hash.
    """
    run = np.repeat(np.arange(len(counts)), counts)
    within = ranges(np.zeros(len(counts), np.int64), counts)
    hashes = _Hashes(data).of(within + begins[run], LENGTH).view(np.int64)
    key, size, first = (column[run] for column in of_run)
    return np.stack([hashes if group is None else group[run], hashes, key, size, first + within])


def _rows(group, key, size, first, end=None, passage=None) -> pa.RecordBatch:
    """Rows that travel to their group: passages, single strings, or ranges known to be repeated."""
    columns = {"group": group, "key": key, "size": size.astype(np.int32), "first": first}
    columns["end"] = pa.nulls(len(key), pa.int64()) if end is None else end
    columns["passage"] = pa.array(passage or [None] * len(key), pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each run of strings, from whole texts with the list of their runs.

    Runs of crowded anchors are taken apart: equal strings of a slice of texts are settled here, and
    one of them travels as a hash, so that no group and no task gets all strings of an anchor.
    """
    for batch in batches:
        for part in slices(batch, "data", 1 << 20):
            texts, runs = part.column("data").to_pylist(), part.column("runs").flatten()
            first, count, anchor = (runs.field(i).to_numpy() for i in range(3))
            crowded = runs.field(3).to_numpy(zero_copy_only=False).astype(bool)
            text = np.repeat(np.arange(len(texts)), pc.list_value_length(part.column("runs")).to_numpy())
            key, size = (part.column(c).to_numpy().astype(np.int64)[text] for c in ("key", "size"))
            few = np.flatnonzero(~crowded)
            passages = [texts[t][f : f + c + LENGTH - 1] for t, f, c in zip(text[few], first[few], count[few])]
            yield _rows(anchor[few], key[few], size[few], first[few], passage=passages)
            if crowded.any():
                sizes = np.array([len(t) for t in texts])
                begins = (np.cumsum(sizes) - sizes)[text] + first
                data = np.frombuffer(b"".join(texts), np.uint8)
                strings = _strings(data, *(x[crowded] for x in (begins, count)), None, *(x[crowded] for x in (key, size, first)))
                known = _repeated(strings)
                yield _rows(known["key"], known["key"], known["size"].to_numpy(), known["start"], end=known["end"])
                group, _, key, size, start = _one_of_each(strings)
                yield _rows(group, key, size, start)


def _one_of_each(strings: np.ndarray) -> np.ndarray:
    """One of the equal strings each, in the given order."""
    return strings[:, np.sort(np.unique(strings[1], return_index=True)[1])]


def _received(rows: pa.RecordBatch) -> np.ndarray:
    """The strings of passages and the strings that travelled alone, sorted by group."""
    whole = rows.filter(rows["passage"].is_valid())
    alone = rows.filter(rows["passage"].is_null())
    sizes = pc.binary_length(whole["passage"]).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(whole["passage"].to_pylist()), np.uint8)
    group, key, size, first = (whole[c].to_numpy().astype(np.int64) for c in ("group", "key", "size", "first"))
    strings = _strings(data, np.cumsum(sizes) - sizes, sizes - LENGTH + 1, group, key, size, first)
    if not alone.num_rows:
        return strings
    single = np.stack([alone[c].to_numpy().astype(np.int64) for c in ("group", "group", "key", "size", "first")])
    strings = np.concatenate([strings, single], axis=1)
    return strings[:, np.argsort(strings[0], kind="stable")]


def _repeated(strings: np.ndarray) -> pa.RecordBatch:
    """The ranges of bytes that strings with an equal one cover."""
    order = np.argsort(strings[1], kind="stable")
    same = strings[1][order][1:] == strings[1][order][:-1]
    twice = np.zeros(strings.shape[1], bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    _, _, key, size, start = strings[:, twice]
    # Strings of a passage come in order; those that overlap or touch make one range.
    new = np.ones(len(key), bool)
    step = np.diff(start)
    new[1:] = (np.diff(key) != 0) | (np.diff(size) != 0) | (step < 0) | (step > LENGTH)
    begins = np.flatnonzero(new)
    ends = start[np.append(begins[1:], len(key)) - 1] + LENGTH if len(key) else start
    columns = [key[begins], size[begins].astype(np.int32), start[begins], ends]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "size", "start", "end"])


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the strings of rows that come sorted by group, some groups at a time."""
    held: list[np.ndarray] = []
    for batch in batches:
        known = batch.filter(batch["end"].is_valid())
        yield known.select(["key", "size", "first", "end"]).rename_columns(["key", "size", "start", "end"])
        for part in slices(batch.filter(batch["end"].is_null()), "passage", 1 << 20):
            held.append(_received(part))
            if sum(x.shape[1] for x in held) < CROWD:
                continue
            strings = np.concatenate(held, axis=1)
            yield _repeated(strings)
            # The last group may go on; one of its equal strings each is enough to find more.
            held = [_one_of_each(strings[:, strings[0] == strings[0, -1]])]
    if held:
        yield _repeated(np.concatenate(held, axis=1))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the given ranges."""
    for batch in batches:
        rows = []
        for doc_id, data, copies, repeats in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "data", "copies", "repeats"))):
            found = [(0, len(data))] if copies > 1 and len(data) >= LENGTH else [(r["start"], r["end"]) for r in repeats or ()]
            kept, spans, place = [], 0, -1
            for start, end in sorted(found):
                if start > place:
                    kept.append(data[max(place, 0) : start])
                    spans += 1
                place = max(place, end)
            kept.append(data[max(place, 0) :])
            rows.append((doc_id, len(data), spans, b"".join(kept)))
        columns = list(zip(*rows)) or [()] * 4
        types, names = (pa.int64(), pa.int64(), pa.int64(), pa.binary()), ["doc_id", "n_bytes", "n_spans", "kept"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def without_repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The UTF-8 bytes of each document without the strings of 200 bytes that occur elsewhere.

    Every occurrence is removed, the first one included; strings may overlap, may stand in the same
    document, and are judged on the original texts. Returns one row per document: ``doc_id``,
    ``n_bytes``, ``n_spans`` (removed runs of bytes) and ``kept`` (the remaining bytes, which may
    start or end within a character). Null texts count as empty. Repeated rows are copies of each
    other and lose all their text, if it is long enough. An empty table gives no rows.
    """
    spark, path = documents.sparkSession, fresh_dir(documents.sparkSession, "anchors")
    rows = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("data")
    ).select("doc_id", "data", F.xxhash64("data").alias("key"), F.length("data").alias("size"))
    by_text = ["key", "size"]
    found = rows.select("key", "size", "data").mapInArrow(
        _find_runs, "key long, size int, first long, count long, anchor long"
    )
    found.write.parquet(path)
    runs = spark.read.parquet(path)
    # Anchors at two places at least; copies of a text count as one place.
    place = F.xxhash64("key", "size", "first")
    shared = runs.groupBy("anchor").agg(
        F.sum("count").alias("n"), F.min(place).alias("low"), F.max(place).alias("high")
    )
    # Written, so that the join can split the runs of a frequent anchor between tasks.
    shared_path = fresh_dir(spark, "shared-anchors")
    shared.where("low < high").select("anchor", "n").write.parquet(shared_path)
    shared = spark.read.parquet(shared_path)
    run = F.struct("first", "count", "anchor", (F.col("n") > CROWD).alias("crowded"))
    wanted = runs.join(shared, "anchor").groupBy(*by_text).agg(F.collect_set(run).alias("runs"))
    # One row of each text; copies are dropped in each task before the shuffle.
    one = F.row_number().over(Window.partitionBy(*by_text).orderBy("size"))
    texts = rows.select("key", "size", "data").withColumn("place", one).where("place = 1").drop("place")
    passages = texts.join(wanted, by_text).mapInArrow(
        _cut_passages, "group long, key long, size int, first long, end long, passage binary"
    )
    repeats = (
        passages.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_find_repeats, "key long, size int, start long, end long")
        .groupBy(*by_text)
        .agg(F.collect_list(F.struct("start", "end")).alias("repeats"))
    )
    copies = rows.groupBy(*by_text).agg(F.count(F.lit(1)).alias("copies"))
    # The texts come from the shuffle that served the passages; only ids are shuffled for them.
    left = texts.join(copies, by_text).join(repeats, by_text, "left")
    return (
        left.join(rows.select("doc_id", *by_text), by_text)
        .select("doc_id", "data", "copies", "repeats")
        .mapInArrow(_remove, "doc_id long, n_bytes long, n_spans long, kept binary")
    )


def run_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document, as a digest."""
    left = without_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    removed = F.col("n_bytes") - F.length("kept")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
