"""Packing of documents into training sequences of a fixed capacity."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.arrow import slices, text_column
from tablekit.llm.tokens import encoder, vocabulary_path

#: Ids of one sequence at most.
CAPACITY = 4096
#: Document ends that are spread over sequences together; memory grows with it.
GROUP = 1024
#: Part of a group's ids that is cut into small pieces, which level out the sequences.
LOOSE = 1 / 12
#: Ids of such a small piece.
GRAIN = 96

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def near_equal_windows(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Spreads lengths over windows with near-equal sums; returns the window of each length.

    Multiway differencing: every length starts as a partition of its own, whose other windows
    are empty. The two partitions with the widest spread are merged again and again, the
    fullest windows of one with the emptiest of the other.
    """
    count = len(lengths)
    sums = [np.zeros(windows, np.int64) for _ in range(count)]
    merged: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    heap = [(-int(length), i) for i, length in enumerate(lengths)]
    for i, length in enumerate(lengths):
        sums[i][0] = length
    heapq.heapify(heap)
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        rising = np.argsort(sums[left], kind="stable")
        falling = np.argsort(-sums[right], kind="stable")
        total = sums[left][rising] + sums[right][falling]
        sums[left] = sums[right] = None
        merged.append((left, right, rising, falling))
        heapq.heappush(heap, (int(total.min() - total.max()), len(sums)))
        sums.append(total)
    places = {len(sums) - 1: np.arange(windows)}
    for node in range(len(sums) - 1, count - 1, -1):
        left, right, rising, falling = merged[node - count]
        here = places.pop(node)
        for child, order in ((left, rising), (right, falling)):
            places[child] = np.empty(windows, np.int64)
            places[child][order] = here
    return np.fromiter((places[i][0] for i in range(count)), np.int64, count)


def fitting_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each length, over as few windows as keep every sum within the capacity."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        chosen = near_equal_windows(lengths, windows)
        over = np.bincount(chosen, weights=lengths, minlength=windows).max() - capacity
        if over <= 0:
            return chosen
        windows += 1


class _Packer:
    """Packs the documents of one task, a group of document ends at a time."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity = capacity
        self.sequence = first_sequence
        self.rows: list[tuple] = []
        self.rest: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Whole sequences leave at once; what remains of the document waits for its group."""
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            part = ids[start : start + self.capacity]
            self.rows.append((doc_id, start, len(part), len(ids), self.sequence, 0, part.tobytes()))
            self.sequence += 1
        if whole < len(ids):
            self.rest.append((doc_id, whole, len(ids), ids[whole:].copy()))
        if len(self.rest) >= GROUP:
            self.pack()

    def pack(self) -> None:
        if not self.rest:
            return
        loose = sum(len(x[3]) for x in self.rest) * LOOSE
        pieces = []
        for doc_id, start, total, ids in sorted(self.rest, key=lambda x: -len(x[3])):
            step = GRAIN if loose > 0 else self.capacity
            loose -= len(ids)
            pieces += [(doc_id, start + k, total, ids[k : k + step]) for k in range(0, len(ids), step)]
        lengths = np.fromiter((len(x[3]) for x in pieces), np.int64, len(pieces))
        chosen = fitting_windows(lengths, self.capacity)
        offsets = np.zeros(int(chosen.max()) + 1, np.int64)
        for (doc_id, start, total, ids), window in zip(pieces, chosen.tolist()):
            place = (self.sequence + window, int(offsets[window]))
            self.rows.append((doc_id, start, len(ids), total, *place, ids.tobytes()))
            offsets[window] += len(ids)
        self.sequence += len(offsets)
        self.rest = []

    def take(self) -> pa.RecordBatch:
        """The rows made so far, as a batch."""
        columns = list(zip(*self.rows)) or [()] * 7
        self.rows = []
        types = [pa.int64()] * 6 + [pa.binary()]
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column_name: str = "text",
    end_id: int = 2,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Tokenises documents and packs all ids into sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of the document before
    the piece), ``length``, ``doc_tokens`` (ids of the whole document with its end id),
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit
    integers. Documents longer than a sequence fill whole sequences first. What is left of each
    document is spread over sequences by :func:`fitting_windows`, in groups within a task; the
    longest of them are cut small so that sequences come out nearly full.

    A null or empty text holds its end id only. Repeated rows and null ids are packed like any
    other row. Other columns are ignored. An empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, lengths = words.encode(text_column(part, "text"), end_id)
                ends = np.cumsum(lengths)
                for doc_id, first, end in zip(part.column("doc_id").to_pylist(), ends - lengths, ends):
                    packer.add(doc_id, ids[first:end])
                yield packer.take()
        packer.pack()
        yield packer.take()

    return documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column_name).alias("text")
    ).mapInArrow(pack, PIECES)


def run_pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document packed, with a checksum of each piece's ids in place of the ids."""
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary_path())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
