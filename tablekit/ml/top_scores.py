"""The best partners of every factor vector by dot product, without computing every product.

A product is at most the product of the two lengths. Partners are therefore tried in blocks from the
longest to the shortest, and a vector is finished as soon as no shorter partner can beat the worst of
its best. The longest partners are sent to every task, a number with a fixed bound. The few vectors
that are still open then meet only those blocks of the other partners that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import stored

#: Partners that are sent to every task.
HEAD = 262_144
#: Partners that are tried at a time, and vectors in a block of those that are still open.
BLOCK, OPEN = 256, 4096
#: Vectors that meet a block at a time.
TOGETHER = 256

_BEST = "array<struct<id: int, score: float>>"


def search_blocks(
    vectors: np.ndarray, partners: np.ndarray, k: int, known: tuple[np.ndarray, np.ndarray] | None = None,
    least: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` best partners of each vector: scores and places, best first, and the number of products.

    ``partners`` are sorted from the longest to the shortest. ``known`` holds pairs (vector, place of
    a partner) that are left out. Only scores above a vector's ``least`` are looked for, if that is given.
    Where fewer than ``k`` are found, scores end with minus infinity. Products are compared as numbers
    of the vectors' type; those that are returned have 64 bits.
    """
    # Products of 32 bits may come out a little above the product of the lengths.
    lengths, longest = (np.linalg.norm(x, axis=1) * (1 + 1e-6) for x in (vectors, partners))
    scores, places = np.full((len(vectors), k), -np.inf), np.full((len(vectors), k), -1)
    if least is not None:
        scores[:] = least[:, None]
    products = 0
    # The products of some vectors with a block of partners fit into a processor's cache.
    for start in range(0, len(vectors), TOGETHER):
        left, first = np.arange(start, min(start + TOGETHER, len(vectors))), 0
        if known is not None:
            own = (known[0] >= start) & (known[0] < start + TOGETHER)
            leave, rows = (known[0][own], known[1][own]), np.full(TOGETHER, -1)
        while first < len(partners):
            left = left[scores[left, -1] < lengths[left] * longest[first]]
            if not len(left):
                break
            # Later blocks are wider, as few of their partners are among the best.
            end = first + min(max(BLOCK, first // 4), 8 * BLOCK)
            found = vectors[left] @ partners[first:end].T
            products += found.size
            if known is not None:
                rows[:] = -1
                rows[left - start] = np.arange(len(left))
                here = (leave[1] >= first) & (leave[1] < end) & (rows[leave[0] - start] >= 0)
                found[rows[leave[0][here] - start], leave[1][here] - first] = -np.inf
            _keep_best(scores, places, left, found, first)
            first = end
    if len(partners):
        scores = np.einsum("ij,ikj->ik", vectors.astype(np.float64), partners[places].astype(np.float64))
    scores[places < 0] = -np.inf
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(scores, order, 1), np.take_along_axis(places, order, 1), products


def _keep_best(scores: np.ndarray, places: np.ndarray, rows: np.ndarray, found: np.ndarray, first: int) -> None:
    """Puts what is better than the worst of these rows' best in its place; ``found`` begins at partner ``first``."""
    k, width = scores.shape[1], found.shape[1]
    # Most rows have a few better scores only. Those are gathered, and the others are not sorted.
    hits = np.flatnonzero(found > scores[rows, -1:].astype(found.dtype))
    if not len(hits):
        return
    row, column = np.divmod(hits, width)
    counts = np.bincount(row, minlength=len(rows))
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    better = np.flatnonzero(counts)
    new_row, rows = np.repeat(np.arange(len(better)), counts[better]), rows[better]
    both, names = (np.full((len(rows), k + counts.max()), fill, x.dtype) for x, fill in ((scores, -np.inf), (places, -1)))
    both[:, :k], names[:, :k] = scores[rows], places[rows]
    both[new_row, k + nth], names[new_row, k + nth] = found[row, column], first + column
    order = np.argpartition(-both, k - 1, axis=1)[:, :k]
    order = np.take_along_axis(order, np.argsort(-np.take_along_axis(both, order, 1), axis=1, kind="stable"), 1)
    scores[rows], places[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(column), -1)


def _lists(ids: np.ndarray, scores: np.ndarray) -> pa.Array:
    """One list of (id, score) for each row, without the scores of minus infinity."""
    real = scores > -np.inf
    items = pa.StructArray.from_arrays([pa.array(ids[real].astype(np.int32)), pa.array(scores[real].astype(np.float32))], ["id", "score"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(real.sum(axis=1))]), pa.int32()), items)


def _pairs_to_leave(counts: np.ndarray, wanted: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places of the partners that each row leaves out; ``counts`` says how many ``wanted`` has for it."""
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
    there = ids[at] == wanted
    return np.repeat(np.arange(len(counts)), counts)[there], at[there]


def _lists_to_leave(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False).astype(np.int32)


def _blocks(rows: DataFrame) -> DataFrame:
    """Vectors packed into blocks, with the smallest ``bound`` and the largest length, in the order in which they come."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, OPEN):
                part = batch.slice(first, OPEN)
                ids, factors, bound = part.column("id").to_numpy(), _matrix(part.column("features")), part.column("bound").to_numpy()
                worst = part.column("worst").to_numpy()
                packed = [x.tobytes() for x in (ids.astype(np.int32), factors, worst, *(x.astype(np.int32) for x in _lists_to_leave(part.column("without"))))]
                values = [*packed, float(np.linalg.norm(factors.astype(np.float64), axis=1).max()), float(bound.min())]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in values], ["ids", "factors", "worst", "counts", "leave", "longest", "bound"])

    ddl = "ids binary, factors binary, worst binary, counts binary, leave binary, longest double, bound double"
    return rows.select("id", "features", "without", "bound", "worst").mapInArrow(pack, ddl)


def top_scores(vectors: DataFrame, partners: DataFrame, k: int = 10, without: str | None = None) -> DataFrame:
    """For each row of ``vectors`` the ``k`` rows of ``partners`` with the largest dot product.

    Both tables have ``id`` and ``features``. Returns ``id`` and ``best``, a list of ``id`` and
    ``score``, best first; equal scores may stand in any order. ``without`` names a column of
    ``vectors`` with a list of partners to leave out.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    partners = partners.select("id", "features", length.alias("length"))
    head = partners.orderBy(F.desc("length"), "id").limit(HEAD).toArrow().combine_chunks()
    if not len(head):
        return vectors.select("id", F.array().cast(_BEST).alias("best"))
    ids, factors = head["id"].to_numpy(), _matrix(head["features"].combine_chunks())
    last_id, last = int(ids[-1]), float(head["length"][-1].as_py()) if len(head) == HEAD else -1.0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, known = _matrix(batch.column("features")), _pairs_to_leave(*_lists_to_leave(batch.column("without")), ids)
            scores, places, _ = search_blocks(x, factors, k, known)
            # Shorter partners only matter to a vector whose worst score they may reach.
            lengths, worst = np.linalg.norm(x.astype(np.float64), axis=1), scores[:, -1]
            bound = np.where(lengths > 0, worst / np.maximum(lengths, 1e-300), np.where(worst >= 0, np.inf, -np.inf))
            columns = [batch.column("id"), _lists(ids[places], scores), pa.array(bound), pa.array(worst), batch.column("features"), batch.column("without")]
            yield pa.RecordBatch.from_arrays(columns, ["id", "best", "bound", "worst", "features", "without"])

    left_out = F.coalesce(F.col(without), F.array()) if without else F.array()
    rows = vectors.select("id", "features", left_out.cast("array<int>").alias("without"))
    found = rows.mapInArrow(search, f"id int, best {_BEST}, bound double, worst double, features array<float>, without array<int>")
    if last < 0:
        return found.select("id", "best")
    found = stored(found, "best-scores")
    # Vectors with like bounds share a block, so that a block meets no more partners than its vectors need.
    still = found.where(F.col("bound") <= last)
    ordered = still.repartitionByRange("bound").sortWithinPartitions("bound")
    rest = partners.where((F.col("length") < last) | ((F.col("length") == last) & (F.col("id") > last_id)))
    rest = rest.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
    shorter = _blocks(rest.withColumns({"bound": F.lit(0.0), "worst": F.lit(0.0), "without": F.array().cast("array<int>")}))
    shorter = stored(shorter.select(F.col("ids").alias("other_ids"), F.col("factors").alias("other_factors"), "longest"), "partner-blocks")
    # Both sides are stored, as each part of one is read for many parts of the other.
    pairs = stored(_blocks(ordered).drop("longest"), "open-blocks").join(shorter, F.col("bound") <= F.col("longest"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, others, counts, leave = (np.frombuffer(row[c], np.int32) for c in ("ids", "other_ids", "counts", "leave"))
                x, y = (np.frombuffer(row[c], np.float32).reshape(len(n), -1) for c, n in (("factors", own), ("other_factors", others)))
                known, worst = _pairs_to_leave(counts, leave, others), np.frombuffer(row["worst"])
                scores, places, _ = search_blocks(x, y, k, known, worst)
                yield pa.RecordBatch.from_arrays([pa.array(own), _lists(others[places], scores)], ["id", "best"])

    more = pairs.mapInArrow(compare, f"id int, best {_BEST}")
    every = still.select("id", "best").unionByName(more).select("id", F.explode_outer("best").alias("best"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc_nulls_last("best.score"), "best.id"))
    merged = every.withColumn("place", place).where(F.col("place") <= k).groupBy("id")
    # A list leaves out nulls, which stand for vectors that have no partner.
    merged = merged.agg(F.sort_array(F.collect_list(F.when(F.col("best").isNotNull(), F.struct("place", "best")))).alias("all"))
    done = merged.select("id", F.transform("all", lambda x: x["best"]).alias("best"))
    return found.where(F.col("bound") > last).select("id", "best").unionByName(done)
