"""Movies that the same users rate alike.

The similarities are a product of the table of ratings with itself. The movies are dealt to strips
with a bounded number of ratings, and every two strips are multiplied by one task. So the ratings are
sent, but not their products, of which there are many more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.plans.ratings import current_ratings, ratings_from_lines, read_rating_lines
from tablekit.session import stored

#: Ratings that a strip of movies has on average.
STRIP = 1_000_000
#: Movies of a strip, and products of two ratings, that a task sums up at a time.
PART, PRODUCTS = 2000, 2_000_000
#: Bits of the slots that tell rare pairs.
SLOT_BITS = 20

#: A strip: its movies, and by user the place of the movie, the user and the share of each rating. ``order`` sorts them by movie.
_STRIP = {"names": np.int32, "movies": np.int32, "users": np.int32, "shares": np.float64, "order": np.int32}


def _pack(ratings: pa.Table) -> pa.Table:
    """The ratings of a strip as one row."""
    ratings = ratings.sort_by("userId")
    names, movies = np.unique(ratings["movieId"].to_numpy(), return_inverse=True)
    columns = [names, movies, ratings["userId"].to_numpy(), ratings["share"].to_numpy(), np.argsort(movies, kind="stable")]
    packed = {name: [x.astype(kind).tobytes()] for (name, kind), x in zip(_STRIP.items(), columns)}
    return pa.table({"strip": ratings["strip"][:1], **packed})


def frequent_sums(keys: np.ndarray, values: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys below ``size`` that occur ``least`` times or more, how often they do, and the sums of their values."""
    names = None
    if size > 4 * len(keys):
        # Most keys are rare, and hashed slots tell so.
        slot = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)
        slot = slot.astype(np.int64)
        there = (np.bincount(slot, minlength=1 << SLOT_BITS) >= least)[slot]
        names, keys = np.unique(keys[there], return_inverse=True)
        values = values[there]
    counts = np.bincount(keys)
    kept = np.flatnonzero(counts >= max(least, 1))
    return kept if names is None else names[kept], counts[kept], np.bincount(keys, values)[kept]


def _best(pairs: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` most similar movies of each movie; ``pairs`` are movies, others, common users and similarities."""
    movies, others, _, similarity = pairs
    order = np.lexsort((others, -similarity, movies))
    begins = np.diff(movies[order], prepend=-1 if not len(movies) else movies[order[0]] - 1) != 0
    place = np.arange(len(order))
    order = order[place - np.maximum.accumulate(np.where(begins, place, 0)) < k]
    return [x[order] for x in pairs]


def _multiply(left: dict[str, np.ndarray], right: dict[str, np.ndarray], same: bool, min_common: int, k: int) -> list[np.ndarray]:
    """The best pairs of a movie of one strip and a movie of the other, for both of them."""
    first = np.searchsorted(right["users"], left["users"])
    counts = (np.searchsorted(right["users"], left["users"], "right") - first)[left["order"]]
    first, movies, shares = first[left["order"]], left["movies"][left["order"]], left["shares"][left["order"]]
    # Where the ratings of each movie start, and the products before them.
    starts = np.searchsorted(movies, np.arange(len(left["names"]) + 1))
    before = np.concatenate([[0], np.cumsum(counts)])[starts]
    width, held, waiting, at = len(right["names"]), [], 0, 0
    while at < len(left["names"]):
        end = int(np.searchsorted(before, before[at] + PRODUCTS, "right")) - 1
        end = min(max(end, at + 1), at + PART, len(left["names"]))
        own, n = slice(starts[at], starts[end]), int(before[end] - before[at])
        ends = np.cumsum(counts[own])
        others = np.repeat(first[own] - (ends - counts[own]), counts[own]) + np.arange(n)
        keys = np.repeat((movies[own].astype(np.int64) - at) * width, counts[own]) + right["movies"][others]
        products = np.repeat(shares[own], counts[own]) * right["shares"][others]
        keys, common, similarity = frequent_sums(keys, products, (end - at) * width, min_common)
        a, b = left["names"][at + keys // width], right["names"][keys % width]
        if same:
            once = a < b
            a, b, common, similarity = a[once], b[once], common[once], similarity[once]
        held.append([np.concatenate(x) for x in ((a, b), (b, a), (common, common), (similarity, similarity))])
        waiting, at = waiting + len(a), end
        if waiting > PRODUCTS or at == len(left["names"]):
            held, waiting = [_best([np.concatenate(x) for x in zip(*held)], k)], 0
    return held[0]


def similar_movies(ratings: DataFrame, min_common: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` movies most similar to each movie: the cosine of their ratings over all users.

    ``ratings`` has one rating per user and movie. Pairs that fewer than ``min_common`` users rated
    don't count. All ratings of every user are multiplied with each other. The smaller id comes first
    of equally similar movies.
    """
    value = F.col("rating").cast("double")
    movies = ratings.groupBy("movieId").agg(F.sqrt(F.sum(value * value)).alias("length"), F.count(F.lit(1)).alias("n"))
    movies = movies.where((F.col("n") >= min_common) & (F.col("length") > 0))
    strips = -(-(movies.agg(F.sum("n")).first()[0] or 1) // STRIP)
    rated = ratings.where("userId IS NOT NULL").join(movies, "movieId").select(
        F.pmod(F.xxhash64("movieId"), F.lit(strips)).cast("int").alias("strip"), "userId", "movieId", (value / F.col("length")).alias("share")
    )
    ddl = ", ".join(f"{name} binary" for name in _STRIP)
    packed = stored(rated.groupBy("strip").applyInArrow(_pack, f"strip int, {ddl}"), "rating-strips")
    # One strip in a partition, so that a task has two of them in memory.
    left = packed.repartitionByRange(strips, "strip")
    right = left.select(*[F.col(name).alias(f"other_{name}") for name in left.columns])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sides = [{name: np.frombuffer(row[side + name].as_buffer(), kind) for name, kind in _STRIP.items()} for side in ("", "other_")]
                found = _multiply(*sides, row["strip"] == row["other_strip"], min_common, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["movieId", "similarMovieId", "common_users", "similarity"])

    pairs = left.join(right, F.col("strip") <= F.col("other_strip"))
    best = pairs.mapInArrow(multiply, "movieId int, similarMovieId int, common_users long, similarity double")
    rank = F.row_number().over(Window.partitionBy("movieId").orderBy(F.desc("similarity"), "similarMovieId"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("movieId", "rank", "similarMovieId", "common_users", "similarity")


def run_similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    ratings = current_ratings(ratings_from_lines(read_rating_lines(spark, tables_dir)))
    return similar_movies(stored(ratings, "current-ratings"))
