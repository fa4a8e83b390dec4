"""Near copies of documents, found through 64-bit fingerprints of their word sequences.

Similar texts get fingerprints that differ in few bits. To find such pairs without comparing all,
a fingerprint is cut into 32 segments and becomes the vector of their bit counts. The Manhattan
distance of two vectors is a lower bound of the differing bits. Two vectors at a distance of 4 or
less agree in all but 4 groups of their coordinates at least, so each fingerprint goes into the
grid cells of every choice of the groups that may agree, and only fingerprints in one cell are
compared: first their vectors, then their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from tablekit.llm.components import connected_components
from tablekit.session import fresh_dir

#: Words of a shingle, and bits in which linked fingerprints may differ.
WORDS, DISTANCE = 4, 4
#: Groups of coordinates that a fingerprint may be cut into.
GROUPS = range(5, 13)
#: Comparisons of fingerprints that take as long as sending one to a cell.
ROW_COST = 30
#: Fingerprints of a cell that one task compares; larger cells are split into pairs of tiles.
TILE = 4096

#: The bits of every byte value.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The fingerprint of a UTF-8 text; 0 for a text without words.

    Words stand between ASCII white space, with A-Z in lower case. A bit is set if it is set in
    over half of the XXH64 hashes (seed 42) of all shingles, repeats included.
    """
    import xxhash

    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    ends = ends[min(words, len(parts)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends)), "<u8", len(ends))
    values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(ends), bitorder="little").tobytes(), "little")


@arrow_udf(LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.binary())
    found = (fingerprint(text.as_py() or b"") for text in texts)
    return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))


def _bit_counts(prints: np.ndarray) -> np.ndarray:
    """The bit counts of the 32 segments, two bits each, in the place of the segments."""
    low = np.uint64(0x5555555555555555)
    return (prints & low) + ((prints >> np.uint64(1)) & low)


def group_count(prints: int) -> int:
    """The number of groups with the least work for so many fingerprints.

    More groups make smaller cells, but send each fingerprint to more of them. All numbers find the
    same links. Two random segments have equal bit counts in 3 of 8 cases.
    """

    def work(groups: int) -> float:
        return comb(groups, DISTANCE) * (ROW_COST + prints * 0.375 ** (32 * (groups - DISTANCE) / groups))

    return min(GROUPS, key=work)


def _cells(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """The grid cells of each fingerprint."""
    cuts = np.linspace(0, 32, groups + 1).astype(int)
    masks = [((1 << 2 * int(b)) - 1) ^ ((1 << 2 * int(a)) - 1) for a, b in zip(cuts, cuts[1:])]
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        counts = _bit_counts(prints)
        for number, chosen in enumerate(combinations(masks, groups - DISTANCE)):
            # A cell is the counts of the chosen groups, mixed with the number of the choice.
            cell = (counts & np.uint64(sum(chosen))) * np.uint64(0x9E3779B97F4A7C15)
            cell = (cell ^ (cell >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(number)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.view(np.int64)), pa.array(prints.view(np.int64))], ["cell", "print"]
            )


def _tie(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of linked rows; every row points to the first of its group."""
    while True:
        x, y = root[a], root[b]
        if np.array_equal(x, y):
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, root[root]):
            root = root[root]


def _linked(cells: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints with a link in their cell and the first fingerprint that they reach there.

    ``cells`` is sorted. Every row is compared with the next one, the one after it and so on, as
    far as its cell goes.
    """
    counts, root = _bit_counts(prints), np.arange(len(prints))
    a, step = np.arange(len(prints)), 0
    ones = np.uint64(0x5555555555555555)
    while len(a):
        step += 1
        a = a[a + step < len(prints)]
        a = a[cells[a] == cells[a + step]]
        b = a + step
        # Bit counts are 0, 1 or 2: their difference is 0 where they are equal, 1 beside 1, or 2.
        x, y = counts[a], counts[b]
        odd = (x ^ y) & ones
        two = ((x ^ y) >> np.uint64(1)) & ones & ~odd
        near = np.bitwise_count(odd) + 2 * np.bitwise_count(two) <= DISTANCE
        near[near] = np.bitwise_count(prints[a[near]] ^ prints[b[near]]) <= DISTANCE
        near[near] = root[a[near]] != root[b[near]]
        if near.any():
            root = _tie(root, a[near], b[near])
    moved = root != np.arange(len(root))
    return prints[moved], prints[root[moved]]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within cells, of rows that come sorted by cell."""
    held = (np.zeros(0, np.int64), np.zeros(0, np.uint64))

    def linked(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _linked(cells, prints)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        cells = np.concatenate([held[0], batch.column("cell").to_numpy()])
        prints = np.concatenate([held[1], batch.column("print").to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0  # the last may go on
        if whole:
            yield linked(cells[:whole], prints[:whole])
        held = (cells[whole:], prints[whole:])
    yield linked(*held)


def fingerprint_classes(prints: DataFrame, groups: int) -> DataFrame:
    """Groups fingerprints that are linked by 4 or fewer differing bits, directly or by others.

    ``prints`` has distinct fingerprints in the column ``print``; ``groups`` is their :func:`group_count`. Returns ``node`` and
    ``component`` for those that have a link.
    """
    cells = prints.select("print").mapInArrow(partial(_cells, groups=groups), "cell long, print long")
    # Each row of a crowded cell meets every tile of it once.
    crowded = cells.groupBy("cell").count().where(F.col("count") > TILE)
    tiles = F.ceil(F.col("count") / TILE)
    mine = F.pmod(F.xxhash64("print"), tiles)
    split = cells.join(crowded, "cell").withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
    split = split.select(
        F.xxhash64("cell", F.least(mine, "other"), F.greatest(mine, "other")).alias("cell"), "print"
    )
    plain = cells.join(crowded, "cell", "left_anti")
    rows = plain.unionByName(split).repartition("cell").sortWithinPartitions("cell", "print")
    return connected_components(rows.mapInArrow(_links, "a long, b long"))


def _classes(prints: DataFrame) -> DataFrame:
    """``print`` and ``component_id``, the smallest id among all rows that it reaches."""
    known = prints.groupBy("print").agg(F.min("id").alias("least"))
    components = fingerprint_classes(known, group_count(prints.count())).withColumnRenamed("node", "print")
    known = known.join(components, "print", "left")
    least = known.where("component is not null").groupBy("component").agg(F.min("least").alias("reached"))
    return known.join(least, "component", "left").select(
        "print", F.coalesce("reached", "least").alias("component_id")
    )


def near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The fingerprint of each document and the group of near copies that it belongs to.

    Returns one row per document: its id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that it reaches over links, itself included. Null texts,
    empty ones and those without words have fingerprint 0. Repeated rows are returned as often as
    they occur; a null id names a group only if no other id does. An empty table gives no rows.
    """
    spark, path = documents.sparkSession, fresh_dir(documents.sparkSession, "fingerprints")
    rows = documents.select(F.col(id_column).alias("id"), _fingerprints(F.col(text_column)).alias("print"))
    rows.write.parquet(path)
    prints = spark.read.parquet(path)
    return prints.join(_classes(prints), "print").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def without_near_copies(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with one row of each group of near copies: that with the smallest id.

    All columns are returned unchanged. Groups are those of :func:`near_copies`; of rows with the
    same id in one group, one stays.
    """
    spark, path = documents.sparkSession, fresh_dir(documents.sparkSession, "fingerprinted")
    documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.col(id_column).alias("id"),
        _fingerprints(F.col(text_column)).alias("print"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    # Each task keeps its first row of a group, so large groups shrink before the shuffle.
    first = Window.partitionBy("class").orderBy(F.col("id").asc_nulls_last())
    classes = _classes(rows.select("id", "print")).select("print", F.struct("component_id").alias("class"))
    kept = rows.join(classes, "print").withColumn("place", F.row_number().over(first))
    return kept.where("place = 1").select("row.*")


def run_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The groups of near copies among all documents."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
