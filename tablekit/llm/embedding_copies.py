"""Groups of embeddings that point in nearly the same direction.

Vectors of one label are divided into cells by spherical k-means, and a cell that is still large is
divided again. A vector belongs to the cell of its nearest centre. It also visits every cell whose
border is so near that a similar vector may lie behind it. So a vector finds all that it is similar
to in its own cell, and only vectors of one cell are multiplied with each other, block by block.

Vectors travel in fragments: rows of many vectors of one cell, packed as binary columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.components import connected_components
from tablekit.session import fresh_dir

#: The least cosine of two vectors that are linked.
COSINE = 0.98
#: Vectors that a cell should have, and those from which it is divided again.
CELL, LARGEST = 250, 4000
#: Centres that one division makes at most, and vectors of the sample that each is fitted on.
CENTRES, SAMPLE = 512, 16
#: Width of a border, in standard deviations of a step of the largest linked angle in a random
#: direction. No link is lost where it reaches the angle itself, as it does for up to 9 dimensions.
BORDER = 3.0
#: Vectors of a tile; cells with more are multiplied tile by tile, in different tasks.
TILE = 4096

_FRAGMENT = pa.schema(
    [("cell", pa.string()), ("own", pa.bool_()), ("n", pa.int64()), ("nodes", pa.binary()), ("copies", pa.binary()), ("vectors", pa.binary())]
)
_FRAGMENT_DDL = "cell string, own boolean, n long, nodes binary, copies binary, vectors binary"


def _fragments(cells: np.ndarray, own: bool, nodes: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> Iterator[dict]:
    """Fragments of vectors whose cells are given by name."""
    names, place = np.unique(cells, return_inverse=True)
    order = np.argsort(place, kind="stable")
    for name, rows in zip(names.tolist(), np.split(order, np.cumsum(np.bincount(place))[:-1])):
        columns = {"nodes": nodes, "copies": copies, "vectors": vectors}
        yield {"cell": name, "own": own, "n": len(rows), **{key: x[rows].tobytes() for key, x in columns.items()}}


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes, copies and vectors of a fragment."""
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(row["n"], -1)
    return np.frombuffer(row["nodes"], np.int64), np.frombuffer(row["copies"], np.int64), vectors


def _units(vectors: np.ndarray) -> np.ndarray:
    """The directions of vectors, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square is lost
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single vectors to fragments."""
    for batch in batches:
        if batch.num_rows:
            nodes, copies = (batch.column(c).to_numpy() for c in ("node", "copies"))
            cells = batch.column("cell").to_numpy(zero_copy_only=False).astype(str)
            for cell in np.unique(cells):  # all vectors of a cell have the same length
                rows = np.flatnonzero(cells == cell)
                vectors = batch.column("vector").take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
                found = _fragments(cells[rows], True, nodes[rows], copies[rows], vectors.reshape(len(rows), -1))
                yield pa.RecordBatch.from_pylist(list(found), schema=_FRAGMENT)


def fit_centres(units: np.ndarray, count: int, passes: int = 10) -> np.ndarray:
    """Centres of spherical k-means. Of centres that are as near to each other as linked vectors are,
    one stays, so that a group of similar vectors isn't cut through."""
    centres = units[np.random.default_rng(0).choice(len(units), min(count, len(units)), replace=False)]
    for _ in range(passes):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    kept: list[int] = []
    for place, near in enumerate(centres @ centres.T >= COSINE):
        if not near[kept].any():
            kept.append(place)
    return centres[kept]


def _fit(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The centres of one cell, from its sample."""
    rows = [row for batch in groups for row in batch.to_pylist()]
    nodes, _, vectors = (np.concatenate(x) for x in zip(*map(_unpacked, rows)))
    centres = fit_centres(_units(vectors[np.argsort(nodes)]), min(CENTRES, -(-rows[0]["size"] // CELL)))
    yield pa.RecordBatch.from_pydict({"cell": [rows[0]["cell"]], "centres": [centres.tobytes()], "count": pa.array([len(centres)], pa.int64())})


def _draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A sample of each cell: so many vectors that its centres can be fitted on them."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            nodes, copies, vectors = _unpacked(row)
            share = min(1.0, SAMPLE * min(CENTRES, -(-row["size"] // CELL)) / row["size"])
            mixed = (nodes.view(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            taken = (mixed >> np.uint64(11)) * 2.0**-53 < share
            if taken.any():
                columns = {"nodes": nodes, "copies": copies, "vectors": vectors}
                found.append({"cell": row["cell"], "size": row["size"], "n": int(taken.sum())} | {k: x[taken].tobytes() for k, x in columns.items()})
        schema = pa.schema([_FRAGMENT.field("cell"), ("size", pa.int64()), *[_FRAGMENT.field(c) for c in ("n", "nodes", "copies", "vectors")]])
        yield pa.RecordBatch.from_pylist(found, schema=schema)


def _divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sends the vectors of a cell to its parts."""
    for batch in batches:
        for row in batch.to_pylist():
            nodes, copies, vectors = _unpacked(row)
            units, centres = _units(vectors), np.frombuffer(row["centres"]).reshape(row["count"], -1)
            near = units @ centres.T
            home = np.argmax(near, axis=1)
            apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-300))
            angle = (1 - COSINE**2) ** 0.5
            border = min(angle, BORDER * angle / units.shape[1] ** 0.5)
            # How far a vector lies from the border with each other cell.
            visits = near[np.arange(len(near)), home][:, None] - near <= border * apart[home]
            visits[np.arange(len(near)), home] = False
            names = np.array([f"{row['cell']}/{number}" for number in range(row["count"])])
            found = list(_fragments(names[home], row["own"], nodes, copies, vectors))
            guest, cell = np.nonzero(visits)
            if len(guest):
                found += _fragments(names[cell], False, nodes[guest], copies[guest], vectors[guest])
            yield pa.RecordBatch.from_pylist(found, schema=_FRAGMENT)


def _cells(vectors: DataFrame) -> DataFrame:
    """All vectors in fragments of cells that aren't large, or can't be divided."""
    spark = vectors.sparkSession

    def saved(table: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    found, open_cells, least = None, saved(vectors.mapInArrow(_pack, _FRAGMENT_DDL), "fragments"), 0
    while True:
        sizes = open_cells.groupBy("cell").agg(F.sum("n").alias("size")).where(F.col("size") > least)
        sample = open_cells.join(sizes, "cell").mapInArrow(_draw, "cell string, size long, n long, nodes binary, copies binary, vectors binary")
        fitted = sample.groupBy("cell").applyInArrow(_fit, "cell string, centres binary, count long")
        centres = saved(fitted, "centres").where("count > 1")
        whole = open_cells.join(centres, "cell", "left_anti")
        found = whole if found is None else found.unionByName(whole)
        if centres.isEmpty():
            return found
        open_cells = saved(open_cells.join(centres, "cell").mapInArrow(_divide, _FRAGMENT_DDL), "fragments")
        least = LARGEST


def _compare(left: list[dict], right: list[dict]) -> pa.RecordBatch:
    """The links of the vectors of one tile to those of another."""
    (a, _, x), (b, copies, y) = ([np.concatenate(part) for part in zip(*map(_unpacked, rows))] for rows in (left, right))
    x, y = _units(x), _units(y)
    near = np.concatenate([x[first : first + 1024] @ y.T >= COSINE for first in range(0, len(x), 1024)])
    links = near @ copies
    rows, columns = np.flatnonzero(links), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(rows, columns)]
    # Linked rows and columns take the first column that either of them reaches.
    reached, before = np.arange(len(columns)), None
    while before is None or (reached != before).any():
        before = reached
        of_rows = np.where(near, reached, len(columns)).min(axis=1, initial=len(columns))
        reached = np.minimum(reached, np.where(near, of_rows[:, None], len(columns)).min(axis=0, initial=len(columns)))
    names = b[columns]
    moved = reached != np.arange(len(columns))
    nodes, roots = np.concatenate([a[rows], names[moved]]), np.concatenate([names[of_rows], names[reached[moved]]])
    counts = np.concatenate([links[rows], np.zeros(moved.sum(), np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots), pa.array(counts)], ["a", "b", "links"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within pairs of tiles, whose fragments come together."""
    key, left, right = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            if key != (row["cell"], row["i"], row["j"]):
                if left and right:
                    yield _compare(left, right)
                key, left, right = (row["cell"], row["i"], row["j"]), [], []
            if row["tile"] == row["i"] and row["own"]:
                left.append(row)
            if row["tile"] == row["j"]:
                right.append(row)
    if left and right:
        yield _compare(left, right)


def _linked(vectors: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that tie each group together; ``links`` adds up to the copies that ``a``
    is linked to, its own included."""
    cells = _cells(vectors)
    sizes = cells.groupBy("cell").agg(F.ceil(F.sum("n") / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("nodes"), F.col("tiles"))
    every = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    # The pairs of tiles that a fragment is part of: as the second one with all, as the first with all others.
    pairs = F.transform(every, lambda x: F.struct(x.alias("i"), F.col("tile").alias("j")))
    others = F.transform(F.filter(every, lambda x: F.col("own") & (x != F.col("tile"))), lambda x: F.struct(F.col("tile").alias("i"), x.alias("j")))
    dealt = cells.join(sizes, "cell").withColumn("tile", tile).withColumn("pair", F.explode(F.concat(pairs, others)))
    dealt = dealt.select("cell", "pair.i", "pair.j", "tile", "own", "n", "nodes", "copies", "vectors")
    ordered = dealt.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
    return ordered.mapInArrow(_links, "a long, b long, links long")


def embedding_copies(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Groups vectors of equal labels that are linked by a cosine of 0.98 or more.

    Returns one row per vector: its id, ``n_links`` (other vectors that it is linked to), ``component_id``
    (the smallest id that it reaches over links, itself included) and ``kept``, true for one
    representative of each group. Vectors without a label, and those that are null, empty or zero or hold
    a null or a number that isn't finite, have no links; neither do vectors of different lengths. Equal
    vectors are compared once. No pair below the threshold is linked; a few above it may be missed at the
    borders of cells (see ``BORDER``). Repeated rows are vectors of their own, other columns are ignored.
    """
    spark, path, links_path = embeddings.sparkSession, *(fresh_dir(embeddings.sparkSession, x) for x in ("vectors", "links"))
    vector = F.col(vector_column).cast("array<float>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))

    def rows(*columns: str | Column) -> DataFrame:
        named = embeddings.select(F.col(id_column).alias("id"), F.col(label_column).cast("string").alias("label"), vector.alias("vector"))
        # Two hashes of 64 bits tell vectors apart.
        return named.withColumn("key", F.when(usable, F.struct("label", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")))).select(*columns)

    distinct = rows("id", "key", "label", "vector").where("key is not null").groupBy("key").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    distinct.withColumn("node", F.monotonically_increasing_id()).write.parquet(path)
    distinct = spark.read.parquet(path)
    cell = F.concat(F.size("vector").cast("string"), F.lit(":"), "label").alias("cell")
    _linked(distinct.select("node", "copies", cell, "vector")).write.parquet(links_path)
    links = spark.read.parquet(links_path)
    counts = links.groupBy(F.col("a").alias("node")).agg((F.sum("links") - 1).alias("n_links"))
    components = connected_components(links.select("a", "b").where("a <> b"))
    nodes = distinct.select("key", "node", "least").join(counts, "node").join(components, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    found = rows("id", "key").join(nodes.join(least, "component").select("key", "n_links", "component_id"), "key", "left")
    component_id = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def run_embedding_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The groups of similar vectors of the embeddings table."""
    return embedding_copies(spark.read.parquet(f"{tables}/embeddings.parquet"))
