"""Pair rows of two files by their position, where no shared key exists.

Row positions are computed without moving all rows through one task. Rows are cut into
pieces of at most ``chunk_rows`` consecutive rows of one file split; each piece is numbered on
its own (one small window per piece), and a table of per-piece row counts, one row per piece
and group, supplies every piece's offset. Even a single huge file split is spread over many
window partitions. Files are taken in name order, splits by byte offset, and rows in stored
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Row-index bits of monotonically_increasing_id: the rest holds the partition id.
ROW_BITS = 33
# Columns that identify a piece on every row: a 64-bit id of the file, the split's byte offset
# and the chunk of the scan partition. The file path itself is kept only in the per-piece
# tables, where pieces are ordered by file name, so no row carries the path through a shuffle.
PIECE = ["_fid", "_block", "_chunk"]


def _locate(df: DataFrame, chunk_rows: int) -> DataFrame:
    """``df`` with its piece columns, the file path and ``_seq``, the stored-order sequence."""
    path = F.col("_metadata.file_path")
    return df.select(
        "*",
        F.xxhash64(path).alias("_fid"),
        path.alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    ).withColumn("_chunk", F.expr(f"(_seq % {1 << ROW_BITS}) div {int(chunk_rows)}"))


def in_stored_order(df: DataFrame) -> DataFrame:
    """The rows of a file-source DataFrame sorted as stored, so that a table written from it keeps
    their order: files by name, splits by byte offset, rows as they stand."""
    order = ["_file", "_block", "_seq"]
    located = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    return located.orderBy(*order).drop(*order)


def number_by_position(
    df: DataFrame, group_col: str, index_col: str = "row_index", chunk_rows: int = 1 << 20
) -> tuple[DataFrame, DataFrame]:
    """Add ``index_col``: the 0-based position of each row among rows of its group, in file order.

    ``df`` must be a file-source DataFrame (its ``_metadata`` column is used). Returns the
    numbered rows and the per-group row counts.
    """
    located = _locate(df, chunk_rows)
    piece = PIECE
    piece_counts = located.groupBy(group_col, *piece, "_file").agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(group_col).orderBy("_file", "_block", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = piece_counts.select(
        F.col(group_col).alias("_o_group"),
        *[F.col(c).alias("_o" + c) for c in piece],
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    in_piece = Window.partitionBy(group_col, *piece).orderBy("_seq")
    positioned = located.withColumn("_pos", F.row_number().over(in_piece) - 1)
    # A null group is a group of its own, so the group is compared null-safely.
    same_piece = positioned[group_col].eqNullSafe(offsets["_o_group"])
    for c in piece:
        same_piece = same_piece & (positioned[c] == offsets["_o" + c])
    numbered = (
        positioned.join(offsets, same_piece)
        .withColumn(index_col, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop(*piece, "_file", "_seq", "_pos", "_offset", "_o_group", *["_o" + c for c in piece])
    )
    totals = piece_counts.groupBy(group_col).agg(F.sum("_n").alias("rows"))
    return numbered, totals


def check_equal_counts(left_totals: DataFrame, right_totals: DataFrame, group_col: str) -> None:
    """Fail unless both sides have the same number of rows in every group.

    The inputs are per-group counts (one row per group), so comparing them on the driver moves
    only a handful of numbers.
    """
    left = left_totals.select(F.col(group_col).alias("_group"), F.col("rows").alias("left_rows"))
    right = right_totals.select(F.col(group_col).alias("_r_group"), F.col("rows").alias("right_rows"))
    joined = (
        left.join(right, left["_group"].eqNullSafe(right["_r_group"]), "full_outer")
        .select(F.coalesce("_group", "_r_group").alias(group_col), "left_rows", "right_rows")
        .where(~F.col("left_rows").eqNullSafe(F.col("right_rows")))
    )
    mismatched = joined.limit(20).collect()
    if mismatched:
        detail = ", ".join(f"{r[group_col]}: {r['left_rows']} vs {r['right_rows']}" for r in mismatched)
        raise ValueError(f"row counts differ per {group_col}: {detail}")


def zip_by_position(
    left: DataFrame, right: DataFrame, group_col: str, index_col: str = "row_index", chunk_rows: int = 1 << 20
) -> DataFrame:
    """Join row i of each group of ``left`` with row i of the same group of ``right``.

    Both inputs must be file-source DataFrames. Fails when a group has unequal row counts.
    The columns of ``right`` other than ``group_col`` are appended after those of ``left``.
    """
    left_numbered, left_totals = number_by_position(left, group_col, index_col, chunk_rows)
    right_numbered, right_totals = number_by_position(right, group_col, index_col, chunk_rows)
    check_equal_counts(left_totals, right_totals, group_col)
    right_numbered = right_numbered.withColumnRenamed(group_col, "_r_group").withColumnRenamed(index_col, "_r_index")
    same_row = left_numbered[group_col].eqNullSafe(right_numbered["_r_group"]) & (
        left_numbered[index_col] == right_numbered["_r_index"]
    )
    return left_numbered.join(right_numbered, same_row, "inner").drop("_r_group", "_r_index")


def running_max_before(df: DataFrame, value_col: str, out_col: str, chunk_rows: int = 1 << 20) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among all rows before each row in stored order
    (files by name, splits by offset, rows as stored); null for the first row.

    Computed in two levels, like the positions: a small table holds the maximum of every piece
    (at most ``chunk_rows`` consecutive rows of one file split) and its running maximum over the
    earlier pieces; a window inside each piece adds the maximum of the earlier rows of the piece.
    No step sees all rows in one task. ``df`` must be a file-source DataFrame.
    """
    located = _locate(df, chunk_rows)
    piece = PIECE
    piece_max = located.groupBy(*piece, "_file").agg(F.max(value_col).alias("_piece_max"))
    earlier_pieces = Window.orderBy("_file", "_block", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per piece: the ordering window runs over the piece table, not the data.
    prefix = piece_max.select(
        *[F.col(c).alias("_p" + c) for c in piece], F.max("_piece_max").over(earlier_pieces).alias("_before_piece")
    )
    earlier_rows = Window.partitionBy(*piece).orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    within = located.withColumn("_before_row", F.max(value_col).over(earlier_rows))
    same_piece = None
    for c in piece:
        cond = within[c] == prefix["_p" + c]
        same_piece = cond if same_piece is None else same_piece & cond
    return (
        within.join(prefix, same_piece)
        .withColumn(out_col, F.greatest("_before_piece", "_before_row"))
        .drop(*piece, "_file", "_seq", "_before_row", "_before_piece", *["_p" + c for c in piece])
    )
