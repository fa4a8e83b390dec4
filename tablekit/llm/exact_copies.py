"""Documents whose whole texts are equal, found by sorting texts by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Sort keys that are looked at for hot texts: any other key has fewer rows than each of these.
HEAVIEST = 1000
#: Rows from which a key counts as hot, if it is among the heaviest.
HOT_ROWS = 1000


def _normal(text: Column) -> Column:
    """Text with A-Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows with the ends and the length of their texts, which are cheap to get and to sample."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"),
        F.col(id_column).alias("id"),
        text.alias("text"),
        _normal(F.substring(text, 1, 32)).alias("head"),
        F.octet_length(text).alias("size"),
        _normal(F.substring(text, -32, 32)).alias("tail"),
    ).withColumn("key", F.xxhash64("head", "size", "tail"))


def _split(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ordinary keys and rows of hot keys, of which there are at most ``HEAVIEST``."""
    counts = keyed.groupBy("key").count().where(F.col("count") >= HOT_ROWS)
    hot = [row.key for row in counts.orderBy(F.desc("count"), "key").limit(HEAVIEST).collect()]
    is_hot = F.col("key").isin(hot) if hot else F.lit(False)
    return keyed.where(~is_hot), keyed.where(is_hot)


def _sorted(rows: DataFrame) -> DataFrame:
    """Rows spread by sampled splitters of the sort key, with the normal text."""
    spread = rows.repartitionByRange("head", "size", "tail")
    return spread.withColumn("normal", _normal(F.col("text"))).drop("text")


#: Neighbours in the sorted rows are the same text if these are equal.
_SORT_KEY = ("head", "size", "tail", "normal")


def exact_copies(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "min"
) -> DataFrame:
    """Groups documents with equal texts; texts are equal if they differ in the case of A-Z only.

    Returns one row per document: its id, ``keep_id`` (the smallest id of the group, or the
    largest with ``keep="max"``), ``group_size``, ``kept`` and ``text_sha256`` of the text in lower
    case.

    Texts are range-partitioned by sampled splitters of their normalised ends and lengths, sorted,
    and compared with their neighbours in full. Texts with so many copies that a range could not
    hold them are counted before they are shuffled instead, and their rows find the result by
    digest. A null text counts as empty. Rows that repeat the kept id are kept too; a null id is
    kept only if its group has no other. An empty table gives no rows.
    """
    best = F.max if keep == "max" else F.min
    same_text = Window.partitionBy(*_SORT_KEY)
    slim = _keyed(documents.select(id_column, text_column), id_column, text_column).drop("row")
    cold, hot = _split(slim)
    digest = F.sha2(F.col("normal").cast("binary"), 256).alias("text_sha256")
    sorted_rows = _sorted(cold).select(
        "id",
        best("id").over(same_text).alias("keep_id"),
        F.count(F.lit(1)).over(same_text).alias("group_size"),
        digest,
    )
    normal = hot.select("id", _normal(F.col("text")).alias("normal"))
    totals = normal.groupBy("normal").agg(
        best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    hot_rows = normal.select("id", digest).join(
        totals.select("keep_id", "group_size", digest), "text_sha256"
    )
    return sorted_rows.unionByName(hot_rows).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with one row of each group of equal texts: that with the smallest id.

    Texts are compared as in :func:`exact_copies`, and all columns are returned unchanged. Of
    rows that repeat id and text, one stays.
    """
    cold, hot = _split(_keyed(documents, id_column, text_column))
    first = F.row_number().over(
        Window.partitionBy(*_SORT_KEY).orderBy(F.col("id").asc_nulls_last())
    )
    # Hot groups shrink to one row per task before they are shuffled.
    hot = hot.withColumn("normal", _normal(F.col("text"))).drop("text")
    kept = [x.withColumn("place", first).where("place = 1") for x in (_sorted(cold), hot)]
    return kept[0].unionByName(kept[1]).select("row.*")


def run_exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The groups of equal texts among all documents; of each, the largest ``doc_id`` stays."""
    return exact_copies(spark.read.parquet(f"{tables}/documents.parquet"), keep="max")
