"""Labelled points in LIBSVM text: reading them and indexing their labels and feature slots.

Indexers are fitted on all points before any split, so every test row of a model job has
known categories. Fitted indexers live on the driver but are bounded by the number of classes
and slots, never by the number of rows.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorIndexer, VectorIndexerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.ml.vectors import parse_libsvm_lines, with_features
from tablekit.operators.sampling import keyed_part
from tablekit.sources.files import read_table

POINT_COLUMNS = ["label", "size", "indices", "values"]


def read_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines."""
    return read_table(spark, tables_dir, "point_lines")


def read_libsvm_points(lines: DataFrame, size: int | None = None) -> DataFrame:
    return parse_libsvm_lines(lines, "value", size)


def split_points(points: DataFrame, train_share: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Train and test points, by their content, so that the layout of the table does not matter.

    Equal points fall into the same part.
    """
    content = F.to_json(F.struct("label", "indices", "values"))
    part = keyed_part(content, [train_share, 1.0 - train_share], seed=seed)
    return points.where(part == "train"), points.where(part == "test")


def label_text(label: F.Column) -> F.Column:
    """A label as decimal text with at least one fractional digit, such as ``5.0``."""
    return label.cast("double").cast("string")


def fit_label_indexer(points: DataFrame, input_col: str = "label", output_col: str = "label_index") -> StringIndexerModel:
    """Labels to 0..k-1 by frequency, most frequent first, ties by label text."""
    return StringIndexer(
        inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc"
    ).fit(points)


def index_point_labels(points: DataFrame) -> DataFrame:
    """One row per distinct label with its text, index and number of points."""
    counts = points.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the ordering window runs over a handful of rows, not the data.
    order = Window.orderBy(F.desc("n"), label_text(F.col("label")))
    return counts.select(
        "label",
        label_text(F.col("label")).alias("label_text"),
        (F.row_number().over(order) - 1).cast("double").alias("label_index"),
        "n",
    )


def fit_slot_indexer(
    featured: DataFrame,
    max_categories: int = 4,
    input_col: str = "features",
    output_col: str = "indexed",
) -> VectorIndexerModel:
    """Slots with at most ``max_categories`` distinct values become categorical."""
    return VectorIndexer(inputCol=input_col, outputCol=output_col, maxCategories=max_categories).fit(featured)


def index_point_categoricals(spark: SparkSession, points: DataFrame, max_categories: int = 4) -> DataFrame:
    """One row per (slot, value) of each categorical slot with its category number."""
    model = fit_slot_indexer(with_features(points), max_categories)
    rows = [
        (int(slot), float(value), int(category))
        for slot, mapping in model.categoryMaps.items()
        for value, category in mapping.items()
    ]
    return spark.createDataFrame(rows, "slot int, value double, category int")


def points_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed points of the ``point_lines`` table."""
    return read_libsvm_points(read_point_lines(spark, tables_dir))


def run_read_libsvm_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_from_tables(spark, tables_dir)


def run_index_point_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_point_labels(points_from_tables(spark, tables_dir))


def run_index_point_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_point_categoricals(spark, points_from_tables(spark, tables_dir))


# Points parsed in DuckDB: label and (slot, value) entries per non-empty line.
POINT_ENTRIES_SQL = r"""
WITH lines AS (
  SELECT row_number() OVER () AS rid, string_split(trim(regexp_replace(value, '\s+', ' ', 'g')), ' ') AS t
  FROM point_lines WHERE trim(value) <> ''
), labels AS (SELECT rid, CAST(t[1] AS DOUBLE) AS label, t FROM lines
), entries AS (
  SELECT rid, CAST(split_part(x, ':', 1) AS INTEGER) - 1 AS slot, CAST(split_part(x, ':', 2) AS DOUBLE) AS val
  FROM (SELECT rid, unnest(t[2:]) AS x FROM labels)
)
"""

READ_LIBSVM_POINTS_SQL = r"""
WITH lines AS (
  SELECT string_split(trim(regexp_replace(value, '\s+', ' ', 'g')), ' ') AS t
  FROM point_lines WHERE trim(value) <> ''
), mx AS (SELECT MAX(CAST(split_part(x, ':', 1) AS INTEGER)) AS d FROM (SELECT unnest(t[2:]) AS x FROM lines))
SELECT CAST(t[1] AS DOUBLE) AS label, CAST((SELECT d FROM mx) AS INTEGER) AS size,
       list_transform(t[2:], lambda x: CAST(split_part(x, ':', 1) AS INTEGER) - 1) AS indices,
       list_transform(t[2:], lambda x: CAST(split_part(x, ':', 2) AS DOUBLE)) AS "values"
FROM lines
"""

INDEX_POINT_LABELS_SQL = POINT_ENTRIES_SQL + """
, counts AS (SELECT label, COUNT(*) AS n FROM labels GROUP BY label)
SELECT label, CAST(label AS VARCHAR) AS label_text,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS label_index, n
FROM counts
"""

INDEX_POINT_CATEGORICALS_SQL = POINT_ENTRIES_SQL + """
, n AS (SELECT COUNT(*) AS n FROM labels)
, d AS (SELECT MAX(slot) + 1 AS d FROM entries)
, vals AS (
  SELECT slot, val FROM entries
  UNION
  SELECT CAST(r.slot AS INTEGER), 0.0 FROM range(0, (SELECT d FROM d)) r(slot)
  WHERE (SELECT COUNT(*) FROM entries e WHERE e.slot = r.slot) < (SELECT n FROM n)
), ranked AS (
  SELECT slot, val, COUNT(*) OVER (PARTITION BY slot) AS k,
         ROW_NUMBER() OVER (PARTITION BY slot ORDER BY val <> 0, val) - 1 AS category
  FROM vals
)
SELECT CAST(slot AS INTEGER) AS slot, val AS value, CAST(category AS INTEGER) AS category FROM ranked WHERE k <= 4
"""
