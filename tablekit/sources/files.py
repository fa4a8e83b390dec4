"""File readers.

Every reader returns a lazy DataFrame; nothing is read until an action runs, and Catalyst
pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name; its schema comes from the file footer."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    header: bool = True,
    **options: str,
) -> DataFrame:
    """Read CSV with a header row.

    Without ``schema`` every column is text unless ``infer_types`` asks for an extra pass that
    infers types. A declared ``schema`` skips that pass and is the choice for large inputs.
    Other reader ``options`` (``sep``, ``nullValue``, ``quote`` ...) pass through.
    """
    reader = spark.read.options(**options).option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | str | None = None,
    multiline: bool = False,
    **options: str,
) -> DataFrame:
    """Read JSON records, one per line unless ``multiline``; nested objects become structs."""
    reader = spark.read.options(**options).option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files at ``path``, in a column named ``value``."""
    return spark.read.text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files as ``label double, features vector`` with sparse vectors."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def all_text(df: DataFrame) -> DataFrame:
    """Every column cast to text, as a header-only CSV read would give it."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
