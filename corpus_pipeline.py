"""From raw documents to packed training sequences.

Every stage takes (spark, documents, tables folder) and returns the rows that it keeps; the last
one returns the pieces of the sequences. :func:`run` writes each stage's rows to the shared
checkpoint folder and reads them back, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.llm.benchmark_leaks import without_leaks
from tablekit.llm.exact_copies import without_exact_copies
from tablekit.llm.language import in_known_language
from tablekit.llm.near_copies import without_near_copies
from tablekit.llm.packing import pack_documents
from tablekit.llm.tokens import vocabulary_path
from tablekit.session import fresh_dir


def known_language(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told."""
    return in_known_language(documents)


def exact_copies(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each group with equal texts."""
    return without_exact_copies(documents)


def near_copies(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(documents)


def benchmark_leaks(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return without_leaks(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))


def packing(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """The pieces of the training sequences that hold all tokens of the documents."""
    return pack_documents(documents, vocabulary_path())


STAGES = [
    ("known_language", known_language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("benchmark_leaks", benchmark_leaks),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    rows = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, rows, tables).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
