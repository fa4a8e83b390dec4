"""Line statistics over document texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.files import read_table


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, spread over the cluster when the file scans into few partitions."""
    return read_table(spark, tables_dir, "documents")


def text_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per line (``value``), as a text reader gives them.

    Lines end at every newline character; a final newline does not start another line, an
    empty text has no lines and a null text gives none. Empty lines in between are kept.
    """
    text = F.col(text_col)
    body = F.when(text.endswith("\n"), F.expr(f"substring(`{text_col}`, 1, length(`{text_col}`) - 1)")).otherwise(text)
    lines = F.when(text.isNull() | (text == ""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return docs.select(F.explode(lines).alias("value"))


def line_counts(lines: DataFrame, substrings: Sequence[str] = ("a", "b")) -> DataFrame:
    """Number of lines and of lines containing each substring (case-sensitive, byte-exact),
    all in one aggregation pass."""
    value = F.col("value")
    aggregates = [F.count(F.lit(1)).alias("lines")]
    for s in substrings:
        aggregates.append(F.count_if(value.contains(s)).alias(f"lines_with_{s}"))
    return lines.agg(*aggregates)


def run_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_counts(text_lines(read_documents(spark, tables_dir)))


LINE_COUNTS_SQL = """
WITH d AS (
  SELECT CASE WHEN text LIKE '%' || chr(10) THEN text[1:length(text) - 1] ELSE text END AS body, text
  FROM documents WHERE text IS NOT NULL AND text <> ''
), l AS (SELECT unnest(string_split(body, chr(10))) AS value FROM d)
SELECT COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE contains(value, 'a')) AS lines_with_a,
       COUNT(*) FILTER (WHERE contains(value, 'b')) AS lines_with_b
FROM l
"""
