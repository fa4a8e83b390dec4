"""Raw CSV, JSON and text files loaded into the typed tables that all other jobs read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.positional import in_stored_order
from tablekit.plans.shipments import SHIPMENT_SCHEMA
from tablekit.sources.files import read_csv, read_json, read_text_lines, table_path


@dataclass(frozen=True)
class RawTable:
    """How the files of a table are read.

    A ``part_column`` is not in the files: each of its values has files of its own. In ``ordered``
    tables the order of rows has a meaning and is kept.
    """

    format: str
    schema: str
    multiline: bool = False
    ordered: bool = False
    part_column: str | None = None


RAW_TABLES = {
    "books": RawTable("csv", "id bigint, authorId bigint, title string, releaseDate string, link string"),
    "shop_orders": RawTable(
        "csv", "firstName string, lastName string, state string, quantity int, revenue bigint, timestamp bigint", ordered=True
    ),
    "people": RawTable("json", "name string, age bigint"),
    "shipments": RawTable("json", SHIPMENT_SCHEMA, multiline=True),
    "rating_lines": RawTable("text", "value string"),
    "point_lines": RawTable("text", "value string"),
    "interaction_features": RawTable(
        "csv", "visits double, minutes double, pages bigint, age_days bigint, mobile int, score double",
        ordered=True, part_column="split",
    ),
    "interaction_labels": RawTable("csv", "n_interactions bigint", ordered=True, part_column="split"),
}


def read_raw_table(spark: SparkSession, table: RawTable, path: str) -> DataFrame:
    """The rows of the files at ``path``.

    CSV files have a header. Their quoted text may hold quotes (doubled), commas, line breaks and
    outer spaces. A value that does not fit its column's type fails the job.
    """
    if table.format == "csv":
        rows = read_csv(spark, path, schema=table.schema, multiLine="true", escape='"', mode="FAILFAST")
    elif table.format == "json":
        rows = read_json(spark, path, schema=table.schema, multiline=table.multiline, mode="FAILFAST")
    else:
        rows = read_text_lines(spark, path)
    return in_stored_order(rows) if table.ordered else rows


def load_raw_files(
    spark: SparkSession,
    paths: Mapping[str, str | Mapping[str, str]],
    output_dir: str,
    tables: Mapping[str, RawTable] = RAW_TABLES,
) -> DataFrame:
    """Writes each table in ``paths`` to ``output_dir``; returns its name, format and number of rows.

    ``paths`` gives a file or folder for each table, or one for each value of its part column.
    Existing tables are not replaced: the job fails before it writes to them.
    """
    loaded = []
    for name, found in paths.items():
        table, target, count = tables[name], table_path(output_dir, name), 0
        parts = found.items() if table.part_column else [(None, found)]
        for number, (part, path) in enumerate(parts):
            rows = read_raw_table(spark, table, path)
            if table.part_column:
                rows = rows.select(F.lit(part).alias(table.part_column), "*")
            written = Observation()
            rows = rows.observe(written, F.count(F.lit(1)).alias("rows"))
            rows.write.mode("append" if number else "errorifexists").parquet(target)
            count += written.get["rows"]
        loaded.append((name, table.format, count))
    return spark.createDataFrame(loaded, "table_name string, format string, n_rows bigint")
