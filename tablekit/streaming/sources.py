"""Streaming file sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the streamed tables; a stream never infers its schema.
ORDER_LINE_SCHEMA = "firstName string, lastName string, state string, quantity int, revenue long, timestamp long"
TEXT_LINE_SCHEMA = "value string"
FLAT_FEED_SCHEMA = ", ".join(
    f"{c} string"
    for c in [
        "OBJECTID", "HSISID", "NAME", "ADDRESS1", "ADDRESS2", "CITY", "STATE", "POSTALCODE",
        "PHONENUMBER", "RESTAURANTOPENDATE", "FACILITYTYPE", "PERMITID", "X", "Y", "GEOCODESTATUS",
    ]
)
NESTED_FEED_SCHEMA = (
    "datasetid string, recordid string, record_timestamp string, "
    "fields struct<id:string, premise_name:string, premise_address1:string, premise_address2:string, "
    "premise_city:string, premise_state:string, premise_zip:string, premise_phone:string, "
    "opening_date:string, closing_date:string, type_description:string, est_group_desc:string, "
    "rpt_area_desc:string, seats:bigint, geolocation:array<double>>, "
    "geometry struct<type:string, coordinates:array<double>>"
)


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_files(tables_dir: str, table: str) -> str:
    """A path that reads the table as a stream, be it one Parquet file or a folder of part files.

    A plain path works for folders only, a glob for both.
    """
    return f"{tables_dir}/{table}.parque[t]"


def run_until_caught_up(writer, checkpoint: str):
    """Start ``writer`` with ``checkpoint`` and process everything available, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query

