"""Two restaurant feeds, one flat and one nested, mapped onto one shared schema and merged.

Every mapping is a single projection over its source, so Catalyst prunes the nested feed's
unused struct fields at the Parquet scan and the union plans as two narrow branches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tablekit.functions.text import piece, plain_decimal, strip_space
from tablekit.operators.partitions import partition_profile, spread_rows
from tablekit.operators.reshape import union_conformed
from tablekit.sources.files import read_table

TEXT_COLUMNS = [
    "datasetId", "name", "address1", "address2", "city", "state", "zip", "tel",
    "dateStart", "dateEnd", "type",
]

# The shared restaurant schema both feeds conform to before they are appended.
RESTAURANT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in TEXT_COLUMNS]
    + [
        StructField("geoX", DoubleType()),
        StructField("geoY", DoubleType()),
        StructField("county", StringType()),
        StructField("id", StringType()),
    ]
)


def read_flat_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "restaurant_flat")


def read_nested_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "restaurant_nested")


def _composite_id(county: str) -> F.Column:
    # state_county_datasetId; null when any part is null.
    return F.concat(F.col("state"), F.lit("_"), F.lit(county), F.lit("_"), F.col("datasetId"))


def normalize_flat(flat: DataFrame, county: str = "Wake") -> DataFrame:
    """The flat feed in the shared column names, all text copied unchanged; coordinates stay text."""
    mapped = flat.select(
        F.col("HSISID").alias("datasetId"),
        F.col("NAME").alias("name"),
        F.col("ADDRESS1").alias("address1"),
        F.col("ADDRESS2").alias("address2"),
        F.col("CITY").alias("city"),
        F.col("STATE").alias("state"),
        F.col("POSTALCODE").alias("zip"),
        F.col("PHONENUMBER").alias("tel"),
        F.col("RESTAURANTOPENDATE").alias("dateStart"),
        F.lit(None).cast("string").alias("dateEnd"),
        F.col("FACILITYTYPE").alias("type"),
        F.col("X").alias("geoX"),
        F.col("Y").alias("geoY"),
        F.lit(county).alias("county"),
    )
    return mapped.withColumn("id", _composite_id(county))


def normalize_nested(nested: DataFrame, county: str = "Durham") -> DataFrame:
    """The nested feed in the shared column names.

    ``type`` is the second `` - `` piece of the type description (null without a separator);
    ``geoX``/``geoY`` are elements 0 and 1 of the location list (null when missing or short).
    """
    f = F.col("fields")
    mapped = nested.select(
        f["id"].alias("datasetId"),
        f["premise_name"].alias("name"),
        f["premise_address1"].alias("address1"),
        f["premise_address2"].alias("address2"),
        f["premise_city"].alias("city"),
        f["premise_state"].alias("state"),
        f["premise_zip"].alias("zip"),
        f["premise_phone"].alias("tel"),
        f["opening_date"].alias("dateStart"),
        f["closing_date"].alias("dateEnd"),
        piece(f["type_description"], " - ", 1).alias("type"),
        F.get(f["geolocation"], 0).cast("double").alias("geoX"),
        F.get(f["geolocation"], 1).cast("double").alias("geoY"),
        F.lit(county).alias("county"),
    )
    return mapped.withColumn("id", _composite_id(county))


def conform_flat(flat_normalized: DataFrame) -> DataFrame:
    """Flat rows in the shared schema: coordinates that are not plain decimals become null."""
    return flat_normalized.withColumns(
        {"geoX": plain_decimal(F.col("geoX")), "geoY": plain_decimal(F.col("geoY"))}
    )


def merge_feeds(flat_normalized: DataFrame, nested_normalized: DataFrame) -> DataFrame:
    """Append both normalised feeds by column name after conforming each to the shared schema.
    No de-duplication: repeated rows and equal ids stay."""
    return union_conformed(RESTAURANT_SCHEMA, conform_flat(flat_normalized), nested_normalized)


def restaurant_counts_by_type(merged: DataFrame) -> DataFrame:
    return merged.groupBy("county", "type").agg(F.count(F.lit(1)).alias("n"))


def restaurants_by_city(merged: DataFrame) -> DataFrame:
    """Rows per county and city, cities compared without case or outer white space."""
    city_key = F.upper(strip_space(F.col("city")))
    return merged.groupBy("county", city_key.alias("city_key")).agg(F.count(F.lit(1)).alias("n"))


def drop_copies(feed: DataFrame, record_key: str) -> DataFrame:
    """One row per ``record_key``: rows sharing the key are copies of one record.

    Planned as a keyed de-duplication with a map-side partial step, so a record copied into a
    large share of the rows collapses within each task before the shuffle.
    """
    return feed.dropDuplicates([record_key])


def deduplicated_restaurants(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """The merged restaurant table with copied records removed from each feed first (flat
    feed by ``OBJECTID``, nested feed by ``recordid``)."""
    return merge_feeds(
        normalize_flat(drop_copies(flat, "OBJECTID")), normalize_nested(drop_copies(nested, "recordid"))
    )


def leading_date(text: F.Column) -> F.Column:
    """The date at the start of ``text``, as yyyy/MM/dd or yyyy-MM-dd; null if there is no valid one."""
    found = F.regexp_extract(text, r"^[0-9]{4}(?:/[0-9]{2}/|-[0-9]{2}-)[0-9]{2}", 0)
    return F.translate(found, "/", "-").try_cast("date")


def restaurants_open_per_year(merged: DataFrame) -> DataFrame:
    """Restaurants opened, closed and still open per county and year, gaps between years filled.

    Restaurants without an opening date do not count, and neither does a closing date before it.
    """
    dated = merged.select("county", leading_date(F.col("dateStart")).alias("start"), leading_date(F.col("dateEnd")).alias("end"))
    dated = dated.where(F.col("start").isNotNull())
    closed = F.when(F.col("end") >= F.col("start"), F.struct(F.year("end").alias("year"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    opened = F.struct(F.year("start").alias("year"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    events = dated.select("county", F.inline(F.array_compact(F.array(opened, closed))))
    years = events.groupBy("county", "year").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    # From here on there is one row per county and year.
    span = years.groupBy("county").agg(F.sequence(F.min("year"), F.max("year")).alias("years"))
    every = span.select("county", F.explode("years").alias("year")).join(years, ["county", "year"], "left")
    so_far = Window.partitionBy("county").orderBy("year")
    return every.fillna(0, ["opened", "closed"]).withColumn(
        "open_at_end", F.sum(F.col("opened") - F.col("closed")).over(so_far)
    )


def restaurant_partition_profile(merged: DataFrame, partitions: int = 4) -> DataFrame:
    """Rows per partition after spreading the merged feeds round-robin over ``partitions``."""
    return partition_profile(spread_rows(merged, partitions))


def run_normalize_flat_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_flat(read_flat_feed(spark, tables_dir))


def run_normalize_nested_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_nested(read_nested_feed(spark, tables_dir))


def run_merge_restaurant_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_feeds(
        normalize_flat(read_flat_feed(spark, tables_dir)),
        normalize_nested(read_nested_feed(spark, tables_dir)),
    )


def run_restaurant_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurant_counts_by_type(run_merge_restaurant_feeds(spark, tables_dir))


def run_restaurants_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurants_by_city(run_merge_restaurant_feeds(spark, tables_dir))


def run_deduplicated_restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicated_restaurants(read_flat_feed(spark, tables_dir), read_nested_feed(spark, tables_dir))


def run_restaurants_open_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restaurants_open_per_year(run_deduplicated_restaurants(spark, tables_dir))


def run_restaurant_partition_profile(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    return restaurant_partition_profile(run_merge_restaurant_feeds(spark, tables_dir), partitions)


NORMALIZE_FLAT_RESTAURANTS_SQL = """
SELECT HSISID AS datasetId, NAME AS name, ADDRESS1 AS address1, ADDRESS2 AS address2, CITY AS city,
       STATE AS state, POSTALCODE AS zip, PHONENUMBER AS tel, RESTAURANTOPENDATE AS dateStart,
       CAST(NULL AS VARCHAR) AS dateEnd, FACILITYTYPE AS type, X AS geoX, Y AS geoY,
       'Wake' AS county, STATE || '_' || 'Wake' || '_' || HSISID AS id
FROM restaurant_flat
"""

NORMALIZE_NESTED_RESTAURANTS_SQL = """
SELECT fields.id AS datasetId, fields.premise_name AS name, fields.premise_address1 AS address1,
       fields.premise_address2 AS address2, fields.premise_city AS city, fields.premise_state AS state,
       fields.premise_zip AS zip, fields.premise_phone AS tel, fields.opening_date AS dateStart,
       fields.closing_date AS dateEnd,
       string_split(fields.type_description, ' - ')[2] AS type,
       CAST(fields.geolocation[1] AS DOUBLE) AS geoX, CAST(fields.geolocation[2] AS DOUBLE) AS geoY,
       'Durham' AS county, fields.premise_state || '_' || 'Durham' || '_' || fields.id AS id
FROM restaurant_nested
"""

MERGE_RESTAURANT_FEEDS_SQL = f"""
SELECT datasetId, name, address1, address2, city, state, zip, tel, dateStart, dateEnd, type,
       CASE WHEN regexp_full_match(geoX, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(geoX AS DOUBLE) END AS geoX,
       CASE WHEN regexp_full_match(geoY, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(geoY AS DOUBLE) END AS geoY,
       county, id
FROM ({NORMALIZE_FLAT_RESTAURANTS_SQL})
UNION ALL
SELECT * FROM ({NORMALIZE_NESTED_RESTAURANTS_SQL})
"""

DEDUPLICATED_RESTAURANTS_SQL = (
    MERGE_RESTAURANT_FEEDS_SQL.replace(
        "FROM restaurant_flat", "FROM (SELECT DISTINCT ON (OBJECTID) * FROM restaurant_flat)"
    ).replace("FROM restaurant_nested", "FROM (SELECT DISTINCT ON (recordid) * FROM restaurant_nested)")
)

RESTAURANTS_OPEN_PER_YEAR_SQL = f"""
WITH d AS (
  SELECT county,
         TRY_CAST(replace(regexp_extract(dateStart, '^[0-9]{{4}}(/[0-9]{{2}}/|-[0-9]{{2}}-)[0-9]{{2}}'), '/', '-') AS DATE) AS s,
         TRY_CAST(replace(regexp_extract(dateEnd, '^[0-9]{{4}}(/[0-9]{{2}}/|-[0-9]{{2}}-)[0-9]{{2}}'), '/', '-') AS DATE) AS e
  FROM ({DEDUPLICATED_RESTAURANTS_SQL})
), v AS (
  SELECT county, year(s) AS year, 1 AS o, 0 AS c FROM d WHERE s IS NOT NULL
  UNION ALL SELECT county, year(e), 0, 1 FROM d WHERE e >= s
), y AS (
  SELECT county, unnest(range(MIN(year), MAX(year) + 1)) AS year FROM v GROUP BY county
)
SELECT county, CAST(y.year AS INTEGER) AS year, CAST(COALESCE(SUM(o), 0) AS BIGINT) AS opened,
       CAST(COALESCE(SUM(c), 0) AS BIGINT) AS closed,
       CAST(SUM(COALESCE(SUM(o), 0) - COALESCE(SUM(c), 0)) OVER (PARTITION BY county ORDER BY y.year) AS BIGINT) AS open_at_end
FROM y LEFT JOIN v USING (county, year) GROUP BY county, y.year
"""

RESTAURANT_COUNTS_BY_TYPE_SQL = f"""
SELECT county, type, COUNT(*) AS n FROM ({MERGE_RESTAURANT_FEEDS_SQL}) GROUP BY county, type
"""

RESTAURANTS_BY_CITY_SQL = f"""
SELECT county, upper(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city_key, COUNT(*) AS n
FROM ({MERGE_RESTAURANT_FEEDS_SQL}) GROUP BY 1, 2
"""
