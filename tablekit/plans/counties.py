"""County population estimates: growth per county, rankings, state totals and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import piece
from tablekit.operators.ranking import top_k
from tablekit.operators.sampling import keyed_sample
from tablekit.sources.files import read_table

GROWTH_COLUMNS = ["stateId", "countyId", "state", "county", "diff", "growth"]


def read_county_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "county_population")


def county_growth(population: DataFrame, keep_key: bool = False) -> DataFrame:
    """Split each area code and label; ``diff`` is the first estimate minus the census and
    ``growth`` the last estimate minus the first, in 64-bit arithmetic.

    ``geo_id`` is state code x 1000 + county code. The label ``county, state`` is split on
    ``", "``; without that separator the state is null.
    """
    geo_id = F.col("geo_id").cast("long")
    first = F.col("respop72010").cast("long")
    columns = [
        F.expr("CAST(CAST(geo_id AS BIGINT) div 1000 AS INT)").alias("stateId"),
        (geo_id % 1000).cast("int").alias("countyId"),
        piece(F.col("geo_label"), ", ", 1).alias("state"),
        piece(F.col("geo_label"), ", ", 0).alias("county"),
        (first - F.col("rescen42010").cast("long")).alias("diff"),
        (F.col("respop72017").cast("long") - first).alias("growth"),
    ]
    if keep_key:
        columns.insert(0, geo_id.alias("geo_id"))
    return population.select(*columns)


def county_growth_top5(growth: DataFrame, k: int = 5) -> DataFrame:
    order = [F.desc_nulls_last("growth"), F.asc("stateId"), F.asc("countyId")]
    return top_k(growth, order, k)


def county_loss_bottom5(growth: DataFrame, k: int = 5) -> DataFrame:
    order = [F.asc_nulls_first("growth"), F.asc("stateId"), F.asc("countyId")]
    return top_k(growth, order, k)


def growth_by_state(growth: DataFrame) -> DataFrame:
    """Counties, total growth and total difference per state code."""
    return growth.groupBy("stateId").agg(
        F.min("state").alias("state"),
        F.count(F.lit(1)).alias("n_counties"),
        F.sum("growth").alias("total_growth"),
        F.sum("diff").alias("total_diff"),
    )


def sample_county_rows(population: DataFrame, fraction: float = 0.01, seed: int | str = 0) -> DataFrame:
    """A keyed sample of growth rows on ``geo_id``: the same rows for any partitioning."""
    return keyed_sample(county_growth(population, keep_key=True), "geo_id", fraction, seed)


def run_county_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county_growth(read_county_population(spark, tables_dir))


def run_county_growth_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county_growth_top5(run_county_growth(spark, tables_dir))


def run_county_loss_bottom5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return county_loss_bottom5(run_county_growth(spark, tables_dir))


def run_growth_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return growth_by_state(run_county_growth(spark, tables_dir))


def run_sample_county_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_county_rows(read_county_population(spark, tables_dir))


COUNTY_GROWTH_SQL = """
SELECT CAST(geo_id // 1000 AS INTEGER) AS stateId,
       CAST(geo_id % 1000 AS INTEGER) AS countyId,
       string_split(geo_label, ', ')[2] AS state,
       string_split(geo_label, ', ')[1] AS county,
       respop72010 - rescen42010 AS diff,
       respop72017 - respop72010 AS growth
FROM county_population
"""

COUNTY_GROWTH_TOP5_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY growth DESC NULLS LAST, stateId, countyId) AS INTEGER) AS rank, *
FROM ({COUNTY_GROWTH_SQL}) ORDER BY growth DESC NULLS LAST, stateId, countyId LIMIT 5
"""

COUNTY_LOSS_BOTTOM5_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY growth ASC NULLS FIRST, stateId, countyId) AS INTEGER) AS rank, *
FROM ({COUNTY_GROWTH_SQL}) ORDER BY growth ASC NULLS FIRST, stateId, countyId LIMIT 5
"""

GROWTH_BY_STATE_SQL = f"""
SELECT stateId, MIN(state) AS state, COUNT(*) AS n_counties,
       CAST(SUM(growth) AS BIGINT) AS total_growth, CAST(SUM(diff) AS BIGINT) AS total_diff
FROM ({COUNTY_GROWTH_SQL}) GROUP BY stateId
"""

SAMPLE_COUNTY_ROWS_SQL = """
SELECT geo_id,
       CAST(geo_id // 1000 AS INTEGER) AS stateId,
       CAST(geo_id % 1000 AS INTEGER) AS countyId,
       string_split(geo_label, ', ')[2] AS state,
       string_split(geo_label, ', ')[1] AS county,
       respop72010 - rescen42010 AS diff,
       respop72017 - respop72010 AS growth
FROM county_population
WHERE CAST(('0x' || substr(md5('0:' || CAST(geo_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.01
"""
