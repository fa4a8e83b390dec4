"""Person records: derived columns, a filter, a grouped count and a SQL view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.files import read_table


def read_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "people")


def explore_people(people: DataFrame) -> DataFrame:
    """Each record with ``age + 1`` and whether the age is above 21 (null for a missing age)."""
    age = F.col("age").cast("long")
    return people.select(
        "name", age.alias("age"), (age + 1).alias("age_plus_one"), (age > 21).alias("over_21")
    )


def people_count_by_age(people: DataFrame) -> DataFrame:
    """Records per age value; missing age is its own group."""
    return people.groupBy(F.col("age").cast("long").alias("age")).agg(F.count(F.lit(1)).alias("n"))


def people_over_21(people: DataFrame) -> DataFrame:
    """Records whose age is greater than 21; the filter is pushed into the scan."""
    return people.where(F.col("age") > 21).select("name", "age")


def people_sql_view(spark: SparkSession, people: DataFrame, view: str = "people") -> DataFrame:
    """All records selected in SQL from ``people`` registered as temporary view ``view``."""
    people.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}`")


def run_explore_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explore_people(read_people(spark, tables_dir))


def run_people_count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_count_by_age(read_people(spark, tables_dir))


def run_people_over_21(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_over_21(read_people(spark, tables_dir))


def run_people_sql_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people_sql_view(spark, read_people(spark, tables_dir))


EXPLORE_PEOPLE_SQL = """
SELECT name, age, age + 1 AS age_plus_one, age > 21 AS over_21 FROM people
"""

PEOPLE_COUNT_BY_AGE_SQL = """
SELECT age, COUNT(*) AS n FROM people GROUP BY age
"""

PEOPLE_OVER_21_SQL = """
SELECT name, age FROM people WHERE age > 21
"""

PEOPLE_SQL_VIEW_SQL = """
SELECT name, age FROM people
"""
