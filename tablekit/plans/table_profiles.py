"""Profiles of tables: missing values, distinct values and range of every column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType, StructType

from tablekit.sources.files import read_table

#: The tables that arrive from outside and feed the other jobs.
RAW_TABLE_NAMES = [
    "shop_orders", "rating_lines", "point_lines", "weather_obs", "people", "authors", "books",
    "restaurant_flat", "restaurant_nested", "shipments", "county_population",
    "interaction_features", "interaction_labels",
]


def leaf_columns(schema: StructType, parents: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Path and type of every column; the fields of a struct take its place."""
    for field in schema.fields:
        path = (*parents, field.name)
        if isinstance(field.dataType, StructType):
            yield from leaf_columns(field.dataType, path)
        else:
            yield path, field.dataType


def _measure(column: F.Column, kind: DataType) -> F.Column:
    """What the range of a column is taken over: numbers themselves, the length of text, else nothing."""
    if isinstance(kind, (DoubleType, FloatType)):
        return F.when(~F.isnan(column), column)
    if isinstance(kind, NumericType):
        return column
    return F.length(column) if isinstance(kind, StringType) else F.lit(None).cast("double")


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct values, and the smallest and largest value.

    A field of a struct is a column named like ``supplier.city``, null where the struct is null. A
    list is one column, compared as a whole. The range of text is that of its length in code points;
    lists and other types have none. NaN counts as a value, but is outside the range.

    Columns of one type are read in one pass, as rows of a column's number and a value. Equal values
    are first counted in each task, which so holds single values in memory, not whole rows.
    """
    leaves = list(leaf_columns(table.schema))
    kinds: dict[str, list[int]] = {}
    for at, (_, kind) in enumerate(leaves):
        kinds.setdefault(kind.simpleString(), []).append(at)
    names = F.array(*[F.lit(".".join(path)) for path, _ in leaves])
    return reduce(DataFrame.unionByName, [_profile_kind(table, leaves, places) for places in kinds.values()]).select(
        F.get(names, "at").alias("column_name"), "n_rows", "n_null", "n_distinct", "least", "greatest"
    )


def _profile_kind(table: DataFrame, leaves: list[tuple[tuple[str, ...], DataType]], places: list[int]) -> DataFrame:
    """The profiles of the columns at these places, which have one type."""
    kind = leaves[places[0]][1]

    def rows(source: DataFrame, values: list[F.Column], count: int) -> DataFrame:
        pairs = [F.struct(F.lit(at).alias("at"), value.alias("value")) for at, value in zip(places, values)]
        return source.select(F.inline(F.array(*pairs))).withColumn("n", F.lit(count).cast("long"))

    columns = [F.col(".".join(f"`{part.replace('`', '``')}`" for part in leaves[at][0])) for at in places]
    # A null that counts as no row gives each column of an empty table its profile.
    none = rows(table.sparkSession.range(1), [F.lit(None).cast(kind)] * len(places), 0)
    counted = rows(table, columns, 1).groupBy("at", "value").agg(F.sum("n").alias("n")).unionByName(none)
    measure = _measure(F.col("value"), kind)
    return counted.groupBy("at").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.min(measure).cast("double").alias("least"),
        F.max(measure).cast("double").alias("greatest"),
    )


def profile_tables(spark: SparkSession, tables_dir: str, names: Sequence[str] = RAW_TABLE_NAMES) -> DataFrame:
    """The profiles of several tables, with the name of the table in front."""
    profiles = [
        profile_columns(read_table(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in names
    ]
    return reduce(DataFrame.unionByName, profiles)


def run_profile_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_tables(spark, tables_dir)
