"""Renames, schema conforming and unions in single projections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str):
    """A column reference that takes dots and other characters in ``name`` literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in one projection, so swaps work and absent names are ignored."""
    return df.select(*[quoted(c).alias(mapping.get(c, c)) for c in df.columns])


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by literal name (dots and hyphens included); absent names are ignored."""
    gone = set(names)
    return df.select(*[quoted(c) for c in df.columns if c not in gone])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in its order, cast to its types; missing columns become null."""
    present = set(df.columns)
    return df.select(
        *[
            (quoted(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def union_conformed(schema: StructType, *frames: DataFrame) -> DataFrame:
    """Append tables by column name after casting each to ``schema``; duplicates are kept."""
    if not frames:
        raise ValueError("at least one DataFrame is needed")
    result = conform(frames[0], schema)
    for frame in frames[1:]:
        result = result.unionByName(conform(frame, schema))
    return result
