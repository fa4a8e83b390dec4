"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    columns = []
    for name, kind in zip(rel.columns, rel.types):
        quoted = '"' + name.replace('"', '""') + '"'
        # Dates travel as ISO text: year 0 and earlier have no Python date.
        columns.append(f"strftime({quoted}, '%Y-%m-%d') AS {quoted}" if str(kind) == "DATE" else quoted)
    return rel.project(", ".join(columns)).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if value is pd.NaT:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, (int,)) and not isinstance(v, bool):
            return (1, f"{float(v):.6e}")
        return (2, repr(v))

    return tuple(key(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return str(a) == str(b)


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def spark_frame(result) -> pd.DataFrame:
    from pyspark.sql import functions as F
    from pyspark.sql.types import DateType

    columns = [
        F.col(f"`{f.name}`").cast("string").alias(f.name) if isinstance(f.dataType, DateType) else F.col(f"`{f.name}`")
        for f in result.schema.fields
    ]
    return result.select(*columns).toPandas()


def assert_same_rows(result, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_frame(result) if hasattr(result, "toPandas") else result
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted(rows_of(got), key=_sort_key)
    b = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"{x} != {y}"


def assert_matches_sql(result, tables_dir: str, sql: str, rel: float = 1e-9) -> None:
    assert_same_rows(result, duckdb_frame(tables_dir, sql), rel)
