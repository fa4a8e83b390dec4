"""Column profiles against counts in plain Python, on the stored tables and on rows made up for the test."""

import math
import os

import pyarrow.parquet as pq
import pytest

from tablekit.plans import table_profiles


def _leaves(name, values, kind):
    if str(kind).startswith("struct"):
        for field in kind:
            inner = [None if v is None else v[field.name] for v in values]
            yield from _leaves(f"{name}.{field.name}", inner, field.type)
    else:
        yield name, values


def _profile(values):
    present = [v for v in values if v is not None]
    same = {"nan" if isinstance(v, float) and math.isnan(v) else repr(v) if isinstance(v, list) else v for v in present}
    sizes = [len(v) if isinstance(v, str) else v for v in present if not isinstance(v, list) and v == v]
    return len(values), len(values) - len(present), len(same), min(sizes, default=None), max(sizes, default=None)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stored_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    expected = {}
    for table_name in table_profiles.RAW_TABLE_NAMES:
        table = pq.read_table(os.path.join(tables, f"{table_name}.parquet"))
        for field in table.schema:
            for name, values in _leaves(field.name, table[field.name].to_pylist(), field.type):
                expected[table_name, name] = _profile(values)
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in table_profiles.run_profile_raw_tables(spark, tables).collect()}
    assert found == expected


def test_odd_values(spark):
    rows = [
        (0.0, "é😀", [1.0, None], (None, "x"), True, 1), (-0.0, "e", [1.0], None, None, 1),
        (float("nan"), "", [], (2, "X"), True, 2), (float("nan"), None, None, (2, "x "), False, None),
    ]
    schema = "`a.b` double, text string, list array<double>, s struct<n: int, `t``t`: string>, flag boolean, A int"
    table = spark.createDataFrame(rows, schema)
    found = {r.column_name: tuple(r)[1:] for r in table_profiles.profile_columns(table).collect()}
    assert found == {
        "a.b": (4, 0, 2, 0.0, 0.0), "text": (4, 1, 3, 0.0, 2.0), "list": (4, 1, 3, None, None),
        "s.n": (4, 2, 1, 2.0, 2.0), "s.t`t": (4, 1, 3, 1.0, 2.0), "flag": (4, 1, 2, None, None), "A": (4, 1, 2, 1.0, 2.0),
    }
    none = table_profiles.profile_columns(table.limit(0)).collect()
    assert {tuple(r)[1:] for r in none} == {(0, 0, 0, None, None)}


def test_tasks_hold_single_values(spark):
    """Distinct values are counted without a copy of every row for each of its columns."""
    table = spark.range(10).selectExpr("id", "id % 3 AS third", "string(id) AS text", "string(id % 2) AS half")
    profile = table_profiles.profile_columns(table)
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert {r.column_name: r.n_distinct for r in profile.collect()} == {"id": 10, "third": 3, "text": 10, "half": 2}
