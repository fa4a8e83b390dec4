"""The nearest restaurant of the same type, against all pairs, also on places made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from tablekit.plans import nearest_restaurants as nearest
from tests.oracle import assert_matches_sql

SCHEMA = "county string, record_id string, type string, latitude double, longitude double"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distances_match_all_pairs(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found = nearest.run_nearest_restaurant(spark, tables)
    distances = found.select("county", "record_id", "type", "distance_km")
    assert_matches_sql(distances, tables, nearest.NEAREST_DISTANCES_SQL, rel=1e-6)


def _check(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    a, b = table.alias("a"), table.alias("b")
    other = (F.col("a.type") == F.col("b.type")) & (F.col("a.record_id") != F.col("b.record_id"))
    here, there = (F.struct(f"{t}.latitude", f"{t}.longitude") for t in "ab")
    km = nearest.distance_km(here, there)
    pairs = {(r[0], r[1]): r[2] for r in a.join(b, other).select("a.record_id", "b.record_id", km).collect()}
    found = nearest.nearest_restaurants(table).collect()
    assert sorted(r.record_id for r in found) == sorted(r[1] for r in rows)
    for r in found:
        distances = [d for (one, _), d in pairs.items() if one == r.record_id]
        if not distances:
            assert (r.nearest_county, r.nearest_record_id, r.distance_km) == (None, None, None)
        else:
            assert r.distance_km == pytest.approx(min(distances), rel=1e-9, abs=1e-8)
            assert pairs[r.record_id, r.nearest_record_id] == pytest.approx(r.distance_km, abs=1e-12)


def test_places_all_over_the_earth(spark):
    draw = random.Random(5)
    rows = [("c", f"far{i}", "a", draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(60)]
    rows += [("c", f"town{i}", "a", 35.9 + draw.gauss(0, 0.01), -78.9 + draw.gauss(0, 0.01)) for i in range(120)]
    rows += [("c", f"same{i}", "a", 35.9, -78.9) for i in range(5)]
    # Across the date line, at the poles, on opposite sides of the earth, and alone.
    rows += [("c", "west", "b", 0.0, 180.0), ("c", "east", "b", 0.0, -180.0), ("c", "near", "b", 0.0, 179.9)]
    rows += [("c", "pole1", "c", 90.0, 10.0), ("c", "pole2", "c", 90.0, -120.0), ("c", "south", "c", -90.0, 0.0)]
    rows += [("c", "here", "d", 10.0, 20.0), ("c", "opposite", "d", -10.0, -160.0), ("c", "alone", "e", 1.0, 1.0)]
    _check(spark, rows)


def test_crowded_places_and_no_rows(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PLACES_PER_CELL", 4)
    draw = random.Random(6)
    _check(spark, [("c", str(i), "a", 10 + draw.random() * 1e-4, 20 + draw.random() * 1e-4) for i in range(80)])
    assert nearest.nearest_restaurants(spark.createDataFrame([], SCHEMA)).count() == 0
