"""For every restaurant, the nearest other one of the same type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import piece, plain_decimal
from tablekit.plans.restaurants import drop_copies, read_flat_feed, read_nested_feed
from tablekit.session import stored

EARTH_RADIUS_KM = 6371.0

#: Places are points in space, counted in micrometres. Those that round to one point are one place.
PLACE = ["type", "px", "py", "pz"]
MICROMETRES_PER_KM = 1e9

#: The first search reaches 2^34 micrometres, or 17 km, at most; each further one looks four times as far.
FIRST_REACH = 34
REACH_STEP = 2

#: A cell of the first search holds at most this many places; the first reach shrinks until it does.
PLACES_PER_CELL = 128


def located_restaurants(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """The restaurants of both feeds that have a type and a valid position, copied records once."""
    f = F.col("fields")
    wake = drop_copies(flat.select("OBJECTID", "FACILITYTYPE", "X", "Y"), "OBJECTID").select(
        F.lit("Wake").alias("county"),
        F.col("OBJECTID").alias("record_id"),
        F.col("FACILITYTYPE").alias("type"),
        plain_decimal(F.col("Y")).alias("latitude"),
        plain_decimal(F.col("X")).alias("longitude"),
    )
    durham = drop_copies(nested.select("recordid", "fields"), "recordid").select(
        F.lit("Durham").alias("county"),
        F.col("recordid").alias("record_id"),
        piece(f["type_description"], " - ", 1).alias("type"),
        F.get(f["geolocation"], 0).cast("double").alias("latitude"),
        F.get(f["geolocation"], 1).cast("double").alias("longitude"),
    )
    valid = F.col("type").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return wake.unionByName(durham).where(valid)


def distance_km(a: F.Column, b: F.Column) -> F.Column:
    """Great-circle distance between two structs with ``latitude`` and ``longitude`` in degrees."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    north = F.sin((lat_b - lat_a) / 2)
    east = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    h = north * north + F.cos(lat_a) * F.cos(lat_b) * east * east
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def _with_place(restaurants: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    scale = EARTH_RADIUS_KM * MICROMETRES_PER_KM
    axes = {"px": F.cos(lat) * F.cos(lon), "py": F.cos(lat) * F.sin(lon), "pz": F.sin(lat)}
    return restaurants.withColumns({name: F.round(scale * value).cast("long") for name, value in axes.items()})


def _cells(reach: int) -> list[F.Column]:
    """The cell of each place, twice as wide as the reach of 2^reach micrometres."""
    return [F.shiftright(axis, reach + 1).alias(f"cell_{axis}") for axis in PLACE[1:]]


def _first_reach(places: DataFrame) -> int:
    """A first reach at which no cell is crowded, however densely the restaurants lie."""
    reach = FIRST_REACH
    while reach > 0:
        fullest = places.groupBy("type", *_cells(reach)).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= PLACES_PER_CELL:
            break
        reach = max(reach - REACH_STEP, 0)
    return reach


def _nearest_within(pending: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """For each pending place the nearest other one in the cells that its reach touches, if any."""
    width = 1 << reach
    near = pending.select(*PLACE, F.col("first").alias("here"))
    for axis in PLACE[1:]:
        touched = F.sequence(F.shiftright(F.col(axis) - width, reach + 1), F.shiftright(F.col(axis) + width, reach + 1))
        near = near.withColumn(f"cell_{axis}", F.explode(touched))
    cells = [f"cell_{axis}" for axis in PLACE[1:]]
    others = places.select("type", *_cells(reach), F.col("first").alias("there"))
    pairs = near.join(others, ["type", *cells]).where(F.col("here") != F.col("there"))
    found = F.min(F.struct(distance_km(F.col("here"), F.col("there")).alias("km"), F.col("there").alias("record")))
    return pending.join(pairs.groupBy(*PLACE).agg(found.alias("found")), PLACE, "left")


def nearest_restaurants(restaurants: DataFrame) -> DataFrame:
    """Each restaurant with the nearest other one of exactly equal type, and its distance in km.

    ``restaurants`` has one row per ``county`` and ``record_id``, with ``type``, ``latitude`` and
    ``longitude``. The nearest is null for the only restaurant of a type. Of several that are equally
    near, the first by county and record id is taken.

    Restaurants at one place are each other's nearest, so only places with a single one search. They
    look through the cells around them, and a find within reach is final. The others look four times
    as far in the next search. They have no neighbour within the reach so far, which means that they
    lie far apart: only a few search through the same cell, and the pairs grow with the
    restaurants, not with their square.
    """
    placed = stored(_with_place(restaurants), "restaurants")
    record = F.struct("county", "record_id", "latitude", "longitude")
    places = stored(placed.groupBy(*PLACE).agg(F.min(record).alias("first"), F.max(record).alias("last")), "places")
    shared = F.col("first") != F.col("last")
    several = places.groupBy("type").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("type")
    pending = places.where(~shared).join(several, "type").select(*PLACE, "first")

    finds = []
    reach = _first_reach(places)
    while not pending.isEmpty():
        searched = stored(_nearest_within(pending, places, reach), "nearest")
        final = F.coalesce(F.col("found.km") <= (1 << reach) / MICROMETRES_PER_KM, F.lit(False))
        finds.append(searched.where(final).select(*PLACE, F.col("found.record").alias("a"), F.col("found.record").alias("b")))
        pending = searched.where(~final).select(*PLACE, "first")
        reach += REACH_STEP

    finds.append(places.where(shared).select(*PLACE, F.col("first").alias("a"), F.col("last").alias("b")))
    nearest = F.when(F.col("a") == record, F.col("b")).otherwise(F.col("a"))
    matched = placed.join(reduce(DataFrame.unionByName, finds), PLACE, "left").withColumn("nearest", nearest)
    return matched.select(
        "county",
        "record_id",
        "type",
        F.col("nearest.county").alias("nearest_county"),
        F.col("nearest.record_id").alias("nearest_record_id"),
        distance_km(record, F.col("nearest")).alias("distance_km"),
    )


def run_nearest_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_restaurants(located_restaurants(read_flat_feed(spark, tables_dir), read_nested_feed(spark, tables_dir)))


# The distances alone, since several restaurants can be equally near. Compares all pairs of a type.
NEAREST_DISTANCES_SQL = r"""
WITH r AS (
  SELECT DISTINCT 'Wake' AS county, OBJECTID AS record_id, FACILITYTYPE AS type,
         CASE WHEN regexp_full_match(Y, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(Y AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(X, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(X AS DOUBLE) END AS lon
  FROM restaurant_flat
  UNION ALL
  SELECT DISTINCT 'Durham', recordid, string_split(fields.type_description, ' - ')[2],
         CAST(fields.geolocation[1] AS DOUBLE), CAST(fields.geolocation[2] AS DOUBLE)
  FROM restaurant_nested
), v AS (
  SELECT * FROM r WHERE type IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
)
SELECT a.county, a.record_id, a.type,
       MIN(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS distance_km
FROM v a LEFT JOIN v b ON a.type = b.type AND (a.county, a.record_id) <> (b.county, b.record_id)
GROUP BY ALL
"""
