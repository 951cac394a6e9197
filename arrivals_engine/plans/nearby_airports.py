"""The nearest open airports of every airport.

Airports become points on a unit sphere in a grid of cubes, so neighbours are
found across the date line and the poles like anywhere else.  All points within
one cube's side of an airport lie in its cube or one next to it.  An airport is
settled once its neighbours lie that close; the others go on with larger cubes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivals_engine.plans.codes import parse_airport_coordinates
from arrivals_engine.sources import read_airport_codes
from arrivals_engine.workspace import checkpointed

EARTH_RADIUS_KM = 6371.0
GROWTH = 4  # each grid's cubes are this many times as wide as the last one's

_AXES = ["cx", "cy", "cz"]


def _half_chord_squared(lat: Column, lon: Column, near_lat: Column, near_lon: Column) -> Column:
    """Haversine of the angle between two places, exact for close ones too."""
    dlat, dlon = F.radians(near_lat - lat), F.radians(near_lon - lon)
    across = F.cos(F.radians(lat)) * F.cos(F.radians(near_lat)) * F.pow(F.sin(dlon / 2), 2)
    return F.least(F.lit(1.0), F.pow(F.sin(dlat / 2), 2) + across)


def _cube(side: float) -> list[Column]:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(c / side).cast("int").alias(axis) for c, axis in zip(point, _AXES)]


def nearest_open_airports(airports: DataFrame, k: int = 5, first_side: float = 0.01) -> DataFrame:
    """The ``k`` nearest airports that are not closed, for every airport with
    valid coordinates: ``ident``, ``rank``, ``near_ident``, ``distance_km``.

    Equal distances go by ``near_ident``.  ``first_side`` is the side of the first
    cubes in earth radii; it changes the work, never the result.
    """
    places = parse_airport_coordinates(airports).where("valid").select("ident", "latitude", "longitude")
    types = airports.select("ident", "type")
    places = checkpointed(places.join(types, "ident"))
    is_open = places.where(F.col("type") != "closed").select("ident", "latitude", "longitude")
    near = is_open.withColumnsRenamed({"ident": "near_ident", "latitude": "near_lat", "longitude": "near_lon"})
    in_order = Window.partitionBy("ident").orderBy("_h", "near_ident")
    pending, settled, side = places.drop("type"), [], first_side
    while True:
        around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
        cubes = pending.select("*", *_cube(side))
        for axis in _AXES:
            cubes = cubes.withColumn("_step", around).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        targets = is_open.select(F.col("ident").alias("near_ident"), *_cube(side)).join(near, "near_ident")
        found = (
            cubes.join(targets, _AXES)
            .where("ident <> near_ident")
            .select("ident", "near_ident", _half_chord_squared(*map(F.col, ("latitude", "longitude", "near_lat", "near_lon"))).alias("_h"))
            .withColumn("rank", F.row_number().over(in_order))
            .where(F.col("rank") <= k)
        )
        everything = side >= 2  # no two points of the sphere lie further apart
        if not everything:
            sure = found.where((F.col("rank") == k) & (2 * F.sqrt("_h") < side)).select("ident")
            found = found.join(sure, "ident", "left_semi")
        settled.append(checkpointed(found))
        if everything:
            break
        pending = checkpointed(pending.join(settled[-1].select("ident").distinct(), "ident", "left_anti"))
        if pending.isEmpty():
            break
        side *= GROWTH
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt("_h"))
    return reduce(lambda a, b: a.unionByName(b), settled).select("ident", "rank", "near_ident", distance.alias("distance_km"))


def run_nearest_open_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every airport, the five nearest open airports."""
    return nearest_open_airports(read_airport_codes(spark, source_dir))
