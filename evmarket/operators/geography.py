"""Places on the map: distances, the nearest place of another set, places within reach, and map cells.

A place is a pair of latitude and longitude, and distances are great-circle distances on a sphere. Joins by
distance put places in cubes of the space that holds the sphere, where straight-line distance grows with
great-circle distance. Neighbouring cubes hold everything within a cube's width, so longitude 180 and the
poles need no case of their own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmarket.session import broadcast_if_small, stored

EARTH_RADIUS_KM = 6371.0
PLACE = ("latitude", "longitude")
CELL_DEGREES = 0.5
# Places that share a cube of the first search with the average place, and those that the fullest cube may hold.
CUBE_PLACES, FULLEST_CUBE = 8, 4096
_DIAMETER = 2.0
# Cubes of this width or more have keys of their own; narrower ones may share one.
_KEYED_WIDTH = 2e-6


def is_located() -> Column:
    """Latitude and longitude are given and on the map."""
    inside = lambda name, most: F.col(name).isNotNull() & ~F.isnan(name) & F.col(name).between(-most, most)
    return inside("latitude", 90.0) & inside("longitude", 180.0)


def with_point(df: DataFrame, name: str = "point") -> DataFrame:
    """Add the place as x, y and z on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return df.withColumn(name, F.struct(
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")))


def chord(a: Column, b: Column) -> Column:
    """Straight-line distance of two points of the unit sphere."""
    return F.sqrt(sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in "xyz"))


def chord_km(straight: Column) -> Column:
    """Great-circle distance in kilometres of a straight-line distance on the unit sphere."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(straight < _DIAMETER, straight / 2).when(straight.isNotNull(), 1.0))


def km_chord(km: float) -> float:
    """Straight-line distance on the unit sphere of a great-circle distance."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def cube(point: Column, width: float) -> Column:
    """The cube of the given width that holds a point."""
    return F.struct(*(F.floor(point[axis] / width).alias(axis) for axis in "xyz"))


def _key(cube: Column) -> Column:
    """One number for a cube, with 21 bits for each axis."""
    x, y, z = (cube[axis].bitwiseAND(F.lit((1 << 21) - 1)) for axis in "xyz")
    return F.shiftleft(x, 42).bitwiseOR(F.shiftleft(y, 21)).bitwiseOR(z)


def _with_cubes_around(df: DataFrame, own: Column, width: float, name: str) -> DataFrame:
    """A row for each of a cube and its 26 neighbours that the unit sphere runs through, with its key as ``name``."""
    steps = F.array(*(F.struct(*(F.lit(step).alias(axis) for axis, step in zip("xyz", (i, j, k))))
                      for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    near = F.struct(*((own[axis] + F.col("step")[axis]).alias(axis) for axis in "xyz"))
    ends = [(near[axis] * width, (near[axis] + 1) * width) for axis in "xyz"]
    inner = sum(F.pow(F.greatest(low, -high, F.lit(0.0)), 2) for low, high in ends)
    outer = sum(F.pow(F.greatest(-low, high), 2) for low, high in ends)
    return df.withColumn("step", F.explode(steps)).where((inner <= 1 + 1e-9) & (outer >= 1 - 1e-9)).withColumn(
        name, _key(near)).drop("step")


def _first_width(places: DataFrame) -> float:
    """The widest cube, in steps of two, that the average one of the distinct places shares with few others.

    A few crowded cubes do not make it narrower, as the many places elsewhere would then have cubes of their own.
    """
    count = F.col("count").cast("double")
    for i in range(1, 25):
        width = _DIAMETER / 2 ** i
        shared, most = places.groupBy(_key(cube(F.col("point"), width))).count().agg(
            F.try_divide(F.sum(count * count), F.sum(count)), F.max("count")).first()
        if most is None or shared <= CUBE_PLACES and most <= FULLEST_CUBE:
            break
    return width


def nearest_km(places: DataFrame, others: DataFrame) -> DataFrame:
    """(latitude, longitude, nearest_km): each distinct place of ``places`` and its distance to the nearest of ``others``.

    Null when there are no others. The search begins with cubes that hold few of the others. A place is settled
    once something lies within a cube's width, since nothing nearer can be outside the cubes around it; the rest
    go on with cubes four times as wide. The others are copied to the cubes around them in which places wait, so each
    place is sent once.
    """
    targets = with_point(stored(others.select(*PLACE).distinct(), "places"), "target")
    waiting = stored(places.select(*PLACE).distinct(), "places")
    settled = None
    width = _first_width(targets.withColumnRenamed("target", "point"))
    while True:
        here = with_point(waiting).withColumn("cube", cube(F.col("point"), width))
        around = _with_cubes_around(here.select("cube").distinct(), F.col("cube"), width, "near").select(
            _key(F.col("cube")).alias("key"), "near")
        near = around.join(targets.select(_key(cube(F.col("target"), width)).alias("near"), "target"), "near").select("key", "target")
        pairs = here.select(*PLACE, _key(F.col("cube")).alias("key")).join(near, "key", "left")
        tried = stored(with_point(pairs).groupBy("key", *PLACE).agg(
            F.min(chord(F.col("point"), F.col("target"))).alias("straight")).drop("key"), "places")
        last = width >= _DIAMETER
        done = tried if last else tried.where(F.col("straight") <= width)
        done = done.select(*PLACE, chord_km(F.col("straight")).alias("nearest_km"))
        settled = done if settled is None else settled.union(done)
        waiting = tried.where(F.col("straight").isNull() | (F.col("straight") > width)).drop("straight")
        if last or waiting.isEmpty():
            return settled
        width *= 4


def within_km(left: DataFrame, right: DataFrame, km: float) -> DataFrame:
    """Pairs of a row of ``left`` and one of ``right`` at most ``km`` apart, with ``km``, their distance.

    Both have a ``point``; their other columns must differ and are kept.
    """
    width = max(km_chord(km) * (1 + 1e-9), _KEYED_WIDTH)
    pairs = _with_cubes_around(left, cube(F.col("point"), width), width, "cube").join(
        right.withColumnRenamed("point", "target").withColumn("cube", _key(cube(F.col("target"), width))), "cube")
    return pairs.withColumn("km", chord_km(chord(F.col("point"), F.col("target")))).where(F.col("km") <= km).drop(
        "cube", "point", "target")


def map_cell(size: float = CELL_DEGREES) -> list[Column]:
    """lat_cell and lon_cell: degrees divided by ``size``, rounded down."""
    return [F.floor(F.col(name) / size).cast("int").alias(cell) for name, cell in zip(PLACE, ("lat_cell", "lon_cell"))]


def cells_by_state(located: DataFrame, states: DataFrame, size: float = CELL_DEGREES) -> DataFrame:
    """Every map cell of each state's extent: state, lat_cell, lon_cell, stations and all_stations.

    ``located`` has state and place, one row per station row; ``states`` the state names to map. A state's extent
    runs from its smallest to its largest cell both ways. Cells without stations are part of it; all_stations also
    counts other states' rows, so 0 marks an unserved cell.
    """
    counts = stored(located.select("state", *map_cell(size)).groupBy("state", "lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("stations")), "cells")
    extent = counts.join(broadcast_if_small(states.select("state").distinct()), "state", "left_semi").groupBy("state").agg(
        *(f(c).alias(f"{f.__name__}_{c}") for c in ("lat_cell", "lon_cell") for f in (F.min, F.max)))
    lattice = extent.select("state", F.explode(F.sequence("min_lat_cell", "max_lat_cell")).alias("lat_cell"),
                            "min_lon_cell", "max_lon_cell").select(
        "state", "lat_cell", F.explode(F.sequence("min_lon_cell", "max_lon_cell")).alias("lon_cell"))
    everyone = counts.groupBy("lat_cell", "lon_cell").agg(F.sum("stations").alias("all_stations"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return lattice.join(counts, ["state", "lat_cell", "lon_cell"], "left").join(
        everyone, ["lat_cell", "lon_cell"], "left").select("state", "lat_cell", "lon_cell", zero("stations"), zero("all_stations"))


def best_sites(places: DataFrame, km: float, k: int) -> DataFrame:
    """Up to ``k`` of the distinct ``places``, one after another, each covering most places not covered so far.

    A site covers the places at most ``km`` away, itself included; ties go to the smallest latitude, then longitude.
    Columns: position, latitude, longitude, new_places and covered_places. What a site newly covers lies near it,
    so each step compares only places around the site to lower their gains.
    """
    spark = places.sparkSession
    points = stored(with_point(places.select(*PLACE).distinct()), "sites")
    gains = within_km(points, points.select("point"), km).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("gain"))
    state = stored(points.join(gains, list(PLACE)).withColumn("covered", F.lit(False)), "sites")
    chosen, total = [], 0
    while len(chosen) < k:
        best = state.orderBy(F.col("gain").desc(), *PLACE).limit(1).collect()
        if not best or not best[0].gain:
            break
        total += best[0].gain
        chosen.append((len(chosen) + 1, best[0].latitude, best[0].longitude, best[0].gain, total))
        if len(chosen) < k:
            site = F.struct(*(F.lit(best[0].point[axis]).alias(axis) for axis in "xyz"))
            distance = chord_km(chord(F.col("point"), site))
            near = state.where(distance <= 2 * km + 1)
            lost = within_km(near.select(*PLACE, "point"), near.where(~F.col("covered") & (distance <= km)).select("point"), km)
            lost = lost.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("lost"))
            state = stored(state.join(lost, list(PLACE), "left").select(
                *PLACE, "point", (F.col("gain") - F.coalesce("lost", F.lit(0))).alias("gain"),
                (F.col("covered") | (distance <= km)).alias("covered")), "sites")
    return spark.createDataFrame(
        chosen, "position int, latitude double, longitude double, new_places long, covered_places long")
