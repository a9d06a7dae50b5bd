"""Networks of places that can reach each other in hops of limited length."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmarket.operators.geography import PLACE, chord, chord_km, cube, km_chord, within_km, with_point
from evmarket.session import stored

# A hop crosses this many cubes from corner to corner.
CUBES_PER_HOP = 2


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, top): each linked node other than the smallest of its group, with that smallest node.

    ``links`` are pairs (node, top) in any direction and number. Each round hangs the neighbours of every node on
    the smallest of them, first the larger ones and then the smaller ones, until each group is one star.
    """
    pairs = links.where(F.col("node") != F.col("top"))
    before = None
    while True:
        both = pairs.select("node", "top").union(pairs.select(F.col("top").alias("node"), F.col("node").alias("top")))
        least = both.groupBy("node").agg(F.least("node", F.min("top")).alias("least"))
        larger = both.join(least, "node").where(F.col("top") > F.col("node")).select(
            F.col("top").alias("node"), F.col("least").alias("top")).distinct()
        least = larger.groupBy("node").agg(F.min("top").alias("least"))
        smaller = larger.join(least, "node").select(F.inline(F.array(
            F.struct("node", F.col("least").alias("top")), F.struct(F.col("top").alias("node"), F.col("least").alias("top")))))
        pairs = stored(smaller.where(F.col("node") != F.col("top")).distinct(), "groups")
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "top"))).first()
        if now == before:
            return pairs
        before = now


def _grouped(df: DataFrame, groups: DataFrame, name: str, out: str) -> DataFrame:
    """Add ``out``, the smallest node of the group of ``name``; a node without links is its own."""
    tops = groups.select(F.col("node").alias(name), F.col("top").alias("__top"))
    return df.join(tops, name, "left").withColumn(out, F.coalesce("__top", name)).drop("__top")


def place_networks(places: DataFrame, km: float) -> DataFrame:
    """(latitude, longitude, network): the distinct ``places``, equal in ``network`` if joined by hops of at most ``km``.

    Places are put in cubes so small that a hop joins all places of one. A single place stands for each cube when
    cubes are linked, so a city with many places makes no more pairs than a village. Only cubes that are still in
    different networks and might have places within a hop of each other are then compared place by place.
    """
    if km <= 0:
        raise ValueError("a hop must be longer than 0 km")
    width = km_chord(km) / (CUBES_PER_HOP * math.sqrt(3))
    points = stored(with_point(places.select(*PLACE).distinct()).withColumn("cube", cube(F.col("point"), width)), "networks")
    ones = stored(points.groupBy("cube").agg(F.min(F.struct(*PLACE, "point")).alias("first")).select("cube", "first.point"), "networks")
    # Each place lies at most a cube's diagonal from the one that stands for it; the margin covers the bend of the sphere.
    reach = km * (1 + 2.1 / CUBES_PER_HOP)
    near = stored(within_km(ones.withColumnRenamed("cube", "node"), ones.withColumnRenamed("cube", "top"), reach).where(
        F.col("node") < F.col("top")), "networks")
    linked = near.where(F.col("km") <= km).select("node", "top")
    groups = connected_groups(linked)

    apart = _grouped(_grouped(near.where(F.col("km") > km), groups, "node", "one"), groups, "top", "other").where(
        F.col("one") != F.col("other"))
    from_, to = (points.select(F.col("cube").alias(name), F.col("point").alias(f"{name}_point")) for name in ("node", "top"))
    hops = apart.join(from_, "node").join(to, "top").where(
        chord_km(chord(F.col("node_point"), F.col("top_point"))) <= km)
    found = stored(hops.select(F.col("one").alias("node"), F.col("other").alias("top")).distinct(), "networks")
    groups = connected_groups(groups.union(found))
    return _grouped(points, groups, "cube", "network").select(*PLACE, "network")
