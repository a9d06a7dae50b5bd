"""Matching of cars between listings that write their names differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmarket.functions.missing import strip_ws
from evmarket.functions.text import text_key
from evmarket.session import stored

RUN = 3  # characters
THRESHOLD = 0.6


def car_keys(listing: DataFrame) -> DataFrame:
    """(car): the distinct cars of a listing, each the matching key of its manufacturer and then of its model.

    A model that repeats its manufacturer in front loses that prefix. Missing names count as empty text; rows
    without a model are left out.
    """
    names = listing.select(*(strip_ws(F.coalesce(c, F.lit(""))).alias(c) for c in ("manufacturer", "model"))).distinct()
    rest = F.substring("model", F.length("manufacturer") + 1, F.length("model"))
    prefixed = F.startswith(F.upper("model"), F.upper("manufacturer")) & rest.rlike(r"(?U)^[\s\x1c-\x1f]")
    keys = names.select(text_key("manufacturer").alias("maker"), text_key(F.when(prefixed, rest).otherwise(F.col("model"))).alias("name"))
    return keys.where("name != ''").select(F.concat("maker", "name").alias("car")).distinct()


def character_runs(text: Column) -> Column:
    """The distinct runs of RUN characters in a text; a shorter text is its own only run."""
    starts = F.sequence(F.lit(1), F.length(text) - RUN + 1)
    return F.when(F.length(text) < RUN, F.array(text)).otherwise(
        F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, RUN))))


def most_similar(cars: DataFrame, others: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(car, grid_car, similarity): each car with the most similar one of ``others``, null if none reaches ``threshold``.

    Similarity is the share of common runs among all runs of both names; ties go to the smallest name. Two names
    that reach the threshold share one of their rarest runs, as many as each could lack and one more. Only names
    that meet in such a run are compared, so the runs of a common brand bring no pairs together.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    names = stored(cars.select("car", F.lit(True).alias("ours")).union(others.select("car", F.lit(False))).select(
        "car", "ours", character_runs(F.col("car")).alias("runs")), "cars")
    single = names.select("car", "ours", "runs", F.explode("runs").alias("run"))
    counts = single.groupBy("run").agg(F.count(F.lit(1)).alias("names"))
    # The margin keeps a product such as 0.6 * 15 from being rounded up past the whole number it stands for.
    needed = F.ceil(F.size("runs") * F.lit(threshold) - 1e-9).cast("int")
    rarest = single.join(counts, "run").groupBy("car", "ours").agg(
        F.first("runs").alias("runs"), F.sort_array(F.collect_list(F.struct("names", "run"))).alias("by_count")).select(
        "car", "ours", "runs", F.explode(F.slice("by_count", F.lit(1), F.size("runs") - needed + 1)["run"]).alias("run"))
    rarest = stored(rarest, "cars")
    left = rarest.where("ours").select("run", "car", "runs")
    right = rarest.where("NOT ours").select("run", F.col("car").alias("grid_car"), F.col("runs").alias("grid_runs"))
    shared = F.size(F.array_intersect("runs", "grid_runs"))
    pairs = left.join(right, "run").where(
        F.least(F.size("runs"), F.size("grid_runs")) >= F.greatest(F.size("runs"), F.size("grid_runs")) * F.lit(threshold) - 1e-9)
    scored = pairs.select("car", "grid_car", (shared / (F.size("runs") + F.size("grid_runs") - shared)).alias("similarity"))
    best = scored.where(F.col("similarity") >= threshold).groupBy("car").agg(
        F.min(F.struct((-F.col("similarity")).alias("away"), "grid_car")).alias("best"))
    return names.where("ours").select("car").join(best, "car", "left").select(
        "car", "best.grid_car", (-F.col("best.away")).alias("similarity"))
