"""Jobs over the map of charging stations: gaps in the network, demand around them and the next sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.operators import cleaning, geography, history, networks, regions
from evmarket.operators.geography import PLACE
from evmarket.session import broadcast_if_small, stored
from evmarket.sources import tables as src

SITE_RADIUS_KM, SITES = 10.0, 10
DEMAND_RADIUS_KM = 100.0
HOP_KM = 50.0


def located_stations(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Prepared stations of one country that have a place on the map, with latitude and longitude."""
    rows = cleaning.prepare_stations(src.scan_stations(spark, root), src.scan_aliases(spark, root), keep=PLACE)
    return regions.country_filter(rows, code).where(geography.is_located())


def nearest_fast_charger(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Every slow station row with the distance to the nearest fast one, to find gaps in the fast network."""
    rows = located_stations(spark, root, code)
    slow, fast = rows.where("NOT is_fast_dc"), rows.where("is_fast_dc")
    distances = geography.nearest_km(slow, fast).withColumnRenamed("nearest_km", "nearest_fast_km")
    return slow.join(distances, list(PLACE)).select("id", "state", "city", *PLACE, "nearest_fast_km")


def next_fast_sites(spark: SparkSession, root: str, radius: float = SITE_RADIUS_KM, k: int = SITES, code: str = "BR") -> DataFrame:
    """Slow stations to upgrade next: those that serve most places without a fast charger within ``radius`` km."""
    rows = located_stations(spark, root, code)
    distances = geography.nearest_km(rows.where("NOT is_fast_dc"), rows.where("is_fast_dc"))
    unserved = distances.where(F.col("nearest_km").isNull() | (F.col("nearest_km") > radius))
    return geography.best_sites(unserved, radius, k)


def charging_deserts(spark: SparkSession, root: str, size: float = geography.CELL_DEGREES, code: str = "BR") -> DataFrame:
    """Stations per map cell over each state's extent, empty cells included, to find unserved areas."""
    states = src.scan_aliases(spark, root).where(F.col("state") != regions.UNKNOWN_STATE)
    return geography.cells_by_state(located_stations(spark, root, code), states, size)


def demand_heat_map(
    spark: SparkSession, root: str, size: float = geography.CELL_DEGREES, radius: float = DEMAND_RADIUS_KM, code: str = "BR",
) -> DataFrame:
    """Demand for charging per map cell: (lat_cell, lon_cell, heat).

    A state's vehicle sales of the latest complete year are spread evenly over its station rows. Each adds its share
    to every cell whose centre is nearer than ``radius`` km, less the farther away it is.
    """
    units = stored(history.units_by_state(
        cleaning.prepare_sales(src.scan_sales(spark, root)), src.scan_aliases(spark, root)), "demand")
    latest = units.join(F.broadcast(units.agg(F.max("year").alias("year"))), "year").select("state", "units")
    places = stored(located_stations(spark, root, code).groupBy("state", *PLACE).agg(F.count(F.lit(1)).alias("rows")), "demand")
    shares = places.groupBy("state").agg(F.sum("rows").alias("all_rows")).join(latest, "state").select(
        "state", (F.col("units") / F.col("all_rows")).alias("share"))
    points = stored(geography.with_point(places.join(broadcast_if_small(shares), "state").groupBy(*PLACE).agg(
        F.sum(F.col("rows") * F.col("share")).alias("demand"))), "demand")
    reach = radius / geography.EARTH_RADIUS_KM * 180 / 3.141592653589793
    south, north = points.agg(F.min("latitude") - reach, F.max("latitude") + reach).first()
    if south is None:
        return spark.createDataFrame([], "lat_cell int, lon_cell int, heat double")
    # All cell centres on the map near the points' latitudes; their number depends on the cell size alone.
    columns = int(360 / size) + 2
    cells = spark.range(0, (int(180 / size) + 2) * columns).select(
        (F.floor(F.col("id") / columns) + int(-90 / size) - 1).cast("int").alias("lat_cell"),
        (F.col("id") % columns + int(-180 / size) - 1).cast("int").alias("lon_cell"))
    centres = cells.withColumn("latitude", (F.col("lat_cell") + 0.5) * size).withColumn("longitude", (F.col("lon_cell") + 0.5) * size)
    centres = geography.with_point(centres.where(geography.is_located() & F.col("latitude").between(south, north)))
    near = geography.within_km(centres.drop(*PLACE), points.drop(*PLACE), radius).where(F.col("km") < radius)
    return near.groupBy("lat_cell", "lon_cell").agg(F.sum(F.col("demand") * (1 - F.col("km") / radius)).alias("heat"))


def connector_gaps(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Stations offering each connector type in each state, 0 where a type is missing, and their share.

    Shares are of the state's stations that name a connector. A row counts once per connector; rows without
    connectors only make their state appear.
    """
    rows = cleaning.prepare_stations(src.scan_stations(spark, root), src.scan_aliases(spark, root), keep=("connector_types",))
    kept = regions.known_or_all_filter(regions.country_filter(rows, code))
    named = F.array_distinct(F.filter(F.coalesce("connector_types", F.array().cast("array<string>")), lambda c: c.isNotNull()))
    # A null connector stands for the row itself, so one pass counts the equipped rows and keeps states without any.
    counted = stored(kept.select("state", F.explode(F.concat(F.array(F.lit(None).cast("string")), named)).alias("connector"),
                                      (F.size(named) > 0).alias("equipped")).groupBy("state", "connector").agg(
        F.count_if("equipped").alias("stations")), "connectors")
    states = counted.where("connector IS NULL").select("state", F.col("stations").alias("equipped"))
    connectors = counted.select("connector").where("connector IS NOT NULL").distinct()
    return states.crossJoin(connectors).join(counted, ["state", "connector"], "left").select(
        "state", "connector", F.coalesce("stations", F.lit(0)).alias("stations"),
        F.try_divide(100.0 * F.coalesce("stations", F.lit(0)), F.col("equipped").cast("double")).alias("share_pct"))


def charging_networks(spark: SparkSession, root: str, hop: float = HOP_KM, code: str = "BR") -> DataFrame:
    """Areas an electric car can cross by driving at most ``hop`` km from one fast charger to the next.

    One row per network, with its southernmost place, its number of places and stations, and its known states.
    """
    fast = stored(located_stations(spark, root, code).where("is_fast_dc").select("id", "state", *PLACE).distinct(), "networks")
    members = fast.join(networks.place_networks(fast, hop), list(PLACE))
    place = F.struct(*PLACE)
    return members.groupBy("network").agg(
        F.min(place).alias("south"), F.countDistinct(place).alias("places"), F.countDistinct("id").alias("stations"),
        F.sort_array(F.collect_set(F.when(F.col("state") != regions.UNKNOWN_STATE, F.col("state")))).alias("states"),
    ).select("south.*", "places", "stations", "states")
