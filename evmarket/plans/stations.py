"""Jobs over the charging stations: cleaning, filters and the state ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evmarket.operators import cleaning, regions, trends
from evmarket.sources import tables as src


def prepared_stations(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned station table."""
    return cleaning.prepare_stations(src.scan_stations(spark, root), src.scan_aliases(spark, root))


def country_stations(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Cleaned stations of one country."""
    return regions.country_filter(prepared_stations(spark, root), code)


def known_state_stations(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Cleaned stations of one country with a known state (all of them if none is known)."""
    return regions.known_or_all_filter(country_stations(spark, root, code))


def station_count(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """The number of station rows of one country."""
    return regions.station_count(cleaning.station_features(src.scan_stations(spark, root)), code)


def state_metrics(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Per state: stations, cities, mean power and percent fast-charging."""
    return regions.measure_states(
        cleaning.station_features(src.scan_stations(spark, root)), src.scan_aliases(spark, root), code)


def max_normalize(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Per state: stations and mean power scaled by their maxima."""
    return regions.max_normalize(state_metrics(spark, root, code))


def state_attractiveness(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Every state with its attractiveness score and rank."""
    return regions.state_attractiveness(state_metrics(spark, root, code))


def top_states(spark: SparkSession, root: str, n: int = regions.TOP_STATES, code: str = "BR") -> DataFrame:
    """The best states, rounded for display."""
    return regions.top_states(state_metrics(spark, root, code), n)


def recommended_state(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """The state recommended for the next charging stations."""
    return regions.recommended_state(state_metrics(spark, root, code))


def fast_rate_filter(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Top states whose fast-charging share reaches ``threshold``."""
    return regions.fast_rate_filter(top_states(spark, root), threshold)


def state_detail(spark: SparkSession, root: str, name: str = "Sao Paulo") -> DataFrame:
    """One top state's metrics for the drill-down, or no row."""
    return regions.state_detail(top_states(spark, root), name)


def top_state_share(spark: SparkSession, root: str, n: int = 10, code: str = "BR") -> DataFrame:
    """Percent of the country's station rows in its ``n`` states with most stations."""
    return regions.top_state_share(state_metrics(spark, root, code), station_count(spark, root, code), n)


def stations_per_city(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Stations per served city of each state."""
    return regions.stations_per_city(state_metrics(spark, root, code))


def top_cities_by_state(spark: SparkSession, root: str, code: str = "BR", n: int = 3) -> DataFrame:
    """The cities holding most stations in each state, with their share of the state's stations."""
    return regions.top_cities(prepared_stations(spark, root), code, n)


def approx_state_cities(spark: SparkSession, root: str, code: str = "BR", rsd: float = 0.01) -> DataFrame:
    """Per state: exact stations and an estimated count of distinct cities."""
    from pyspark.sql import functions as F

    rows = known_state_stations(spark, root, code)
    return rows.groupBy("state").agg(
        F.count("id").alias("stations"),
        F.approx_count_distinct("city", rsd).cast("double").alias("cities_estimate"),
    )


def complete_features(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Stations of the country with location and numeric power, for clustering."""
    from evmarket.operators.clustering import complete_features as features

    return features(src.scan_stations(spark, root), code)


def state_sales_per_station(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Vehicles sold per station row in each state: where demand outruns charging supply.

    Sales series keys carry the state code (``BR-<state>-<powertrain>-<n>``); their yearly
    totals, each year of a series once, are summed per canonical state and set against the state's
    station count. The national series and keys without a state are left out. States without
    stations get a null ratio.
    """
    from pyspark.sql import functions as F

    from evmarket.operators import cleaning as clean

    sales = trends.one_total_per_year(clean.prepare_sales(src.scan_sales(spark, root)))
    by_code = (
        sales.withColumn("state_code", F.get(F.split(F.col("series"), "-"), 1))
        .filter((F.col("state_code") != "") & (F.col("state_code") != F.lit("ALL")))
        .groupBy("state_code")
        .agg(F.sum("total").alias("units_sold"), F.countDistinct("series").alias("series"))
    )
    named = regions.canonicalize_states(by_code, src.scan_aliases(spark, root), "state_code", "state")
    sold = named.groupBy("state").agg(F.sum("units_sold").alias("units_sold"), F.sum("series").alias("series"))
    metrics = state_metrics(spark, root, code).select("state", "stations")
    return sold.join(metrics, "state", "full").select(
        "state",
        F.coalesce("units_sold", F.lit(0.0)).alias("units_sold"),
        F.coalesce("stations", F.lit(0)).alias("stations"),
        F.try_divide(F.col("units_sold"), F.col("stations").cast("double")).alias("sales_per_station"),
    )
