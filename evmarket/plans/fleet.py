"""Jobs over the fleet listing: cleaning and market measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.operators import cleaning, market
from evmarket.sources import tables as src


def prepared_fleet(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned fleet table."""
    return cleaning.prepare_fleet(src.scan_fleet(spark, root))


def fleet_totals(spark: SparkSession, root: str) -> DataFrame:
    return market.fleet_totals(prepared_fleet(spark, root))


def approx_fleet_totals(spark: SparkSession, root: str) -> DataFrame:
    return market.approx_fleet_totals(prepared_fleet(spark, root))


def manufacturer_totals(spark: SparkSession, root: str) -> DataFrame:
    return market.manufacturer_totals(prepared_fleet(spark, root))


def market_leader(spark: SparkSession, root: str) -> DataFrame:
    return market.market_leader(prepared_fleet(spark, root))


def top_n_concentration(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return market.top_n_concentration(prepared_fleet(spark, root), n)


def top_model(spark: SparkSession, root: str) -> DataFrame:
    return market.top_model(prepared_fleet(spark, root))


def top_models(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return market.top_models(prepared_fleet(spark, root), n)


def top_manufacturers(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    return market.top_manufacturers(prepared_fleet(spark, root), n)


def top_model_totals(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return market.top_model_totals(prepared_fleet(spark, root), n)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return market.distinct_values(prepared_fleet(spark, root))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return market.preview_rows(prepared_fleet(spark, root), n)


def vehicles_per_station(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """Vehicles in circulation per station row of the country."""
    from evmarket.plans.stations import station_count

    totals = market.fleet_totals(prepared_fleet(spark, root)).select("total_units")
    count = station_count(spark, root, code)
    return totals.crossJoin(count).select(
        "total_units",
        "br_station_count",
        F.try_divide(F.col("total_units").cast("double"), F.col("br_station_count").cast("double")).alias(
            "vehicles_per_station"
        ),
    )
