"""Jobs over the sales monitor: cleaning and trends per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evmarket.functions.numbers import round2
from evmarket.operators import cleaning, forecast, regions, trends
from evmarket.session import new_run_dir, stored
from evmarket.sources import tables as src


def prepared_sales(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned sales table."""
    return cleaning.prepare_sales(src.scan_sales(spark, root))


def drop_invalid_years(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_invalid_years(src.scan_sales(spark, root))


def backfill_total(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.backfill_total(src.scan_sales(spark, root))


def drop_last_period(spark: SparkSession, root: str) -> DataFrame:
    return trends.drop_last_period(prepared_sales(spark, root))


def yearly_sales(spark: SparkSession, root: str) -> DataFrame:
    return trends.yearly_sales(prepared_sales(spark, root))


def yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.yoy_growth(yearly_sales(spark, root))


def sales_cagr(spark: SparkSession, root: str) -> DataFrame:
    return trends.sales_cagr(yearly_sales(spark, root))


def monthly_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return trends.monthly_seasonality(prepared_sales(spark, root))


def best_month(spark: SparkSession, root: str) -> DataFrame:
    return trends.best_month(monthly_seasonality(spark, root))


def sales_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return trends.sales_unpivot(prepared_sales(spark, root))


def series_growth_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.series_growth_summary(prepared_sales(spark, root))


def year_end_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each series' incomplete latest year projected to a full one, to compare it fairly with the year before."""
    return trends.year_end_projection(prepared_sales(spark, root))


def sales_by_powertrain(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per state, year and powertrain, with each powertrain's share of the state-year.

    The demand side of the site choice: how fast battery-electric and plug-in sales grow in
    each state. Region codes of the series keys are mapped to canonical state names through
    the alias list; ``share_pct`` is null when a state-year sold nothing.
    """
    split = trends.powertrain_split(prepared_sales(spark, root))
    named = regions.canonicalize_states(split, src.scan_aliases(spark, root), "region_code", "state")
    per = named.groupBy("state", "year", "powertrain").agg(
        F.sum("units").alias("units"), F.sum("series").alias("series"),
    )
    state_year = F.sum("units").over(Window.partitionBy("state", "year"))
    return per.select(
        "state",
        "year",
        "powertrain",
        F.rint("units").cast("long").alias("units"),
        "series",
        F.when(state_year != 0, round2(F.col("units") / state_year * 100)).alias("share_pct"),
    )


def sales_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Monthly units of each series for its latest, incomplete year, to plan charging capacity ahead.

    ``out_dir`` receives a one-row table with the forecast's error in the months already reported.
    """
    prepared = prepared_sales(spark, root)
    months = stored(forecast.next_year_months(prepared), "sales_forecast")
    forecast.forecast_error(months, prepared).write.parquet(out_dir or new_run_dir(spark, "sales_forecast_error"))
    return months
