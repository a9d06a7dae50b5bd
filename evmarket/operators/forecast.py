"""Forecasts of monthly vehicle sales from the years before."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evmarket.operators.trends import KEY, month_columns

# Growth of all series together counts as much as this many yearly changes of the series itself.
SHARED_CHANGES = 2.0
# Bounds that keep a series with a first tiny year, or with a gap in its years, from running away.
MOST_GROWTH, MOST_YEARS = 6.0, 5


def monthly_units(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """(series, year, total, months): repeated and revised rows of a year count once, each month with its largest value."""
    months = month_columns(prepared, key)
    yearly = prepared.groupBy(key, "year").agg(F.max("total").alias("total"), *(F.max(f"`{m}`").alias(m) for m in months))
    return yearly.select(key, "year", "total", F.array(*(F.col(f"`{m}`").cast("double") for m in months)).alias("months"))


def next_year_months(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """(series, year, month_no, units): every month of each series' latest, incomplete year, forecast from the years before.

    A forecast is the mean month of the last year before, times the growth expected since, times the month's usual
    share of its year. Growth is the series' own mean yearly change, drawn towards that of all series in the years
    before: one series has few years, and all follow the same market. Series without an earlier year have no
    forecast, and no figure of a latest year takes part in any.
    """
    years = Window.partitionBy(key).orderBy("year")
    known = F.filter("months", lambda units: units.isNotNull() & ~F.isnan(units))
    mean = F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, units: total + units), F.size(known))
    level = F.greatest(F.coalesce(mean, F.col("total") / 12, F.lit(0.0)), F.lit(0.0))
    rows = monthly_units(prepared, key).withColumn("level", level).withColumn(
        "target", F.max("year").over(Window.partitionBy(key)))
    past = rows.where(F.col("year") < F.col("target")).withColumn("gap", F.col("year") - F.lag("year").over(years))
    before, most = F.lag("level").over(years), math.log(MOST_GROWTH)
    change = F.log(F.col("level") / before) / F.col("gap")
    past = past.withColumn("change", F.when(
        (F.col("level") > 0) & (before > 0), F.greatest(F.least(change, F.lit(most)), F.lit(-most))))

    # One row per calendar year: the changes of all series up to each year.
    so_far = Window.orderBy("year")
    market = past.groupBy("year").agg(F.sum("change").alias("changes"), F.count("change").alias("n")).select(
        (F.col("year") + 1).alias("since"), F.lead("year").over(so_far).alias("until"),
        F.coalesce(F.try_divide(F.sum("changes").over(so_far), F.sum("n").over(so_far)), F.lit(0.0)).alias("shared"))
    shares = F.transform("months", lambda units: F.when(
        units.isNotNull() & (F.col("level") > 0), F.greatest(units, F.lit(0.0)) / F.col("level")))
    series = past.select("*", F.posexplode(shares).alias("month", "share")).groupBy(key, "target", "month").agg(
        F.avg("share").alias("share"), F.max_by("level", "year").alias("level"), F.max("year").alias("last"),
        F.sum("change").alias("changes"), F.count("change").alias("n"))
    joined = series.join(F.broadcast(market), (F.col("target") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("target") <= F.col("until"))))
    growth = (F.coalesce("changes", F.lit(0.0)) + SHARED_CHANGES * F.col("shared")) / (F.col("n") + SHARED_CHANGES)
    ahead = F.least(F.col("target") - F.col("last"), F.lit(MOST_YEARS))
    return joined.select(
        key, F.col("target").alias("year"), (F.col("month") + 1).cast("int").alias("month_no"),
        (F.col("level") * F.exp(growth * ahead) * F.coalesce("share", F.lit(1.0))).alias("units"))


def forecast_error(forecast: DataFrame, prepared: DataFrame, key: str = KEY) -> DataFrame:
    """One row: how far the forecast is off in the months already reported, beside repeating the year before.

    Only months reported in both years count: their number, the absolute errors summed for the forecast (``error``)
    and for last year's months (``repeat_error``), and the first divided by the second. Sales compress so well that a
    table of many series looks small enough to broadcast; merge joins keep it out of the memory of each task.
    """
    yearly = monthly_units(prepared, key)
    now = yearly.select(key, "year", F.col("months").alias("now"))
    before = yearly.select(key, (F.col("year") + 1).alias("year"), F.col("months").alias("last"))
    month = F.col("month_no") - 1
    both = forecast.join(now.hint("merge"), [key, "year"]).join(before.hint("merge"), [key, "year"]).select(
        "units", F.get("now", month).alias("reported"), F.get("last", month).alias("before"))
    return both.where("reported IS NOT NULL AND before IS NOT NULL").agg(
        F.count(F.lit(1)).alias("months"), F.sum(F.abs(F.col("units") - F.col("reported"))).alias("error"),
        F.sum(F.abs(F.col("before") - F.col("reported"))).alias("repeat_error"),
    ).withColumn("ratio", F.try_divide("error", "repeat_error"))
