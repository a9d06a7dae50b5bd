"""Sales trends per series: yearly totals, growth, CAGR and seasonality.

Every step is keyed by the sales series, so one call handles any number of series; the
windows partition by series and the per-series aggregates reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evmarket.functions.numbers import round2

KEY = "series"

# Month columns of the sales monitor, in calendar order.
MONTHS = (
    "janeiro", "fevereiro", "marco", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)
NO_MONTH = "N/A"


def month_columns(prepared: DataFrame, key: str = KEY) -> list[str]:
    """The month columns of prepared sales, in header order."""
    return [c for c in prepared.columns if c not in (key, "year", "total")]


def yearly_sales(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """(series, position, year, units): rows in year order, units the rounded total."""
    w = Window.partitionBy(key).orderBy(F.col("year").asc(), F.col("total").asc())
    return prepared.select(
        key,
        F.row_number().over(w).cast("int").alias("position"),
        "year",
        F.rint(F.coalesce("total", F.lit(0.0))).cast("long").alias("units"),
    )


def yoy_growth(yearly: DataFrame, key: str = KEY) -> DataFrame:
    """Yearly rows with yoy_pct, the percent change from the previous position."""
    w = Window.partitionBy(key).orderBy("position")
    prev = F.lag("units").over(w)
    change = F.try_divide((F.col("units") - prev).cast("double"), prev.cast("double")) * 100
    return yearly.withColumn(
        "yoy_pct", F.when(prev.isNotNull() & (prev != 0), round2(change))
    ).select(key, "position", "year", "units", "yoy_pct")


def cagr_expr(first, last, periods):
    """((last / first) ^ (1 / (n - 1)) - 1) * 100, rounded; 0.0 when n <= 1 or first <= 0."""
    ratio = last.cast("double") / first.cast("double")
    growth = F.pow(ratio, F.lit(1.0) / (periods - 1).cast("double"))
    rate = F.when(F.isnan(growth), F.lit(None).cast("double")).otherwise(round2((growth - 1) * 100))
    return F.when((periods <= 1) | (first <= 0), F.lit(0.0)).otherwise(rate)


def sales_cagr(yearly: DataFrame, key: str = KEY) -> DataFrame:
    """Per series: first and last units, number of rows and compound growth rate."""
    per = yearly.groupBy(key).agg(
        F.min_by("units", "position").alias("first_units"),
        F.max_by("units", "position").alias("last_units"),
        F.count(F.lit(1)).cast("int").alias("periods"),
    )
    return per.withColumn(
        "cagr_pct", cagr_expr(F.col("first_units"), F.col("last_units"), F.col("periods"))
    )


def _month_sums(prepared: DataFrame, months: Sequence[str], key: str) -> DataFrame:
    return prepared.groupBy(key).agg(
        *[F.coalesce(F.sum(F.col(f"`{m}`")), F.lit(0.0)).alias(m) for m in months]
    )


def monthly_seasonality(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """(series, month_no, month, units): each month summed over all years, rounded."""
    months = month_columns(prepared, key)
    sums = _month_sums(prepared, months, key)
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("month_no"),
                F.lit(m).alias("month"),
                F.rint(F.col(f"`{m}`")).cast("long").alias("units"),
            )
            for i, m in enumerate(months)
        ]
    )
    return sums.select(key, F.inline(cells))


def best_month(seasonality: DataFrame, key: str = KEY) -> DataFrame:
    """Per series: the month with most units, the lowest month number winning ties."""
    return seasonality.groupBy(key).agg(
        F.max_by("month", F.struct(F.col("units"), (-F.col("month_no")).alias("n"))).alias("best_month"),
        F.max_by("units", F.struct(F.col("units"), (-F.col("month_no")).alias("n"))).alias("best_month_units"),
    )


def sales_unpivot(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """(series, year, month_no, month, units) for every prepared row and month, nulls kept."""
    months = month_columns(prepared, key)
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("month_no"),
                F.lit(m).alias("month"),
                F.col(f"`{m}`").cast("double").alias("units"),
            )
            for i, m in enumerate(months)
        ]
    )
    return prepared.select(key, "year", F.inline(cells))


def drop_last_period(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """Prepared rows except those of each series' latest year."""
    w = Window.partitionBy(key)
    return (
        prepared.withColumn("__last_year", F.max("year").over(w))
        .filter(F.col("year") < F.col("__last_year"))
        .drop("__last_year")
    )


def year_end_projection(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """Each series' latest year carried on to its end, one row per series.

    Repeated and revised rows of a year count once: a month has the largest value given for it. The
    months of both the latest and the previous calendar year give a growth factor, and each month not yet
    reported is taken to be last year's times that factor. Without a factor an incomplete year has no
    projection.
    """
    months = month_columns(prepared, key)
    yearly = prepared.groupBy(key, "year").agg(*(F.max(f"`{m}`").alias(m) for m in months))
    yearly = yearly.select(key, "year", F.array(*(F.col(f"`{m}`").cast("double") for m in months)).alias("now"))
    years = Window.partitionBy(key).orderBy("year")
    latest = yearly.select(
        key, "year", "now", F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("now").over(years)).alias("before"),
        F.lead("year").over(years).alias("later"),
    ).where(F.col("later").isNull())

    def total(cells, field):
        return F.aggregate(cells, F.lit(0.0), lambda units, cell: units + cell[field])

    cells = F.arrays_zip("now", F.coalesce("before", F.transform("now", lambda _: F.lit(None).cast("double"))).alias("before"))
    both = F.filter("cells", lambda cell: cell["now"].isNotNull() & cell["before"].isNotNull())
    open_months = F.filter("cells", lambda cell: cell["now"].isNull() & cell["before"].isNotNull())
    reported = F.filter("cells", lambda cell: cell["now"].isNotNull())
    return latest.withColumn("cells", cells).select(
        key, "year", F.size(reported).alias("months_reported"), total(reported, "now").alias("units_reported"),
        F.try_divide(total(both, "now"), total(both, "before")).alias("growth_factor"), total(open_months, "before").alias("open_units"),
    ).select(
        key, "year", "months_reported", "units_reported", "growth_factor",
        F.when(F.col("months_reported") == len(months), F.col("units_reported")).otherwise(
            F.col("units_reported") + F.col("open_units") * F.col("growth_factor")).alias("units_projected"),
    )


def series_growth_summary(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """One row per series: span, first and last units, CAGR, latest YoY and peak month."""
    yoy = yoy_growth(yearly_sales(prepared, key), key)
    per = yoy.groupBy(key).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("periods"),
        F.min_by("units", "position").alias("first_units"),
        F.max_by("units", "position").alias("last_units"),
        F.max_by("yoy_pct", "position").alias("last_yoy_pct"),
    ).withColumn("cagr_pct", cagr_expr(F.col("first_units"), F.col("last_units"), F.col("periods")))
    peak = best_month(monthly_seasonality(prepared, key), key)
    return per.join(peak, key, "left").select(
        key, "first_year", "last_year", "periods", "first_units", "last_units",
        "cagr_pct", "last_yoy_pct", "best_month", "best_month_units",
    )


def one_total_per_year(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """(series, year, total): repeated and revised rows of a year count once, with the largest total."""
    return prepared.groupBy(key, "year").agg(F.max(F.coalesce("total", F.lit(0.0))).alias("total"))


def powertrain_split(prepared: DataFrame, key: str = KEY) -> DataFrame:
    """(region_code, year, powertrain, units, series) summed over the series of each code.

    Series keys read ``<country>-<region>-<powertrain>-<number>``; the region and the
    lower-cased powertrain are taken from the key. The national series (region ``ALL``) and
    keys without both parts are left out, and a year given more than once in a series counts with its
    largest total, so no unit is counted twice. ``series`` counts the distinct series behind each sum.
    """
    parts = F.split(F.col(key), "-")
    keyed = one_total_per_year(prepared, key).select(
        F.get(parts, 1).alias("region_code"), F.lower(F.get(parts, 2)).alias("powertrain"), key, "year", "total",
    )
    return (
        keyed.filter(
            (F.col("region_code") != "") & (F.col("region_code") != "ALL") & (F.col("powertrain") != "")
        )
        .groupBy("region_code", "year", "powertrain")
        .agg(F.sum("total").alias("units"), F.countDistinct(key).alias("series"))
    )
