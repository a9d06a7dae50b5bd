"""Fleet market measures: totals, manufacturer ranking, leader, concentration and top models.

Every measure is a grouped or global aggregate of the prepared fleet. Null manufacturers and
models are left out of the groups but stay in the share denominators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmarket.functions.missing import strip_ws
from evmarket.functions.numbers import round2, truncate_long
from evmarket.operators.ranking import top_n, with_global_rank
from evmarket.session import materialize

NO_DATA = "Sem dados"



def manufacturer_order():
    """Most units first, ties by manufacturer name."""
    return (F.col("units").desc(), F.col("manufacturer").asc())


def model_row_order():
    """Most units first, ties by model then manufacturer, nulls last."""
    return (F.col("quantity").desc(), F.col("model").asc_nulls_last(), F.col("manufacturer").asc_nulls_last())


def fleet_totals(fleet: DataFrame) -> DataFrame:
    """One row: total units (truncated), distinct models, distinct manufacturers."""
    return fleet.agg(
        truncate_long(F.coalesce(F.sum("quantity"), F.lit(0.0))).alias("total_units"),
        F.countDistinct("model").alias("total_models"),
        F.countDistinct("manufacturer").alias("total_manufacturers"),
    )


def approx_fleet_totals(fleet: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Total units exactly; distinct models and manufacturers estimated by HyperLogLog++."""
    return fleet.agg(
        truncate_long(F.coalesce(F.sum("quantity"), F.lit(0.0))).alias("total_units"),
        F.approx_count_distinct("model", rsd).cast("double").alias("models_estimate"),
        F.approx_count_distinct("manufacturer", rsd).cast("double").alias("manufacturers_estimate"),
    )


def units_by_manufacturer(fleet: DataFrame) -> DataFrame:
    """Units per manufacturer value, the null manufacturer as a group of its own."""
    return fleet.groupBy("manufacturer").agg(F.sum("quantity").alias("units"))


def manufacturer_totals(fleet: DataFrame) -> DataFrame:
    """(manufacturer, units, rank) over the non-null manufacturers, largest first."""
    totals = units_by_manufacturer(fleet).filter(F.col("manufacturer").isNotNull())
    return with_global_rank(totals, manufacturer_order(), "rank").select("manufacturer", "units", "rank")


def top_manufacturers(fleet: DataFrame, n: int = 8) -> DataFrame:
    """(rank, manufacturer, units as long) of the ``n`` largest manufacturers."""
    totals = units_by_manufacturer(fleet).filter(F.col("manufacturer").isNotNull())
    best = top_n(totals, manufacturer_order(), n, "rank")
    return best.select("rank", "manufacturer", truncate_long("units").alias("units"))


def _share(part, whole):
    return F.when(whole > 0, round2(part / whole * 100)).otherwise(F.lit(0.0))


def market_leader(fleet: DataFrame) -> DataFrame:
    """One row: the largest manufacturer, its units and its percent of all units."""
    grouped = units_by_manufacturer(fleet)
    named = F.col("manufacturer").isNotNull()
    one = grouped.agg(
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("__total"),
        F.min_by(
            F.when(named, F.struct("manufacturer", "units")),
            F.when(named, F.struct((-F.col("units")).alias("u"), F.col("manufacturer").alias("m"))),
        ).alias("__top"),
    )
    return one.select(
        F.coalesce(F.col("__top.manufacturer"), F.lit(NO_DATA)).alias("top_manufacturer"),
        F.coalesce(truncate_long("__top.units"), F.lit(0)).alias("top_manufacturer_units"),
        F.coalesce(_share(F.col("__top.units"), F.col("__total")), F.lit(0.0)).alias("top_manufacturer_share"),
    )


def top_n_concentration(fleet: DataFrame, n: int = 5) -> DataFrame:
    """One row: units of the ``n`` largest manufacturers and their percent of all units."""
    grouped = materialize(units_by_manufacturer(fleet))
    total = grouped.agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("__total"))
    best = grouped.filter(F.col("manufacturer").isNotNull()).orderBy(*manufacturer_order()).limit(n)
    top = best.agg(F.coalesce(F.sum("units"), F.lit(0.0)).alias("top_units"))
    return top.crossJoin(total).select(
        "top_units", _share(F.col("top_units"), F.col("__total")).alias("share_pct")
    )


def top_model(fleet: DataFrame) -> DataFrame:
    """One row: the model of the fleet row with most units and those units; 'Sem dados' if empty."""
    one = fleet.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min_by(
            F.struct("model", "quantity"),
            F.struct(
                (-F.col("quantity")).alias("q"),
                F.col("model").isNull().alias("mn"),
                F.col("model").alias("m"),
                F.col("manufacturer").isNull().alias("fn"),
                F.col("manufacturer").alias("f"),
            ),
        ).alias("__top"),
    )
    return one.select(
        F.when(F.col("__rows") == 0, F.lit(NO_DATA)).otherwise(F.col("__top.model")).alias("top_model"),
        F.coalesce(truncate_long("__top.quantity"), F.lit(0)).alias("top_model_units"),
    )


def top_models(fleet: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` fleet rows with most units, renamed for display, share null as 0.0."""
    if not 1 <= n <= 50:
        raise ValueError("n must be between 1 and 50")
    best = top_n(fleet, model_row_order(), n, "position")
    return best.select(
        "position",
        F.col("model").alias("modelo"),
        F.col("manufacturer").alias("fabricante"),
        truncate_long("quantity").alias("quantidade"),
        round2(F.coalesce("market_share", F.lit(0.0))).alias("market_share"),
    )


def top_model_totals(fleet: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` model names with most units, summed over every row of the name."""
    totals = (
        fleet.filter(F.col("model").isNotNull())
        .groupBy("model")
        .agg(F.sum("quantity").alias("units"))
    )
    return top_n(totals, (F.col("units").desc(), F.col("model").asc()), n, "rank").select(
        "rank", "model", "units"
    )


def distinct_values(fleet: DataFrame, columns: tuple[str, ...] = ("manufacturer", "model")) -> DataFrame:
    """(column, value) for every distinct value of each column, null as a value; one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
    return fleet.select(F.inline(pairs)).distinct()


def preview_rows(fleet: DataFrame, n: int = 5) -> DataFrame:
    """A few rows of the table, as a preview."""
    return fleet.limit(n)


def fleet_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Units of each manufacturer and model in two listings, and whether it was added, removed or changed.

    Names are compared stripped and in upper case, missing ones as empty text. Units are null where a model is absent.
    """

    def units(listing: DataFrame, name: str) -> DataFrame:
        names = [F.upper(strip_ws(F.coalesce(c, F.lit("")))).alias(c) for c in ("manufacturer", "model")]
        return listing.groupBy(*names).agg(F.sum("quantity").alias(name))

    status = (
        F.when(F.col("old_units").isNull(), "added").when(F.col("new_units").isNull(), "removed")
        .when(F.col("old_units") == F.col("new_units"), "unchanged").otherwise("changed")
    )
    return units(old, "old_units").join(units(new, "new_units"), ["manufacturer", "model"], "full").withColumn("status", status)
