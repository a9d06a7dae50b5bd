"""Jobs over the raw inputs: scans, value readers and profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.functions.missing import MISSING_TOKENS, null_if_missing, strip_ws
from evmarket.functions.numbers import coerce_numeric, parse_flag, parse_percent, round0, round2, truncate_long
from evmarket.functions.text import text_key, title_case
from evmarket.operators import cleaning, profiling, regions
from evmarket.session import new_run_dir
from evmarket.sources import tables as src


def csv_scan(spark: SparkSession, root: str, tokens=MISSING_TOKENS) -> DataFrame:
    """The raw station table with missing-value tokens as nulls."""
    return src.csv_scan(src.scan_stations(spark, root), tokens)


def csv_scan_columns(spark: SparkSession, root: str, tokens=MISSING_TOKENS) -> DataFrame:
    """The six station columns of the state ranking, bound by name."""
    return src.csv_scan_columns(src.scan_stations(spark, root), src.STATION_COLUMNS, tokens)


def coerce_numeric_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct power text with its numeric reading, and with 0.0 for invalid."""
    raw = src.scan_stations(spark, root).select(F.col("power_kw").alias("raw_power")).distinct()
    return raw.select(
        "raw_power",
        coerce_numeric("raw_power").alias("power"),
        coerce_numeric("raw_power", default=0.0).alias("power_or_zero"),
    )


def parse_percent_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct market-share text with its percent value."""
    raw = src.scan_fleet(spark, root).select(F.col("MarketShare").alias("raw_share")).distinct()
    return raw.select("raw_share", parse_percent("raw_share").alias("market_share"))


def parse_flag_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct fast-charge flag text with its boolean."""
    raw = src.scan_stations(spark, root).select(F.col("is_fast_dc").alias("raw_flag")).distinct()
    return raw.select("raw_flag", parse_flag("raw_flag").alias("is_fast_dc"))


def _distinct_states(spark: SparkSession, root: str, keep_null: bool) -> DataFrame:
    raw = src.scan_stations(spark, root).select(F.col("state_province").alias("raw_state")).distinct()
    return raw if keep_null else raw.filter(F.col("raw_state").isNotNull())


def text_key_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-null state text with its matching key."""
    return _distinct_states(spark, root, False).select("raw_state", text_key("raw_state").alias("key"))


def title_case_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct non-null state text in title case."""
    return _distinct_states(spark, root, False).select(
        "raw_state", title_case(strip_ws("raw_state")).alias("title")
    )


def canonical_state_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct state text, null included, with its canonical state."""
    states = _distinct_states(spark, root, True)
    return regions.canonicalize_states(states, src.scan_aliases(spark, root), "raw_state", "state").select(
        "raw_state", "state"
    )


def city_default_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct city text, null included, with its cleaned city."""
    raw = src.scan_stations(spark, root).select(F.col("city").alias("raw_city")).distinct()
    return raw.select("raw_city", cleaning.city_or_default("raw_city").alias("city"))


def rounded_power_values(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct numeric power with its rounded and truncated forms."""
    power = (
        src.scan_stations(spark, root)
        .select(coerce_numeric("power_kw").alias("power"))
        .filter(F.col("power").isNotNull())
        .distinct()
    )
    return power.select(
        "power",
        round2("power").alias("round2"),
        round0("power").alias("round0"),
        truncate_long("power").alias("truncated"),
    )


def header_names(spark: SparkSession, root: str) -> DataFrame:
    """Raw and stripped column names of the fleet and sales tables."""
    return profiling.header_names(
        spark, {src.FLEET: src.scan_fleet(spark, root), src.SALES: src.scan_sales(spark, root)}
    )


PROFILED = (src.STATIONS, src.FLEET, src.SALES, src.GRID, src.ALIASES)


def table_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type and non-null count of every column of the five input tables."""
    out = None
    for name in PROFILED:
        one = profiling.table_profile(name, src.read_table(spark, root, name))
        out = one if out is None else out.unionByName(one)
    return out


def input_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Missing and invalid counts of the numeric text columns, written as a validation table."""
    counts = profiling.input_validation(
        src.scan_fleet(spark, root), src.scan_sales(spark, root), src.scan_stations(spark, root)
    )
    out_dir = out_dir or new_run_dir(spark, "input_validation")
    counts.coalesce(1).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def delivered_inputs(spark: SparkSession, roots: Sequence[str | src.Folder],
                     names: Sequence[str] = (src.FLEET, src.SALES, src.STATIONS), tokens=MISSING_TOKENS) -> DataFrame:
    """Where each input of the report was found: (table, origin, path, rows, missing).

    ``roots`` are searched in order and the first that holds a table wins; the search fails on a table that none
    holds. ``missing`` counts the null, NaN and missing-value texts over all columns.
    """
    parts = []
    for name in names:
        origin, path = src.locate_table(spark, roots, name)
        table = src.read_located(spark, path)
        gaps = [F.count_if(null_if_missing(F.col(f"`{c}`").cast("string"), tokens).isNull()) for c in table.columns]
        parts.append(table.agg(F.count(F.lit(1)).alias("rows"), sum(gaps, F.lit(0)).cast("long").alias("missing")).select(
            F.lit(name).alias("table"), F.lit(origin).alias("origin"), F.lit(path).alias("path"), "rows", "missing"))
    return reduce(DataFrame.unionByName, parts)
