"""Region names and the state ranking for new charging stations.

The ranking reads the prepared stations of one country, keeps the known states (unless there
are none), measures each state - stations, distinct cities, mean power, percent fast - and
scores it by a weighted sum of those measures scaled by their maxima.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmarket.functions.missing import MISSING_TOKENS, null_if_missing, strip_ws
from evmarket.functions.numbers import round2
from evmarket.functions.text import text_key, title_case
from evmarket.operators.cleaning import UNKNOWN_CITY
from evmarket.operators.ranking import top_n, with_global_rank
from evmarket.session import broadcast_if_small, materialize

UNKNOWN_STATE = "Nao informado"
NO_DATA = "Sem dados"

# Region keys that mean "not given".
UNKNOWN_KEYS = ("", "na", "nan", "none", "null", "naoinformado", "notinformed")

# Weights of the attractiveness score: station density, fast-charging share, mean power.
STATION_WEIGHT = 0.55
FAST_WEIGHT = 0.25
POWER_WEIGHT = 0.20

TOP_STATES = 20

METRIC_COLUMNS = ("state", "stations", "cities", "avg_power_kw", "fast_dc_rate")
REPORT_COLUMNS = (
    "position", "estado", "stations", "cities", "avg_power_kw", "fast_dc_rate", "attractiveness_score",
)


def alias_keys(aliases: DataFrame, alias: str = "alias", state: str = "state") -> DataFrame:
    """(alias_key, alias_state): one row per distinct alias key, the smallest state on a clash."""
    return (
        aliases.select(text_key(strip_ws(alias)).alias("alias_key"), F.col(state).alias("alias_state"))
        .groupBy("alias_key")
        .agg(F.min("alias_state").alias("alias_state"))
    )


def _canonical(text: Column, key: Column, alias_state: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit(UNKNOWN_STATE))
        .when(key.isin(*UNKNOWN_KEYS), F.lit(UNKNOWN_STATE))
        .when(alias_state.isNotNull(), alias_state)
        .otherwise(title_case(text))
    )


def state_lookup(texts: DataFrame, aliases: DataFrame, text: str = "__state_text") -> DataFrame:
    """(text, __state): the canonical state of each distinct non-null region text of ``texts``.

    Region texts repeat heavily, so the matching key (which needs Python) is computed once per
    distinct text; the small result is checkpointed so that sizing it for a broadcast and
    joining it do not read the input again.
    """
    distinct = texts.select(text).filter(F.col(text).isNotNull()).distinct()
    keyed = distinct.withColumn("__state_key", text_key(text))
    lookup = broadcast_if_small(alias_keys(aliases))
    joined = keyed.join(lookup, keyed["__state_key"] == lookup["alias_key"], "left")
    return materialize(
        joined.select(text, _canonical(F.col(text), F.col("__state_key"), F.col("alias_state")).alias("__state"))
    )


def canonicalize_states(
    df: DataFrame,
    aliases: DataFrame,
    raw: str = "state_province",
    out: str = "state",
    tokens: Sequence[str] = MISSING_TOKENS,
    per_distinct_text: bool = False,
) -> DataFrame:
    """Add ``out``, the canonical state of free-text column ``raw``.

    Missing text and sentinel keys give 'Nao informado'; a key matching an alias gives the
    alias's state; anything else is the title case of the stripped text, so unknown variants
    keep their accents. The alias list is joined by broadcast once its size is checked.

    ``per_distinct_text`` suits row-level tables: the state is worked out once per distinct
    text (see :func:`state_lookup`) and joined back to the rows in the JVM, by broadcast when
    the lookup is small and by a shuffle join (which adaptive execution splits on hot texts)
    otherwise. Without it the key is computed on every row, which suits small inputs.
    """
    stripped = strip_ws(null_if_missing(F.col(raw), tokens))
    keyed = df.withColumn("__state_text", stripped)
    if per_distinct_text:
        mapping = broadcast_if_small(state_lookup(keyed, aliases))
        joined = keyed.join(mapping, "__state_text", "left")
        state = F.when(F.col("__state_text").isNull(), F.lit(UNKNOWN_STATE)).otherwise(F.col("__state"))
        return joined.withColumn(out, state).drop("__state_text", "__state")
    keyed = keyed.withColumn("__state_key", text_key("__state_text"))
    lookup = broadcast_if_small(alias_keys(aliases))
    joined = keyed.join(lookup, keyed["__state_key"] == lookup["alias_key"], "left")
    state = _canonical(F.col("__state_text"), F.col("__state_key"), F.col("alias_state"))
    return joined.withColumn(out, state).drop("__state_text", "__state_key", "alias_key", "alias_state")


def country_filter(stations: DataFrame, code: str = "BR") -> DataFrame:
    """Prepared stations whose upper-cased, untrimmed country code equals ``code``."""
    return stations.filter(F.col("country_code") == F.lit(code))


def known_or_all_filter(stations: DataFrame) -> DataFrame:
    """Rows of a known state, or every row when no state is known.

    "Any known row" is an uncorrelated EXISTS, which Spark plans as a LIMIT 1 subquery that
    stops at the first known row.
    """
    known = F.col("state") != F.lit(UNKNOWN_STATE)
    any_known = stations.filter(known).select(F.lit(1).alias("one")).exists()
    return stations.filter(known | ~any_known)


def station_count(stations: DataFrame, code: str = "BR") -> DataFrame:
    """One row: the number of station rows of the country, unknown states included."""
    return country_filter(stations, code).agg(F.count(F.lit(1)).alias("br_station_count"))


def _measures(rows: DataFrame) -> DataFrame:
    return rows.groupBy("state").agg(
        F.count("id").alias("stations"),
        F.countDistinct("city").alias("cities"),
        F.avg("power_kw").alias("avg_power_kw"),
        (F.avg(F.col("is_fast_dc").cast("int")) * 100).alias("fast_dc_rate"),
    )


def _known_or_all(measured: DataFrame) -> DataFrame:
    """Drop the unknown state's row, unless it is the only one."""
    flag = measured.agg(F.max((F.col("state") != F.lit(UNKNOWN_STATE)).cast("int")).alias("__any_known"))
    return (
        measured.crossJoin(F.broadcast(flag))
        .filter((F.col("state") != F.lit(UNKNOWN_STATE)) | (F.col("__any_known") == 0))
        .drop("__any_known")
    )


def region_sums(features: DataFrame, code: str = "BR") -> DataFrame:
    """Sums of the country's stations per region text and city; works on a stream as well."""
    return country_filter(features, code).groupBy("state_province", "city").agg(
        F.count("id").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("power_kw").alias("power_sum"),
        F.sum(F.col("is_fast_dc").cast("long")).alias("fast_rows"),
    )


def metrics_from_sums(sums: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per-state metrics from :func:`region_sums`; only the region texts of these few rows are named."""
    named = canonicalize_states(sums, aliases, "state_province", "state", tokens=())
    return _known_or_all(materialize(named.groupBy("state").agg(
        F.sum("stations").alias("stations"),
        F.countDistinct("city").alias("cities"),
        (F.sum("power_sum") / F.sum("rows")).alias("avg_power_kw"),
        (F.sum("fast_rows") / F.sum("rows") * 100).alias("fast_dc_rate"),
    )))


def measure_states(features: DataFrame, aliases: DataFrame, code: str = "BR") -> DataFrame:
    """:func:`state_metrics` of stations whose regions are not yet named, in one scan without Python."""
    return metrics_from_sums(region_sums(features, code), aliases)


def state_metrics(stations: DataFrame, code: str = "BR") -> DataFrame:
    """Per state of the country's known stations (all of them when none is known).

    Equivalent to measuring the rows kept by known_or_all_filter, but done in one pass: every
    state of the country is measured, then the unknown-state group is dropped when another
    group exists. Partial aggregation absorbs the hot states before the shuffle, and the
    per-state result is checkpointed so the scoring steps that read it twice do not scan the
    station table again.
    """
    return _known_or_all(materialize(_measures(country_filter(stations, code))))


def max_normalize(metrics: DataFrame) -> DataFrame:
    """Stations and mean power of each state divided by their maxima, floored at 1.0."""
    return _with_norms(metrics).select("state", "stations_norm", "power_norm")


def _with_norms(metrics: DataFrame) -> DataFrame:
    maxima = metrics.agg(
        F.greatest(F.max("stations").cast("double"), F.lit(1.0)).alias("__max_stations"),
        F.greatest(F.max("avg_power_kw"), F.lit(1.0)).alias("__max_power"),
    )
    return (
        metrics.crossJoin(F.broadcast(maxima))
        .withColumn("stations_norm", F.col("stations") / F.col("__max_stations"))
        .withColumn("power_norm", F.col("avg_power_kw") / F.col("__max_power"))
        .drop("__max_stations", "__max_power")
    )


def score_expr() -> Column:
    return 100 * (
        STATION_WEIGHT * F.col("stations_norm")
        + FAST_WEIGHT * (F.col("fast_dc_rate") / 100)
        + POWER_WEIGHT * F.col("power_norm")
    )


def rank_order() -> tuple[Column, Column]:
    """Best score first, ties by state name."""
    return (F.col("score").desc(), F.col("state").asc())


def scored_states(metrics: DataFrame) -> DataFrame:
    """State metrics with the unrounded attractiveness score (no rank)."""
    return _with_norms(metrics).withColumn("score", score_expr()).select(*METRIC_COLUMNS, "score")


def state_attractiveness(metrics: DataFrame) -> DataFrame:
    """Every state with its score and rank (1 = best, ties by state)."""
    return with_global_rank(scored_states(metrics), rank_order(), "rank").select(
        *METRIC_COLUMNS, "score", "rank"
    )


def top_states(metrics: DataFrame, n: int = TOP_STATES) -> DataFrame:
    """The ``n`` best states, renamed and rounded for display; the cut uses unrounded scores."""
    best = top_n(scored_states(metrics), rank_order(), n, "position")
    return best.select(
        "position",
        F.col("state").alias("estado"),
        "stations",
        "cities",
        round2("avg_power_kw").alias("avg_power_kw"),
        round2("fast_dc_rate").alias("fast_dc_rate"),
        round2("score").alias("attractiveness_score"),
    )


def recommended_state(metrics: DataFrame) -> DataFrame:
    """One row: the best-scoring state, or 'Sem dados' when no state is ranked."""
    best = scored_states(metrics).agg(
        F.min_by("state", F.struct((-F.col("score")).alias("s"), F.col("state").alias("t"))).alias("best")
    )
    return best.select(F.coalesce("best", F.lit(NO_DATA)).alias("recommended_state"))


def fast_rate_filter(top: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Top states whose rounded fast-charging share is at least ``threshold`` (0-100)."""
    return top.filter(F.col("fast_dc_rate") >= F.lit(float(threshold)))


def state_detail(top: DataFrame, name: str = "Sao Paulo") -> DataFrame:
    """The top-state row named exactly ``name``, or no row."""
    return top.filter(F.col("estado") == F.lit(name))


def top_state_share(metrics: DataFrame, count: DataFrame, n: int = 10) -> DataFrame:
    """Percent of the country's station rows in the ``n`` states with most stations."""
    best = metrics.orderBy(F.col("stations").desc(), F.col("state").asc()).limit(n)
    top = best.agg(F.coalesce(F.sum("stations"), F.lit(0)).cast("long").alias("top_stations"))
    both = top.crossJoin(count.select(F.col("br_station_count").alias("br_stations")))
    share = F.when(
        F.col("br_stations") > 0, round2(F.col("top_stations") / F.col("br_stations") * 100)
    ).otherwise(F.lit(0.0))
    return both.select("top_stations", "br_stations", share.alias("share_pct"))


def stations_per_city(metrics: DataFrame) -> DataFrame:
    """Stations per distinct served city of each state; null when a state has no city."""
    return metrics.select(
        "state", "stations", "cities",
        F.try_divide(F.col("stations").cast("double"), F.col("cities").cast("double")).alias("stations_per_city"),
    )


def top_cities(stations: DataFrame, code: str = "BR", n: int = 3) -> DataFrame:
    """Per state of the country's known stations: the ``n`` cities holding most stations.

    Shows how concentrated each state's network is, and so where inside a state stations are
    missing. Stations are counted as in :func:`state_metrics` (non-null ids); ties go to the
    city first in name order. Rows are counted per (state, city) before the shuffle, so a hot
    city costs one row per partition; the window then sees one row per city. Stations without a
    city count for their state but are not ranked.
    """
    rows = known_or_all_filter(country_filter(stations, code))
    per_city = rows.groupBy("state", "city").agg(F.count("id").alias("stations"))
    by_state = Window.partitionBy("state")
    unnamed = F.trim("city").isin("", UNKNOWN_CITY)
    ranked = per_city.select(
        "state",
        F.row_number().over(
            by_state.orderBy(unnamed.asc(), F.col("stations").desc(), F.col("city").asc())).cast("int").alias("city_rank"),
        "city",
        "stations",
        F.sum("stations").over(by_state).alias("state_stations"),
    )
    return ranked.filter((F.col("city_rank") <= n) & ~unnamed).withColumn(
        "share_pct",
        F.when(F.col("state_stations") > 0, round2(F.col("stations") / F.col("state_stations") * 100)),
    )
