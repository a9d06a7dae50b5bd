"""Cleaning of the raw fleet, sales and station tables.

Raw tables hold text as delivered; these steps bind columns by name, turn missing tokens into
nulls, coerce numbers, parse percents and flags and canonicalise region names. All of it is
one projection per table (plus one broadcast join for the state names), so it fuses into the
scan's whole-stage code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmarket.functions.missing import MISSING_TOKENS, null_if_missing, strip_ws
from evmarket.functions.numbers import coerce_numeric, parse_flag, parse_percent
from evmarket.sources.tables import STATION_COLUMNS, csv_scan_columns

UNKNOWN_CITY = "Nao informada"


class HeaderError(ValueError):
    """A header that cannot be read unambiguously."""


def strip_name(name: str) -> str:
    """A column name without surrounding white space (as Python's str.strip())."""
    return name.strip()


def trim_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its name stripped of surrounding white space."""
    return df.toDF(*[strip_name(c) for c in df.columns])


def prepare_fleet(raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Fleet rows as (model, manufacturer, quantity, market_share); one row per input row."""
    df = trim_headers(raw)
    return df.select(
        null_if_missing("Modelo", tokens).alias("model"),
        null_if_missing("Fabricante", tokens).alias("manufacturer"),
        coerce_numeric("Quantidade", default=0.0, tokens=tokens).alias("quantity"),
        parse_percent("MarketShare", tokens).alias("market_share"),
    )


def prepare_scraped(rows: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Rows of a scraped grid as (model, manufacturer, quantity), with dots in the units as thousands separators.

    The grid redraws rows in other markup, so rows equal in all their texts count once.
    """
    return rows.distinct().select(
        null_if_missing("Modelo", tokens).alias("model"),
        null_if_missing("Fabricante", tokens).alias("manufacturer"),
        coerce_numeric(F.replace("Quantidade", F.lit("."), F.lit("")), default=0.0, tokens=tokens).alias("quantity"),
    )


def sales_layout(columns: Sequence[str], key: str = "series", year: str = "ano") -> tuple[list[str], str | None]:
    """Month columns in header order and the total column of a stripped sales header.

    Every column other than the key, the year and a total (in any case) is a month. A header
    with two spellings of total is refused.
    """
    totals = [c for c in columns if c.lower() == "total"]
    if len(totals) > 1:
        raise HeaderError(f"sales header holds more than one total column: {totals}")
    months = [c for c in columns if c not in (key, year) and c.lower() != "total"]
    return months, (totals[0] if totals else None)


def year_of(c, tokens: Sequence[str] = MISSING_TOKENS):
    """A year text as an int, truncated; null when not numeric."""
    return coerce_numeric(c, tokens=tokens).try_cast("int")


def backfilled_total(total_col, month_cols: Sequence, tokens: Sequence[str] = MISSING_TOKENS):
    """The given total, else the sum of the non-null months, 0.0 when all are null."""
    months_sum = F.lit(0.0)
    for m in month_cols:
        months_sum = months_sum + F.coalesce(m, F.lit(0.0))
    given = total_col if total_col is not None else F.lit(None).cast("double")
    return F.coalesce(given, months_sum)


def prepare_sales(raw: DataFrame, key: str = "series", tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Sales rows with an integer year, numeric months and a backfilled total.

    Rows whose year is not numeric are dropped; repeated rows and years are kept.
    """
    df = trim_headers(raw)
    months, total = sales_layout(df.columns, key)
    month_values = [coerce_numeric(F.col(f"`{m}`"), tokens=tokens) for m in months]
    given = coerce_numeric(F.col(f"`{total}`"), tokens=tokens) if total else None
    out = df.select(
        F.col(key).alias(key),
        year_of("ano", tokens).alias("year"),
        *[v.alias(m) for v, m in zip(month_values, months)],
        backfilled_total(given, month_values, tokens).alias("total"),
    )
    return out.filter(F.col("year").isNotNull())


def drop_invalid_years(raw: DataFrame, key: str = "series", tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """(series, raw ano, year) of the rows whose year is numeric."""
    df = trim_headers(raw)
    return df.select(key, "ano", year_of("ano", tokens).alias("year")).filter(F.col("year").isNotNull())


def backfill_total(raw: DataFrame, key: str = "series", tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """(series, year, given_total, total) of the rows with a valid year."""
    df = trim_headers(raw)
    months, total = sales_layout(df.columns, key)
    month_values = [coerce_numeric(F.col(f"`{m}`"), tokens=tokens) for m in months]
    given = coerce_numeric(F.col(f"`{total}`"), tokens=tokens) if total else F.lit(None).cast("double")
    return (
        df.select(
            F.col(key),
            year_of("ano", tokens).alias("year"),
            given.alias("given_total"),
            backfilled_total(given, month_values, tokens).alias("total"),
        )
        .filter(F.col("year").isNotNull())
    )


def city_or_default(c, tokens: Sequence[str] = MISSING_TOKENS):
    """A city stripped of surrounding white space; null or missing becomes 'Nao informada'."""
    return F.coalesce(strip_ws(null_if_missing(c, tokens)), F.lit(UNKNOWN_CITY))


def station_features(raw: DataFrame, tokens: Sequence[str] = MISSING_TOKENS, keep: Sequence[str] = ()) -> DataFrame:
    """Stations as (id, city, country_code, state_province, power_kw, is_fast_dc), the region as typed.

    Columns named in ``keep`` follow as stored.
    """
    return csv_scan_columns(raw, (*STATION_COLUMNS, *keep), tokens).select(
        "id",
        city_or_default("city", ()).alias("city"),
        F.upper("country_code").alias("country_code"),
        "state_province",
        coerce_numeric("power_kw", default=0.0, tokens=()).alias("power_kw"),
        parse_flag("is_fast_dc").alias("is_fast_dc"),
        *keep,
    )


def prepare_stations(
    raw: DataFrame,
    aliases: DataFrame,
    tokens: Sequence[str] = MISSING_TOKENS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Stations as (id, city, country_code, state, power_kw, is_fast_dc) and the ``keep`` columns; one row per input row.

    A batch table has its states worked out once per distinct region text; a stream keys each
    micro-batch's rows directly, as a lookup over a stream cannot be computed up front.
    """
    from evmarket.operators.regions import canonicalize_states

    df = canonicalize_states(
        station_features(raw, tokens, keep), aliases, "state_province", "state", tokens=(), per_distinct_text=not raw.isStreaming,
    )
    return df.select("id", "city", "country_code", "state", "power_kw", "is_fast_dc", *keep)
