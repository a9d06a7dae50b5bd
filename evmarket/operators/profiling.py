"""Profiles of the raw inputs: column names, types, non-null counts and invalid values.

Each table is profiled in one aggregate pass, whatever its width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evmarket.functions.missing import MISSING_TOKENS, null_if_missing
from evmarket.functions.numbers import coerce_numeric, parse_percent
from evmarket.operators.cleaning import sales_layout, strip_name, year_of
from evmarket.sources.tables import require_columns


def header_names(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table, position, raw_name, name) for every column of each table, stored order."""
    rows = [
        (table, i + 1, raw, strip_name(raw))
        for table, df in tables.items()
        for i, raw in enumerate(df.columns)
    ]
    schema = "table string, position int, raw_name string, name string"
    return spark.createDataFrame(rows, schema)


def _present(field: T.StructField, tokens: Sequence[str]):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        c = null_if_missing(c, tokens)
    return c


def table_profile(table: str, df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """(table, position, column, data_type, non_null, rows) of one table, in one pass."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(_present(f, tokens)).alias(f"__c{i}") for i, f in enumerate(fields)],
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__c{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.lit(table).alias("table"), F.inline(cells), F.col("__rows").alias("rows")).select(
        "table", "position", "column", "data_type", "non_null", "rows"
    )


def _column_checks(table: str, df: DataFrame, checks: Sequence[tuple[str, object]], tokens: Sequence[str]) -> DataFrame:
    """One pass over ``df`` counting missing and invalid values of each checked column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (name, reader) in enumerate(checks):
        raw = F.col(f"`{name}`")
        missing = null_if_missing(raw, tokens).isNull()
        invalid = (~missing) & reader(raw).isNull()
        aggs.append(F.sum(missing.cast("long")).alias(f"__m{i}"))
        aggs.append(F.sum(invalid.cast("long")).alias(f"__v{i}"))
    counts = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.coalesce(F.col(f"__m{i}"), F.lit(0)).alias("missing"),
                F.coalesce(F.col(f"__v{i}"), F.lit(0)).alias("invalid"),
            )
            for i, (name, _) in enumerate(checks)
        ]
    )
    return counts.select(F.lit(table).alias("table"), F.inline(cells), F.col("__rows").alias("rows")).select(
        "table", "column", "rows", "missing", "invalid"
    )


def input_validation(
    fleet: DataFrame,
    sales: DataFrame,
    stations: DataFrame,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """(table, column, rows, missing, invalid) for every numeric text column of the inputs.

    Fails when a required column is absent or the sales header names total twice.
    """
    fleet = fleet.toDF(*[strip_name(c) for c in fleet.columns])
    require_columns(fleet, ("Quantidade", "MarketShare"), "fleet table")
    sales = sales.toDF(*[strip_name(c) for c in sales.columns])
    require_columns(sales, ("series", "ano"), "sales table")
    months, total = sales_layout(sales.columns)
    require_columns(stations, ("power_kw",), "station table")

    def number(c):
        return coerce_numeric(c, tokens=tokens)

    def percent(c):
        return parse_percent(c, tokens)

    def year(c):
        return year_of(c, tokens)

    sales_checks = [("ano", year)] + [(m, number) for m in months] + ([(total, number)] if total else [])
    return (
        _column_checks("fleet_models", fleet, [("Quantidade", number), ("MarketShare", percent)], tokens)
        .unionByName(_column_checks("sales_monitor", sales, sales_checks, tokens))
        .unionByName(_column_checks("charging_stations", stations, [("power_kw", number)], tokens))
    )
