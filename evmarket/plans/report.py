"""The market report: headline figures, chart series, narrative, and the batch job that writes it.

Each branch first reduces its table to a small aggregate (one row, or at most a few dozen
rows for the charts and tables); the branches meet in one-row cross joins, so no data row is
ever gathered on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.operators import cleaning, market, regions, trends
from evmarket.session import materialize, new_run_dir, path_join
from evmarket.sources import tables as src
from evmarket.sources.sinks import snapshot_tables, write_json

NATIONAL_SERIES = "BR-ALL-all-0000000"
MANUFACTURER_CHART = 8
NO_DATA = "Sem dados"

KPI_COLUMNS = (
    "total_units", "total_models", "total_manufacturers", "top_manufacturer", "top_manufacturer_units",
    "top_manufacturer_share", "top_model", "top_model_units", "growth_cagr", "best_month",
    "best_month_units", "br_station_count", "recommended_state",
)


class Inputs:
    """The three inputs of one report run, with the root and path each table came from.

    Fleet and sales are prepared; stations keep their regions as typed, as only the few sums behind ``metrics``
    need canonical names.
    """

    def __init__(self, spark: SparkSession, roots: Sequence[str | src.Folder] | str | src.Folder):
        roots = [roots] if isinstance(roots, (str, src.Folder)) else list(roots)
        self.origins: dict[str, str] = {}
        self.paths: dict[str, str] = {}
        raw = {}
        for name in (src.FLEET, src.SALES, src.STATIONS, src.ALIASES):
            self.origins[name], self.paths[name] = src.locate_table(spark, roots, name)
            raw[name] = src.read_located(spark, self.paths[name])
        self.raw = raw
        self.fleet = cleaning.prepare_fleet(raw[src.FLEET])
        self.sales = cleaning.prepare_sales(raw[src.SALES])
        self.stations = cleaning.station_features(raw[src.STATIONS])
        self._metrics: DataFrame | None = None

    @property
    def metrics(self) -> DataFrame:
        """Per-state station metrics, computed once per run and shared by every report part."""
        if self._metrics is None:
            self._metrics = regions.measure_states(self.stations, self.raw[src.ALIASES])
        return self._metrics

    def series_sales(self, series: str) -> DataFrame:
        """The sales of one series, a row per year, computed once for all figures that need them."""
        return materialize(_series_sales(self.sales, series))


def _series_sales(sales: DataFrame, series: str) -> DataFrame:
    return sales.filter(F.col(trends.KEY) == F.lit(series))


def kpi_frame(
    fleet: DataFrame, sales: DataFrame, stations: DataFrame, series: str = NATIONAL_SERIES,
    metrics: DataFrame | None = None,
) -> DataFrame:
    """The thirteen headline figures as exactly one row, also for empty inputs.

    With ``metrics`` given, ``stations`` are only counted and need no more than a country_code.
    """
    one_series = _series_sales(sales, series)
    months = trends.month_columns(one_series)
    # No sales rows: no growth, 0.0. An undefined rate of existing rows stays null.
    cagr = trends.sales_cagr(trends.yearly_sales(one_series)).agg(
        F.when(F.count(F.lit(1)) == 0, 0.0).otherwise(F.first("cagr_pct")).alias("growth_cagr")
    )
    first_month = months[0] if months else trends.NO_MONTH
    if months:
        peak = trends.best_month(trends.monthly_seasonality(one_series)).agg(
            F.coalesce(F.first("best_month"), F.lit(first_month)).alias("best_month"),
            F.coalesce(F.first("best_month_units"), F.lit(0)).cast("long").alias("best_month_units"),
        )
    else:
        peak = one_series.sparkSession.range(1).select(
            F.lit(trends.NO_MONTH).alias("best_month"), F.lit(0).cast("long").alias("best_month_units")
        )
    metrics = metrics if metrics is not None else regions.state_metrics(stations)
    parts = [
        market.fleet_totals(fleet),
        market.market_leader(fleet),
        market.top_model(fleet),
        cagr,
        peak,
        regions.station_count(stations),
        regions.recommended_state(metrics),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.crossJoin(part)
    return out.select(*KPI_COLUMNS)


def chart_frame(
    fleet: DataFrame, sales: DataFrame, stations: DataFrame, series: str = NATIONAL_SERIES, metrics: DataFrame | None = None
) -> DataFrame:
    """(chart, position, label, value, fast_dc_rate): the five chart series, in source order."""
    one_series = _series_sales(sales, series)
    yearly = trends.yearly_sales(one_series)
    no_rate = F.lit(None).cast("double").alias("fast_dc_rate")

    def chart(name: str, df: DataFrame, position: Column, label: Column, value: Column, rate: Column = no_rate) -> DataFrame:
        return df.select(
            F.lit(name).alias("chart"),
            position.cast("int").alias("position"),
            label.cast("string").alias("label"),
            value.cast("double").alias("value"),
            rate,
        )

    top = regions.top_states(metrics if metrics is not None else regions.state_metrics(stations))
    parts = [
        chart("manufacturer_share", market.top_manufacturers(fleet, MANUFACTURER_CHART), F.col("rank"), F.col("manufacturer"), F.col("units")),
        chart("yearly_sales", yearly, F.col("position"), F.col("year"), F.col("units")),
        chart("yoy_growth", trends.yoy_growth(yearly), F.col("position"), F.col("year"), F.col("yoy_pct")),
        chart("monthly_sales", trends.monthly_seasonality(one_series), F.col("month_no"), F.col("month"), F.col("units")),
        chart("state_stations", top, F.col("position"), F.col("estado"), F.col("stations"), F.col("fast_dc_rate").alias("fast_dc_rate")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _ordered(items: Column) -> Column:
    return F.transform(F.array_sort(items), lambda r: r["v"])


def _series_struct(charts: DataFrame, name: str, with_rate: bool = False) -> Column:
    """Aggregate expression: one chart as parallel label and value arrays in position order."""
    pick = F.col("chart") == F.lit(name)

    def arr(field: str) -> Column:
        item = F.struct(F.col("position").alias("k"), F.col(field).alias("v"))
        return _ordered(F.collect_list(F.when(pick, item)))

    fields = [arr("label").alias("labels"), arr("value").alias("values")]
    if with_rate:
        fields.append(arr("fast_dc_rate").alias("fast_dc_rate"))
    return F.struct(*fields).alias(name)


def nested_charts(chart_rows: DataFrame) -> DataFrame:
    """One row with all chart series in the struct ``charts``."""
    return chart_rows.agg(
        F.struct(
            _series_struct(chart_rows, "manufacturer_share"),
            _series_struct(chart_rows, "yearly_sales"),
            _series_struct(chart_rows, "yoy_growth"),
            _series_struct(chart_rows, "monthly_sales"),
            _series_struct(chart_rows, "state_stations", with_rate=True),
        ).alias("charts")
    )


def _count(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("string")


def _units(c: str) -> Column:
    return F.format_number(F.coalesce(F.col(c), F.lit(0)).cast("double"), 0)


def _percent(c: str) -> Column:
    """'66.67%' or '60.0%'; an undefined rate is 'n/a'."""
    digits = F.regexp_replace(F.format_string("%.2f", F.col(c).cast("double")), "0$", "")
    return F.when(F.col(c).isNull(), "n/a").otherwise(F.concat(digits, F.lit("%")))


def _line(kind: str, position: int, template: str, *figures: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"), F.lit(position).alias("position"),
        (F.format_string(template, *figures) if figures else F.lit(template)).alias("text"),
        F.array(*figures).cast("array<string>").alias("figures"),
    )


def narrative_lines() -> Column:
    """The summary, five insights and four recommendations, written from the columns of ``narrative_facts``."""
    state, leader = F.col("recommended_state"), F.col("top_manufacturer")
    return F.array(
        _line("summary", 1, "%s is the recommended state for new charging stations.", state),
        _line("insight", 1, "%s electric vehicles are in circulation, of %s models from %s manufacturers.",
              _units("total_units"), _count("total_models"), _count("total_manufacturers")),
        _line("insight", 2, "%s leads the market with %s of the fleet, or %s units.",
              leader, _percent("top_manufacturer_share"), _units("top_manufacturer_units")),
        _line("insight", 3, "The five largest manufacturers hold %s of the fleet.", _percent("share_pct")),
        _line("insight", 4, "Yearly sales went from %s to %s units, a compound growth rate of %s.",
              _units("first_units"), _units("last_units"), _percent("growth_cagr")),
        _line("insight", 5, "Brazil has %s charging station records, and %s is the most attractive state.",
              _count("br_station_count"), state),
        _line("recommendation", 1, "Build the next charging stations in %s.", state),
        _line("recommendation", 2, "Plan connectors and partnerships around the leading manufacturers, whose fleets drive demand."),
        _line("recommendation", 3, "Add charging capacity ahead of the peak sales months."),
        _line("recommendation", 4, "Look for sites in states with many cities but few stations."),
    )


def narrative_facts(kpis: DataFrame, fleet: DataFrame, sales: DataFrame, series: str = NATIONAL_SERIES) -> DataFrame:
    """The headline figures with share_pct of the five largest manufacturers, and first_units and last_units sold."""
    yearly = trends.yearly_sales(_series_sales(sales, series)).agg(
        F.min_by("units", "position").alias("first_units"), F.max_by("units", "position").alias("last_units"))
    return kpis.crossJoin(market.top_n_concentration(fleet, 5).select("share_pct")).crossJoin(yearly)


def analysis_report(
    inputs: Inputs,
    series: str = NATIONAL_SERIES,
    generated_at: dt.datetime | None = None,
    dataset_origin: str | None = None,
) -> DataFrame:
    """The whole report as one row of nested structs and arrays."""
    fleet, sales, stations = inputs.fleet, inputs.series_sales(series), inputs.stations
    kpis = kpi_frame(fleet, sales, stations, series, inputs.metrics)
    chart_rows = chart_frame(fleet, sales, stations, series, inputs.metrics)
    charts = nested_charts(chart_rows)
    model_rows = market.top_models(fleet, 50)
    models = model_rows.agg(
        _ordered(
            F.collect_list(
                F.struct(
                    F.col("position").alias("k"),
                    F.struct("modelo", "fabricante", "quantidade", "market_share").alias("v"),
                )
            )
        ).alias("top_models")
    )
    state_rows = regions.top_states(inputs.metrics)
    states = state_rows.agg(
        _ordered(
            F.collect_list(
                F.struct(
                    F.col("position").alias("k"),
                    F.struct("estado", "stations", "cities", "avg_power_kw", "fast_dc_rate", "attractiveness_score").alias("v"),
                )
            )
        ).alias("top_states")
    )
    stamp = F.lit(generated_at).cast("timestamp") if generated_at else F.current_timestamp()
    origin = dataset_origin or ", ".join(sorted(set(inputs.origins.values())))
    sources = F.array(
        *[
            F.struct(F.lit(name).alias("table"), F.lit(path).alias("path"))
            for name, path in inputs.paths.items()
        ]
    )
    meta = F.struct(
        stamp.alias("generated_at"),
        F.lit(origin).alias("dataset_origin"),
        sources.alias("source_files"),
        F.lit(series).alias("sales_series"),
    )
    texts = lambda kind: F.filter("lines", lambda line: line["kind"] == kind)["text"]
    return (
        narrative_facts(kpis, fleet, sales, series)
        .select(F.struct(*KPI_COLUMNS).alias("kpis"), narrative_lines().alias("lines"))
        .crossJoin(charts)
        .crossJoin(models)
        .crossJoin(states)
        .select(
            meta.alias("meta"),
            texts("summary")[0].alias("executive_summary"),
            "kpis",
            "charts",
            F.struct("top_models", "top_states").alias("tables"),
            texts("insight").alias("insights"),
            texts("recommendation").alias("recommendations"),
        )
    )


def kpi_summary(spark: SparkSession, root: str, series: str = NATIONAL_SERIES) -> DataFrame:
    """The thirteen headline figures of the report, as one row."""
    inputs = Inputs(spark, root)
    return kpi_frame(inputs.fleet, inputs.series_sales(series), inputs.stations, series, inputs.metrics)


def report_narrative(spark: SparkSession, root: str, series: str = NATIONAL_SERIES) -> DataFrame:
    """The report's sentences, one row each: kind, position, text and the figures it holds as written."""
    inputs = Inputs(spark, root)
    sales = inputs.series_sales(series)
    kpis = kpi_frame(inputs.fleet, sales, inputs.stations, series, inputs.metrics)
    return narrative_facts(kpis, inputs.fleet, sales, series).select(F.inline(narrative_lines()))


def chart_series(spark: SparkSession, root: str, series: str = NATIONAL_SERIES) -> DataFrame:
    """The five ordered chart series of the report."""
    inputs = Inputs(spark, root)
    return chart_frame(inputs.fleet, inputs.series_sales(series), inputs.stations, series, inputs.metrics)


def input_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write a gzip CSV copy of the three inputs; (table, rows) counted from the copies."""
    out_dir = out_dir or new_run_dir(spark, "input_snapshot")
    tables = {name: src.read_table(spark, root, name) for name in (src.FLEET, src.SALES, src.STATIONS)}
    return snapshot_tables(spark, tables, out_dir)


def market_report(
    spark: SparkSession,
    root: str | src.Folder | Sequence[str | src.Folder],
    out_dir: str | None = None,
    series: str = NATIONAL_SERIES,
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """The batch job: clean the inputs, build and write the report, keep a copy of the inputs.

    ``root`` may be a list of folders, each with or without its subfolders (``Folder``); every table is read, as
    Parquet or CSV, from the first that holds it, and its origin is recorded in the report. Outputs under ``out_dir`` replace earlier ones.
    Returns (output, rows) of what was written.
    """
    out_dir = out_dir or new_run_dir(spark, "market_report")
    inputs = Inputs(spark, root)
    report = analysis_report(inputs, series, generated_at)
    report_path = path_join(out_dir, "report")
    write_json(report, report_path, single_file=True)
    written = [("report", spark.read.json(report_path).count())]
    snaps = snapshot_tables(
        spark,
        {name: inputs.raw[name] for name in (src.FLEET, src.SALES, src.STATIONS)},
        path_join(out_dir, "snapshot"),
    )
    snap_rows = snaps.select(F.concat(F.lit("snapshot_"), F.col("table")).alias("output"), "rows")
    return spark.createDataFrame(written, "output string, rows bigint").unionByName(snap_rows)
