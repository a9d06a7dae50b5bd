"""Jobs over the stored grid snapshots: extraction, de-duplication and the fleet CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from evmarket.operators import cleaning, market, matching
from evmarket.session import new_run_dir
from evmarket.sources import html_grid
from evmarket.sources import tables as src
from evmarket.sources.sinks import read_csv_text, write_csv_unless_empty

FLEET_CSV_SCHEMA = T.StructType([T.StructField(h, T.StringType()) for h in html_grid.CSV_HEADERS])


def html_grid_extract(spark: SparkSession, root: str) -> DataFrame:
    """Fleet records of every grid row with at least four cells, per snapshot."""
    rows = html_grid.grid_rows(src.scan_grid(spark, root))
    return html_grid.fleet_records(rows)


def snapshot_union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct grid row markup once, with its cell count and the snapshots holding it."""
    return html_grid.distinct_markup(html_grid.grid_rows(src.scan_grid(spark, root)))


def write_fleet_csv(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Write fleet records as headed CSV (nothing for no rows) and return the rows read back."""
    if not write_csv_unless_empty(rows, out_dir):
        return spark.createDataFrame([], FLEET_CSV_SCHEMA)
    return read_csv_text(spark, out_dir, FLEET_CSV_SCHEMA)


def grid_to_fleet_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The scraper job: extract, de-duplicate by markup and write the fleet CSV."""
    out_dir = out_dir or new_run_dir(spark, "grid_to_fleet_csv")
    rows = html_grid.distinct_fleet_rows(html_grid.grid_rows(src.scan_grid(spark, root)))
    return write_fleet_csv(spark, rows, out_dir)


def csv_sink(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the extracted fleet rows as headed CSV and read them back as text."""
    out_dir = out_dir or new_run_dir(spark, "csv_sink")
    rows = html_grid.distinct_fleet_rows(html_grid.grid_rows(src.scan_grid(spark, root)))
    return write_fleet_csv(spark, rows, out_dir)


def fleet_refresh_diff(spark: SparkSession, root: str) -> DataFrame:
    """What a newly scraped grid would change in the fleet listing: models added, removed or changed in units."""
    scraped = html_grid.distinct_fleet_rows(html_grid.grid_rows(src.scan_grid(spark, root)))
    return market.fleet_changes(cleaning.prepare_fleet(src.scan_fleet(spark, root)), cleaning.prepare_scraped(scraped))


def model_matching(spark: SparkSession, root: str, threshold: float = matching.THRESHOLD) -> DataFrame:
    """Every car of the fleet listing with the most similar car of the scraped grid, whatever way each is written."""
    scraped = html_grid.distinct_fleet_rows(html_grid.grid_rows(src.scan_grid(spark, root)))
    return matching.most_similar(
        matching.car_keys(cleaning.prepare_fleet(src.scan_fleet(spark, root))), matching.car_keys(cleaning.prepare_scraped(scraped)), threshold)
