"""Incremental grid extraction: fleet records from snapshots as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.plans.grid import FLEET_CSV_SCHEMA
from evmarket.session import new_run_dir, path_join
from evmarket.sources import html_grid
from evmarket.sources import tables as src
from evmarket.sources.sinks import read_csv_text
from evmarket.streaming.common import exists, run_to_end, stream_table


def stream_grid_records(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append one fleet record per new distinct row markup to ``work``/fleet as CSV.

    The set of markups already emitted is streaming de-duplication state kept in the
    checkpoint, so a markup seen in an earlier batch or run is never written again.
    """
    schema = spark.read.parquet(source).schema
    out_dir = path_join(work, "fleet")
    snapshots = stream_table(spark, source, schema, max_files_per_trigger)
    rows = html_grid.grid_rows(snapshots).filter(F.size("cells") >= 4)
    fresh = rows.dropDuplicates(["row_html"]).select(
        *[F.get(F.col("cells"), i).alias(h) for i, h in enumerate(html_grid.CSV_HEADERS)]
    )
    query = (
        fresh.writeStream.format("csv")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("path", out_dir)
        .option("checkpointLocation", path_join(work, "_checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if not exists(spark, out_dir):
        return spark.createDataFrame([], FLEET_CSV_SCHEMA)
    return read_csv_text(spark, out_dir, FLEET_CSV_SCHEMA)


def grid_stream_extract(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Fleet records from the snapshot stream, each distinct row markup once."""
    return stream_grid_records(
        spark, src.table_path(root, src.GRID), work or new_run_dir(spark, "grid_stream_extract")
    )
