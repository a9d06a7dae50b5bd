"""Incremental station jobs: the current-version table and the live state ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.operators import cleaning, regions, versions
from evmarket.operators.ranking import with_global_rank
from evmarket.session import new_run_dir, path_join
from evmarket.sources import tables as src
from evmarket.streaming.common import keep_merged, read_latest, run_to_end, stream_table, version_path


def upsert_stations(
    spark: SparkSession,
    source: str,
    table_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge station versions arriving as files under ``source`` into the current table, and return it.

    ``table_dir`` is laid out as :func:`keep_merged` says, with ``quarantine/`` beside it for rows with a null id,
    one folder per batch.
    """
    quarantine_dir = path_join(table_dir, "quarantine")

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        versions.quarantined(batch).write.mode("overwrite").parquet(version_path(quarantine_dir, batch_id))

    stream = stream_table(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    return keep_merged(stream, table_dir, versions.latest_versions, set_aside)


def station_upsert(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """The current station table: one row per non-null id, its latest version."""
    table_dir = table_dir or new_run_dir(spark, "station_upsert")
    return upsert_stations(spark, src.table_path(root, src.STATIONS), table_dir)


def current_state_ranking(spark: SparkSession, root: str, code: str = "BR") -> DataFrame:
    """The state ranking over current stations only, one version per station id."""
    current = versions.latest_versions(src.scan_stations(spark, root), keep=src.STATION_COLUMNS)
    return regions.state_attractiveness(
        regions.measure_states(cleaning.station_features(current), src.scan_aliases(spark, root), code))


SUMS_SCHEMA = "state_province string, city string, stations long, rows long, power_sum double, fast_rows long"


def stream_state_ranking(
    spark: SparkSession,
    root: str,
    work: str,
    code: str = "BR",
    max_files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Keep sums of the arriving stations per region text and city; return the ranking.

    No watermark: late rows always count. Regions are named when the ranking is read, so no Python
    runs on arriving rows. Each micro-batch writes the small table of sums as a new version.
    """
    source = source or src.table_path(root, src.STATIONS)
    schema = spark.read.parquet(source).schema
    partial_dir = path_join(work, "partials")
    stream = stream_table(spark, source, schema, max_files_per_trigger)
    partials = regions.region_sums(cleaning.station_features(stream), code)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(partial_dir, batch_id))

    query = (
        partials.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", path_join(work, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    metrics = regions.metrics_from_sums(read_latest(spark, partial_dir, SUMS_SCHEMA), src.scan_aliases(spark, root))
    return with_global_rank(regions.scored_states(metrics), regions.rank_order(), "rank").select(
        *regions.METRIC_COLUMNS, "score", "rank"
    )


def stations_stream_ranking(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The state ranking kept up to date from the station stream."""
    return stream_state_ranking(spark, root, work or new_run_dir(spark, "stations_stream_ranking"))


def first_seen(rows: DataFrame) -> DataFrame:
    """(state_province, id, updated_at): when each station was first published under each region text."""
    return rows.groupBy("state_province", "id").agg(F.min(versions.STAMP).alias(versions.STAMP))


def stream_stations_added(
    spark: SparkSession,
    root: str,
    work: str,
    code: str = "BR",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """(state, month, stations): stations newly added per state and month, from the arriving station rows.

    A station is added in the month of its earliest version in a state, so later versions and repeated rows add
    nothing. There is no watermark: a late row moves its station to the older month however late it is. Rows
    without an id are left out. Regions are named when the counts are read, so no Python runs on arriving rows.
    """
    source = src.table_path(root, src.STATIONS)
    stream = stream_table(spark, source, spark.read.parquet(source).schema, max_files_per_trigger)
    rows = regions.country_filter(cleaning.station_features(stream, keep=(versions.STAMP,)), code).where("id IS NOT NULL")
    seen = keep_merged(rows.select("state_province", "id", versions.STAMP), work, first_seen)
    named = regions.canonicalize_states(seen, src.scan_aliases(spark, root), tokens=(), per_distinct_text=True)
    added = named.groupBy("state", "id").agg(F.min(versions.STAMP).alias("since"))
    return added.groupBy("state", F.trunc("since", "month").alias("month")).agg(F.count(F.lit(1)).alias("stations"))


def stations_added_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """How many stations each state gained in each month, kept up to date from the station stream."""
    return stream_stations_added(spark, root, work or new_run_dir(spark, "stations_added_stream"))
