"""Incremental fleet job: units per manufacturer kept up to date from the fleet stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evmarket.operators import cleaning, market
from evmarket.operators.ranking import with_global_rank
from evmarket.session import new_run_dir, path_join
from evmarket.sources import tables as src
from evmarket.streaming.common import read_latest, run_to_end, stream_table, version_path

TOTALS_SCHEMA = T.StructType(
    [T.StructField("manufacturer", T.StringType()), T.StructField("units", T.DoubleType())]
)


def stream_manufacturer_totals(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sum units per manufacturer over the arriving fleet rows; return the ranked totals."""
    schema = spark.read.parquet(source).schema
    totals_dir = path_join(work, "totals")
    fleet = cleaning.prepare_fleet(stream_table(spark, source, schema, max_files_per_trigger))
    totals = fleet.filter(F.col("manufacturer").isNotNull()).groupBy("manufacturer").agg(
        F.sum("quantity").alias("units")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(totals_dir, batch_id))

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", path_join(work, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    current = read_latest(spark, totals_dir, TOTALS_SCHEMA)
    return with_global_rank(current, market.manufacturer_order(), "rank").select("manufacturer", "units", "rank")


def fleet_stream_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Units per manufacturer, ranked, from the fleet stream."""
    return stream_manufacturer_totals(
        spark, src.table_path(root, src.FLEET), work or new_run_dir(spark, "fleet_stream_totals")
    )
