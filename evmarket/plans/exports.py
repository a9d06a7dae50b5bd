"""Dashboard exports: the top models as ';'-separated CSV and the state ranking as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evmarket.operators import market, regions
from evmarket.plans.fleet import prepared_fleet
from evmarket.plans.stations import state_metrics
from evmarket.session import new_run_dir
from evmarket.sources.sinks import read_csv_text, write_csv, write_json

MODEL_HEADERS = ("Modelo", "Fabricante", "Quantidade", "Market Share (%)")
STATE_FIELDS = ("estado", "stations", "cities", "avg_power_kw", "fast_dc_rate", "attractiveness_score")


def _numbered(df: DataFrame) -> DataFrame:
    # The files are read back from one small part file, whose rows keep the written order.
    w = Window.orderBy("__line")
    return df.withColumn("__line", F.monotonically_increasing_id()).withColumn(
        "position", F.row_number().over(w).cast("int")
    ).drop("__line")


def export_models_csv(spark: SparkSession, root: str, n: int = 12, out_dir: str | None = None) -> DataFrame:
    """Write the top ``n`` models as one ';'-separated file with display headers; read it back."""
    out_dir = out_dir or new_run_dir(spark, "export_models_csv")
    top = market.top_models(prepared_fleet(spark, root), n).orderBy("position")
    display = top.select(*[F.col(src).alias(dst) for src, dst in zip(("modelo", "fabricante", "quantidade", "market_share"), MODEL_HEADERS)])
    write_csv(display, out_dir, sep=";", single_file=True)
    schema = T.StructType(
        [
            T.StructField(MODEL_HEADERS[0], T.StringType()),
            T.StructField(MODEL_HEADERS[1], T.StringType()),
            T.StructField(MODEL_HEADERS[2], T.LongType()),
            T.StructField(MODEL_HEADERS[3], T.DoubleType()),
        ]
    )
    back = read_csv_text(spark, out_dir, schema, sep=";")
    return _numbered(back).select(
        "position",
        F.col(MODEL_HEADERS[0]).alias("modelo"),
        F.col(MODEL_HEADERS[1]).alias("fabricante"),
        F.col(MODEL_HEADERS[2]).alias("quantidade"),
        F.col(f"`{MODEL_HEADERS[3]}`").alias("market_share"),
    )


STATE_SCHEMA = T.StructType(
    [
        T.StructField("estado", T.StringType()),
        T.StructField("stations", T.LongType()),
        T.StructField("cities", T.LongType()),
        T.StructField("avg_power_kw", T.DoubleType()),
        T.StructField("fast_dc_rate", T.DoubleType()),
        T.StructField("attractiveness_score", T.DoubleType()),
    ]
)


def export_states_json(
    spark: SparkSession, root: str, threshold: float = 0.0, as_array: bool = False, out_dir: str | None = None
) -> DataFrame:
    """Write the threshold-filtered state ranking as JSON in position order; read it back."""
    out_dir = out_dir or new_run_dir(spark, "export_states_json")
    ranked = regions.fast_rate_filter(regions.top_states(state_metrics(spark, root)), threshold)
    # At most twenty rows, kept in one file so the read-back order is the ranking order.
    write_json(ranked.select("position", *STATE_FIELDS), out_dir, as_array=as_array, order_by="position", single_file=True)
    if as_array:
        text = spark.read.text(out_dir)
        rows = text.select(F.inline(F.from_json("value", T.ArrayType(STATE_SCHEMA))))
    else:
        rows = spark.read.schema(STATE_SCHEMA).json(out_dir)
    return _numbered(rows).select("position", *STATE_FIELDS)
