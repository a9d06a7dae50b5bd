"""The corpus pipeline: from raw documents to sampled training tokens.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written as Parquet and read back
as the next stage's documents. Documents are dropped by their place in these files, as ids may be null or repeat.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evmarket.llm.identifiers import mask_identifiers
from evmarket.llm.mixing import mixed_rows
from evmarket.llm.pieces import sample_pieces
from evmarket.llm.quality_rules import judge_quality
from evmarket.llm.simhash import near_duplicates
from evmarket.session import broadcast_if_small, materialize, new_run_dir


# Rows that Python reads at a time. Spark's usual ten thousand would be a large share of an executor, as texts are long.
TEXTS_PER_BATCH = 1000


def _read_few_at_a_time(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def _with_place(docs: DataFrame) -> DataFrame:
    """Add ``_place``, a number for the file and row that a document was read from."""
    path = F.col("_metadata.file_path").alias("_file")
    files = docs.select(path).distinct().select("_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_number"))
    row = F.col("_metadata.row_index").alias("_row")
    return docs.select("*", path, row).join(broadcast_if_small(materialize(files)), "_file").withColumn(
        "_place", F.shiftleft("_number", 40) + F.col("_row")).drop("_file", "_number", "_row")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(dropped.select("_place")), "_place", "left_anti").drop("_place")


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    _read_few_at_a_time(spark)
    docs = _with_place(docs)
    return _without(docs, judge_quality(docs, id="_place").where("NOT kept"))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group. Null ids come last."""
    _read_few_at_a_time(spark)
    docs = _with_place(docs)
    groups = near_duplicates(docs, id="_place").select("_place", "component_id")
    several = groups.where("_place != component_id").select("component_id").distinct()
    members = materialize(groups.join(several, "component_id", "left_semi")).join(docs.select("_place", "doc_id"), "_place")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_place")).alias("first"))
    copies = members.join(first, "component_id").where("_place != first._place")
    return _without(docs, copies)


def hide_identifiers(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal identifiers in the texts."""
    return mask_identifiers(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the source mix asks for."""
    return mixed_rows(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Distinct sampled segmentations of each document, numbered by ``sample``."""
    _read_few_at_a_time(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(docs, model).select("doc_id", "sample", "pieces", F.size("pieces").alias("n_pieces"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_copies),
    ("personal identifiers", hide_identifiers),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
