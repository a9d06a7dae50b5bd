"""Flat token files of a document table, and the token count of each of its documents.

The files hold 16-bit tokens and separators only. To find a document again, its tokens are written under the
file it was read from, in the order of its rows there. That order does not depend on how Spark cuts the
table into tasks, so documents and counts meet by file and row whatever machines wrote or read them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evmarket.llm.token_scan import document_tokens
from evmarket.session import new_run_dir

# How the 50k vocabulary cuts a text before it merges bytes, and its end-of-document token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEPARATOR = 50256
# A file is read as a whole, so a task begins another one after this many bytes.
FILE_BYTES = 8 << 20


def _with_place(docs: DataFrame) -> DataFrame:
    """Add ``source``, a hash of the file that a row was read from, and ``row``, its number there."""
    return docs.withColumn("source", F.xxhash64("_metadata.file_path")).withColumn("row", F.col("_metadata.row_index"))


def write_token_files(docs: DataFrame, path: str, ranks_file: str, text: str = "text") -> None:
    """Encode the texts of ``docs``, a table read from Parquet, into token files under ``path``.

    There is a folder per file of the table. Its token files, by task and piece, hold the rows in order, each followed
    by SEPARATOR. A piece ends with the document that takes it past FILE_BYTES. A null text is empty.
    """
    file_bytes = FILE_BYTES
    with open(ranks_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.value.splitlines())}
        coder = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        written = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                tokens = [np.array(coder.encode_ordinary(value.as_py() or ""), "<u2").tobytes() for value in rows.column(2)]
                ends = written + np.cumsum([len(row) + 2 for row in tokens])
                pieces = np.append(written, ends[:-1]) // file_bytes
                written = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:2], pa.array(pieces, pa.int64()), pa.array(tokens, pa.binary())], ["source", "row", "piece", "tokens"])

    encoded = _with_place(docs).select("source", "row", text).mapInArrow(encode, "source long, row long, piece long, tokens binary")
    # The text writer puts down the bytes as they are, and after each row its line end: here the separator.
    encoded.sortWithinPartitions("source", "piece", "row").select("source", "piece", F.col("tokens").cast("string")).write.partitionBy(
        "source", "piece").option("lineSep", chr(SEPARATOR)).option("encoding", "UTF-16LE").text(path)


def count_tokens(docs: DataFrame, path: str, id: str = "doc_id") -> DataFrame:
    """(id, n_tokens) of every row of ``docs``, counted in the token files that ``write_token_files`` made of it."""
    number = lambda pattern: F.regexp_extract("file", pattern, 1).cast("long")
    counts = document_tokens(docs.sparkSession, path, SEPARATOR).withColumn("source", number(r"source=(-?\d+)/"))
    # A file's first document follows the last one of the files before it.
    files = counts.groupBy("source", "file").agg(F.count(F.lit(1)).alias("documents"))
    earlier = Window.partitionBy("source").orderBy(number(r"/part-(\d+)"), number(r"/piece=(\d+)/")).rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("file", F.coalesce(F.sum("documents").over(earlier), F.lit(0)).alias("first"))
    numbered = counts.join(first, "file").select("source", (F.col("first") + F.col("document")).alias("row"), "n_tokens")
    return _with_place(docs).select(id, "source", "row").join(numbered, ["source", "row"]).select(id, "n_tokens")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, counted in flat token files."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    path = new_run_dir(spark, "tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(docs, path)
