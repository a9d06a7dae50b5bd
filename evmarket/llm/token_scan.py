"""Token counts of the documents in flat token files.

A token file holds nothing but identifiers of fixed width; each document ends with a separator, and no
index says where. Blocks of a file are searched for the separator at once. A document may begin in one
block and end in a later one, so a prefix scan over the blocks carries the last separator's place and the
number of documents so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def document_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2",
                    block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every document of the token files in ``path``: file, document (from 0), start and n_tokens.

    Positions count tokens from the file's beginning; the separator belongs to no document. An empty
    document has no tokens, and tokens after the last separator are a document of their own. ``dtype`` is
    numpy's name for the tokens' type. A file is read by one task and must be under 2 GB; an empty file has
    no documents, and one whose size is not a whole number of tokens fails.
    """
    size = np.dtype(dtype).itemsize

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                raw = content.as_buffer()
                if raw.size % size:
                    raise ValueError(f"{name}: {raw.size} bytes are not a whole number of tokens")
                tokens = np.frombuffer(raw, dtype)
                for number, start in enumerate(range(0, len(tokens), block_tokens)):
                    block = tokens[start:start + block_tokens]
                    ends = np.flatnonzero(block == separator) + start
                    if start + len(block) == len(tokens) and block[-1] != separator:
                        ends = np.append(ends, len(tokens))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name.as_py()]), pa.array([number], pa.int64()), pa.array([ends], pa.list_(pa.int64()))],
                        ["file", "block", "ends"])

    blocks = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content").mapInArrow(
        scan, "file string, block long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.withColumn("last", F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1))).withColumn(
        "earlier", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)))
    starts = F.transform(F.concat(F.array("last"), "ends"), lambda end: end + 1)
    documents = stitched.where(F.size("ends") > 0).select(
        "file", "earlier", F.posexplode(F.arrays_zip("ends", F.slice(starts, F.lit(1), F.size("ends")).alias("start"))))
    return documents.select("file", (F.col("earlier") + F.col("pos")).alias("document"), F.col("col.start").alias("start"),
                            (F.col("col.ends") - F.col("col.start")).alias("n_tokens"))
