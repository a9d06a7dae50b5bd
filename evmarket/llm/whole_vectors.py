"""Vectors in whole numbers, shared by the exact clustering and compression jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evmarket.session import new_run_dir

BLOCK_VECTORS = 10_000


def scaled_vectors(df: DataFrame, vector: str, scale: int, dims: int, *kept: Column) -> DataFrame:
    """The ``kept`` columns and ``v``, each component times ``scale`` rounded down.

    Rows whose vector is null, has another length than ``dims``, or holds a null, NaN or infinite component
    are left out.
    """
    value = F.col(vector)
    whole = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(value.isNotNull() & (F.size(value) == dims) & whole).select(
        *kept, F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def matrix(column: pa.Array, width: int, kind: type = np.int64) -> np.ndarray:
    """A list column of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), width)


def listed(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(values.ravel()))


def vector_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into blocks of a bounded number of rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            yield batch.slice(start, BLOCK_VECTORS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back, so that lost executors recompute nothing."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
