"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are fitted by rounds of assignment and averaging. Most parts stay with their entry, and a bound
shows it without comparing all entries: when a part is compared in full, its distance to the nearest other
entry is kept with the number of that round. All earlier codebooks are kept too, so in a later round the bound
only shrinks by how far the entries truly lie from where they were then. That is never more, and mostly less,
than the sum of their moves. A part is compared in full again when its own entry is not surely the nearest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.llm.whole_vectors import listed, matrix, scaled_vectors, stored, vector_blocks
from evmarket.session import broadcast_if_small

DIMS, SCALE, PARTS, ENTRIES, ROUNDS = 64, 4096, 8, 16, 6
# Relative allowance for rounding; it makes bounds smaller and displacements larger.
_SLACK = 2.0 ** -46
_STATE = "v array<long>, codes array<smallint>, stamps array<smallint>, bounds array<double>, error long"


def displacements(history: np.ndarray, part: int) -> np.ndarray:
    """[round, entry]: the farthest that any other entry of ``part`` lies now from its place in that round."""
    moved = np.sqrt(((history[-1, part] - history[:, part]) ** 2).sum(axis=2)) * (1 + _SLACK)
    order = np.argsort(moved, axis=1)
    rounds = np.arange(len(history))
    out = np.repeat(moved[rounds, order[:, -1], None], moved.shape[1], axis=1)
    out[rounds, order[:, -1]] = moved[rounds, order[:, -2]] if moved.shape[1] > 1 else 0
    return out


def reassign(values: np.ndarray, history: np.ndarray, part: int, codes: np.ndarray, stamps: np.ndarray,
             bounds: np.ndarray) -> tuple[np.ndarray, int]:
    """Update one part's codes, stamps and bounds in place; return the squared errors and how many were compared in full.

    A negative code is one not known yet. Ties go to the lower entry.
    """
    entries = history[-1, part]
    error = ((values - entries[np.maximum(codes, 0)]) ** 2).sum(axis=1)
    room = bounds - displacements(history, part)[stamps, codes]
    again = np.flatnonzero((codes < 0) | (np.sqrt(error) * (1 + _SLACK) >= room * (1 - np.sign(room) * _SLACK)))
    distance = np.stack([((values[again] - entry) ** 2).sum(axis=1) for entry in entries], axis=1)
    best = distance.argmin(axis=1)
    row = np.arange(len(again))
    error[again] = distance[row, best]
    other = distance.astype(float)
    other[row, best] = np.inf
    codes[again], stamps[again] = best, len(history) - 1
    bounds[again] = np.sqrt(other.min(axis=1)) * (1 - _SLACK) if len(again) else 0
    return error, len(again)


def _assign(history: np.ndarray) -> Callable:
    _, parts, _, width = history.shape

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in vector_blocks(batches):
            vectors = matrix(rows.column("v"), parts * width)
            if "codes" in rows.schema.names:
                codes, stamps = (matrix(rows.column(name), parts, np.int16).copy() for name in ("codes", "stamps"))
                bounds = matrix(rows.column("bounds"), parts, float).copy()
            else:
                codes, stamps = np.full((len(vectors), parts), -1, np.int16), np.zeros((len(vectors), parts), np.int16)
                bounds = np.zeros((len(vectors), parts))
            error = np.zeros(len(vectors), np.int64)
            for p in range(parts):
                error += reassign(vectors[:, p * width:(p + 1) * width], history, p, codes[:, p], stamps[:, p], bounds[:, p])[0]
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), rows.column("v"), listed(codes), listed(stamps), listed(bounds), pa.array(error)],
                ["row", "v", "codes", "stamps", "bounds", "error"])

    return assign


def _sums(parts: int, n_entries: int, width: int) -> Callable:
    """One task's totals and counts (place ``width``) per part and entry."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, n_entries, width + 1), np.int64)
        for rows in vector_blocks(batches):
            vectors, codes = matrix(rows.column(0), parts * width), matrix(rows.column(1), parts)
            for p in range(parts):
                np.add.at(total[p, :, :width], codes[:, p], vectors[:, p * width:(p + 1) * width])
                total[p, :, width] += np.bincount(codes[:, p], minlength=n_entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    return add


def encode_vectors(df: DataFrame, *keep: str, vector: str = "embedding", order: str = "vec_id", dims: int = DIMS,
                   scale: int = SCALE, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[
                       DataFrame, np.ndarray]:
    """Fit codebooks and encode every vector: (rows, codebooks).

    Rows have the ``keep`` columns, codes (one entry number per part) and error (squared, summed over the parts);
    codebooks is an array [part, entry, component]. Components are multiplied by ``scale`` and rounded down. Vectors
    that are null, of another length than ``dims`` or not finite are left out. Each codebook starts as the parts of
    the vectors with the smallest ``order`` (null last, equal ones by their vectors), fewer if there are fewer
    vectors; every round moves each used entry to the mean of its parts, rounded down. Repeated rows count as often
    as they occur. Squared distances must stay below 2^63. No vectors give no rows and codebooks without entries.
    """
    width = dims // parts
    vectors = scaled_vectors(df, vector, scale, dims, F.struct(*keep).alias("row"), F.col(order).alias("order"))
    first = vectors.orderBy(F.col("order").asc_nulls_last(), "v").limit(entries).collect()
    kind = vectors.schema["row"].dataType.simpleString()
    if not first:
        empty = df.sparkSession.createDataFrame([], f"row {kind}, codes array<smallint>, error long")
        return empty.select("row.*", "codes", "error"), np.zeros((parts, 0, width), np.int64)
    start = np.array([row.v for row in first], np.int64).reshape(len(first), parts, width).swapaxes(0, 1)
    history, state = start[None], vectors.select("row", "v")
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assign(history), f"row {kind}, {_STATE}"), "codes")
        sums = state.select("v", "codes").mapInArrow(_sums(parts, len(first), width), "place long, total long")
        total = np.zeros(parts * len(first) * (width + 1), np.int64)
        for place, value in sums.groupBy("place").agg(F.sum("total")).collect():
            total[place] = value
        total = total.reshape(parts, len(first), width + 1)
        count = total[:, :, width:]
        history = np.concatenate([history, np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), history[-1])[None]])
    state = stored(state.mapInArrow(_assign(history), f"row {kind}, {_STATE}").select("row", "codes", "error"), "codes")
    return state.select("row.*", "codes", "error"), history[-1]


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, with the summed error of its label and a digest of all codebooks."""
    rows, codebooks = encode_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "label")
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "name")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    values = ",".join(map(str, codebooks.ravel().tolist()))
    return rows.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(values), 256).alias("codebooks_sha256"))
