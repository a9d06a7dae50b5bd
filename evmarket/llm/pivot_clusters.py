"""Exact K-means in whole numbers, with most distances ruled out by Ptolemy's inequality.

For two pivots s and t, any vector q and any centroid c satisfy

    d(q, c) * d(s, t) >= |d(q, s) * d(c, t) - d(q, t) * d(c, s)|.

The pivots are the starting centroids, taken in fixed pairs. Every vector's distances to them are worked out
once and stored with it; each round adds only those of the few centroids. A centroid whose bound exceeds a
distance already known is skipped, the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evmarket.llm.whole_vectors import listed, matrix, scaled_vectors, stored, vector_blocks

DIMS, SCALE, CLUSTERS, ROUNDS = 64, 1024, 8, 10
SEED = "3"
# Relative allowance for the rounding of a bound; a bound is only ever made smaller by it.
_SLACK = 2.0 ** -46
# Places of the two totals that travel with a cluster's component sums.
_COUNT, _DISTANCE = -1, -2


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances, one column per point."""
    out = np.empty((len(vectors), len(points)), np.int64)
    for j, point in enumerate(points):
        apart = vectors - point
        out[:, j] = np.einsum("ij,ij->i", apart, apart)
    return out


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds of the squared distances to the centroids, from squared distances to the pivots."""
    near, far = np.sqrt(to_pivots), np.sqrt(squared_distances(centroids, pivots))
    bound = np.zeros((len(near), len(centroids)))
    for s in range(0, len(pivots) - 1, 2):
        apart = np.sqrt(float(((pivots[s] - pivots[s + 1]) ** 2).sum()))
        if apart:
            a, b = near[:, s, None] * far[None, :, s + 1], near[:, s + 1, None] * far[None, :, s]
            np.maximum(bound, (np.abs(a - b) - (a + b) * _SLACK) / apart, out=bound)
    return bound * bound * (1 - _SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[
        np.ndarray, np.ndarray, int]:
    """(cluster, squared distance) of each vector, ties to the smaller number, and how many distances it took."""
    bound = lower_bounds(to_pivots, centroids, pivots)
    label = bound.argmin(axis=1)
    apart = vectors - centroids[label]
    best = np.einsum("ij,ij->i", apart, apart)
    compared, guess = len(vectors), label.copy()
    for j in range(len(centroids)):
        open_ = np.flatnonzero((bound[:, j] <= best) & (guess != j))
        distance = squared_distances(vectors[open_], centroids[j:j + 1])[:, 0]
        compared += len(open_)
        closer = (distance < best[open_]) | ((distance == best[open_]) & (j < label[open_]))
        label[open_[closer]], best[open_[closer]] = j, distance[closer]
    return label, best, compared


def _assign(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in vector_blocks(batches):
            label, distance, _ = nearest(matrix(rows.column(1), centroids.shape[1]), matrix(rows.column(2), len(pivots)),
                                         centroids, pivots)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(label.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    return assign


def _sums(centroids: np.ndarray, pivots: np.ndarray) -> Callable:
    """One task's totals per cluster and component, its count and its distances."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dims = centroids.shape
        total = np.zeros((k, dims + 2), np.int64)
        for rows in vector_blocks(batches):
            vectors = matrix(rows.column(1), dims)
            label, distance, _ = nearest(vectors, matrix(rows.column(2), len(pivots)), centroids, pivots)
            for j in range(k):
                own = label == j
                total[j] += np.concatenate([vectors[own].sum(axis=0), [distance[own].sum(), own.sum()]])
        place = np.concatenate([np.arange(dims), [_DISTANCE, _COUNT]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), dims + 2)), pa.array(np.tile(place, k)), pa.array(total.ravel())],
            ["cluster", "place", "total"])

    return add


def cluster_vectors(df: DataFrame, id: str = "vec_id", vector: str = "embedding", dims: int = DIMS, scale: int = SCALE,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = SEED) -> tuple[DataFrame, DataFrame]:
    """K-means over the vectors' components times ``scale``, rounded down: (rows, centroids).

    Rows have ``id``, cluster and distance (squared); centroids, one row per cluster, have cluster, centroid,
    n_vectors and inertia. Vectors that are null, of another length than ``dims`` or not finite are left out.
    Clusters start as the vectors with the smallest SHA-256 of '<seed>:<id>' (null ids last, equal ids by their
    vectors), fewer if there are fewer vectors; repeated rows take part as often as they occur. Each round assigns
    every vector and moves each non-empty cluster to the mean of its vectors, rounded down. Ties go to the smaller
    number. Squared distances must stay below 2^63. No vectors give two empty results.
    """
    spark = df.sparkSession
    kind = df.schema[id].dataType.simpleString()
    vectors = scaled_vectors(df, vector, scale, dims, F.col(id).alias("id"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()
    row_type = f"id {kind}, cluster int, distance long"
    if not first:
        return (spark.createDataFrame([], row_type).withColumnRenamed("id", id),
                spark.createDataFrame([], "cluster int, centroid array<long>, n_vectors long, inertia long"))
    pivots = np.array([row.v for row in first], np.int64)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in vector_blocks(batches):
            to_pivots = squared_distances(matrix(rows.column(1), dims), pivots)
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), listed(to_pivots)], ["id", "v", "to_pivots"])

    measured = stored(vectors.mapInArrow(measure, f"id {kind}, v array<long>, to_pivots array<long>"), "clusters")

    def totals(centroids: np.ndarray) -> np.ndarray:
        parts = measured.mapInArrow(_sums(centroids, pivots), "cluster long, place long, total long")
        out = np.zeros((len(centroids), dims + 2), np.int64)
        for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
            out[cluster, place] = total
        return out

    centroids = pivots.copy()
    for _ in range(rounds):
        total = totals(centroids)
        filled = total[:, _COUNT] > 0
        centroids[filled] = total[filled, :dims] // total[filled, _COUNT, None]
    total = totals(centroids)
    described = [(j, centroids[j].tolist(), int(total[j, _COUNT]), int(total[j, _DISTANCE])) for j in range(len(centroids))]
    return (measured.mapInArrow(_assign(centroids, pivots), row_type).withColumnRenamed("id", id),
            spark.createDataFrame(described, "cluster int, centroid array<long>, n_vectors long, inertia long"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    rows, centroids = cluster_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    described = centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return rows.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
