"""Exact top-k search over binary codes by incremental multi-index hashing.

Embeddings become 64-bit codes, one bit per random hyperplane. A block of codes is indexed by several
short segments. A query looks up its own segments first, then those at one differing bit, at two and so
on. After radius r, every code within m * (r + 1) - 1 bits has been met (m segments: one of them differs
by at most r bits), so the search ends as soon as the kth verified distance lies within that.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evmarket.session import materialize

BITS = 64
SEED = 11
TOP_K = 10
QUERY_STEP = 50
# Codes and queries that meet in one task.
INDEX_BLOCK, QUERY_BLOCK = 2048, 1024


def binary_codes(vectors: DataFrame, id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(id, code) of every row that has an embedding. Missing values within one count as zero."""
    kind = vectors.schema[id].dataType.simpleString()

    def encode(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            ids, codes = [], []
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                v = np.nan_to_num(np.array(vector.values.to_numpy(zero_copy_only=False), float))
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng(SEED).standard_normal((len(v), BITS))
                ids.append(key)
                codes.append(np.packbits(v @ planes[len(v)] > 0).view(np.int64)[0])
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(codes, pa.int64())], ["id", "code"])

    return vectors.where(F.col(embedding).isNotNull() & F.col(id).isNotNull()).select(
        F.col(id).alias("id"), F.col(embedding).cast("array<double>").alias("v")).mapInArrow(encode, f"id {kind}, code long")


class SegmentIndex:
    """Codes of one block, found by segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.view(np.uint64)
        self.m = max(1, min(16, round(BITS / max(4, math.log2(len(codes) + 1)))))
        cuts = [BITS * i // self.m for i in range(self.m + 1)]
        self.segments = [(np.uint64(a), b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.order, self.starts = [], []
        for j in range(self.m):
            part = self._part(self.codes, j)
            self.order.append(np.argsort(part, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << self.segments[j][1]))]))

    def _part(self, codes: np.ndarray, j: int) -> np.ndarray:
        shift, width = self.segments[j]
        return ((codes >> shift) & np.uint64((1 << width) - 1)).astype(np.int64)

    def _meet(self, queries: np.ndarray, j: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) indexes whose segment j differs by exactly ``radius`` bits."""
        width = self.segments[j][1]
        masks = np.array([sum(1 << i for i in bits) for bits in combinations(range(width), radius)], np.int64)
        probe = (self._part(queries, j)[:, None] ^ masks[None, :]).ravel()
        low, n = self.starts[j][probe], self.starts[j][probe + 1] - self.starts[j][probe]
        first = np.cumsum(n) - n
        place = np.arange(n.sum()) + np.repeat(low - first, n)
        return np.repeat(np.repeat(np.arange(len(queries)), len(masks)), n), self.order[j][place]

    def nearest(self, queries: np.ndarray, copies: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, code, distance) of every code up to each query's kth distance, ``copies`` ids per code."""
        queries = queries.view(np.uint64)
        far = BITS + 1
        distance = np.full((len(queries), len(self.codes)), far, np.uint8)
        limit = np.full(len(queries), BITS)
        counts = np.zeros((len(queries), far + 1), np.int64)
        active = np.arange(len(queries))
        for radius in range(max(width for _, width in self.segments) + 1):
            for j in range(self.m):
                if radius > self.segments[j][1]:
                    continue
                q, x = self._meet(queries[active], j, radius)
                q = active[q]
                new = distance[q, x] == far
                q, x = q[new], x[new]
                found = np.bitwise_count(queries[q] ^ self.codes[x])
                distance[q, x] = found
                np.add.at(counts, (q, found), copies[x])
            covered = self.m * (radius + 1) - 1
            enough = np.cumsum(counts[active], axis=1) >= k
            kth = np.where(enough.any(axis=1), enough.argmax(axis=1), far)
            done = kth <= covered
            limit[active[done]] = kth[done]
            active = active[~done]
            if not len(active):
                break
        q, x = np.nonzero(distance <= limit[:, None])
        return q, x, distance[q, x].astype(np.int64)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` codes nearest to each query: (query_id, rank, id, distance), ties by id.

    Both frames have id and code. A query does not find its own id. Rows with equal codes are merged and
    keep their k + 1 smallest ids, which is all a top-k can show of them. Queries and codes meet in blocks;
    each pair of blocks returns k rows a query at most.
    """
    kind = codes.schema["id"].dataType.simpleString()
    by_id = Window.partitionBy("code").orderBy("id")
    distinct = materialize(codes.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1).groupBy("code").agg(
        F.collect_list("id").alias("ids")))
    queries = materialize(queries.select("id", "code"))
    index_blocks = max(1, -(-distinct.count() // INDEX_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select(deal("id", query_blocks).alias("qb"), every(index_blocks).alias("ib"), "id", "code")
    right = distinct.select(every(query_blocks).alias("qb"), deal("code", index_blocks).alias("ib"), "code", "ids")

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "id": [], "distance": []})
        if q.empty or x.empty:
            return none
        copies = x["ids"].str.len().to_numpy()
        at, code, distance = SegmentIndex(x["code"].to_numpy()).nearest(q["code"].to_numpy(), copies, k + 1)
        ids, first = np.concatenate(x["ids"].to_numpy()), np.cumsum(copies) - copies
        n = copies[code]
        place = np.arange(n.sum()) + np.repeat(first[code] - (np.cumsum(n) - n), n)
        found = pd.DataFrame({"query_id": np.repeat(q["id"].to_numpy()[at], n), "id": ids[place], "distance": np.repeat(distance, n)})
        found = found[found["query_id"] != found["id"]].sort_values(["query_id", "distance", "id"])
        return found.groupby("query_id").head(k)

    near = left.groupBy("qb", "ib").cogroup(right.groupBy("qb", "ib")).applyInPandas(
        search, f"query_id {kind}, id {kind}, distance int")
    best = Window.partitionBy("query_id").orderBy("distance", "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "distance")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings, by binary code, of every embedding whose id is divisible by 50."""
    codes = materialize(binary_codes(spark.read.parquet(f"{root}/embeddings.parquet")))
    return nearest_codes(codes, codes.where(F.col("id") % QUERY_STEP == 0))
