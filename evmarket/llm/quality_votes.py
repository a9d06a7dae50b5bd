"""Quality scores by nearest-neighbour votes among labelled latent-semantic vectors.

Texts become weighted term counts: hashed pairs of neighbouring characters, and how words repeat. A
truncated SVD of the labelled documents gives the latent space. Every document is then compared, in
blocks, with all labelled vectors, and its nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.llm.textblocks import SpanHasher, blocks, per_text, repeated, words

# Labelled documents kept for voting, half of them of each label. This bounds what is broadcast.
LABELLED_ROWS = 6000
LATENT_SIZE = 64
NEIGHBOURS = 15
# Votes weigh as this power of the similarity, since all texts of a language are fairly similar.
SHARPNESS = 16
THRESHOLD = 0.3
PAIR_TERMS = 2048


def _terms(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Term counts, one row per text: hashed character pairs, and repetition."""
    n = len(offsets) - 1
    code = data.astype(np.int64)
    pairs = (code[:-1] * 257 + code[1:]) * 0x9E3779B1 % (1 << 32) * PAIR_TERMS >> 32
    owner = np.repeat(np.arange(n), np.diff(offsets))
    within = owner[:-1] == owner[1:]
    counts = np.bincount(owner[:-1][within] * PAIR_TERMS + pairs[within], minlength=n * PAIR_TERMS).reshape(n, PAIR_TERMS)
    starts, ends, of = words(data, offsets)
    hashes = SpanHasher(data)(starts, ends)
    extra = []
    for gap in (1, 2, 4, 8):  # words equal to the one so many places before
        same = np.flatnonzero((hashes[gap:] == hashes[:-gap]) & (of[gap:] == of[:-gap])) + gap
        extra.append(per_text(of[same], n))
    three = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7)
    whole = np.flatnonzero(of[:-2] == of[2:])
    extra.append(per_text(of[whole][repeated(three[whole], of[whole])[1]], n))
    # Each repetition stands for the several pairs of a word.
    return np.hstack([counts, 6 * np.stack(extra, axis=1)]).astype(np.float32)


def _weighted(counts: np.ndarray) -> np.ndarray:
    """Square roots of the shares of a text's terms: vectors of about unit length."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def fit_votes(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
              rows: int = LABELLED_ROWS) -> dict[str, np.ndarray]:
    """Latent space and labelled vectors from at most ``rows`` labelled documents, half of each label, picked by hash."""
    usable = labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("id IS NOT NULL")
    picked = [usable.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(rows // 2) for value in (0, 1)]
    picked = picked[0].union(picked[1])

    def terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, 1):
            counts = [row.tobytes() for row in _terms(data, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(counts, pa.binary())], ["label", "terms"])

    found = docs.select(F.col(id).alias("id"), F.col(text).alias("t")).join(F.broadcast(picked), "id").select("label", "t")
    table = found.mapInArrow(terms, "label int, terms binary").toPandas()
    if table.empty:
        raise ValueError("no document has a label")
    x = _weighted(np.stack([np.frombuffer(t, np.float32) for t in table["terms"]]))
    # Rare terms tell documents apart more than those that all share.
    rarity = (np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))) + 1).astype(np.float32)
    _, vectors = np.linalg.eigh((x * rarity).T @ (x * rarity))
    space = rarity[:, None] * vectors[:, ::-1][:, :LATENT_SIZE]
    return {"space": space.astype(np.float32), "vectors": _unit(x @ space).astype(np.float32),
            "labels": table["label"].to_numpy(np.float32)}


def vote(counts: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Score of each text: its neighbours' labels, weighted by similarity. A text without terms scores 0."""
    latent = _unit(_weighted(counts) @ model["space"])
    k = min(NEIGHBOURS, len(model["labels"]))
    scores = np.zeros(len(counts))
    for start in range(0, len(counts), 256):
        near = latent[start:start + 256] @ model["vectors"].T
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0).astype(float) ** SHARPNESS
        scores[start:start + 256] = (weight * model["labels"][best]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-300)
    return np.clip(scores, 0, 1)


def score_quality(docs: DataFrame, model: dict[str, np.ndarray], id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score): the chance, 0 to 1, that a text is good, one row per input row.

    A null or empty text scores 0. Repeated rows score alike; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id].dataType.simpleString()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, 1):
            scores = vote(_terms(data, offsets), shared.value)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores)], ["id", "score"])

    return docs.select(F.col(id).alias("id"), F.col(text).alias("t")).mapInArrow(score, f"id {kind}, score double").select(
        F.col("id").alias(id), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned without the fifth of documents held out for testing."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_votes(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
