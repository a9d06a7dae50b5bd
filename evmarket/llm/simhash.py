"""Near-duplicate documents by SimHash fingerprints and a segment-popcount join.

A 64-bit fingerprint is cut into short segments, and each segment is replaced by its number of set
bits. The Manhattan distance of two such count vectors never exceeds the Hamming distance of the
fingerprints, so a range join on the counts loses no link. The counts are split into two halves:
of two fingerprints at three or fewer differing bits, one half lies at Manhattan distance 0 or 1.
The join therefore looks up each half's own grid cell and the cells one step up, and every
candidate is then verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.llm.components import connected_components
from evmarket.llm.textblocks import blocks, mix, words
from evmarket.session import broadcast_if_small, materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENT_BITS = 2
# Fingerprints compared at once in one task; a cell with more is dealt out as pairs of such groups.
CELL_ROWS = 1024

_U = np.uint64


def _lower_ascii(data: np.ndarray) -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def fingerprint_block(data: np.ndarray, offsets: np.ndarray, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of every text of a block, unsigned 64-bit."""
    starts, ends, owner = words(data, offsets)
    raw = _lower_ascii(data).tobytes()
    # Words joined by single blanks; word i then begins at place[i].
    joined = b" ".join([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
    length = ends - starts
    place = np.concatenate([[0], np.cumsum(length + 1)])
    n_words = np.bincount(owner, minlength=len(offsets) - 1)
    first_word = np.concatenate([[0], np.cumsum(n_words)])
    size = np.minimum(n_words, shingle)[owner]
    index = np.arange(len(starts))
    begin = np.flatnonzero(index + size <= first_word[owner + 1])
    stop = place[begin + size[begin]] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(place[begin].tolist(), stop.tolist(), strict=True)), _U, len(begin)
    )
    out = np.zeros(len(offsets) - 1, _U)
    if not len(hashes):
        return out
    text = owner[begin]
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    n = np.diff(np.append(first, len(text)))
    for byte in range(8):
        part = ((hashes >> _U(8 * byte)) & _U(255)).astype(np.uint8)
        ones = np.add.reduceat(np.unpackbits(part[:, None], axis=1, bitorder="little"), first, axis=0, dtype=np.int64)
        set_bits = np.packbits(2 * ones > n[:, None], axis=1, bitorder="little")[:, 0]
        out[text[first]] |= set_bits.astype(_U) << _U(8 * byte)
    return out


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp): the SimHash of each row's text as a signed 64-bit number. A text without words has 0."""
    kind = docs.schema[id].dataType.simpleString()

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, 1):
            fp = fingerprint_block(data, offsets, shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(fp)], ["id", "fp"])

    return docs.select(F.col(id).alias("id"), F.col(text).alias("t")).mapInArrow(compute, f"id {kind}, fp long")


def segment_counts(fp: np.ndarray) -> np.ndarray:
    """Set bits of each segment, one row per fingerprint."""
    bits = np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1)
    return bits.reshape(len(fp), -1, SEGMENT_BITS).sum(axis=2, dtype=np.uint8)


def _cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grid cells of each half of the counts: the fingerprint's own, and those one step up."""
    for batch in batches:
        fps = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for fp in np.array_split(fps, max(1, len(fps) // 50_000)):
            counts = segment_counts(fp)
            half = counts.shape[1] // 2
            weights = mix(np.arange(1, counts.shape[1] + 1, dtype=_U)) | _U(1)
            for side in range(2):
                part, w = counts[:, side * half:(side + 1) * half], weights[side * half:(side + 1) * half]
                own = (part.astype(_U) * w).sum(axis=1, dtype=_U) + _U(side)
                row, up = np.nonzero(part < SEGMENT_BITS)
                cell = np.concatenate([own, own[row] + w[up]])
                home = np.arange(len(cell)) < len(own)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(cell).view(np.int64)), pa.array(np.concatenate([fp, fp[row]])), pa.array(home)],
                    ["cell", "fp", "home"],
                )


def _close_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    differing = a.view(_U)[:, None] ^ b.view(_U)[None, :]
    return np.nonzero(np.bitwise_count(differing) <= max_bits)


def _spanning(a: np.ndarray, b: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what the close pairs of a and b join, fewer than there are fingerprints."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for i, j in zip(*_close_pairs(a, b, max_bits), strict=True):
        x, y = int(a[i]), int(b[j])
        if x != y and (p := root(x)) != (q := root(y)):
            parent[p] = q
            kept.append((x, y))
    return kept


def _link_cells(max_bits: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify the candidates of each cell. Rows arrive sorted by cell and deal."""
        rest = None
        for batch in _with_end(batches):
            now = None if batch is None else [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            if rest is not None:
                now = rest if now is None else [np.concatenate(x) for x in zip(rest, now, strict=True)]
            if now is None:
                return
            cell, deal, fp, home = now
            cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (deal[1:] != deal[:-1])) + 1
            edges = np.concatenate([[0], cuts, [len(cell)]])
            if batch is not None:  # the last group may go on in the next batch
                rest = [x[edges[-2]:] for x in now]
                edges = edges[:-1]
            found = []
            for i in np.flatnonzero(np.diff(edges) > 1):
                own = slice(edges[i], edges[i + 1])
                found += _spanning(fp[own][home[own]], fp[own], max_bits)
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return link


def _with_end(batches):
    yield from batches
    yield None


def close_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints connected at ``max_bits`` or fewer bits.

    Within a cell only a spanning set of the verified links is returned, never all pairs. Rows of a
    cell that holds over CELL_ROWS fingerprints are dealt into groups, and each pair of groups is
    compared in a group of its own, so no task receives a whole hot cell.
    """
    if max_bits > 3:
        raise ValueError("two halves of the counts cover at most three differing bits")
    cells = materialize(distinct.select("fp").mapInArrow(_cells, "cell long, fp long, home boolean"))
    hot = cells.groupBy("cell").count().where(F.col("count") > CELL_ROWS).select(
        "cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("groups"))
    dealt = cells.join(broadcast_if_small(hot), "cell", "left").withColumn("groups", F.coalesce("groups", F.lit(1)))
    mine = F.pmod(F.xxhash64("fp"), F.col("groups")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("groups") - 1),
        lambda other: F.least(mine, other) * F.col("groups") + F.greatest(mine, other),
    )
    dealt = dealt.select("cell", F.explode(others).alias("deal"), "fp", "home")
    return dealt.repartition("cell", "deal").sortWithinPartitions("cell", "deal").mapInArrow(
        _link_cells(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns ``id``, fingerprint (16 hex digits) and component_id, the smallest id reachable, one row per
    input row. Texts are lower-cased (A-Z) and cut into word shingles, repeats included; a shorter text
    is one shingle; a null, empty or blank text has fingerprint zero and is linked like any other. Equal
    fingerprints are merged before the search, so exact copies add no pairs. Other columns are not read.
    """
    prints = materialize(fingerprints(docs, id, text, shingle))
    classes = materialize(prints.groupBy("fp").agg(F.min("id").alias("least")))
    groups = connected_components(close_fingerprints(classes, max_bits)).withColumnRenamed("node", "fp")
    roots = groups.join(classes, "fp").groupBy("root").agg(F.min("least").alias("component"))
    merged = groups.join(roots, "root").select("fp", "component")
    names = classes.join(merged, "fp", "left").select("fp", F.coalesce("component", "least").alias("component"))
    return prints.join(names, "fp").select(
        F.col("id").alias(id),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
