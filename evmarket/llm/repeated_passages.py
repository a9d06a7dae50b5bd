"""Passages that repeat between documents, found by fixed-block anchors, and their removal.

Every document is a reference: its words are indexed in blocks that do not overlap, half a window long, so
that each full window of it holds exactly one whole block. All documents are then probed with a block-sized
window rolling over every word. Only where a probe hits a block of another document are full windows compared
and joined to maximal repeats; the first document, by id, keeps the passage.

Both comparisons shuffle packed arrays of hashes instead of rows. A group of documents sends each hash once,
so a passage that a third of all documents share reaches a task as one entry per group, not per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.llm.textblocks import SpanHasher, blocks, mix, words

WINDOW_WORDS = 13
# Shared blocks are marked in one bit map of 2^FILTER_BITS bits (32 MB), broadcast at this size whatever the corpus
# holds. A fuller map lets more windows through to the exact comparison and never changes a result.
FILTER_BITS = 28
# Words whose hashes a task gathers before it sends them, and bytes of text per bucket of the hash range.
GROUP_WORDS = 2_000_000
BUCKET_TEXT_BYTES = 16 << 20

_U = np.uint64
_STEP = _U(0xD6E8FEB86659FD93)
_SPAN = "doc long, print int, first int, last int"


def _rolling(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, by its first word; the last size - 1 places have none."""
    n = max(0, len(word_hashes) - size + 1)
    total = np.zeros(n, _U)
    for i in range(size):
        total = total * _STEP + word_hashes[i:i + n]
    return mix(total)


def _within(owner: np.ndarray, size: int) -> np.ndarray:
    """Does the run of ``size`` words that begins here end in the same text?"""
    n = max(0, len(owner) - size + 1)
    return owner[:n] == owner[size - 1:size - 1 + n]


def _slices(sorted_buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    edges = np.flatnonzero(np.concatenate([[True], sorted_buckets[1:] != sorted_buckets[:-1], [True]]))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        yield int(sorted_buckets[a]), slice(a, b)


def _send_blocks(block: int, bucket_bits: int):
    """Per bucket, the hashes of all rolling windows: 30 bits, then 'indexed here' and 'more than once here'."""

    def packed(hashes: list[np.ndarray], indexed: list[np.ndarray]) -> pa.RecordBatch:
        h, known = np.concatenate(hashes), np.concatenate(indexed)
        h = (h >> _U(34 - bucket_bits) << _U(1)) | known
        h.sort()
        first = np.flatnonzero(np.concatenate([[True], h[1:] >> _U(1) != h[:-1] >> _U(1)]))
        last = np.append(first[1:], len(h)) - 1
        # Sorted by the flag last, so the last entry of a hash tells whether any is indexed.
        bucket = (h[first] >> _U(31)).astype(np.int32)
        entry = ((h[last] & _U((1 << 31) - 1)) << _U(1) | (last > first)).astype(np.uint32)
        found = [(k, entry[part].tobytes()) for k, part in _slices(bucket)]
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.int32()), pa.array([e for _, e in found])],
                                          ["bucket", "entries"])

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, indexed, held = [], [], 0
        for _, data, offsets in blocks(batches, 0):
            starts, ends, owner = words(data, offsets)
            inside = _within(owner, block)
            if not inside.any():
                continue
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            hashes.append(_rolling(SpanHasher(data)(starts, ends), block)[inside])
            indexed.append((place[:len(inside)] % block == 0)[inside])
            held += len(hashes[-1])
            if held >= GROUP_WORDS:
                yield packed(hashes, indexed)
                hashes, indexed, held = [], [], 0
        if held:
            yield packed(hashes, indexed)

    return send


def _shared_blocks(bucket_bits: int):
    """The bucket's part of the bit map: hashes found twice or more, at least once in the index."""

    def mark(table: pa.Table) -> pa.Table:
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), np.uint32).copy()
        entries.sort()
        first = np.flatnonzero(np.concatenate([[True], entries[1:] >> 2 != entries[:-1] >> 2]))
        flags = np.bitwise_or.reduceat(entries & 3, first)
        several = (np.diff(np.append(first, len(entries))) > 1) | (flags & 1 > 0)
        hit = entries[first[several & (flags & 2 > 0)]] >> 2
        bits = np.zeros(1 << (FILTER_BITS - bucket_bits), bool)
        bits[hit >> (30 - FILTER_BITS + bucket_bits)] = True
        return pa.table({"bucket": table.column("bucket")[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return mark


def _runs(doc: np.ndarray, start: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """First places of the runs of consecutive windows of one document."""
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    for x in more:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def _send_windows(shared, window: int, block: int, bucket_bits: int):
    """Per bucket, the full windows around the hits: runs of windows and the hash of each window.

    A window that a smaller document of the same group holds is settled at once and passes without a hash.
    """
    names = ["bucket", "docs", "prints", "starts", "lengths", "hashes"]

    def packed(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        doc, mark, start, h, low = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((doc, h))
        head = np.flatnonzero(np.concatenate([[True], h[order[1:]] != h[order[:-1]]]))
        least = np.repeat(doc[order[head]], np.diff(np.append(head, len(h))))
        settled = np.zeros(len(h), bool)
        settled[order] = doc[order] > least
        bucket = (low >> _U(64 - bucket_bits)).astype(np.int32) if bucket_bits else np.zeros(len(low), np.int32)
        for done in (False, True):
            at = np.flatnonzero(settled == done)
            at = at[np.argsort(bucket[at], kind="stable")]
            rows = []
            for k, part in _slices(bucket[at]) if len(at) else ():
                own = at[part]
                first = _runs(doc[own], start[own], mark[own])
                length = np.diff(np.append(first, len(own))).astype(np.int32)
                rows.append((k, doc[own][first].tobytes(), mark[own][first].tobytes(), start[own][first].tobytes(),
                             length.tobytes(), None if done else h[own].tobytes()))
            if rows:
                kinds = [pa.int32()] + [pa.binary()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        parts, held = [], 0
        for rows, data, offsets in blocks(batches, 0):
            starts, ends, owner = words(data, offsets)
            full = _within(owner, window)
            if not full.any():
                continue
            word_hashes = SpanHasher(data)(starts, ends)
            rolling = _rolling(word_hashes, block)
            slot = rolling >> _U(64 - FILTER_BITS)
            hit = (bits[slot >> _U(3)] >> (slot & _U(7)).astype(np.uint8) & 1).astype(bool)
            near, low = np.zeros(len(full), bool), np.full(len(full), ~_U(0))
            for i in range(window - block + 1):
                near |= hit[i:i + len(full)]
                np.minimum(low, rolling[i:i + len(full)], out=low)
            at = np.flatnonzero(near & full)
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            doc = rows.column(1).to_numpy(zero_copy_only=False)[owner[at]]
            mark = rows.column(2).to_numpy(zero_copy_only=False)[owner[at]]
            parts.append((doc, mark, place[at].astype(np.int32), _rolling(word_hashes, window)[at], low[at]))
            held += len(at)
            if held >= GROUP_WORDS // 2:
                yield from packed(parts)
                parts, held = [], 0
        if held:
            yield from packed(parts)

    return send


def _repeats(window: int):
    """Word ranges of a bucket's windows that a document with a smaller id holds too."""

    def settle(table: pa.Table) -> pa.Table:
        def column(name: str, kind: type, rows: pa.Table) -> np.ndarray:
            return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)

        fields = [("docs", np.int64), ("prints", np.int32), ("starts", np.int32), ("lengths", np.int32)]
        known = table.column("hashes").is_null()
        doc, mark, start, length = (column(name, kind, table.filter(known)) for name, kind in fields)
        ranges = [(doc, mark, start, start + length + (window - 1))]
        rest = table.filter(pc.invert(known))
        if rest.num_rows:
            doc, mark, start, length = (column(name, kind, rest) for name, kind in fields)
            h = column("hashes", _U, rest)
            run_start = np.cumsum(length) - length
            start = np.repeat(start - run_start, length) + np.arange(len(h))
            doc, mark = np.repeat(doc, length), np.repeat(mark, length)
            order = np.lexsort((doc, h))
            head = np.flatnonzero(np.concatenate([[True], h[order[1:]] != h[order[:-1]]]))
            later = np.zeros(len(h), bool)
            later[order] = doc[order] > np.repeat(doc[order[head]], np.diff(np.append(head, len(h))))
            doc, mark, start = doc[later], mark[later], start[later]
            first = _runs(doc, start, mark)
            last = np.append(first[1:], len(doc)) - 1 if len(doc) else first
            ranges.append((doc[first], mark[first], start[first], start[last] + window))
        doc, mark, start, end = (np.concatenate(x) for x in zip(*ranges, strict=True))
        return pa.table({"doc": doc, "print": mark, "first": start.astype(np.int32), "last": end.astype(np.int32)})

    return settle


def repeated_ranges(docs: DataFrame, text: str, order: str, fingerprint: str, window: int = WINDOW_WORDS) -> DataFrame:
    """Word ranges (doc, print, first, last) of ``docs`` that repeat a document with a smaller ``order``.

    ``first`` is counted from 0 and ``last`` is exclusive; ranges of one document may touch or overlap.
    ``order`` (long) and ``fingerprint`` (int, from the text) name the document and must not be null.
    """
    block = (window + 1) // 2
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bucket_bits = min(20, max(4, (size // BUCKET_TEXT_BYTES).bit_length()))
    sent = docs.select(text).mapInArrow(_send_blocks(block, bucket_bits), "bucket int, entries binary")
    parts = sent.groupBy("bucket").applyInArrow(_shared_blocks(bucket_bits), "bucket int, bits binary").collect()
    part_bytes = 1 << (FILTER_BITS - bucket_bits - 3)
    bits = bytearray(1 << (FILTER_BITS - 3))
    for row in parts:
        bits[row.bucket * part_bytes:(row.bucket + 1) * part_bytes] = row.bits
    shared = spark.sparkContext.broadcast(bytes(bits))
    windows = docs.select(text, order, fingerprint).mapInArrow(
        _send_windows(shared, window, block, bucket_bits),
        "bucket int, docs binary, prints binary, starts binary, lengths binary, hashes binary")
    return windows.groupBy("bucket").applyInArrow(_repeats(window), _SPAN)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, removed words and kept text of each document, from (id, text, ranges)."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            counts, removed, kept = [], [], []
            for text, ranges in zip(rows.column(1).cast(pa.large_binary()), rows.column(2), strict=True):
                found = (text.as_py() or b"").split()  # bytes are split at the six ASCII white-space characters
                counts.append(len(found))
                if ranges.is_valid:
                    change = np.zeros(len(found) + 1, np.int64)
                    np.add.at(change, ranges.values.field("first").to_numpy(), 1)
                    np.add.at(change, ranges.values.field("last").to_numpy(), -1)
                    found = list(compress(found, np.cumsum(change)[:-1] == 0))
                removed.append(counts[-1] - len(found))
                kept.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word of a window of ``window`` words that also begins in a document with a smaller id.

    Returns ``id``, n_words, n_removed and kept_text (the kept words joined by single blanks), one row per input
    row. Words are runs of anything but ASCII white space, compared as they stand; windows are judged on the input.
    A null text has no words. ``id`` is a whole number; null comes after all others. Rows with equal ids, repeated
    rows included, never remove each other's words. Other columns are not read.
    """
    kind = docs.schema[id].dataType.simpleString()
    named = docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"),
        F.coalesce(F.col(id).cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.hash(text).alias("print"))
    ranges = repeated_ranges(named, "text", "doc", "print", window).groupBy("doc", "print").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges"))
    return named.join(ranges.hint("shuffle_hash"), ["doc", "print"], "left").select("id", "text", "ranges").mapInArrow(
        _cut, f"id {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of the kept text of every document, repeated passages removed."""
    cut = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
