"""Vectorised work on the UTF-8 bytes of many texts at once, shared by the text operators.

Arrow batches are cut into blocks of about a megabyte (a longer text is a block of its own), so
the numpy temporaries stay small whatever the texts hold. Words are runs of anything but the six
ASCII white-space characters, which never occur inside a multi-byte UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES, BLOCK_ROWS = 1 << 20, 2000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))


def blocks(batches: Iterable[pa.RecordBatch], column: int, size: int = BLOCK_BYTES) -> Iterator[
        tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets): text i of the rows is bytes[offsets[i]:offsets[i + 1]].

    A null text is an empty one.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), first + BLOCK_ROWS, len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of true values that do not cross texts: (starts, ends, text index of each run)."""
    n = len(inside)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (border[:-1] | ~before))
    ends = np.flatnonzero(inside & (border[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


@lru_cache(maxsize=1)
def _space() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block: (starts, ends, text index of each word)."""
    return spans(~_space()[data], offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> _U(31))) * _U(0x7FB5D329728EA185)
    x = (x ^ (x >> _U(27))) * _U(0x81DADEF4BC2DD44D)
    return x ^ (x >> _U(33))


class SpanHasher:
    """64-bit hashes of any byte ranges of a block, from one running sum over its bytes."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        values = mix(np.arange(1, 257, dtype=_U))
        powers = np.full(n + 1, _BASE, _U)
        powers[0] = 1
        self._sums = np.zeros(n + 1, _U)
        np.cumsum(values[data] * np.cumprod(powers)[:n], out=self._sums[1:])
        powers[1:] = _BASE_INVERSE
        self._undo = np.cumprod(powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._undo[starts] + (ends - starts).astype(_U))


def repeated(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key of a text: does the text hold it twice or more, and is this a later copy?"""
    twice = np.zeros(len(keys), bool)
    later = np.zeros(len(keys), bool)
    if len(keys) > 1:
        own = mix(keys ^ mix(owners.astype(_U) + _U(1)))
        order = np.argsort(own, kind="stable")
        same = own[order][1:] == own[order][:-1]
        later[order[1:]] = same
        twice[order[1:]] = same
        twice[order[:-1]] |= same
    return twice, later


def per_text(owners: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count (or sum the integer weights) per text."""
    return np.rint(np.bincount(owners, weights, n)).astype(np.int64)
