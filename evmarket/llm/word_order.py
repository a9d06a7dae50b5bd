"""Perplexity of word order: a model of word pairs that grows with the corpus.

A word's probability after another is (pairs + PRIOR * spelling) / (first words + PRIOR): how often the pair
and its first word occur in other texts, and how likely the word's spelling is. The most frequent words and
pairs are shared with every task. All other pairs are dealt once, by the hash of their first word, so one range
of hashes counts both; the pairs of a frequent first word are dealt by their own hash. Each range sorts its pairs,
counts them and returns one partial sum per text. No task holds the whole model, and no frequent word lands
in one range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmarket.llm.textblocks import SpanHasher, blocks, mix, words

# Occurrences that the spelling counts for.
PRIOR = 20.0
# Words and pairs that make up at least this share of all words are counted by every task.
FREQUENT = 1 / 50_000
# Words gathered before a task names candidates, enough to tell a frequent one from a rare one.
GROUP_WORDS = 1_000_000
RANGE_WORDS = 4_000_000
LEAST_RANGES = 8
# A dealt pair takes 32 bits: one tells whether its first word is frequent; of a rare first word 19 bits follow,
# and 12 of the pair. Its spelling takes 4 bits, in steps of 4 bits of information.
PAIR_BITS, FIRST_BITS, SPELLING_STEP = 12, 19, 4

_U = np.uint64
_DEALT = "part int, texts binary, counts binary, items binary, spelling binary, known_texts binary, known binary"


def _items(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Words of a block: (starts, ends, text index, hash of the word before, hash of the pair)."""
    starts, ends, owner = words(data, offsets)
    word = SpanHasher(data)(starts, ends)
    before = np.zeros_like(word)
    before[1:] = np.where(owner[1:] == owner[:-1], word[:-1], _U(0))
    before = mix(before + _U(1))
    return starts, ends, owner, before, mix(before * _U(3) + word)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _frequent_items(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted hashes of the frequent words and pairs, their counts, and the number of all words."""

    def named(hashes: list[np.ndarray]) -> pa.RecordBatch:
        n_words = sum(map(len, hashes)) // 2
        found, n = np.unique(np.concatenate(hashes), return_counts=True)
        often = n >= n_words * FREQUENT / 2
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(found[often].view(np.int64), 0)), pa.array(np.append(n[often], n_words))], ["item", "n"])

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, data, offsets in blocks(batches, 1):
            held += _items(data, offsets)[3:]
            if sum(map(len, held)) >= 2 * GROUP_WORDS:
                yield named(held)
                held = []
        if held:
            yield named(held)

    # Item 0 counts all words. A frequent item has over half of its occurrences, or half of the frequent share,
    # in groups where it is a candidate, and at most 4 / FREQUENT items can have so many.
    sums = texts.mapInArrow(candidates, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))
    likely = sums.orderBy(F.desc("n"), "item").limit(round(4 / FREQUENT) + 1).toPandas()
    n_words = int(likely["n"].max()) if len(likely) else 0
    likely = likely[(likely["item"] != 0) & (likely["n"] >= n_words * FREQUENT / 2)]
    keys = np.sort(likely["item"].to_numpy(np.int64).view(_U))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(keys), np.int64)
        for _, data, offsets in blocks(batches, 1):
            for items in _items(data, offsets)[3:]:
                at, known = _find(keys, items)
                counts += np.bincount(at[known], minlength=len(keys))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["item", "n"])

    exact = texts.mapInArrow(count, "item long, n long").groupBy("item").agg(F.sum("n").alias("n")).toPandas()
    exact = exact[exact["n"] >= n_words * FREQUENT]
    keys = exact["item"].to_numpy(np.int64).view(_U)
    order = np.argsort(keys)
    return keys[order], exact["n"].to_numpy(float)[order], n_words


def _pair_bits(others: np.ndarray, spelling: np.ndarray) -> np.ndarray:
    """What a pair adds to the log-probability: its count in other texts, and the word's spelling in bits."""
    return np.log2(others + PRIOR * np.exp2(-spelling))


def _run_lengths(values: np.ndarray) -> np.ndarray:
    lengths = np.diff(np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])))
    return np.repeat(lengths.astype(np.int32), lengths)


def _halves(packed: bytes, n: int) -> np.ndarray:
    """The first ``n`` numbers of 4 bits, two in each byte."""
    both = np.frombuffer(packed, np.uint8)
    return np.stack([both & 15, both >> 4], axis=1).ravel()[:n]


def _packed(numbers: np.ndarray) -> bytes:
    even = np.append(numbers, np.zeros(len(numbers) % 2, np.uint8))
    return (even[::2] | even[1::2] << 4).tobytes()


def _count_range(table: pa.Table, n_parts: int) -> pa.Table:
    """Count the pairs of one hash range and sum their log-probabilities by text.

    The sums are packed by ranges of texts, as every text has pairs in most ranges.
    """

    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(table[name].to_pylist()), kind)

    # Copies of a text are one text here: they do not count as others, and are scored once.
    texts, text, copies = np.unique(column("texts", np.int64), return_inverse=True, return_counts=True)
    sums = np.zeros(len(texts))
    keys = column("items", np.uint32).astype(_U) << _U(32)
    if len(keys):
        # A pair, its text (28 bits) and its spelling in one number, sorted in place.
        keys |= np.repeat(text.astype(_U) << _U(4), column("counts", np.uint32))
        keys |= np.concatenate([_halves(packed.as_py(), len(items.as_buffer()) // 4)
                                for packed, items in zip(table["spelling"], table["items"], strict=True)])
        keys.sort()
        others = _run_lengths(keys >> _U(32)) - _run_lengths(keys >> _U(4))
        bits = _pair_bits(others, (keys & _U(15)).astype(np.float32) * SPELLING_STEP)
        sums += np.bincount(((keys >> _U(4)) & _U((1 << 28) - 1)).astype(np.int64), bits, len(texts))
        del others, bits
        rare = keys[:np.searchsorted(keys, _U(1 << 63))]
        first = (rare >> _U(32 + PAIR_BITS) << _U(28)) | ((rare >> _U(4)) & _U((1 << 28) - 1))
        first.sort()
        others = _run_lengths(first >> _U(28)) - _run_lengths(first)
        sums -= np.bincount((first & _U((1 << 28) - 1)).astype(np.int64), np.log2(others + PRIOR), len(texts))
        sums /= copies
    known, at = np.unique(column("known_texts", np.int64), return_index=True)
    texts, sums = np.concatenate([texts, known]), np.concatenate([sums, column("known", float)[at]])
    home = texts % n_parts
    order = np.argsort(home, kind="stable")
    edges = np.searchsorted(home[order], np.arange(n_parts + 1))
    packed = [(texts[own].tobytes(), sums[own].astype(np.float32).tobytes())
              for own in (order[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True))]
    return pa.table({"home": pa.array(range(n_parts), pa.int32()), "texts": [t for t, _ in packed], "logs": [x for _, x in packed]})


def _sum_texts(table: pa.Table) -> pa.Table:
    """Add up the sums that all ranges found for one range of texts."""
    texts, at = np.unique(np.frombuffer(b"".join(table["texts"].to_pylist()), np.int64), return_inverse=True)
    logs = np.frombuffer(b"".join(table["logs"].to_pylist()), np.float32)
    return pa.table({"text_hash": texts, "logs": np.bincount(at, logs, len(texts)).astype(float)})


def word_order(texts: DataFrame, spelling: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Log-probability (base 2) of the word order of each distinct text: text_hash, logs.

    ``texts`` has the columns text_hash and text. ``spelling`` gives, for the bytes and offsets of a block,
    the running sum of the log-probabilities of its bytes, from 0. A text without words is left out.
    """
    keys, counts, n_words = _frequent_items(texts)
    n_parts = max(LEAST_RANGES, -(-n_words // RANGE_WORDS))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, 1):
            starts, ends, owner, before, pair = _items(data, offsets)
            if not len(owner):
                continue
            hashes = rows.column(0).to_numpy(zero_copy_only=False)
            sums = spelling(data, offsets)
            after = np.minimum(ends + 1, offsets[owner + 1])  # the space after a word is part of its spelling
            spelt = sums[starts] - sums[after]

            def others(at: np.ndarray, of: np.ndarray) -> np.ndarray:
                """Occurrences of frequent items outside their own texts."""
                _, same, own = np.unique(of * len(keys) + at, return_inverse=True, return_counts=True)
                return counts[at] - own[same]

            at, common = _find(keys, before)
            logs = -np.bincount(owner[common], np.log2(others(at[common], owner[common]) + PRIOR), len(hashes))
            at, known = _find(keys, pair)
            logs += np.bincount(owner[known], _pair_bits(others(at[known], owner[known]), spelt[known]), len(hashes))

            rest = ~known
            before, pair, common, owner = before[rest], pair[rest], common[rest], owner[rest]
            spelt = np.clip(np.rint(spelt[rest] / SPELLING_STEP), 0, 15).astype(np.uint8)
            items = np.where(common, _U(1 << 31) | pair & _U((1 << 31) - 1),
                             (before & _U((1 << FIRST_BITS) - 1)) << _U(PAIR_BITS) | pair & _U((1 << PAIR_BITS) - 1))
            part = ((np.where(common, pair, before) >> _U(32)) % _U(n_parts)).astype(np.int64)
            order = np.argsort(part * len(hashes) + owner, kind="stable")
            items, owner, spelt = items[order].astype(np.uint32), owner[order], spelt[order]
            edges = np.searchsorted(part[order], np.arange(n_parts + 1))
            home = hashes % n_parts  # where the frequent items' sum of a text goes
            made = []
            for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                in_part, n = np.unique(owner[a:b], return_counts=True)
                own_texts = home == p
                made.append((p, hashes[in_part].tobytes(), n.astype(np.uint32).tobytes(), items[a:b].tobytes(),
                             _packed(spelt[a:b]), hashes[own_texts].tobytes(), logs[own_texts].tobytes()))
            part_numbers, *binary = zip(*made)
            yield pa.RecordBatch.from_arrays([pa.array(part_numbers, pa.int32()), *(pa.array(x, pa.binary()) for x in binary)],
                                             [field.split()[0] for field in _DEALT.split(", ")])

    counted = texts.mapInArrow(deal, _DEALT).groupBy("part").applyInArrow(
        lambda table: _count_range(table, n_parts), "home int, texts binary, logs binary")
    return counted.groupBy("home").applyInArrow(_sum_texts, "text_hash long, logs double")
