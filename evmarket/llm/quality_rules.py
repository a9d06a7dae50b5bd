"""Quality rules: text statistics and an n-gram perplexity band per language.

A modified Kneser-Ney model over character n-grams is counted by Spark from every text of the
corpus. UTF-8 bytes are first mapped to 128 symbol classes (ASCII keeps its own classes, the rest
share 32), so a trigram is a 21-bit code: the model has at most two million entries whatever the
corpus size, which bounds both its collection and its broadcast. It is stored as arrays sorted by
n-gram code. It judges how words are spelt; their order is judged by a model of word pairs, which grows
with the corpus. A document is rejected when its spelling lies outside the band of its language or
its word order above it; texts too short or too repetitive are rejected beforehand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.llm.textblocks import SpanHasher, blocks, mix, per_text, repeated, spans, words
from evmarket.llm.word_order import word_order
from evmarket.session import broadcast_if_small, materialize

SYMBOL_BITS = 7
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
# Widths of the perplexity band, in quartile distances below and above the middle half.
BAND_BELOW, BAND_ABOVE = 2.0, 4.0
# A text of so many words has a band wider by half (root two); longer texts approach the plain band.
SETTLED_WORDS = 300
# The quartiles count as at least this share of the median apart, about what prose has in any language, so
# that many near copies of one text cannot close the band for all others.
LEAST_SPREAD = 0.04

STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, passage long"


def _symbols() -> np.ndarray:
    byte = np.arange(256)
    table = np.where(byte < 128, np.where(byte < 32, 1, byte), 2 + (byte - 128) // 5)
    table[ord("\n")] = 30
    return table.astype(np.int32)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Code of the trigram that ends at each byte; places before a text's start are symbol 0."""
    now = _symbols()[data]
    last, older = np.zeros_like(now), np.zeros_like(now)
    last[1:], older[2:] = now[:-1], now[:-2]
    starts = offsets[:-1][offsets[:-1] < len(now)]
    last[starts] = older[starts] = 0
    seconds = starts + 1
    older[seconds[seconds < len(now)]] = 0
    return (older << 2 * SYMBOL_BITS) | (last << SYMBOL_BITS) | now


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 3 * SYMBOL_BITS, np.int64)
    for _, data, offsets in blocks(batches, 0):
        counts += np.bincount(_trigrams(data, offsets), minlength=len(counts))
    codes = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int32)), pa.array(counts[codes])], ["code", "n"])


@dataclass(frozen=True)
class NgramModel:
    """Log-probabilities (base 2) of trigrams seen in the corpus, and back-off parts for the rest.

    ``codes`` and ``pairs`` are sorted; ``logs[i]`` belongs to ``codes[i]``. An unseen trigram has
    probability ``spare[context] * lower[last two symbols]``.
    """

    codes: np.ndarray
    logs: np.ndarray
    pairs: np.ndarray
    pair_probability: np.ndarray
    contexts: np.ndarray
    spare: np.ndarray
    single: np.ndarray
    pair_spare: np.ndarray

    @staticmethod
    def _discounts(counts: np.ndarray) -> np.ndarray:
        """Discounts for counts 0, 1, 2 and 3 or more, from the numbers of n-grams seen 1 to 4 times."""
        n1, n2, n3, n4 = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .1, .1], [0, 1, 2, 3])

    @staticmethod
    def _smooth(codes: np.ndarray, counts: np.ndarray, below: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Interpolated probability of each code, and the mass each context leaves to unseen symbols."""
        context = codes >> SYMBOL_BITS
        taken = NgramModel._discounts(counts)[np.minimum(counts, 3)]
        total = np.bincount(context, counts, n)
        spare = np.ones(n)
        np.divide(np.bincount(context, taken, n), total, out=spare, where=total > 0)
        return (counts - taken) / total[context] + spare[context] * below, spare

    @classmethod
    def fit(cls, codes: np.ndarray, counts: np.ndarray) -> NgramModel:
        """Smooth the trigram counts (codes sorted and distinct) by modified Kneser-Ney."""
        size, mask = 1 << SYMBOL_BITS, (1 << 2 * SYMBOL_BITS) - 1
        pairs, before = np.unique(codes & mask, return_counts=True)
        seen = np.bincount(pairs & (size - 1), minlength=size).astype(float)
        single = (seen + 0.5) / (seen.sum() + 0.5 * size)
        pair_probability, pair_spare = cls._smooth(pairs, before, single[pairs & (size - 1)], size)
        below = pair_probability[np.searchsorted(pairs, codes & mask)] if len(codes) else np.zeros(0)
        probability, spare = cls._smooth(codes, counts, below, size * size)
        contexts = np.unique(codes >> SYMBOL_BITS)
        return cls(codes, np.log2(probability), pairs, pair_probability, contexts, spare[contexts], single, pair_spare)

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Log-probability of any trigram codes, by binary search in the sorted arrays."""

        def find(keys, wanted):
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)

        size = 1 << SYMBOL_BITS
        met = np.zeros(size**3, bool)
        met[codes] = True
        distinct = np.flatnonzero(met)
        pair = distinct & (size * size - 1)
        at, known = find(self.pairs, pair)
        lower = self.pair_spare[pair >> SYMBOL_BITS] * self.single[pair & (size - 1)]
        lower[known] = self.pair_probability[at[known]]
        at, known = find(self.contexts, distinct >> SYMBOL_BITS)
        lower[known] *= self.spare[at[known]]
        logs = np.log2(lower)
        at, known = find(self.codes, distinct)
        logs[known] = self.logs[at[known]]
        table = np.empty(size**3, np.float32)  # only the places of the codes at hand are filled and read
        table[distinct] = logs
        return table[codes]


def fit_ngram_model(docs: DataFrame, text: str = "text") -> NgramModel:
    """Count the character trigrams of every text with Spark and smooth them.

    Each task counts its own texts first. At most 2^21 rows, the number of possible trigrams, reach
    the driver.
    """
    counts = (
        docs.select(F.col(text).alias("t")).mapInArrow(_count_trigrams, "code int, n long")
        .groupBy("code").agg(F.sum("n").alias("n")).toPandas().sort_values("code")
    )
    return NgramModel.fit(counts["code"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))


def _text_stats(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    n = len(offsets) - 1
    starts, ends, owner = words(data, offsets)
    hashes = SpanHasher(data)
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes that begin a character
    symbols = np.flatnonzero(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)))

    line_starts, line_ends, line_owner = spans(data != 0x0A, offsets)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_owner = line_starts[filled], line_ends[filled], line_owner[filled]
    _, later = repeated(hashes(line_starts, line_ends), line_owner)

    covered = np.zeros(len(starts) + 1, np.int64)
    passage = np.full(n, np.iinfo(np.uint64).max)
    if len(starts) >= WINDOW:
        word = hashes(starts, ends)
        m = len(starts) - WINDOW + 1
        window = np.zeros(m, np.uint64)
        for k in range(WINDOW):
            window = window * np.uint64(0xD6E8FEB86659FD93) + word[k:k + m]
        whole = np.flatnonzero(owner[:m] == owner[WINDOW - 1:])
        np.minimum.at(passage, owner[whole], mix(window[whole]))
        found = whole[repeated(window[whole], owner[whole])[0]]
        np.add.at(covered, found, 1)
        np.add.at(covered, found + WINDOW, -1)
    return [
        per_text(owner, n),
        per_text(owner, n, lead[ends] - lead[starts]),
        per_text(np.searchsorted(offsets, symbols, "right") - 1, n),
        per_text(line_owner[later], n),
        per_text(owner[np.cumsum(covered)[:-1] > 0], n),
        passage.view(np.int64),
    ]


def _running_logs(model: NgramModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(model.log_probability(_trigrams(data, offsets)), dtype=float)])


def document_statistics(docs: DataFrame, model: NgramModel, id: str = "doc_id", text: str = "text",
                        lang: str = "lang") -> DataFrame:
    """Per document: id, lang, text_hash, the text statistics and bits (mean bits per word).

    ``passage`` is the smallest hash of five words in a row. Near copies mostly share it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = NgramModel(**shared.value)
        for rows, data, offsets in blocks(batches, 3):
            logs = _running_logs(model, data, offsets)
            stats = _text_stats(data, offsets)
            bits = (logs[offsets[:-1]] - logs[offsets[1:]]) / np.maximum(stats[0], 1)
            arrays = [*rows.columns[:3], *map(pa.array, [*stats, bits])]
            yield pa.RecordBatch.from_arrays(arrays, names)

    kind = docs.schema[id].dataType.simpleString()
    schema = f"id {kind}, lang string, text_hash long, {STATS}, bits double"
    names = [part.split()[0] for part in schema.split(", ")]
    picked = docs.select(F.col(id).alias("id"), F.col(lang).cast("string").alias("lang"),
                         F.xxhash64(text).alias("text_hash"), F.col(text).alias("t"))
    return picked.mapInArrow(score, schema)


def judge_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Judge every document by its words and by its perplexity within its language.

    Returns ``id``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    perplexity and order_perplexity (both per word), one row per input row. ``base_failed``: fewer than 10
    words, or over 20 percent of the words in five-word windows that the text repeats. ``kept``: not
    base_failed, perplexity in the band of the document's language, and order_perplexity not above its band. A band
    reaches two quartile distances below and four above the middle half of the language's texts (those not
    base_failed, copies and near copies counted once) and is wider for short texts. Word order has no lower limit,
    as copies predict each other. Documents without a language form a group of their own. A null or
    empty text has no words and fails. Repeated rows are judged alike; other columns are not read.
    """
    model = fit_ngram_model(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    order = word_order(texts, lambda data, offsets: _running_logs(NgramModel(**shared.value), data, offsets))
    stats = materialize(document_statistics(docs, model, id, text, lang).join(order, "text_hash", "left").withColumn(
        "order_bits", F.coalesce(-F.col("logs") / F.greatest("n_words", F.lit(1)), F.lit(0.0))).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    ))
    one = F.min(F.struct("text_hash", "bits", "order_bits")).alias("one")
    distinct = stats.where(~F.col("base_failed")).groupBy("lang", "passage").agg(one).select("lang", "one.*")
    quartiles = lambda name: F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000)
    bands = distinct.groupBy("lang").agg(quartiles("bits").alias("q"), quartiles("order_bits").alias("order_q"))
    bands = bands.select(F.col("lang").alias("of"), "q", "order_q")
    wider = F.sqrt(1 + SETTLED_WORDS / F.greatest(F.col("n_words"), F.lit(1)))
    spread = lambda q: F.greatest(q[2] - q[0], LEAST_SPREAD * q[1]) * wider
    q, order_q = F.col("q"), F.col("order_q")
    inside = F.col("bits").between(q[0] - BAND_BELOW * spread(q), q[2] + BAND_ABOVE * spread(q)) & (
        F.col("order_bits") <= order_q[2] + BAND_ABOVE * spread(order_q))
    return stats.join(broadcast_if_small(bands), F.col("lang").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        F.pow(2.0, "bits").alias("perplexity"), F.pow(2.0, "order_bits").alias("order_perplexity"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document of the corpus."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"))
