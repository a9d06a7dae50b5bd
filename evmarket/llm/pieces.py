"""Sampled SentencePiece segmentations without replacement, and their decoding.

All segmentations of a text form a lattice. Each has a Gumbel-perturbed log-probability, and the k
largest of these are k distinct samples. The search works from the top: a set of segmentations that
share a beginning has a known total probability, hence a perturbed maximum that can be drawn before
its members. Always opening the set with the largest maximum (A* with an exact bound) reaches the
samples in order; each opened set gives one segmentation and leaves one smaller set per token.

Random numbers are hashes of the row's key and the place in the text, so a row's samples depend on
nothing else. Texts are handled in blocks: distinct words share one lattice, and each step serves all
texts of a block.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.llm.textblocks import SpanHasher, blocks, mix

SAMPLES = 2
TEMPERATURE = 2.0  # above 1 the samples differ more
SEED = 5
# Text per lattice; its arrays take some two hundred times as much memory.
BLOCK_BYTES = 1 << 18
BLANK = "▁"

_U = np.uint64


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes, with a log-probability each, and their trie as (parent * 256 + byte -> child).

    Ids follow the model file. Blanks stand for the model's word mark; a piece with one inside is not used.
    """

    pieces: list[bytes]
    logs: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file. The pieces of a BPE model have ranks for scores; their
        probabilities are taken to fall with the rank by Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        scores = np.array([model.get_score(i) for i in range(n)])
        plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(n)]
        ranked = np.all(scores == np.round(scores))
        logs = -np.log(2.7 - scores) if ranked else scores
        pieces, byte_ids = [], np.full(256, model.unk_id(), np.int32)
        children: dict[int, int] = {}
        piece_at = [-1]
        for i in range(n):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(name[3:5], 16)] = i
                pieces.append(bytes([int(name[3:5], 16)]))
                continue
            raw = name.replace(BLANK, " ").encode() if plain[i] else b""
            pieces.append(raw)
            if not raw or b" " in raw[1:]:
                continue
            node = 0
            for byte in raw:
                key = node * 256 + byte
                if key not in children:
                    children[key] = len(piece_at)
                    piece_at.append(-1)
                node = children[key]
            piece_at[node] = i
        steps = np.array(list(children.items()), np.int64).reshape(-1, 2)
        return cls(pieces, logs.astype(np.float32), byte_ids, steps, np.array(piece_at, np.int32))

    def trie(self) -> np.ndarray:
        table = np.zeros(len(self.piece_at) * 256, np.int32)
        table[self.steps[:, 0]] = self.steps[:, 1]
        return table


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All indexes start, start + 1, ... of each range, one after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Lattice:
    """Lattices of distinct words: pieces as edges, grouped by the byte at which they begin.

    Edges of byte i are ``edge[i]`` up to ``edge[i] + degree[i]``. ``running`` sums the edges' conditional
    probabilities over all bytes.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary,
                 trie: np.ndarray, temperature: float):
        n = len(data)
        self.stop = stop = np.repeat(ends, ends - starts)
        # Characters without a piece of their own are written byte by byte.
        lead = (data & 0xC0) != 0x80
        lead[starts] = True
        first = np.flatnonzero(lead)
        length = np.diff(np.append(first, n))
        known = np.zeros(n + 1, bool)
        whole = np.zeros(n, np.int64)
        whole[first] = length
        found = []
        at, node, size = np.arange(n), np.zeros(n, np.int32), 0
        while len(at):
            node = trie[node.astype(np.int64) * 256 + data[at + size]]
            size += 1
            alive = np.flatnonzero(node)
            at, node = at[alive], node[alive]
            piece = vocabulary.piece_at[node]
            real = piece >= 0
            found.append((at[real], piece[real], size))
            known[at[real][whole[at[real]] == size]] = True
            more = at + size < stop[at]
            at, node = at[more], node[more]
        bare = np.flatnonzero(np.repeat(~known[first], length))
        found.append((bare, vocabulary.byte_ids[data[bare]], 1))

        # Bytes in order of their distance to the word's end, so that ends come first.
        left = stop - np.arange(n)
        levels = int(left.max(initial=0))
        order = np.argsort(left.astype(np.uint16 if levels < 1 << 16 else np.int64), kind="stable")
        self.degree = np.zeros(n, np.int64)
        for place, _, _ in found:
            self.degree[place] += 1
        self.edge = np.empty(n, np.int64)
        ordered = np.cumsum(self.degree[order])
        self.edge[order] = ordered - self.degree[order]
        m = int(ordered[-1]) if n else 0
        self.piece, self.node, self.end = np.empty(m, np.int32), np.empty(m, np.int64), np.empty(m, np.int64)
        slot = self.edge.copy()
        for place, piece, size in found:
            to = slot[place]
            self.piece[to], self.node[to], self.end[to] = piece, place, place + size
            slot[place] += 1

        # Backwards: the log-sum of all ways to finish from each byte; a finished word has 0.
        finish = np.full(n + 1, -np.inf)
        finish[n] = 0
        value = vocabulary.logs[self.piece].astype(float) / temperature
        target = np.where(self.end == stop[self.node], n, self.end)
        cuts = np.searchsorted(left[order], np.arange(1, levels + 2))
        edge_cuts = np.append(0, ordered)[cuts] if n else cuts
        for low, high, a, b in zip(cuts[:-1], cuts[1:], edge_cuts[:-1], edge_cuts[1:], strict=True):
            if a == b:
                continue
            value[a:b] += finish[target[a:b]]
            here = order[low:high]
            here = here[self.degree[here] > 0]
            group = self.edge[here] - a
            top = np.maximum.reduceat(value[a:b], group)
            top[~np.isfinite(top)] = 0
            with np.errstate(divide="ignore"):
                finish[here] = top + np.log(np.add.reduceat(np.exp(value[a:b] - np.repeat(top, self.degree[here])), group))
        with np.errstate(invalid="ignore"):
            self.log = value - finish[self.node]
        self.log[~np.isfinite(self.log)] = -np.inf
        self.running = np.append(0, np.cumsum(np.exp(self.log)))


def _uniform(key: np.ndarray, place: np.ndarray, use: int) -> np.ndarray:
    x = mix(key + mix(place.astype(_U) * _U(4) + _U(use)))
    return ((x >> _U(11)).astype(float) + 0.5) / float(1 << 53)


@dataclass
class _Sample:
    """One segmentation per text, flattened: edge, text and word of each token, the edges ruled out at its place
    (one bit each), and the perturbed maximum of what else begins alike."""

    edge: np.ndarray
    text: np.ndarray
    word: np.ndarray
    out: np.ndarray
    best: np.ndarray
    value: np.ndarray  # per text: its own perturbed log-probability


class Sampler:
    """Draws the ``k`` best perturbed segmentations of each text of a block."""

    def __init__(self, vocabulary: Vocabulary, temperature: float = TEMPERATURE):
        self.vocabulary, self.temperature, self.trie = vocabulary, temperature, vocabulary.trie()

    def _chance(self, word: np.ndarray, at: np.ndarray, turn: int, use: int) -> np.ndarray:
        """Random numbers that depend on the row's key, the place in its text, the sample and the use."""
        return _uniform(self.word_key[word] + _U(turn), self.shift[word] + at, use)

    def _walk(self, word: np.ndarray, at: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """Finish each word from a lattice byte: (word, edge) of the tokens, in order."""
        x, parts, step, item = self.lattice, [], 0, np.arange(len(word))
        while len(item):
            edge = x.edge[at]
            target = x.running[edge] + self._chance(word[item], at, turn, 0)
            later = np.flatnonzero(x.running[edge + 1] < target)
            while len(later):  # most bytes begin few pieces
                later = later[edge[later] + 1 < x.edge[at[later]] + x.degree[at[later]]]
                edge[later] += 1
                later = later[x.running[edge[later] + 1] < target[later]]
            parts.append((item, np.full(len(item), step), edge))
            at = x.end[edge]
            more = at < x.stop[x.node[edge]]
            item, at = item[more], at[more]
            step += 1
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        item, step, edge = (np.concatenate(part) for part in zip(*parts, strict=True))
        count = np.bincount(item, minlength=len(word))
        slot = (np.cumsum(count) - count)[item] + step
        ordered = np.empty(len(item), np.int64)
        ordered[slot] = edge
        return np.repeat(word, count), ordered

    def _open(self, s: _Sample, kept: np.ndarray, turn: int) -> None:
        """Draw the perturbed maximum of every set that the sample leaves, but for the tokens it ``kept``.

        At a new token all but its own piece is left; at the place where the sample branched off, ``out`` says.
        """
        x = self.lattice
        log = x.log[s.edge]
        total = np.cumsum(log)
        before = total - log
        n = np.bincount(s.text, minlength=len(s.value))
        before -= np.repeat(before[(np.cumsum(n) - n)[n > 0]], n[n > 0])
        left = -np.expm1(log)
        at = x.node[s.edge]
        many = np.flatnonzero(s.out & (s.out - _U(1)))
        if len(many):
            low, n = x.edge[at[many]], x.degree[at[many]]
            edges, owner = _ragged(low, n), np.repeat(np.arange(len(many)), n)
            free = (s.out[many][owner] >> (edges - low[owner]).astype(_U)) & _U(1) == 0
            left[many] = np.bincount(owner, np.exp(x.log[edges]) * free, len(many))
        with np.errstate(divide="ignore", over="ignore"):
            drawn = before + np.log(np.where(left > 1e-9, left, 0)) - np.log(-np.log(self._chance(s.word, at, turn, 1)))
            s.best = np.where(kept | (left <= 1e-9), -np.inf, -np.logaddexp(-s.value[s.text], -drawn))

    def sample(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, k: int
               ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per sample: (texts that have it, their token counts, all their pieces, log-probabilities), and the last
        entry's log-probabilities are the bound that all samples exceed, for inclusion scores."""
        n = len(offsets) - 1
        size = np.diff(offsets)
        filled = np.flatnonzero(size)
        # Every text begins with a blank, as every word does.
        buffer = np.full(len(data) + len(filled), 32, np.uint8)
        buffer[np.arange(len(data)) + np.repeat(np.arange(1, len(filled) + 1), size[filled])] = data
        starts = np.flatnonzero(buffer == 32)
        ends = np.append(starts[1:], len(buffer))
        text_start = offsets[filled] + np.arange(len(filled))
        self.text = np.searchsorted(text_start, starts, "right") - 1
        self.place = starts - text_start[self.text]
        _, one, back = np.unique(SpanHasher(buffer)(starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[one]
        word_ends = np.cumsum(sizes)
        self.lattice = Lattice(buffer[_ragged(starts[one], sizes)], word_ends - sizes, word_ends, self.vocabulary,
                               self.trie, self.temperature)
        self.first = (word_ends - sizes)[back]
        self.shift = self.place - self.first
        self.key = mix(keys[filled] + _U(SEED))
        self.word_key = self.key[self.text]
        root = -np.log(-np.log(_uniform(self.key, np.zeros(len(filled)), 2)))

        word, edge = self._walk(np.arange(len(starts)), self.first, 0)
        s = _Sample(edge, self.text[word], word, self._bit(edge), np.zeros(0), root)
        self._open(s, np.zeros(len(edge), bool), 0)
        samples = [s]
        for turn in range(1, k + 1):
            # The best open set of each text, over all samples so far.
            value = np.full(len(filled), -np.inf)
            source, token = np.zeros(len(filled), int), np.zeros(len(filled), np.int64)
            for j, s in enumerate(samples):
                if not len(s.best):
                    continue
                first = np.flatnonzero(np.diff(s.text, prepend=-1))
                most = np.maximum.reduceat(s.best, first)
                hit = np.flatnonzero(s.best == np.repeat(most, np.diff(np.append(first, len(s.best)))))
                texts, pick = np.unique(s.text[hit], return_index=True)
                better = most > value[texts]
                value[texts[better]], source[texts[better]], token[texts[better]] = most[better], j, hit[pick][better]
            if turn == k:
                break
            samples.append(self._branch(samples, value, source, token, turn))
            for j, s in enumerate(samples[:-1]):  # an opened set is replaced by those of its sample
                s.best[token[np.isfinite(value) & (source == j)]] = -np.inf
        result = []
        for s in samples:
            count = np.bincount(s.text, minlength=len(filled))
            own = np.flatnonzero(count)
            log = np.bincount(s.text, self.lattice.log[s.edge], len(filled))
            result.append((filled[own], count[own], self.lattice.piece[s.edge], log[own]))
        bound = np.full(n, -np.inf)
        bound[filled] = value
        return [*result, (np.arange(n), np.zeros(n, int), np.zeros(0, np.int32), bound)]

    def _bit(self, edge: np.ndarray) -> np.ndarray:
        return _U(1) << (edge - self.lattice.edge[self.lattice.node[edge]]).astype(_U)

    def _branch(self, samples: list[_Sample], value: np.ndarray, source: np.ndarray, token: np.ndarray, turn: int) -> _Sample:
        """Open one set per text: keep the tokens before it, choose another piece there, and finish the text anew."""
        x = self.lattice
        live = np.flatnonzero(np.isfinite(value))
        joined = {name: np.concatenate([getattr(s, name) for s in samples]) for name in ("edge", "text", "word", "out")}
        base = np.cumsum([0, *(len(s.edge) for s in samples)])
        begin = np.array([base[j] + np.searchsorted(samples[j].text, text) for text, j in zip(live, source[live], strict=True)], np.int64)
        spot = base[source[live]] + token[live]
        word, out = joined["word"][spot], joined["out"][spot]
        at = x.node[joined["edge"][spot]]

        # Another piece at the spot: among those not ruled out, by their probability.
        low, n = x.edge[at], x.degree[at]
        edges, owner = _ragged(low, n), np.repeat(np.arange(len(live)), n)
        free = (out[owner] >> (edges - low[owner]).astype(_U)) & _U(1) == 0
        edges, owner = edges[free], owner[free]
        with np.errstate(divide="ignore"):
            nth = (edges - low[owner]).astype(_U)
            chance = _uniform(mix(self.key[live][owner] + _U(turn)) + nth, (self.shift[word] + at)[owner], 3)
        perturbed = x.log[edges] - np.log(-np.log(chance))
        order = np.lexsort((perturbed, owner))
        chosen = edges[order[np.searchsorted(owner[order], np.arange(len(live)), "right") - 1]]

        # The rest of the word at hand, then the words after it.
        more = np.searchsorted(self.text, live, "right") - word - 1
        cut = np.flatnonzero(x.end[chosen] < x.stop[at])
        later = _ragged(word + 1, more)
        words, places = np.concatenate([word[cut], later]), np.concatenate([x.end[chosen[cut]], self.first[later]])
        order = np.argsort(words, kind="stable")
        w, edge = self._walk(words[order], places[order], turn)

        kept = spot - begin
        rest = np.bincount(self.text[w], minlength=len(value))[live]
        total = kept + 1 + rest
        start = np.cumsum(total) - total
        old, new, here, before = _ragged(start, kept), start + kept, _ragged(start + kept + 1, rest), _ragged(begin, kept)

        def build(name: str, at_spot: np.ndarray, after: np.ndarray) -> np.ndarray:
            column = np.empty(total.sum(), joined[name].dtype)
            column[old], column[new], column[here] = joined[name][before], at_spot, after
            return column

        s = _Sample(build("edge", chosen, edge), np.repeat(live, total), build("word", word, w),
                    build("out", out | self._bit(chosen), self._bit(edge)), np.zeros(0), value)
        inherited = np.zeros(len(s.edge), bool)
        inherited[old] = True
        self._open(s, inherited, turn)
        return s


def sample_pieces(docs: DataFrame, model: str, id: str = "doc_id", text: str = "text", samples: int = SAMPLES,
                  temperature: float = TEMPERATURE) -> DataFrame:
    """Distinct sampled segmentations of every text: ``id``, sample (from 1), pieces, log_probability, inclusion.

    ``inclusion`` is the probability that the segmentation is among the samples, given the bound that the
    first one left out sets. A text with fewer segmentations gives fewer rows, each with inclusion 1. A null
    or empty text gives one row without pieces. Samples depend on the id, the text and the parameters only,
    so repeated rows agree. ``model`` is read where this is called; the vocabulary goes to the executors.
    """
    vocabulary = vars(Vocabulary.load(model))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[id].dataType.simpleString()

    def segment(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(Vocabulary(**shared.value), temperature)
        for rows, data, offsets in blocks(batches, 2, BLOCK_BYTES):
            keys = rows.column(1).to_numpy(zero_copy_only=False).view(_U)
            *drawn, (_, _, _, bound) = sampler.sample(data, offsets, keys, samples)
            empty = np.flatnonzero(np.diff(offsets) == 0)
            drawn.append((empty, np.zeros(len(empty), int), np.zeros(0, np.int32), np.zeros(len(empty))))
            for number, (texts, count, pieces, log) in enumerate(drawn, 1):
                with np.errstate(over="ignore"):
                    inclusion = -np.expm1(-np.exp(log - bound[texts]))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()), pa.array(pieces, pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(texts)), pa.array(np.full(len(texts), number if number <= samples else 1), pa.int32()),
                    lists, pa.array(log), pa.array(inclusion)], ["id", "sample", "pieces", "log_probability", "inclusion"])

    picked = docs.select(F.col(id).alias("id"), F.xxhash64(F.col(id)).alias("key"), F.col(text).alias("t"))
    return picked.mapInArrow(
        segment, f"id {kind}, sample int, pieces array<int>, log_probability double, inclusion double"
    ).withColumnRenamed("id", id)


def decode_pieces(rows: DataFrame, model: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Add ``text``, the exact text that ``pieces`` encode. A null list gives null; other columns stay."""
    names = Vocabulary.load(model).pieces
    shared = rows.sparkSession.sparkContext.broadcast(names)

    @F.pandas_udf("string")
    def decode(lists):
        table = shared.value
        return lists.map(lambda ids: None if ids is None else b"".join([table[i] for i in ids])[1:].decode())

    return rows.withColumn(text, decode(F.col(pieces)))


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document: their length, digest, log-probability and inclusion.

    ``model`` is a SentencePiece model file, by default piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(spark.read.parquet(f"{root}/documents.parquet"), model).select(
        "doc_id", "sample", F.size("pieces").alias("n_pieces"), F.xxhash64("pieces").alias("digest"), "log_probability", "inclusion")
