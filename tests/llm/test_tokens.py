import base64
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken

from evmarket.llm import token_files
from evmarket.llm.pieces import TEMPERATURE, Sampler, Vocabulary, decode_pieces, sample_pieces
from evmarket.llm.token_scan import document_tokens
from tests.llm.rows import documents, prose


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_samples_decode_to_the_text_and_differ(spark, model):
    docs = documents(spark)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_pieces(sample_pieces(docs, model, samples=3), model).collect()
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    assert {r.doc_id for r in rows} == set(texts)
    assert all(0 <= r.inclusion <= 1 for r in rows)


def test_samples_depend_on_the_row_alone(spark, model):
    docs = documents(spark)
    whole = {(r.doc_id, r.sample): r.pieces for r in sample_pieces(docs, model).collect()}
    some = sample_pieces(docs.where("doc_id % 4 = 1").repartition(3), model).collect()
    assert all(r.pieces == whole[r.doc_id, r.sample] for r in some)


def test_samples_follow_the_lattice_probabilities(model):
    """First and second segmentations of one text under many keys, against enumeration."""
    vocabulary = Vocabulary.load(model)
    text, n = b"then on", 20_000
    drawn = Sampler(vocabulary).sample(
        np.frombuffer(text * n, np.uint8), np.arange(n + 1) * len(text), np.arange(n).astype(np.uint64), 2)
    log = {p: vocabulary.logs[i] / TEMPERATURE for i, p in enumerate(vocabulary.pieces) if i > 258 and p}

    def ways(rest):
        if not rest:
            return [((), 0.0)]
        return [((rest[:k], *more), log[rest[:k]] + x) for k in range(1, len(rest) + 1) if rest[:k] in log for more, x in ways(rest[k:])]

    chance = {a + b: np.exp(x + y) for a, x in ways(b" then") for b, y in ways(b" on")}
    total = sum(chance.values())
    chance = {way: p / total for way, p in chance.items()}
    second = {way: sum(p * chance[way] / (1 - p) for other, p in chance.items() if other != way) for way in chance}
    for (_, count, pieces, _), want in zip(drawn[:2], (chance, second), strict=True):
        stops = np.cumsum(count)
        seen = Counter(tuple(vocabulary.pieces[i] for i in pieces[b - c:b]) for b, c in zip(stops, count, strict=True))
        for way, p in want.items():
            assert seen[way] / n == pytest.approx(p, abs=0.015)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_scan_stitches_blocks(spark, tmp_dir, block):
    files = {"part-0": [9, 9, 1, 2, 9, 3], "part-1": [4, 5, 6, 7, 9], "part-2": []}
    for name, tokens in files.items():
        np.array(tokens, "<u4").tofile(os.path.join(tmp_dir, name))
    found = document_tokens(spark, tmp_dir, 9, "<u4", block_tokens=block)
    found = sorted((os.path.basename(r.file), r.document, r.start, r.n_tokens) for r in found.collect())
    assert found == [("part-0", 0, 0, 0), ("part-0", 1, 1, 0), ("part-0", 2, 2, 2), ("part-0", 3, 5, 1), ("part-1", 0, 0, 4)]


@pytest.mark.parametrize("cores", [1, 3, 16])
def test_counts_hold_however_the_table_is_cut(spark, tmp_dir, cores):
    """The table is written, encoded and counted with different numbers of tasks; texts may be null and ids repeat."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.read().splitlines())}
    coder = tiktoken.Encoding("test", pat_str=token_files.PATTERN, mergeable_ranks=table, special_tokens={})
    texts = [None, "", "\n", *(prose(i, i) for i in range(400))]
    rows = [(None if i % 50 == 7 else i % 300, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.option("parquet.block.size", 4096).parquet(f"{tmp_dir}/docs")
    settings = {"spark.sql.leafNodeDefaultParallelism": "2", "spark.sql.files.maxPartitionBytes": "30000", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        docs = spark.read.parquet(f"{tmp_dir}/docs")
        token_files.write_token_files(docs, f"{tmp_dir}/tokens", ranks)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(cores))
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(7000 * cores))
        found = token_files.count_tokens(spark.read.parquet(f"{tmp_dir}/docs"), f"{tmp_dir}/tokens").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    assert sorted(map(tuple, found), key=str) == sorted(((i, len(coder.encode_ordinary(t or ""))) for i, t in rows), key=str)


def test_no_token_file_grows_with_the_table(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 500)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    spark.createDataFrame([(i, prose(i, 20 + i % 7)) for i in range(600)], "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_dir}/docs")
    docs = spark.read.parquet(f"{tmp_dir}/docs")
    token_files.write_token_files(docs, f"{tmp_dir}/tokens", ranks)
    sizes = [os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(f"{tmp_dir}/tokens") for name in names
             if name.startswith("part-")]
    counts = {r.doc_id: r.n_tokens for r in token_files.count_tokens(docs, f"{tmp_dir}/tokens").collect()}
    assert sum(sizes) == 2 * sum(n + 1 for n in counts.values())
    assert max(sizes) <= 500 + 2 * (max(counts.values()) + 1)
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.read().splitlines())}
    coder = tiktoken.Encoding("test", pat_str=token_files.PATTERN, mergeable_ranks=table, special_tokens={})
    assert counts == {r.doc_id: len(coder.encode_ordinary(r.text)) for r in docs.collect()}
