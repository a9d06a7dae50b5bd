import corpus_pipeline
from tests.llm.rows import prose


def _stored(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{folder}/docs")
    return spark.read.parquet(f"{folder}/docs")


def test_rejected_texts_go_whatever_their_ids(spark, tmp_dir):
    """A null id, and an id that a good text has too."""
    good = [(i, prose(i, 150), "en") for i in range(30)] + [(None, prose(50, 150), "en")]
    docs = _stored(spark, tmp_dir, [*good, (None, "too short", "en"), (3, "short too", "en")])
    kept = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(text for _, text, _ in good)


def test_one_of_each_group_of_copies_stays_whatever_their_ids(spark, tmp_dir):
    """Repeated rows, copies without ids, and two texts under one id of which one is a copy."""
    a, b, c, d = (prose(i, 150) for i in range(4))
    rows = [(1, a, "en")] * 3 + [(None, b, "en")] * 2 + [(5, c, "en"), (7, c, "en"), (7, d, "en"), (None, d, "en")]
    kept = corpus_pipeline.keep_one_of_copies(spark, _stored(spark, tmp_dir, rows), "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, None), (c, 5), (d, 7)])


def test_each_document_gets_different_segmentations(spark, tmp_dir):
    docs = _stored(spark, tmp_dir, [(i, prose(i, 150), "en") for i in range(9)])
    rows = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert sorted((r.doc_id, r.sample) for r in rows) == [(i, sample) for i in range(9) for sample in (1, 2)]
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == 18
