"""Removal of repeated passages, compared with a plain version on small rows."""

import pytest

from evmarket.llm.repeated_passages import remove_repeated_passages
from tests.llm.brute import words
from tests.llm.rows import documents, prose


def plain(rows, window):
    """(id, words, removed, kept text) of (id, text) rows; a null id comes last."""
    rank = {id: id if id is not None else float("inf") for id, _ in rows}
    least = {}
    for id, text in rows:
        found = words(text)
        for i in range(len(found) - window + 1):
            key = tuple(found[i:i + window])
            least[key] = min(least.get(key, rank[id]), rank[id])
    out = []
    for id, text in rows:
        found = words(text)
        cut = {j for i in range(len(found) - window + 1) if least[tuple(found[i:i + window])] < rank[id]
               for j in range(i, i + window)}
        out.append((id, len(found), len(cut), " ".join(w for i, w in enumerate(found) if i not in cut)))
    return sorted(out, key=str)


def cut(docs, window):
    return sorted(map(tuple, remove_repeated_passages(docs, window=window).collect()), key=str)


@pytest.mark.parametrize("window", [13, 12, 4, 1])
def test_repeats_go_from_all_but_the_first_document(spark, window):
    """Shared passages at every offset, of just under and just over a window, nested and joined."""
    a, b = prose(1, 60).split(), prose(2, 60).split()
    rows = [(50 - i, " ".join(prose(100 + i, i).split() + a[i:i + 9 + i] + b[:i] + prose(200 + i, 5).split())) for i in range(20)]
    rows += [(90, " ".join(a)), (3, "\t".join(a) + "\n"), (91, " ".join(b + b + b)), (92, None), (93, ""), (94, "x " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert cut(docs, window) == plain(rows, window)


def test_odd_rows(spark):
    """Null and repeated ids, repeated rows, odd texts and columns named like the operator's own."""
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    extra = [(None, rows[-1][1]), (None, rows[-1][1]), (5, rows[-1][1]), (5, prose(77, 40)), (5, prose(77, 40)), (200, prose(77, 40))]
    more = spark.createDataFrame([(*r, None, None, "doc", 1) for r in extra], docs.schema).withColumnRenamed("source", "print")
    both = docs.withColumnRenamed("source", "print").union(more)
    assert cut(both, 13) == plain(rows + extra, 13)


def test_no_documents(spark):
    assert cut(spark.createDataFrame([], "doc_id long, text string"), 13) == []
