import random

import numpy as np
import pytest

from evmarket.llm.identifiers import find_identifiers, mask_identifiers
from evmarket.llm.mixing import mix_sources, mixed_rows, route_words, targets_by_weight, with_repeats
from evmarket.llm.quality_rules import NgramModel, judge_quality
from evmarket.llm.quality_votes import fit_votes, score_quality
from evmarket.llm.simhash import near_duplicates
from tests.llm import brute
from tests.llm.rows import ODD, documents, prose


def test_statistics_match_the_plain_rules(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    judged = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert set(judged) == set(texts)
    for i, text in texts.items():
        r = judged[i]
        if len(text or "") < 20_000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute.text_stats(text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_perplexity_rejects_symbol_noise_and_keeps_prose(spark):
    noise = " ".join(f"{w}%$#&" for w in prose(99, 200).split())
    rows = [(i, prose(i, 200), "en") for i in range(60)] + [(100, noise, "en")]
    judged = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not judged.pop(100)
    assert all(judged.values())


@pytest.mark.parametrize("change", ["", " {}"])
def test_many_copies_do_not_reject_the_rest_of_a_small_language(spark, change):
    """A third of all rows are copies, or near copies, of one text of a language with few others."""
    rows = [(i, prose(i, 200), "en") for i in range(140)] + [(1000 + i, prose(1000 + i, 200), "fr") for i in range(40)]
    rows += [(2000 + i, prose(1000, 200) + change.format(prose(i, 1)), "fr") for i in range(90)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [r.doc_id for r in judged if not r.kept] == []


def test_a_long_text_is_as_perplexing_as_its_part(spark):
    part = prose(5, 20_000) + " "
    rows = spark.createDataFrame([(0, part, "en"), (1, part * 60, "en")], "doc_id long, text string, lang string")
    short, long = (r.perplexity for r in judge_quality(rows).orderBy("doc_id").collect())
    assert long == pytest.approx(short, rel=1e-4)


def test_well_spelt_words_in_random_order_are_rejected(spark):
    """Made-up sentences of which every word allows three next words; one text has its words shuffled."""
    draw = random.Random(4)
    names = list(dict.fromkeys(prose(8, 900).replace(".", "").split()))[:400]

    def chain(n):
        at = [draw.randrange(400)]
        while len(at) < n:
            at.append((at[-1] * 7 + draw.randrange(3)) % 400)
        return [names[i] for i in at]

    texts = [chain(400) for _ in range(600)]
    shuffled = chain(400)
    draw.shuffle(shuffled)
    rows = [(i, " ".join(t), "en") for i, t in enumerate([*texts, shuffled])]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [r.doc_id for r in judged if not r.kept] == [600]


def test_ngram_probabilities_sum_to_one():
    draw = np.random.default_rng(0).zipf(1.3, 3000) % 40 + 1
    codes, counts = np.unique((draw[:-2] << 14) | (draw[1:-1] << 7) | draw[2:], return_counts=True)
    model = NgramModel.fit(codes, counts)
    for context in (int(codes[0]) >> 7, int(codes[-1]) >> 7, (127 << 7) | 126):
        total = np.exp2(model.log_probability((context << 7) + np.arange(128)).astype(float)).sum()
        assert total == pytest.approx(1, abs=1e-4)


def test_near_duplicates_match_brute_force(spark):
    docs = documents(spark)
    prints = {r.doc_id: brute.simhash(r.text) for r in docs.collect()}
    want = brute.components(prints)
    found = near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}


def test_near_duplicates_of_a_large_group(spark, monkeypatch):
    """A cell beyond the group size is compared in pairs of groups and loses no link."""
    from evmarket.llm import simhash

    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    base = prose(3, 60).split()
    rows = [(i, " ".join([*base[:i % 60], "other", *base[i % 60 + 1:]])) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = brute.components({i: brute.simhash(t) for i, t in rows})
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == want


# Made-up identifiers, some broken on purpose.
IDENTIFIER_TEXTS = [
    *ODD[:8], "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 999.1.1.1 000255.1.1.1", "4111 1111 1111 1111-2 4111111111111111",
    "+1 (555) 123-4567 +1+1 555 123 4567.", "é4111111111111111é a@b.co", "1" * 9000, "a" * 9000 + "@b.c", "1.2.3.4a@1.2.3.4",
]


def test_pattern_matches_equal_the_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(IDENTIFIER_TEXTS)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.base] for r in find_identifiers(docs).collect()}
    assert found == {i: brute.identifiers(t) for i, t in enumerate(IDENTIFIER_TEXTS)}


def test_contexts_discover_unseen_identifiers(spark):
    """Numbers after a word that is otherwise followed by known cards are cards too; other numbers are not."""
    cards = [f"{4111111111110000 + i}" for i in range(400)]
    rows = [f"please charge {c} today" for c in cards if brute.luhn(c)] + ["please charge 4999-1 today", "room 4999-2 is free"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.found] for r in find_identifiers(docs).collect()}
    assert found[len(rows) - 2] == [("card", 14, 20)]
    assert found[len(rows) - 1] == []
    masked = {r.doc_id: r.text for r in mask_identifiers(docs).collect()}
    assert masked[0] == masked[len(rows) - 2] == "please charge <CARD> today"
    assert masked[len(rows) - 1] == rows[-1]


def test_discovered_identifiers_lead_to_more(spark):
    """Made-up numbers: those after "debit" are known only from "charge", which is known from valid cards."""
    cards = [c for c in (f"{4111111111110000 + i}" for i in range(600)) if brute.luhn(c)]
    found = [f"4999-{i}" for i in range(6)]
    rows = [f"charge {c} now" for c in cards] + [f"{w} {c} now" for c in found for w in ("charge", "debit")] + ["debit 4998-1 now"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    last = find_identifiers(docs).where(f"doc_id = {len(rows) - 1}").first()
    assert [(s.kind, s.start, s.stop) for s in last.found] == [("card", 6, 12)]


def test_mix_meets_targets_and_agrees_between_runs(spark):
    docs = documents(spark)
    sizes, plan, of_source, targets = mix_sources(docs)
    taken = {r.id: (r.members[0], r["size"], r.repeats) for r in with_repeats(sizes, plan).collect()}
    assert {i: x[1] for i, x in taken.items()} == {r.doc_id: len(brute.words(r.text)) for r in docs.collect()}
    assert sum(targets.values()) == pytest.approx(sum(of_source.values()))
    assert max(x[2] for x in taken.values()) <= 3
    for source, target in targets.items():
        assert sum(n * k for s, n, k in taken.values() if s == source) <= target + 1
    again = {r.id: r.repeats for r in with_repeats(*mix_sources(docs)[:2]).collect()}
    assert again == {i: x[2] for i, x in taken.items()}
    mixed = mixed_rows(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(x[2] for x in taken.values())


def test_excess_of_small_sources_is_shared_again():
    targets = targets_by_weight({"a": 10, "b": 1000, None: 10})
    assert targets == {"a": 30.0, "b": 960.0, None: 30.0}


def test_overlapping_sources_repeat_as_little_as_possible():
    # The documents of a alone are too few; those shared with b fill its target before any repeats.
    given = route_words({("a",): 10, ("a", "b"): 50, ("b",): 40}, {"a": 40, "b": 60})
    assert given == {("a",): 10, ("a", "b"): 50, ("b",): 40}
    assert route_words({("a",): 10}, {"a": 25}) == {("a",): 25}


def test_rows_of_several_sources_are_in_the_mix(spark):
    sources = [["a"], ["b", "a"], ["b"], [], None]
    docs = spark.createDataFrame([(i, prose(i, 50), sources[i % 5]) for i in range(100)], "doc_id long, text string, source array<string>")
    want = {r.id: r.repeats for r in with_repeats(*mix_sources(docs)[:2]).collect() if r.repeats}
    found = {r.doc_id: r["count"] for r in mixed_rows(docs).groupBy("doc_id").count().collect()}
    assert found == want and {i % 5 for i in found} == set(range(5))


def test_votes_tell_held_out_texts_apart(spark):
    good = [(i, prose(i, 150), 1) for i in range(80)]
    bad = [(100 + i, " | ".join(prose(200 + i, 150).split()), 0) for i in range(80)]
    docs = spark.createDataFrame(good + bad + [(500, None, None), (501, "", None), (502, "a", None)], "doc_id long, text string, quality int")
    model = fit_votes(docs.select("doc_id", "text"), docs.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == 163 and scores[500] == scores[501] == 0
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.3) == bool(label) for i, _, label in good + bad if i % 2]
    assert np.mean(right) > 0.95


def test_operators_accept_an_empty_table(spark):
    docs = documents(spark).limit(0)
    assert judge_quality(docs).count() == near_duplicates(docs).count() == find_identifiers(docs).count() == 0
    assert mixed_rows(docs).count() == 0


def test_a_long_text_of_identifier_like_words_and_secrets(spark):
    """200,000 words with digits in one text; the keys are made up. Reading it takes time in proportion to its length."""
    key = "9f3A" * 10
    text = " ".join(f"w{i}" for i in range(200_000)) + f' token = "{key}" ' + "7" * 40
    [row] = find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    start = text.index(key)
    assert [(s.kind, s.start, s.stop) for s in row.found] == [("secret", start, start + 40)]
    assert row.base == [] and row.n_card == 0
