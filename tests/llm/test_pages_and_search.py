import numpy as np
import pytest

from evmarket.llm import warc
from evmarket.llm.hamming_search import binary_codes, nearest_codes
from evmarket.llm.main_text import extract_main_text, parse


def test_blocks_of_a_page():
    page = ('<title>T</title><nav>menu</nav><p>a < b &amp; c<br>d<p>e <i>f</i>g<script>var t="</p>"</script>'
            '<div class="user-comments">no</div><article><header>Head</header><p title="x>y">text</article>tail')
    assert [b.text for b in parse(page) if not b.boilerplate] == ["a < b & c d", "e fg", "Head", "text", "tail"]


def test_parts_that_repeat_over_a_host_are_removed(spark):
    page = "<div class=k7>Read our weekly letter</div><div class=z>Text {0} is  its\nown</div><article><p>Story {0}</article>"
    rows = [(i, f"https://h.example/{i}", page.format(i)) for i in range(30)]
    rows += [(100, "https://h.example/x", None), (101, None, "<p>alone</p>"), (102, "no url", "")]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == ("Text 3 is its own\n\nStory 3", 26)
    assert found[100] == found[102] == ("", 0)
    assert found[101] == ("alone", 5)


def test_archive_round_trip_with_segments(spark, tmp_dir):
    texts = ["same", "same", "same", None, "", "é" * 3000, "x\r\n\r\nWARC/1.1\r\n\r\n" * 40, "y" * 20_000]
    pages = spark.createDataFrame([(i, f"http://a/{i} b\n", t) for i, t in enumerate(texts)], "page_id long, url string, html string")
    warc.write_warc(pages, f"{tmp_dir}/a", segment_bytes=700)
    found = {int(r.page_id): r for r in warc.read_warc(spark, f"{tmp_dir}/a").collect()}
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), warc.payload_digest(payload))
        last = max(j for j, t in enumerate(texts) if (t or "") == (text or ""))
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == last else ("revisit", str(last)))
        assert found[i].payload is None if i != last else bytes(found[i].payload) == payload
    small = warc.write_warc(pages, f"{tmp_dir}/b", min_bytes=5)
    assert small is None and warc.read_warc(spark, f"{tmp_dir}/b").where("record_type = 'revisit'").count() == 0


def test_a_missing_segment_fails(spark, tmp_dir):
    parts = list(warc._page_records(1, None, b"z" * 5000, None, "2025-01-01T00:00:00Z", 700))
    (records := spark.createDataFrame([(p.decode(),) for p in parts[:-2] + parts[-1:]], "r string")).write.option(
        "lineSep", "\r\n\r\n").text(f"{tmp_dir}/c")
    assert records.count() == len(parts) - 1
    with pytest.raises(Exception, match="not complete"):
        warc.read_warc(spark, f"{tmp_dir}/c").collect()


def test_nearest_codes_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((400, 16))
    vectors[50:90] = vectors[0]  # a common vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None), (None, [1.0] * 16)]
    codes = binary_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    known = {r.id: r.code & (1 << 64) - 1 for r in codes.collect()}
    assert len(known) == 400
    found = {}
    for r in nearest_codes(codes, codes.where("id % 50 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.distance, r.id))
    assert found == {q: sorted(((known[q] ^ c).bit_count(), i) for i, c in known.items() if i != q)[:7] for q in range(0, 400, 50)}


def test_names_mark_a_part_only_as_a_whole():
    """Words such as search and sidebar within longer names drop nothing; names that are nothing else do."""
    page = ('<div id="page" class="with-sidebar"><article><p>one</p><div class="share-price">two</div><p class="search-results">three</p>'
            '<div class="social-share-buttons">off</div><div class="adSlot">off</div></article><div class="sidebar">off</div></div>')
    assert [b.text for b in parse(page) if not b.boilerplate] == ["one", "two", "three"]
