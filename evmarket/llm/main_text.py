"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of element paths. A node matters as much as its pages
differ there: the entropy of its texts (content) and of the tags around it (presentation), each relative
to the largest possible. Menus, notices and footers hardly differ from page to page, so their
branches are removed; elements that name themselves as such go at once, also on hosts with few pages.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evmarket.session import broadcast_if_small, materialize

MIN_PAGES = 5  # distinct pages of a host before its tree is trusted
LOW_OUTSIDE, LOW_INSIDE = 0.4, 0.1  # least importance outside and inside an article or main element
CONTENT_SHARE = 0.8  # of a node's importance; the rest is presentation

_TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*+>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"
    r"(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")

# Elements whose content is never shown as text.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# A start tag ends open elements of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_MAIN = {"article", "main"}
# Elements and names of class, id and role that mark a part outside the article. A name counts when all its words
# are listed here or merely say what kind of box it is, or whose: "ad-slot" does, "share-price" and "with-sidebar" don't.
_BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
_BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "related", "search", "share", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "widget",
}
_BOX_NAMES = {
    "area", "article", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "inner", "item", "items", "left",
    "link", "links", "list", "main", "outer", "page", "panel", "post", "reader", "right", "section", "site", "slot", "top", "unit",
    "user", "wrap", "wrapper",
}


@dataclass
class _Element:
    tag: str
    path: str
    main: bool
    boilerplate: bool
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    """A run of text between block-level tags."""

    path: str
    around: _Element
    main: bool
    boilerplate: bool
    text: str


def _open(tag: str, rest: str, parent: _Element) -> _Element:
    names = " ".join(next(filter(None, m), "") for m in _NAMES.findall(rest)) if "=" in rest else ""
    names = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower().split()
    parts = [set(re.split(r"[^a-z]+", name)) - {""} for name in names]
    words = set().union(*parts)
    main = parent.main or tag in _MAIN or "role" in rest and "main" in words
    # A header within an article holds its title.
    named = tag in _BOILERPLATE_TAGS or any(
        part & _BOILERPLATE_NAMES and part <= _BOILERPLATE_NAMES | _BOX_NAMES for part in parts) or not parent.main and (tag == "header" or "header" in words)
    label = f"{tag}.{'.'.join(sorted(words))}" if words else tag
    return _Element(tag, f"{parent.path}/{label}", main, parent.boilerplate or named and tag not in ("html", "body", "article", "main"))


def parse(page: str) -> list[Block]:
    """Text blocks of a page in order."""
    root = _Element("", "", False, False)
    stack, blocks, text = [root], [], []

    def flush() -> None:
        if text:
            words = _SPACE.sub(" ", entities.unescape("".join(text))).strip()
            text.clear()
            if words:
                top = stack[-1]
                blocks.append(Block(top.path, stack[max(len(stack) - 2, 0)], top.main, top.boilerplate, words))

    at, size = 0, len(page)
    while at < size:
        m = _TOKEN.search(page, at)
        if m is None:
            text.append(page[at:])
            break
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            text.append(" ")
            continue
        flush()
        if m["end"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if tag in _VOID:
            continue
        if stack[-1].tag == "p":  # no block fits in a paragraph
            stack.pop()
        while stack[-1].tag in _ENDS.get(tag, ()):
            stack.pop()
        stack[-1].children.append(tag)
        stack.append(_open(tag, m["rest"], stack[-1]))
    flush()
    return blocks


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _page_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page: host, a signature of its texts, and per block the node, its text and the tags around it, hashed."""
    many = pa.list_(pa.int64())
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            signs, nodes, texts, tags = [], [], [], []
            for page in part.column(1):
                blocks = parse(page.as_py())
                layout = {id(b.around): b.around for b in blocks}
                layout = {key: _hash(",".join(element.children)) for key, element in layout.items()}
                signs.append(_hash("\n".join(b.text for b in blocks)))
                nodes.append([_hash(b.path) for b in blocks])
                texts.append([_hash(b.text) for b in blocks])
                tags.append([layout[id(b.around)] for b in blocks])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(signs, pa.int64()), *(pa.array(x, many) for x in (nodes, texts, tags))],
                ["host", "page", "nodes", "texts", "tags"])


def node_importance(pages: DataFrame) -> DataFrame:
    """(host, node, importance): how much the pages of a host differ at a node, from 0 to 1.

    ``pages`` has host and html. Pages of a host with the same texts count once, and hosts with fewer
    than MIN_PAGES distinct pages are left out.
    """
    features = pages.mapInArrow(
        _page_features, "host string, page long, nodes array<long>, texts array<long>, tags array<long>")
    distinct = materialize(features.dropDuplicates(["host", "page"]))
    large = distinct.groupBy("host").count().where(F.col("count") >= MIN_PAGES).select("host")
    nodes = distinct.join(broadcast_if_small(large), "host").select("host", F.explode(F.arrays_zip("nodes", "texts", "tags")).alias("x"))
    values = nodes.select("host", F.col("x.nodes").alias("node"), F.explode(F.array(
        F.struct(F.lit(CONTENT_SHARE).alias("share"), F.col("x.texts").alias("value")),
        F.struct(F.lit(1 - CONTENT_SHARE).alias("share"), F.col("x.tags").alias("value")))).alias("v"))
    counts = values.groupBy("host", "node", "v.share", "v.value").count()
    total = F.sum("count")
    entropy = F.log(total) - F.sum(F.col("count") * F.log("count")) / total
    return counts.groupBy("host", "node", "share").agg(
        F.when(total > 1, entropy / F.log(total)).otherwise(1.0).alias("entropy")
    ).groupBy("host", "node").agg(F.sum(F.col("share") * F.col("entropy")).alias("importance"))


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            texts = []
            for page, low in zip(part.column(2), part.column(3), strict=True):
                weight = dict(low.as_py() or ())
                kept = []
                for block in parse(page.as_py() or ""):
                    least = LOW_INSIDE if block.main else LOW_OUTSIDE
                    if not block.boilerplate and weight.get(_hash(block.path), 1.0) >= least:
                        kept.append(block.text)
                texts.append("\n\n".join(kept))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page: ``id``, ``url``, text and n_chars, one row per input row.

    Text blocks keep their page order and are joined by an empty line. Character references are decoded,
    and white space within a block becomes one blank. A null or empty html gives an empty text. A page
    without a host is cleaned by element names only. Repeated rows are extracted each; other columns are
    not read.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    kind = pages.schema[id].dataType.simpleString()
    picked = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"),
                          F.nullif(host, F.lit("")).alias("host"))
    weights = node_importance(picked.where("host IS NOT NULL AND html IS NOT NULL").select("host", "html"))
    low = materialize(weights.where(F.col("importance") < LOW_OUTSIDE).groupBy("host").agg(
        F.map_from_entries(F.collect_list(F.struct("node", "importance"))).alias("low")))
    rows = picked.join(broadcast_if_small(low), "host", "left").select("id", "url", "html", "low")
    texts = rows.mapInArrow(_extract, f"id {kind}, url string, text string")
    return texts.select(F.col("id").alias(id), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
