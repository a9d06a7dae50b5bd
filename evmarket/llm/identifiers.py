"""Personal identifiers in texts: fixed patterns as seeds, and more found by their contexts.

E-mail addresses, IP addresses, card numbers, phone numbers and secrets are found by pattern. They seed a
bootstrap: the word before a seed is a lexical pattern, and a pattern is as good as the share of
known identifiers among everything identifier-like that follows it. Good patterns raise unseen
words to identifiers of their kind, which in turn score further patterns. All of it is Spark SQL:
texts are scanned once, and only the matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evmarket.session import broadcast_if_small, materialize

KINDS = ("email", "ip", "card", "phone")
SEEDS = (*KINDS, "secret")
# Java patterns. A match may start only where the last one ended or where a run of its characters
# begins, and repetitions are possessive; both keep long runs linear without changing the matches.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{32,}+",  # keys and tokens, if they mix letters and digits
    "word": r"(?<![^\s])[^0-9@\s]*+[0-9@]\S*+",
}
_HINTS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "secret": "[0-9]", "word": "[0-9@]"}
_MATCH = "array<struct<kind:string,nth:int,gap:int,match:string,before:string>>"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

MIN_SEEDS = 5  # distinct known identifiers, seeds or raised ones, that a pattern needs
MIN_CONFIDENCE = 0.8


def _matches(text: Column, kind: str) -> Column:
    """Matches of one pattern with the length and last word of the text before each."""
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(_PATTERNS[kind]), F.lit(0)).alias("match"),
                         F.split(text, _PATTERNS[kind], -1).alias("gap"))
    parts = F.transform(found, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), x["match"].alias("match"),
        F.lower(F.reverse(F.regexp_extract(F.reverse(x["gap"]), r"^\s*+(\S++)", 1))).alias("before"),
    ))
    parts = F.filter(parts, lambda x: x["match"].isNotNull())  # the text after the last match
    return F.when(text.rlike(_HINTS[kind]), parts).otherwise(F.array().cast(_MATCH))


def _is_valid() -> Column:
    digits = F.regexp_replace("match", "[^0-9]", "")
    return (
        F.when(F.col("kind") == "ip", F.col("match").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(F.col("kind") == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .when(F.col("kind") == "secret", F.col("match").rlike("[0-9]") & F.col("match").rlike("[A-Za-z]"))
        .otherwise(F.lit(True))
    )


def _occurrences(docs: DataFrame, id: str, text: str) -> DataFrame:
    """One row per match (row, id, text_hash, kind, match, before, start, end); a text without any has one empty row."""
    words = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # The hash is taken here, as each match would take it anew after the explosion.
    picked = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), words.alias("t"),
                         F.xxhash64(words).alias("text_hash"))
    found = picked.select("row", "id", "text_hash", F.explode_outer(
        F.concat(*(_matches(F.col("t"), kind) for kind in _PATTERNS))).alias("m")).select(
        "row", "id", "text_hash", "m.*")
    found = materialize(found)
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    stop = F.sum(F.col("gap") + F.length("match")).over(so_far).cast("long")
    return found.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("match"))


def _discover(seeds: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates raised to identifiers: (row, start, stop, kind), by scoring patterns and instances in turn.

    A pattern is a preceding word and a kind. Its confidence is the summed score of its instances over
    the number of everything identifier-like after that word; it counts only with MIN_SEEDS distinct
    instances or more that are seeds or were raised before. An instance scores 1 as a seed and else the confidence of its
    best pattern. Rounds go on until they raise nothing new and no confidence grows by a thousandth.
    """
    known = seeds.select("before", "match", "kind", F.lit(1.0).alias("score")).distinct()
    others = candidates.select("before", "match").distinct()
    follow = materialize(known.select("before", "match").union(others).distinct().groupBy("before").count())
    kinds = materialize(known.groupBy("before", "kind").agg(F.count("*").alias("known"), F.sum("score").alias("sure")))
    total, before = kinds, None
    while True:
        patterns = total.where(F.col("known") >= MIN_SEEDS).join(follow, "before").select(
            "before", "kind", (F.col("sure") / F.col("count")).alias("score")
        ).where(F.col("score") >= MIN_CONFIDENCE)
        scored = others.join(broadcast_if_small(patterns), "before")
        raised = materialize(scored.groupBy("match").agg(F.max(F.struct("score", "kind")).alias("best")).select(
            "match", "best.kind", "best.score"))
        now = raised.agg(F.count("*"), F.round(F.sum("score"), 3)).first()
        if now == before:
            break
        before = now
        more = others.join(broadcast_if_small(raised), "match").groupBy("before", "kind").agg(
            F.count("*").alias("known"), F.sum("score").alias("sure"))
        total = kinds.unionByName(more).groupBy("before", "kind").agg(F.sum("known").alias("known"), F.sum("sure").alias("sure"))
    return candidates.drop("kind").join(broadcast_if_small(raised), "match").select("row", "start", "stop", "kind")


def find_identifiers(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find personal identifiers in every text.

    Returns, one row per input row: ``id``, n_email, n_ip, n_card and n_phone (pattern matches only),
    ``base`` and ``found``: arrays of (start, order, kind, stop) for the matches of these four and for all
    identifiers, secrets included, in text order and code points (stop exclusive), and text_hash. Matches of one kind do not
    overlap; different kinds may. A null or empty text has none. Repeated rows are reported each; other
    columns are not read.
    """
    seen = _occurrences(docs, id, text)
    base = seen.where((F.col("kind") != "word") & _is_valid())
    # Identifier-like words that touch no pattern match.
    marked = base.withColumn("seed", F.lit(True)).unionByName(
        seen.where(F.col("kind") == "word").withColumn("seed", F.lit(False)))
    # Both windows grow from their first row, which takes linear time; of equal spans the seed comes first in one.
    earlier = Window.partitionBy("row").orderBy("start", "stop", F.desc("seed")).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("stop")).rowsBetween(Window.unboundedPreceding, -1)
    seed_stop, seed_start = F.when(F.col("seed"), F.col("stop")), F.when(F.col("seed"), F.col("start"))
    marked = materialize(
        marked.withColumn("last", F.max(seed_stop).over(earlier)).withColumn("next", F.min(seed_start).over(later))
        .where(F.col("seed") | ((F.coalesce("last", F.lit(0)) <= F.col("start"))
                                & (F.coalesce("next", F.col("stop")) >= F.col("stop")))))
    more = _discover(marked.where("seed"), marked.where("NOT seed"))
    spans = marked.where("seed").select("row", "start", "stop", "kind", "seed").union(
        more.select("row", "start", "stop", "kind", F.lit(False)))
    order = F.array_position(F.array(*map(F.lit, SEEDS)), F.col("kind")).cast("int")
    span = F.struct("start", order.alias("order"), "kind", "stop")
    rows = spans.groupBy("row").agg(
        *(F.count_if(F.col("seed") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in KINDS),
        F.array_sort(F.collect_list(F.when(F.col("seed") & F.col("kind").isin(*KINDS), span))).alias("base"),
        F.array_sort(F.collect_list(span)).alias("found"),
    )
    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,stop:bigint>>")
    every = seen.select("row", "id", "text_hash").distinct().join(rows, "row", "left")
    return every.select(
        F.col("id").alias(id), *(F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS),
        F.coalesce("base", none).alias("base"), F.coalesce("found", none).alias("found"), "text_hash")


def mask_identifiers(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows and columns, each identifier in ``text`` replaced by its kind, such as ``<EMAIL>``.

    Overlapping identifiers are replaced together, by the kind of the first. Rows are matched to their
    identifiers by id and text, so ids may be null or repeat.
    """
    found = find_identifiers(docs, id, text).where(F.size("found") > 0).select(
        F.col(id).alias("_masked_id"), F.col("text_hash").alias("_masked_hash"), F.col("found").alias("_masked_spans")
    ).dropDuplicates(["_masked_id", "_masked_hash"])
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        masked = F.concat(state["done"], gap, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        return F.when(span["start"] >= state["at"], F.struct(masked.alias("done"), span["stop"].alias("at"))).otherwise(
            F.struct(state["done"].alias("done"), F.greatest(state["at"], span["stop"]).alias("at")))

    rest = lambda state: F.concat(state["done"], F.substring(F.col(text), (state["at"] + 1).cast("int"), F.length(text)))
    masked = F.aggregate("_masked_spans", start, step, rest)
    same = F.col(id).eqNullSafe(F.col("_masked_id")) & (F.xxhash64(text) == F.col("_masked_hash"))
    return docs.join(broadcast_if_small(found), same, "left").withColumn(
        text, F.when(F.col("_masked_spans").isNotNull(), masked).otherwise(F.col(text))).select(*docs.columns)


def document_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers of every document: counts, all spans, and a digest of the pattern matches."""
    found = find_identifiers(spark.read.parquet(f"{root}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS),
                        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
