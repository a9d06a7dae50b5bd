"""Mix overlapping sources to target weights by a min-cost flow.

Documents are aggregated by membership pattern, the set of sources they belong to. A pattern can give
its words several times over, each repetition costing more than the one before; a source asks for its
target. The cheapest flow between the two says how many words each pattern gives. Seeded documents then
make up these words: everything the pattern gives whole, and a part chosen by hash for the rest.

Only figures per pattern reach the driver. Choosing documents needs no shuffle of them either: the
chosen part is a hash threshold per pattern, found from sums over hash buckets.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evmarket.llm.textblocks import WORD_PATTERN
from evmarket.session import materialize

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 7
# Rounds of choosing; each fills what the last left with documents that still fit.
FILL_ROUNDS = 4
BUCKET_SHIFT = 54  # 1024 buckets of a 64-bit hash

Members = tuple[str | None, ...]


def source_order(name: str | None) -> tuple[bool, str]:
    """Sort key: by code point, null last."""
    return name is None, name or ""


def targets_by_weight(sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS,
                      max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share the words of all sources by weight; what exceeds ``max_repeats`` times a source goes to the others."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=source_order))}
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > max_repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: float(max_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


@dataclass
class _Flow:
    """Min-cost flow by cheapest augmenting paths, for a few thousand patterns and sources."""

    edges: list[list] = field(default_factory=list)  # [to, capacity, cost]; edge i ^ 1 runs back
    of: dict = field(default_factory=lambda: defaultdict(list))

    def edge(self, a, b, capacity: int, cost: int) -> int:
        self.of[a].append(len(self.edges))
        self.of[b].append(len(self.edges) + 1)
        self.edges += [[b, capacity, cost], [a, 0, -cost]]
        return len(self.edges) - 2

    def run(self, start, end) -> None:
        height: dict = defaultdict(int)
        while True:
            cost, via, queue = {start: 0}, {}, [(0, 0, start)]
            done, pushed = set(), 0
            while queue:
                c, _, node = heapq.heappop(queue)
                if node in done:
                    continue
                done.add(node)
                for i in self.of[node]:
                    to, capacity, price = self.edges[i]
                    new = c + price + height[node] - height[to]
                    if capacity and new < cost.get(to, new + 1):
                        cost[to], via[to], pushed = new, i, pushed + 1
                        heapq.heappush(queue, (new, pushed, to))
            if end not in cost:
                return
            most = max(cost.values())
            for node in list(self.of):
                height[node] += cost.get(node, most)
            path, node = [], end
            while node != start:
                path.append(via[node])
                node = self.edges[via[node] ^ 1][0]
            amount = min(self.edges[i][1] for i in path)
            for i in path:
                self.edges[i][1] -= amount
                self.edges[i ^ 1][1] += amount


def route_words(patterns: Mapping[Members, int], targets: Mapping[str | None, float],
                max_repeats: int = MAX_REPEATS) -> dict[Members, int]:
    """Words each membership pattern gives so that sources meet their targets with the fewest repetitions."""
    flow, slots = _Flow(), defaultdict(list)
    for members, size in patterns.items():
        for repeat in range(max_repeats):
            slots[members].append(flow.edge("start", ("pattern", members), size, repeat))
        for source in members:
            flow.edge(("pattern", members), ("source", source), max_repeats * size, 0)
    for source in {s for members in slots for s in members}:
        flow.edge(("source", source), "end", round(targets[source]), 0)
    flow.run("start", "end")
    return {members: sum(flow.edges[i ^ 1][1] for i in own) for members, own in slots.items()}


def word_count(text: Column) -> Column:
    """Number of words of a text; a null one has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _members(docs: DataFrame, source: str) -> Column:
    """The sorted set of sources of each row; no source is one null."""
    if not docs.schema[source].dataType.simpleString().startswith("array"):
        return F.array(F.col(source).cast("string"))
    return F.array_sort(F.array_distinct(
        F.when(F.size(source) > 0, F.col(source).cast("array<string>")).otherwise(F.array(F.lit(None).cast("string")))))


def _order(id: Column) -> Column:
    return F.xxhash64(id, F.lit(SEED))


_PLAN = "members array<string>, whole int, parts array<struct<fits:bigint,upto:bigint>>"


def _chosen(size: Column, order: Column) -> Column:
    return F.exists("parts", lambda part: (size <= part["fits"]) & (order <= part["upto"]))


def plan_mix(sizes: DataFrame, given: Mapping[Members, int], totals: Mapping[Members, int]) -> DataFrame:
    """Per membership pattern: how often every document is taken, and the hash ranges taken once more.

    ``sizes`` has the columns id, members and size.
    """
    whole = {m: given[m] // totals[m] if totals[m] else 0 for m in totals}
    gaps = {m: given[m] - whole[m] * totals[m] for m in totals}
    parts: dict[Members, list[tuple[int, int]]] = {m: [] for m in totals}
    spark = sizes.sparkSession

    def table() -> DataFrame:
        return F.broadcast(spark.createDataFrame([(list(m), whole[m], parts[m]) for m in totals], _PLAN))

    ordered = sizes.where("size > 0").withColumn("order", _order(F.col("id")))
    for _ in range(FILL_ROUNDS):
        open_gaps = [(list(m), gap) for m, gap in gaps.items() if gap > 0]
        if not open_gaps:
            break
        gap = F.broadcast(spark.createDataFrame(open_gaps, "members array<string>, gap long"))
        free = ordered.join(table(), "members").where(~_chosen(F.col("size"), F.col("order"))).join(gap, "members").where(
            "size <= gap").select("members", "gap", "size", "order", F.shiftright("order", BUCKET_SHIFT).alias("bucket"))
        running = Window.partitionBy("members").orderBy("bucket")
        sums = free.groupBy("members", "gap", "bucket").agg(F.sum("size").alias("words")).withColumn(
            "upto", F.sum("words").over(running))
        # The bucket in which the gap is filled, and the words before it; none if everything fits.
        edges = sums.groupBy("members").agg(
            F.min(F.when(F.col("upto") > F.col("gap"), F.struct("bucket", (F.col("upto") - F.col("words")).alias("before")))
                  ).alias("edge"), F.max("upto").alias("all")).collect()
        full = [(r.members, r.edge.bucket, r.edge.before) for r in edges if r.edge]
        for r in edges:
            if not r.edge:
                parts[tuple(r.members)].append((gaps[tuple(r.members)], (1 << 63) - 1))
                gaps[tuple(r.members)] -= r["all"]
        if full:
            edge = F.broadcast(spark.createDataFrame(full, "members array<string>, bucket long, before long"))
            within = Window.partitionBy("members").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
            last = free.join(edge, ["members", "bucket"]).withColumn("upto", F.col("before") + F.sum("size").over(within))
            last = last.where("upto <= gap").groupBy("members").agg(F.max("order").alias("order"), F.max("upto").alias("upto"))
            found = {tuple(r.members): (r.order, r.upto) for r in last.collect()}
            for members, bucket, before in full:
                order, upto = found.get(tuple(members), ((bucket << BUCKET_SHIFT) - 1, before))
                parts[tuple(members)].append((gaps[tuple(members)], max(order, -(1 << 63))))
                gaps[tuple(members)] -= upto
    return table()


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
                ) -> tuple[DataFrame, DataFrame, dict[str | None, int], dict[str | None, float]]:
    """Plan the mix: (document sizes, plan per pattern, source sizes, source targets).

    ``source`` holds a name or an array of names; a null one is a source of its own, and so is an empty
    array. Sizes are word counts; a null or empty text has none and is never taken.
    """
    sizes = materialize(docs.select(F.col(id).alias("id"), _members(docs, source).alias("members"), word_count(F.col(text)).alias("size")))
    totals = {tuple(r.members): r.words for r in sizes.groupBy("members").agg(F.sum("size").alias("words")).collect()}
    of_source: dict[str | None, int] = defaultdict(int)
    for names, words in totals.items():
        for name in names:
            of_source[name] += words
    targets = targets_by_weight(of_source, weights, max_repeats)
    return sizes, plan_mix(sizes, route_words(totals, targets, max_repeats), totals), of_source, targets


def with_repeats(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``repeats``, how often the mix takes each document, to rows with id, members and size."""
    more = _chosen(F.col("size"), _order(F.col("id"))).cast("int")
    taken = F.when(F.col("size") > 0, F.col("whole") + more).otherwise(0)
    return docs.join(plan, "members").withColumn("repeats", taken).drop("whole", "parts")


def mixed_rows(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the columns of ``docs``, each document as often as it is taken."""
    _, plan, _, _ = mix_sources(docs, id, text, source)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id).alias("id"),
                       _members(docs, source).alias("members"), word_count(F.col(text)).alias("size"))
    rows = with_repeats(rows, plan).where("repeats > 0")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "repeats"))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: size, its source's size and target in words, and the words the mix takes."""
    sizes, plan, of_source, targets = mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
    figures = [([name], size, targets[name]) for name, size in of_source.items()]
    figures = spark.createDataFrame(figures, "members array<string>, source_size long, target double")
    return with_repeats(sizes, plan).join(F.broadcast(figures), "members").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))
