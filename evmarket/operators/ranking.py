"""Ranking without moving a whole table into one task.

A rank over a full table is a row number in a total sort order. Spark's un-partitioned window
would put every row into one partition; instead the table is range-partitioned by the sort
(a distributed sort), each row takes its offset inside its partition, and the per-partition
row counts - one small row per partition - give each partition's starting rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evmarket.session import materialize

_ROW = "__rank_row_id"
_PART = "__rank_part"
_FIRST = "__rank_first"
_START = "__rank_start"


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1 for the first row in ``order``, then 2, 3 and so on.

    ``order`` should be a total order (break ties by a key) so that ranks are reproducible.
    """
    ordered = df.orderBy(*order).withColumn(_ROW, F.monotonically_increasing_id())
    # monotonically_increasing_id holds the partition index in its upper 31 bits and the
    # row's offset inside the sorted partition in the lower 33. The sorted rows are
    # checkpointed so the counts and the numbering read the very same ids.
    ordered = materialize(ordered.withColumn(_PART, F.shiftright(F.col(_ROW), 33)))
    counts = ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"), F.min(_ROW).alias(_FIRST))
    # One row per partition: the running count before it is its first rank minus one.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        _PART, _FIRST, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_START)
    )
    ranked = ordered.join(F.broadcast(starts), _PART)
    return ranked.withColumn(
        name, (F.col(_START) + F.col(_ROW) - F.col(_FIRST) + 1).cast("int")
    ).drop(_ROW, _PART, _FIRST, _START)


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their rank 1..n.

    Uses a distributed top-k (each partition keeps its best ``n``), so at most ``n`` rows per
    partition move; numbering the n survivors happens on those rows only.
    """
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(name, F.row_number().over(w).cast("int"))
