"""Connected components of a large link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evmarket.session import materialize


def _contract(links: DataFrame) -> DataFrame:
    """Link every node's neighbours (itself included) to the smallest of them.

    The minimum is combined before the shuffle; the join back to the links may be split by Spark
    where one node holds many of them.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    moved = both.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    own = least.select("a", F.col("root").alias("b"))
    return moved.union(own).where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root): each linked node with the smallest node reachable from it.

    ``links`` has two columns of one orderable type, a and b. Links are contracted until every node
    points straight to its root; each pass is written to the checkpoint folder, and the number of
    passes grows with the logarithm of the longest chain. Nodes without links do not appear.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    while True:
        # Settled: no node has two roots, and no root has a root itself.
        loose = links.groupBy("a").count().where("count > 1").limit(1).count()
        if not loose and not links.join(links.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count():
            break
        links = materialize(_contract(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
