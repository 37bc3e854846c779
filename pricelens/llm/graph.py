"""Connected components of a graph that is larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored


def _hang_on_least(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself.

    With ``smaller_only``, the neighbours below the node and the node itself are
    linked; otherwise those above it. Both keep components as they are.
    """
    both = edges if smaller_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    least = stored(least)
    if smaller_only:
        kept = both.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        kept = kept.union(least.select("a", F.col("low").alias("b")))
    else:
        kept = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return stored(kept.filter("a > b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``.

    ``component`` is the least node that can be reached. Nodes are linked to
    ever smaller neighbours, alternately from above and from below, until every
    component is a star around its least node; the number of rounds grows with
    the logarithm of the longest chain. Each round is a written table.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = _hang_on_least(_hang_on_least(edges, smaller_only=False), smaller_only=True)
