"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sessionlens.llm.documents import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node`` and ``root``.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    links from a node to itself don't matter, and nodes without a link to
    another one are left out.  Links are moved step by step to the smallest
    neighbour of their nodes until every component is a star around its root.
    A node with very many links is only ever aggregated and joined, never
    gathered, and the number of steps grows with the logarithm of the size of
    the components.
    """
    down = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    links = saved(down(links), "links")
    before, now = None, state(links)
    while now != before and now[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours of every node move to the smallest node around it.
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours of every node, and the node itself, do the same.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select("b", "low").union(lowest)
        links = saved(down(small.toDF("a", "b")), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
