"""Communities of a weighted graph on several levels.

Every node starts on its own and moves to the neighbouring community that
raises modularity most.  When moves end, communities become the nodes of the
next, coarser level.  A round is a join and two aggregates over the edges, so a
node with very many neighbours is never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sessionlens.session import written

MAX_ROUNDS = 10


def _settle(edges: DataFrame, rounds: int) -> DataFrame:
    """``node`` and ``community`` once no move raises modularity, or after so many rounds.

    ``edges`` hold both directions, and loops for what lies inside a node.
    """
    nodes = edges.groupBy("a").agg(F.sum("weight").alias("degree")).withColumnRenamed("a", "node")
    total = nodes.agg(F.sum("degree")).first()[0] or 1.0
    state = written(nodes.withColumns({"community": F.col("node"), "moved": F.lit(True)}), "communities")
    for i in range(rounds):
        sizes = state.groupBy("community").agg(F.sum("degree").alias("size"))
        own = state.select(F.col("node").alias("a"), "degree", F.col("community").alias("own"))
        near = edges.where("a != b").join(state.select(F.col("node").alias("b"), "community"), "b").groupBy("a", "community").agg(
            F.sum("weight").alias("weight"))
        # A node's own community is an option too, also if no neighbour is in it.
        options = near.unionByName(own.select("a", F.col("own").alias("community"), F.lit(0.0).alias("weight"))).groupBy("a", "community").agg(
            F.sum("weight").alias("weight")).join(own, "a").join(sizes, "community")
        others = F.col("size") - F.when(F.col("community") == F.col("own"), F.col("degree")).otherwise(0.0)
        gain = F.round(F.col("weight") - F.col("degree") * others / total, 9)
        best = options.withColumn("gain", gain).groupBy("a", "degree", "own").agg(
            F.max(F.struct("gain", F.col("community") == F.col("own"), "community")).alias("best"))
        # Half of the nodes may move in a round: two neighbours that swap places would never settle.
        turn = F.pmod(F.xxhash64("a", F.lit(i)), F.lit(2)) == 0
        wants = F.col("best.community") != F.col("own")
        state = written(best.select(F.col("a").alias("node"), "degree", F.when(turn, F.col("best.community")).otherwise(F.col("own")).alias("community"),
                                    wants.alias("moved")), "communities")
        if state.where("moved").isEmpty():
            break
    return state.select("node", "community")


def communities(edges: DataFrame, levels: int = 3, rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node``, ``level`` (from 1, the finest) and ``community``, named after one of its nodes.

    ``edges`` has ``a``, ``b`` and a positive ``weight``; direction doesn't matter,
    and repeated edges add up.  There are fewer levels where nothing is left to
    join.
    """
    weight = F.col("weight").cast("double").alias("weight")
    current = written(edges.select("a", "b", weight).unionByName(edges.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b"), weight))
                      .groupBy("a", "b").agg(F.sum("weight").alias("weight")), "graph")
    members = result = None
    for level in range(1, levels + 1):
        joined = _settle(current, rounds)
        if members is None:
            members = joined
        elif joined.where("node != community").isEmpty():
            break
        else:
            members = members.withColumnRenamed("community", "inner").join(joined.withColumnRenamed("node", "inner"), "inner").drop("inner")
        members = written(members.select("node", "community"), "members")
        found = members.select("node", F.lit(level).alias("level"), "community")
        result = found if result is None else result.unionByName(found)
        names = joined.select(F.col("node").alias("b"), F.col("community").alias("cb"))
        current = written(current.join(joined.withColumnRenamed("node", "a"), "a").join(names, "b").groupBy(
            F.col("community").alias("a"), F.col("cb").alias("b")).agg(F.sum("weight").alias("weight")), "graph")
    return result
