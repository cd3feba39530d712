"""Vectors for the nodes of the memory graph, so that related ones can be found by vector search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sessionlens.session import written

DIMENSIONS, ROUNDS = 128, 3


def memory_graph(memories: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``node_type``, ``node_id``, ``node``) and edges (``a``, ``b``, in both directions) of the memory graph.

    Memories are joined with their session, their project, and the memories
    they are linked with.  Links to unknown memories or to oneself don't count,
    and repeated ones count once.
    """
    node = lambda kind, c: F.concat(F.lit(f"{kind}:"), F.col(c))
    kinds = {"memory": "memory_id", "session": "session_id", "project": "project_id"}
    nodes = None
    for kind, c in kinds.items():
        found = memories.where(F.col(c).isNotNull()).select(F.lit(kind).alias("node_type"), F.col(c).alias("node_id"), node(kind, c).alias("node")).distinct()
        nodes = found if nodes is None else nodes.unionByName(found)
    edges = links.where("memory_id != related_memory_id").select(node("memory", "memory_id").alias("a"), node("memory", "related_memory_id").alias("b"))
    known = memories.select(node("memory", "memory_id").alias("a"))
    edges = edges.join(known, "a", "left_semi").join(known.withColumnRenamed("a", "b"), "b", "left_semi").select("a", "b")
    for kind in ("session", "project"):
        edges = edges.unionByName(memories.select(node("memory", "memory_id").alias("a"), node(kind, kinds[kind]).alias("b")).dropna())
    return nodes, edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _start(size: int) -> Column:
    """A vector of plus and minus one that depends on the node's name alone."""
    bits = F.array(*(F.xxhash64("node", F.lit(i)) for i in range(-(-size // 64))))
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.when(
        F.getbit(F.get(bits, (i / 64).cast("int")), i % 64) == 1, 1.0).otherwise(-1.0))


def _unit(vector: Column) -> Column:
    """The vector at length one.  The length is an argument, not part of the lambda, which would compute it for each element."""
    length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))
    return F.zip_with(vector, F.array_repeat(length, F.size(vector)), lambda x, by: x / by)


def node_vectors(memories: DataFrame, links: DataFrame, size: int = DIMENSIONS, rounds: int = ROUNDS) -> DataFrame:
    """``node_type``, ``node_id``, ``degree`` and ``embedding`` (of length one) for every node of :func:`memory_graph`.

    Each node starts with a random direction and moves towards the mean of its
    neighbours in every round, so that nodes with many short ways between them
    end up close.  A round is a join and a sum over the edges.  Sums are
    begun before rows are moved, so a project with very many memories is
    never gathered.  Spark takes arrays for one element long, so joins are told
    not to broadcast vectors.  A node without edges keeps its own direction.
    """
    nodes, edges = memory_graph(memories, links)
    edges = written(edges, "graph-edges")
    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("degree"))
    state = written(nodes.join(degrees, "node", "left").fillna(0, ["degree"]).withColumn("vector", _unit(_start(size))), "node-vectors")
    for _ in range(rounds):
        near = edges.join(state.select(F.col("node").alias("b"), "vector").hint("merge"), "b").groupBy(F.col("a").alias("node")).agg(
            *(F.sum(F.get("vector", F.lit(i))).alias(f"v{i}") for i in range(size)))
        near = near.select("node", _unit(F.array(*(f"v{i}" for i in range(size)))).alias("near"))
        moved = F.coalesce(_unit(F.zip_with("vector", "near", lambda x, y: x + y)), F.col("vector"))
        state = written(state.join(near.hint("merge"), "node", "left").withColumn("vector", moved).drop("near"), "node-vectors")
    return state.select("node_type", "node_id", "degree", F.col("vector").cast("array<float>").alias("embedding"))
