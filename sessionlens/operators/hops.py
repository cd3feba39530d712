"""Retrieval over several hops of the memory graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sessionlens.operators.memory import SEARCH_MEMORIES_SQL, search_memories
from sessionlens.session import written

MAX_HOPS = 2


def graph_retrieval(memories: DataFrame, links: DataFrame, requests: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """The memories that each request finds, and those up to ``max_hops`` steps from them.

    Memories of one user are neighbours if they share a session or a link.  A
    session is one step by way of its id, so its memories are never paired.
    Steps may lead through inactive memories and beyond the request's scope;
    rows are only given for active ones within it.  ``seed_id`` is the seed that
    many steps away, the best ranked of several.
    """
    asked = requests.select("query_id", "user_id", "scope", F.col("project_id").alias("in_project"), F.col("domain_id").alias("in_domain"))
    own = memories.select("memory_id", "user_id", "session_id", "project_id", "domain_id", "is_active")
    ends = links.select(F.col("memory_id").alias("from_id"), F.col("related_memory_id").alias("memory_id"))
    ends = ends.unionByName(ends.select(F.col("memory_id").alias("from_id"), F.col("from_id").alias("memory_id"))).distinct()
    best = F.min(F.struct("rank", "seed_id")).alias("seed")
    seeds = search_memories(memories, requests).join(requests.select("query_id", "user_id"), "query_id")
    reached = written(seeds.select("query_id", "user_id", "memory_id", F.lit(0).alias("hops"), F.struct("rank", F.col("memory_id").alias("seed_id")).alias("seed")), "hops")
    for hop in range(1, max_hops + 1):
        edge = reached.where(F.col("hops") == hop - 1).select("query_id", "user_id", F.col("memory_id").alias("from_id"), "seed.*")
        sessions = edge.join(own.select(F.col("memory_id").alias("from_id"), "session_id"), "from_id").where("session_id is not null").groupBy(
            "query_id", "user_id", "session_id").agg(best).select("query_id", "user_id", "session_id", "seed.*")
        near = sessions.join(own, ["user_id", "session_id"]).select("query_id", "user_id", "memory_id", "rank", "seed_id").unionByName(
            edge.join(ends, "from_id").join(own.select("memory_id", "user_id"), ["memory_id", "user_id"]).select(
                "query_id", "user_id", "memory_id", "rank", "seed_id"))
        new = near.join(reached.select("query_id", "memory_id"), ["query_id", "memory_id"], "left_anti").groupBy("query_id", "user_id", "memory_id").agg(best)
        reached = written(reached.unionByName(new.withColumn("hops", F.lit(hop))), "hops")
    fits = F.when(F.col("scope") == "project", F.col("project_id") == F.col("in_project")).when(
        F.col("scope") == "domain", F.col("domain_id") == F.col("in_domain")).otherwise(True)
    return reached.join(own.drop("user_id"), "memory_id").join(asked.drop("user_id"), "query_id").where(F.col("is_active") & fits).select(
        "query_id", "memory_id", "hops", F.col("seed.seed_id").alias("seed_id"))


GRAPH_RETRIEVAL_SQL = f"""
WITH seeds AS ({SEARCH_MEMORIES_SQL}),
near AS (SELECT a.memory_id AS a, b.memory_id AS b FROM memories a JOIN memories b ON a.user_id = b.user_id AND a.session_id = b.session_id
         UNION SELECT l.a, l.b FROM (SELECT memory_id AS a, related_memory_id AS b FROM memory_links UNION SELECT related_memory_id, memory_id FROM memory_links) l
               JOIN memories a ON a.memory_id = l.a JOIN memories b ON b.memory_id = l.b AND a.user_id = b.user_id),
paths AS (SELECT query_id, memory_id, 0 AS hops, memory_id AS seed_id, rank FROM seeds
          UNION SELECT s.query_id, n.b, 1, s.memory_id, rank FROM seeds s JOIN near n ON n.a = s.memory_id
          UNION SELECT s.query_id, m.b, 2, s.memory_id, rank FROM seeds s JOIN near n ON n.a = s.memory_id JOIN near m ON m.a = n.b)
SELECT p.query_id, p.memory_id, p.hops, p.seed_id
FROM paths p JOIN memories m ON m.memory_id = p.memory_id JOIN memory_queries q ON q.query_id = p.query_id
WHERE m.is_active AND (q.scope = 'all' OR q.scope = 'project' AND m.project_id = q.project_id OR q.scope = 'domain' AND m.domain_id = q.domain_id)
QUALIFY row_number() OVER (PARTITION BY p.query_id, p.memory_id ORDER BY p.hops, p.rank) = 1
"""
