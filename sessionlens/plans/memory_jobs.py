"""Memory-store jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import consolidation, graph, hops, integrity, memory, node_vectors, past, similarity
from sessionlens.plans.common import LISTED_AT, prepare, table
from sessionlens.session import new_run_dir

# Ages and decays are measured up to the listing time of the tables.
AS_OF = LISTED_AT
# The moment that the store is restored to for review.
REVIEWED_AT = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)


def _mem(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return table(spark, data_dir, "memories")


def related_memories(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory.related_memories(_mem(spark, data_dir), table(spark, data_dir, "memory_candidates"))


def decide_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory.decide_consolidation(_mem(spark, data_dir), table(spark, data_dir, "memory_candidates"))


def consolidate_memories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the candidate batch in order and write the updated store.

    Writes ``memories``, ``memory_links`` (existing plus new supersedes
    links) and ``memory_changes`` (existing plus new audit rows) to a new
    run folder below the work folder, and returns the per-candidate
    decisions read back from it.
    """
    mem = _mem(spark, data_dir)
    cand = table(spark, data_dir, "memory_candidates")
    out = new_run_dir(spark, "memory-store")
    decisions = consolidation.consolidation_decisions(mem, cand)
    decisions.write.parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    store, links, changes = consolidation.apply_decisions(
        mem, cand, decisions, AS_OF, sessions=table(spark, data_dir, "prior_sessions"))
    store.write.parquet(f"{out}/memories")
    table(spark, data_dir, "memory_links").unionByName(links).write.parquet(f"{out}/memory_links")
    table(spark, data_dir, "memory_changes").unionByName(changes).write.parquet(f"{out}/memory_changes")
    return decisions.select(*consolidation.DECISION_SCHEMA.names)


def search_memories(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory.search_memories(_mem(spark, data_dir), table(spark, data_dir, "memory_queries"))


def graph_retrieval(spark: SparkSession, data_dir: str, max_hops: int = hops.MAX_HOPS) -> DataFrame:
    """The memories that each request finds, and those connected to them."""
    return hops.graph_retrieval(_mem(spark, data_dir), table(spark, data_dir, "memory_links"), table(spark, data_dir, "memory_queries"), max_hops)


def graph_node_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A vector for every memory, session and project, also written as a table below the work folder."""
    return node_vectors.node_vectors(_mem(spark, data_dir), table(spark, data_dir, "memory_links"))


def search_memories_with_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory.search_memories_with_decay(_mem(spark, data_dir), table(spark, data_dir, "memory_queries"), AS_OF)


def memory_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory.memory_confidence(_mem(spark, data_dir))


def memory_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory.memory_decay(_mem(spark, data_dir), AS_OF)


def memory_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return memory.memory_importance(_mem(spark, data_dir))


def memory_version_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.version_chains(_mem(spark, data_dir))


def memory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    mem = _mem(spark, data_dir)
    return integrity.memory_history(graph.version_chains(mem), mem, table(spark, data_dir, "memory_changes"))


def memory_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.memory_integrity(_mem(spark, data_dir), table(spark, data_dir, "memory_links"),
                                      table(spark, data_dir, "memory_changes"))


def memories_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = REVIEWED_AT) -> DataFrame:
    """The memories in force at a past moment."""
    return past.in_force(_mem(spark, data_dir), table(spark, data_dir, "memory_changes"), as_of).select(
        "memory_id", "user_id", "domain_id", "project_id", "topic", "content", "version", "created_at", "ended_at")


def recurring_lessons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts that several memories hold, and whether they hold for a project, a domain or globally."""
    return similarity.recurring_lessons(_mem(spark, data_dir))


def similar_memory_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_memory_pairs(_mem(spark, data_dir))


def similar_memory_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_memory_pairs_approx(_mem(spark, data_dir))


def near_duplicate_memory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_groups(_mem(spark, data_dir))


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.catalog_integrity(table(spark, data_dir, "prior_sessions"), table(spark, data_dir, "prior_projects"),
                                       table(spark, data_dir, "prior_domains"))
