"""The memory store as it stood at an earlier moment.

Memories are never deleted: a new version names the one it replaces, and the
audit log records deletions.  From these follows the interval in which each
memory was in force, whatever has happened to it since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F


def with_end(memories: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``ended_at``, when a memory was replaced or deleted, NULL while it is in force.

    The earliest successor or logged deletion counts.  An inactive memory with
    neither ended when it was last updated.  Repeated audit rows change nothing.
    """
    replaced = memories.where("supersedes is not null and supersedes != memory_id").select(
        F.col("supersedes").alias("memory_id"), F.col("created_at").alias("ended"))
    deleted = changes.where("action = 'DELETE'").select("memory_id", F.col("changed_at").alias("ended"))
    ends = replaced.unionByName(deleted).groupBy("memory_id").agg(F.min("ended").alias("ended"))
    ended_at = F.coalesce("ended", F.when(~F.col("is_active"), F.col("updated_at")))
    return memories.join(ends, "memory_id", "left").withColumn("ended_at", ended_at).drop("ended")


def in_force(memories: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Memories created by ``as_of`` that had not ended then, with ``ended_at``."""
    moment = F.lit(as_of).cast("timestamp")
    return with_end(memories, changes).where((F.col("created_at") <= moment) & (F.col("ended_at").isNull() | (F.col("ended_at") > moment)))


def restored_store(memories: DataFrame, changes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The memories table with everything after ``as_of`` undone: later memories are gone, and those in force then are active again."""
    moment = F.lit(as_of).cast("timestamp")
    known = with_end(memories, changes).where(F.col("created_at") <= moment)
    active = F.col("ended_at").isNull() | (F.col("ended_at") > moment)
    undone = active & ~F.col("is_active")
    return known.withColumns({"is_active": active, "updated_at": F.when(undone, F.col("created_at")).otherwise(F.least("updated_at", moment))}) \
        .select(*memories.columns)


MEMORIES_AS_OF_SQL = """
SELECT memory_id, user_id, domain_id, project_id, topic, content, version, created_at, ended_at
FROM (SELECT m.*, coalesce(least((SELECT min(s.created_at) FROM memories s WHERE s.supersedes = m.memory_id AND s.memory_id <> m.memory_id),
                                 (SELECT min(c.changed_at) FROM memory_changes c WHERE c.memory_id = m.memory_id AND c.action = 'DELETE')),
                           CASE WHEN NOT m.is_active THEN m.updated_at END) AS ended_at
      FROM memories m)
WHERE created_at <= TIMESTAMP '2026-11-15' AND (ended_at IS NULL OR ended_at > TIMESTAMP '2026-11-15')
"""
