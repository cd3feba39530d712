"""Constraint reports for the stored catalog and the memory store.

Each report is a union of small aggregates and anti-joins; nothing is
enforced on write, so these reports are how broken rows are found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.vectors import EMBEDDING_DIM

REPORT_COLUMNS = ["table_name", "constraint_name", "key_value", "violations"]


def _repeated(df: DataFrame, table: str, kind: str, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("violations")) \
        .where(F.col("violations") > 1) \
        .select(F.lit(table).alias("table_name"), F.lit(f"{kind}:{col}").alias("constraint_name"),
                F.col(col).cast("string").alias("key_value"), "violations")


def _not_null(df: DataFrame, table: str, col: str, key: str) -> DataFrame:
    return df.where(F.col(col).isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("violations")) \
        .select(F.lit(table).alias("table_name"), F.lit(f"not_null:{col}").alias("constraint_name"),
                F.col(key).cast("string").alias("key_value"), "violations")


def _foreign(df: DataFrame, table: str, col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(col)).where(F.col(col).isNotNull())
    return df.where(F.col(col).isNotNull()).join(keys, col, "left_anti") \
        .groupBy(col).agg(F.count(F.lit(1)).alias("violations")) \
        .select(F.lit(table).alias("table_name"), F.lit(f"foreign_key:{col}").alias("constraint_name"),
                F.col(col).cast("string").alias("key_value"), "violations")


def catalog_integrity(sessions: DataFrame, projects: DataFrame, domains: DataFrame) -> DataFrame:
    """Violations of the catalog's key, unique, not-null and reference rules."""
    parts = [
        _repeated(sessions, "sessions", "primary_key", "session_id"),
        _repeated(projects, "projects", "primary_key", "project_id"),
        _repeated(domains, "domains", "primary_key", "domain_id"),
        _repeated(sessions, "sessions", "unique", "file_path"),
        _repeated(projects, "projects", "unique", "cwd"),
        _repeated(domains, "domains", "unique", "domain_path"),
    ]
    parts += [_not_null(sessions, "sessions", c, "session_id") for c in ("project_id", "domain_id", "file_path")]
    parts += [_not_null(projects, "projects", c, "project_id")
              for c in ("project_name", "domain_id", "cwd", "project_dir")]
    parts += [_not_null(domains, "domains", "domain_path", "domain_id")]
    parts += [
        _foreign(sessions, "sessions", "project_id", projects, "project_id"),
        _foreign(sessions, "sessions", "domain_id", domains, "domain_id"),
        _foreign(projects, "projects", "domain_id", domains, "domain_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def memory_integrity(memories: DataFrame, links: DataFrame, changes: DataFrame,
                     dim: int = EMBEDDING_DIM) -> DataFrame:
    """Dangling links, missing supersedes targets, missing audit rows, repeated
    audit writes and unusable vectors; one row per (check, item_id)."""
    ids = memories.select("memory_id")
    one = F.lit(1).cast("bigint").alias("n")
    dangling = links.join(ids.withColumnRenamed("memory_id", "_m"), F.col("memory_id") == F.col("_m"), "left") \
        .join(ids.withColumnRenamed("memory_id", "_r"), F.col("related_memory_id") == F.col("_r"), "left") \
        .where(F.col("_m").isNull() | F.col("_r").isNull()) \
        .select(F.lit("link_dangling").alias("check"), F.col("link_id").alias("item_id"), one).distinct()
    sup = memories.where(F.col("supersedes").isNotNull()) \
        .join(ids.withColumnRenamed("memory_id", "supersedes"), "supersedes", "left_anti") \
        .select(F.lit("supersedes_missing").alias("check"), F.col("memory_id").alias("item_id"), one)
    logged = changes.where(F.col("action").isin("ADD", "UPDATE")).select("memory_id", "action").distinct()
    expected = memories.select("memory_id", F.when(F.col("version") == 1, F.lit("ADD"))
                               .otherwise(F.lit("UPDATE")).alias("action"))
    audit = expected.join(logged, ["memory_id", "action"], "left_anti") \
        .select(F.lit("audit_missing").alias("check"), F.col("memory_id").alias("item_id"), one)
    repeated = changes.groupBy("change_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1) \
        .select(F.lit("change_repeated").alias("check"), F.col("change_id").alias("item_id"), "n")
    bad_vec = memories.where(F.col("embedding").isNull() | (F.size("embedding") != dim)) \
        .select(F.lit("embedding_invalid").alias("check"), F.col("memory_id").alias("item_id"), one)
    return reduce(DataFrame.unionByName, [dangling, sup, audit, repeated, bad_vec])


def memory_history(chains: DataFrame, memories: DataFrame, changes: DataFrame) -> DataFrame:
    """Audit changes of known memories with their chain root and version;
    retried copies of a change collapse to one row."""
    m = memories.select("memory_id", "version").join(chains.select("memory_id", "root_id"), "memory_id")
    c = changes.select("change_id", "memory_id", "action", "old_content", "new_content", "changed_at").distinct()
    return c.join(m, "memory_id").select("root_id", "memory_id", "version", "change_id", "action", "old_content",
                                         "new_content", "changed_at")


# Reference SQL (DuckDB dialect) over ``prior_sessions``, ``prior_projects``
# and ``prior_domains`` (catalog) and the memory tables.
CATALOG_INTEGRITY_SQL = """
SELECT 'sessions' AS table_name, 'primary_key:session_id' AS constraint_name, session_id AS key_value, count(*) AS violations
FROM prior_sessions WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
UNION ALL SELECT 'projects', 'primary_key:project_id', project_id, count(*) FROM prior_projects
WHERE project_id IS NOT NULL GROUP BY project_id HAVING count(*) > 1
UNION ALL SELECT 'domains', 'primary_key:domain_id', domain_id, count(*) FROM prior_domains
WHERE domain_id IS NOT NULL GROUP BY domain_id HAVING count(*) > 1
UNION ALL SELECT 'sessions', 'unique:file_path', file_path, count(*) FROM prior_sessions
WHERE file_path IS NOT NULL GROUP BY file_path HAVING count(*) > 1
UNION ALL SELECT 'projects', 'unique:cwd', cwd, count(*) FROM prior_projects
WHERE cwd IS NOT NULL GROUP BY cwd HAVING count(*) > 1
UNION ALL SELECT 'domains', 'unique:domain_path', domain_path, count(*) FROM prior_domains
WHERE domain_path IS NOT NULL GROUP BY domain_path HAVING count(*) > 1
UNION ALL SELECT 'sessions', 'not_null:project_id', session_id, count(*) FROM prior_sessions WHERE project_id IS NULL GROUP BY session_id
UNION ALL SELECT 'sessions', 'not_null:domain_id', session_id, count(*) FROM prior_sessions WHERE domain_id IS NULL GROUP BY session_id
UNION ALL SELECT 'sessions', 'not_null:file_path', session_id, count(*) FROM prior_sessions WHERE file_path IS NULL GROUP BY session_id
UNION ALL SELECT 'projects', 'not_null:project_name', project_id, count(*) FROM prior_projects WHERE project_name IS NULL GROUP BY project_id
UNION ALL SELECT 'projects', 'not_null:domain_id', project_id, count(*) FROM prior_projects WHERE domain_id IS NULL GROUP BY project_id
UNION ALL SELECT 'projects', 'not_null:cwd', project_id, count(*) FROM prior_projects WHERE cwd IS NULL GROUP BY project_id
UNION ALL SELECT 'projects', 'not_null:project_dir', project_id, count(*) FROM prior_projects WHERE project_dir IS NULL GROUP BY project_id
UNION ALL SELECT 'domains', 'not_null:domain_path', domain_id, count(*) FROM prior_domains WHERE domain_path IS NULL GROUP BY domain_id
UNION ALL SELECT 'sessions', 'foreign_key:project_id', project_id, count(*) FROM prior_sessions
WHERE project_id IS NOT NULL AND project_id NOT IN (SELECT project_id FROM prior_projects WHERE project_id IS NOT NULL)
GROUP BY project_id
UNION ALL SELECT 'sessions', 'foreign_key:domain_id', domain_id, count(*) FROM prior_sessions
WHERE domain_id IS NOT NULL AND domain_id NOT IN (SELECT domain_id FROM prior_domains WHERE domain_id IS NOT NULL)
GROUP BY domain_id
UNION ALL SELECT 'projects', 'foreign_key:domain_id', domain_id, count(*) FROM prior_projects
WHERE domain_id IS NOT NULL AND domain_id NOT IN (SELECT domain_id FROM prior_domains WHERE domain_id IS NOT NULL)
GROUP BY domain_id
"""
MEMORY_INTEGRITY_SQL = """
SELECT DISTINCT 'link_dangling' AS "check", link_id AS item_id, 1::BIGINT AS n FROM memory_links
WHERE memory_id NOT IN (SELECT memory_id FROM memories) OR related_memory_id NOT IN (SELECT memory_id FROM memories)
UNION ALL SELECT 'supersedes_missing', memory_id, 1 FROM memories
WHERE supersedes IS NOT NULL AND supersedes NOT IN (SELECT memory_id FROM memories)
UNION ALL SELECT 'audit_missing', m.memory_id, 1 FROM memories m
WHERE NOT EXISTS (SELECT 1 FROM memory_changes c WHERE c.memory_id = m.memory_id
                  AND c.action = CASE WHEN m.version = 1 THEN 'ADD' ELSE 'UPDATE' END)
UNION ALL SELECT 'change_repeated', change_id, count(*) FROM memory_changes GROUP BY change_id HAVING count(*) > 1
UNION ALL SELECT 'embedding_invalid', memory_id, 1 FROM memories WHERE embedding IS NULL OR len(embedding) <> 384
"""
