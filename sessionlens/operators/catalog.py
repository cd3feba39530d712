"""The session catalog: domains, projects, sessions and metadata.

A full rebuild is one scan of the log lines, one per-file aggregate (partial
aggregation on the map side, one shuffle keyed by file), and small joins and
aggregates over files, directories and projects.  Those dimension tables grow
with the number of files, not lines, and are joined without hints: adaptive
execution broadcasts a side only when its measured size is under the
threshold and otherwise keeps a shuffle join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens import SCHEMA_VERSION
from sessionlens.functions.paths import (
    encode_project_dir,
    is_session_file,
    session_stem,
    split_project_path,
)
from sessionlens.session import written
from sessionlens.sources.logs import parse_events

DEFAULT_HOME = "/home/dev"

SESSION_COLUMNS = [
    "session_id", "project_id", "domain_id", "file_path", "git_branch",
    "started_at", "last_event_at", "event_count", "indexed",
]
PROJECT_COLUMNS = ["project_id", "project_name", "domain_id", "cwd", "project_dir", "session_count", "last_scan"]
DOMAIN_COLUMNS = ["domain_id", "domain_path", "project_count", "session_count", "last_scan"]
METADATA_COLUMNS = ["key", "value", "updated_at"]


@dataclass
class Catalog:
    """The catalog tables plus the per-file measures they were built from."""

    domains: DataFrame
    projects: DataFrame
    sessions: DataFrame
    metadata: DataFrame
    file_measures: DataFrame | None = None
    reports: dict = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        out = {"domains": self.domains, "projects": self.projects, "sessions": self.sessions,
               "metadata": self.metadata}
        if self.file_measures is not None:
            out["file_measures"] = self.file_measures
        return out


def session_files(log_files: DataFrame) -> DataFrame:
    """Listed files that are sessions: ``*.jsonl`` directly in a project directory.

    Empty files are included; nested logs and other files are not.
    """
    return (
        log_files.where(is_session_file(F.col("file_name")))
        .select("file_path", "project_dir", "file_name", "size_bytes", "modified_at",
                session_stem(F.col("file_name")).alias("session_id"))
    )


def file_measures(events: DataFrame) -> DataFrame:
    """Per session file: first cwd and branch by line, time span and counts.

    ``events`` must carry ``session_id`` (NULL for non-session files).  The
    ``min_by`` keys are masked to NULL where the value does not qualify, so
    the first qualifying line wins regardless of split sizes.
    """
    e = events.where(F.col("session_id").isNotNull())
    cwd_ok = F.col("cwd").isNotNull() & (F.col("cwd") != "")
    return e.groupBy("file_path").agg(
        F.min_by("cwd", F.when(cwd_ok, F.col("line_no"))).alias("first_cwd"),
        F.min_by("git_branch", F.when(F.col("git_branch").isNotNull(), F.col("line_no"))).alias("git_branch"),
        F.min("ts").alias("started_at"),
        F.max("ts").alias("last_event_at"),
        F.count("ts").alias("event_count"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("has_message")).alias("messages"),
        F.sum(F.when(F.col("has_usage"), F.col("input_tokens"))).alias("input_tokens"),
        F.sum(F.when(F.col("has_usage"), F.col("output_tokens"))).alias("output_tokens"),
    )


def directory_projects(files: DataFrame, measures: DataFrame, home: str = DEFAULT_HOME) -> DataFrame:
    """Per project directory: its cwd (first by file then line) and project identity.

    Directories whose session files carry no non-empty cwd give no row.
    """
    with_cwd = files.select("file_path", "project_dir").join(measures.select("file_path", "first_cwd"), "file_path") \
        .where(F.col("first_cwd").isNotNull())
    dirs = with_cwd.groupBy("project_dir").agg(F.min_by("first_cwd", F.col("file_path")).alias("cwd"))
    domain, name, pid = split_project_path(F.col("cwd"), home)
    return dirs.select("project_dir", "cwd", domain.alias("domain_id"), name.alias("project_name"),
                       pid.alias("project_id"))


def build_catalog(
    log_lines: DataFrame,
    log_files: DataFrame,
    *,
    home: str = DEFAULT_HOME,
    scan_time: dt.datetime,
    events: DataFrame | None = None,
    measures: DataFrame | None = None,
) -> Catalog:
    """Build the catalog from the log lines and the current file listing.

    * A directory's cwd is the first non-empty cwd of its session files'
      event lines by (file_path, line_no); directories without one are left out.
    * Directories yielding one project_id merge; the smallest directory gives
      ``project_dir`` and ``cwd``; ``session_count`` counts session files
      (empty ones included) over all merged directories.
    * A session takes its directory's project, whatever its own cwd.  A stem
      found in several catalogued directories keeps its smallest file_path.
    """
    files = session_files(log_files)
    if measures is None:
        if events is None:
            events = parse_events(log_lines)
        # One row per file, used by several branches of the catalog plan.
        measures = written(file_measures(events), "file-measures")
    dirs = directory_projects(files, measures, home)
    scan = F.lit(scan_time).cast("timestamp")

    files_per_dir = files.groupBy("project_dir").agg(F.count(F.lit(1)).alias("n_files"))
    first_dir = Window.partitionBy("project_id").orderBy("project_dir")
    projects = (
        dirs.join(files_per_dir, "project_dir", "left")
        .withColumn("session_count", F.sum(F.coalesce("n_files", F.lit(0))).over(Window.partitionBy("project_id")))
        .withColumn("n_dirs", F.count(F.lit(1)).over(Window.partitionBy("project_id")))
        .withColumn("_r", F.row_number().over(first_dir))
        .where(F.col("_r") == 1)
        .select("project_id", "project_name", "domain_id", "cwd", "project_dir",
                F.col("session_count").cast("bigint"), scan.alias("last_scan"), "n_dirs")
    )
    merged_dirs = dirs.join(projects.where(F.col("n_dirs") > 1).select("project_id"), "project_id") \
        .select("project_id", "project_dir", "cwd")
    projects = projects.drop("n_dirs")

    domains = projects.groupBy("domain_id").agg(
        F.count(F.lit(1)).alias("project_count"), F.sum("session_count").cast("bigint").alias("session_count")
    ).select("domain_id", F.col("domain_id").alias("domain_path"), "project_count", "session_count",
             scan.alias("last_scan"))

    catalogued = files.join(dirs.select("project_dir", "project_id", "domain_id"), "project_dir")
    stem_order = Window.partitionBy("session_id").orderBy("file_path")
    ranked = catalogued.withColumn("_r", F.row_number().over(stem_order)) \
        .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("session_id")))
    repeated_stems = ranked.where(F.col("_n") > 1).select("session_id", "file_path", (F.col("_r") == 1).alias("kept"))
    sessions = (
        ranked.where(F.col("_r") == 1)
        .join(measures.select("file_path", "git_branch", "started_at", "last_event_at", "event_count"), "file_path", "left")
        .select(
            "session_id", "project_id", "domain_id", "file_path", "git_branch", "started_at", "last_event_at",
            F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
            F.lit(False).alias("indexed"),
        )
    )

    n_files = files.agg(F.count(F.lit(1)).alias("n"))
    metadata = metadata_rows(n_files, scan_time)

    mismatches = dirs.where(encode_project_dir(F.col("cwd")) != F.col("project_dir")) \
        .select("project_dir", "cwd", encode_project_dir(F.col("cwd")).alias("expected"))
    return Catalog(domains, projects, sessions, metadata, measures,
                   {"merged_directories": merged_dirs, "repeated_stems": repeated_stems,
                    "encoding_mismatches": mismatches})


def metadata_rows(files_seen: DataFrame, rebuilt_at: dt.datetime) -> DataFrame:
    """The three metadata rows: last_rebuild, sessions_indexed, schema_version."""
    stamp = rebuilt_at.strftime("%Y-%m-%dT%H:%M:%S")
    return files_seen.select(
        F.explode(F.array(
            F.struct(F.lit("last_rebuild").alias("key"), F.lit(stamp).alias("value")),
            F.struct(F.lit("sessions_indexed").alias("key"), F.col("n").cast("string").alias("value")),
            F.struct(F.lit("schema_version").alias("key"), F.lit(SCHEMA_VERSION).alias("value")),
        )).alias("m")
    ).select("m.key", "m.value", F.lit(rebuilt_at).cast("timestamp").alias("updated_at"))


# ---------------------------------------------------------------------------
# Snapshots: each rebuild writes a new folder; a log of completed snapshots
# names the current one, so readers never see a half-written catalog.


def new_snapshot_path(root: str) -> str:
    """A fresh snapshot folder name below ``root``."""
    import uuid
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/snapshot-{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str, label: str | None = None,
                   path: str | None = None, already_written: tuple[str, ...] = ()) -> str:
    """Write catalog tables (name -> DataFrame) to a new snapshot folder below ``root``.

    The snapshot is registered in ``<root>/_log`` only after every table is
    written, so the previous snapshot stays current until this one completes.
    """
    root = root.rstrip("/")
    if path is None:
        path = f"{root}/{label}" if label else new_snapshot_path(root)
    for table, df in tables.items():
        if table not in already_written:
            df.write.mode("errorifexists").parquet(f"{path}/{table}")
    spark.createDataFrame(
        [(path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], "snapshot string, completed_at timestamp"
    ).write.mode("append").parquet(f"{root}/_log")
    return path


def _table_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None if its path doesn't exist; any other error is passed on."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the most recently completed snapshot below ``root``, if any."""
    log = _table_if_there(spark, f"{root.rstrip('/')}/_log")
    if log is None:
        return None
    row = log.orderBy(F.col("completed_at").desc(), F.col("snapshot").desc()).select("snapshot").first()
    return row[0] if row else None


def read_snapshot(spark: SparkSession, path: str) -> Catalog:
    """Read the tables of a snapshot folder back as a :class:`Catalog`."""
    def read(name):
        return spark.read.parquet(f"{path}/{name}")
    # Snapshots from other writers may lack the measures.
    return Catalog(read("domains"), read("projects"), read("sessions"), read("metadata"), _table_if_there(spark, f"{path}/file_measures"))


# ---------------------------------------------------------------------------
# Incremental upsert of a stored catalog.


def dedupe_stored_sessions(stored: DataFrame) -> DataFrame:
    """Stored sessions with a file path; a repeated id keeps the row with the
    largest event_count, then the smallest file_path."""
    w = Window.partitionBy("session_id").orderBy(F.col("event_count").desc_nulls_last(), F.col("file_path").asc())
    return stored.where(F.col("file_path").isNotNull() & F.col("session_id").isNotNull()) \
        .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _upsert(old: DataFrame, new: DataFrame, key: str, columns: list[str], updated: list[str]) -> DataFrame:
    """Insert new keys; for keys in both, take ``updated`` columns from the new
    row (even when NULL) and the rest from the old; never delete.

    Sides are chosen by a row-presence flag, not ``coalesce``, so a NULL in
    the new row still replaces the old value.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in columns], F.lit(True).alias("_old"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in columns], F.lit(True).alias("_new"))
    j = o.join(n, F.col(f"o_{key}") == F.col(f"n_{key}"), "full_outer")
    out = []
    for c in columns:
        if c == key:
            out.append(F.coalesce(F.col(f"o_{c}"), F.col(f"n_{c}")).alias(c))
        elif c in updated:
            out.append(F.when(F.col("_new").isNotNull(), F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_old").isNotNull(), F.col(f"o_{c}")).otherwise(F.col(f"n_{c}")).alias(c))
    return j.select(*out)


def file_manifest(log_files: DataFrame, scan_time: dt.datetime) -> DataFrame:
    """The files that a rebuild saw, to tell later which have changed."""
    return log_files.select("file_path", "size_bytes", "modified_at", F.lit(scan_time).cast("timestamp").alias("scanned_at"))


def changed_files(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed files not in the manifest with the same (file_path, size, mtime)."""
    return listing.join(manifest.select("file_path", "size_bytes", "modified_at"),
                        ["file_path", "size_bytes", "modified_at"], "left_anti")


def incremental_catalog(
    log_lines: DataFrame,
    log_files: DataFrame,
    stored: Catalog,
    manifest: DataFrame,
    *,
    home: str = DEFAULT_HOME,
    scan_time: dt.datetime,
) -> tuple[Catalog, DataFrame]:
    """Upsert the stored catalog with the current tree; returns (catalog, new manifest).

    When the stored snapshot carries per-file measures, only files changed
    since the manifest are re-parsed; unchanged files reuse their stored
    measures, which gives the same result as re-reading them.  Without stored
    measures every line is parsed.
    """
    if stored.file_measures is not None:
        changed = changed_files(session_files(log_files), manifest).select("file_path")
        fresh = file_measures(parse_events(log_lines.join(changed, "file_path", "left_semi")))
        current = session_files(log_files).select("file_path")
        reused = stored.file_measures.join(changed, "file_path", "left_anti").join(current, "file_path", "left_semi")
        measures = written(fresh.unionByName(reused), "file-measures")
    else:
        measures = None
    new = build_catalog(log_lines, log_files, home=home, scan_time=scan_time, measures=measures)
    return upserted_catalog(stored, new), file_manifest(log_files, scan_time)


def merged_measures(stored: DataFrame, appended: DataFrame) -> DataFrame:
    """Measures of files of which only the lines appended since were parsed."""
    columns = [c for c in stored.columns if c != "file_path"]
    both = stored.select("file_path", F.lit(0).alias("part"), *columns).unionByName(appended.select("file_path", F.lit(1).alias("part"), *columns))
    earlier = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("part"))).alias(c)
    how = {"first_cwd": earlier, "git_branch": earlier, "started_at": lambda c: F.min(c).alias(c), "last_event_at": lambda c: F.max(c).alias(c)}
    return both.groupBy("file_path").agg(*(how.get(c, lambda c: F.sum(c).alias(c))(c) for c in columns))


def upserted_catalog(stored: Catalog, new: Catalog) -> Catalog:
    """A stored catalog with the rows of a new one inserted or updated; nothing is deleted."""
    sessions = _upsert(dedupe_stored_sessions(stored.sessions), new.sessions, "session_id", SESSION_COLUMNS,
                       ["event_count", "last_event_at"])
    projects = _upsert(stored.projects, new.projects, "project_id", PROJECT_COLUMNS, ["session_count", "last_scan"])
    domains = _upsert(stored.domains, new.domains, "domain_id", DOMAIN_COLUMNS,
                      ["project_count", "session_count", "last_scan"])
    metadata = _upsert(stored.metadata, new.metadata.where(F.col("key") != "schema_version")
                       if stored.metadata is not None else new.metadata,
                       "key", METADATA_COLUMNS, ["value", "updated_at"]) \
        if stored.metadata is not None else new.metadata
    return Catalog(domains, projects, sessions, metadata, new.file_measures, new.reports)


# Reference SQL (DuckDB dialect) of the catalog over ``log_lines`` and
# ``log_files`` views, home /home/dev.  Follows the events CTEs of
# :mod:`sessionlens.sources.logs` and defines ``files``, ``fm`` (per-file
# measures), ``dirs2``, ``projects``, ``domains`` and ``sessions``.
CATALOG_REFERENCE_CTE = """
files AS (
    SELECT file_path, project_dir, file_name, size_bytes, modified_at,
           substr(file_name, 1, length(file_name) - 6) AS session_id
    FROM log_files
    WHERE strpos(file_name, '/') = 0 AND suffix(file_name, '.jsonl')
),
fm AS (
    SELECT file_path,
        arg_min(cwd, line_no) FILTER (WHERE cwd IS NOT NULL AND cwd <> '') AS first_cwd,
        arg_min(git_branch, line_no) FILTER (WHERE git_branch IS NOT NULL) AS git_branch,
        min(ts) AS started_at, max(ts) AS last_event_at, count(ts) AS event_count,
        count(*) AS n_events, count(*) FILTER (WHERE has_message) AS messages,
        CAST(sum(input_tokens) FILTER (WHERE has_usage) AS BIGINT) AS input_tokens,
        CAST(sum(output_tokens) FILTER (WHERE has_usage) AS BIGINT) AS output_tokens
    FROM timed WHERE session_id IS NOT NULL GROUP BY file_path
),
dir_cwd AS (
    SELECT f.project_dir, arg_min(fm.first_cwd, f.file_path) AS cwd
    FROM files f JOIN fm ON fm.file_path = f.file_path
    WHERE fm.first_cwd IS NOT NULL GROUP BY f.project_dir
),
dir_parts AS (
    SELECT project_dir, cwd,
        list_filter(string_split(
            CASE WHEN starts_with(p1, '/home/dev') THEN substr(p1, 10) ELSE p1 END, '/'), lambda x: x <> '') AS parts
    FROM (SELECT project_dir, cwd,
                 CASE WHEN starts_with(cwd, '~') THEN '/home/dev' || substr(cwd, 2) ELSE cwd END AS p1
          FROM dir_cwd)
),
dirs AS (
    SELECT project_dir, cwd,
        array_to_string(list_slice(parts, 1, greatest(len(parts) - 1, 0)), '/') AS domain_id,
        coalesce(parts[len(parts)], '') AS project_name
    FROM dir_parts
),
dirs2 AS (SELECT *, domain_id || '::' || project_name AS project_id FROM dirs),
files_per_dir AS (SELECT project_dir, count(*) AS n FROM files GROUP BY project_dir),
projects AS (
    SELECT d.project_id, any_value(d.project_name) AS project_name, any_value(d.domain_id) AS domain_id,
        arg_min(d.cwd, d.project_dir) AS cwd, min(d.project_dir) AS project_dir,
        CAST(sum(coalesce(n.n, 0)) AS BIGINT) AS session_count
    FROM dirs2 d LEFT JOIN files_per_dir n ON n.project_dir = d.project_dir
    GROUP BY d.project_id
),
domains AS (
    SELECT domain_id, domain_id AS domain_path, count(*) AS project_count, CAST(sum(session_count) AS BIGINT) AS session_count
    FROM projects GROUP BY domain_id
),
sessions AS (
    SELECT f.session_id, d.project_id, d.domain_id, f.file_path, fm.git_branch, fm.started_at, fm.last_event_at,
        coalesce(fm.event_count, 0) AS event_count, false AS indexed
    FROM files f JOIN dirs2 d ON d.project_dir = f.project_dir
    LEFT JOIN fm ON fm.file_path = f.file_path
    QUALIFY row_number() OVER (PARTITION BY f.session_id ORDER BY f.file_path) = 1
)
"""

REBUILD_CATALOG_FULL_SQL = """
SELECT session_id, project_id, domain_id, file_path, git_branch, started_at, last_event_at, event_count, indexed
FROM sessions
"""

# Upsert of the stored sessions (``prior_sessions``) with the rebuilt ones.
UPSERTED_SESSIONS_SQL = """
SELECT coalesce(o.session_id, n.session_id) AS session_id,
    CASE WHEN o.session_id IS NOT NULL THEN o.project_id ELSE n.project_id END AS project_id,
    CASE WHEN o.session_id IS NOT NULL THEN o.domain_id ELSE n.domain_id END AS domain_id,
    CASE WHEN o.session_id IS NOT NULL THEN o.file_path ELSE n.file_path END AS file_path,
    CASE WHEN o.session_id IS NOT NULL THEN o.git_branch ELSE n.git_branch END AS git_branch,
    CASE WHEN o.session_id IS NOT NULL THEN o.started_at ELSE n.started_at END AS started_at,
    CASE WHEN n.session_id IS NOT NULL THEN n.last_event_at ELSE o.last_event_at END AS last_event_at,
    CASE WHEN n.session_id IS NOT NULL THEN n.event_count ELSE o.event_count END AS event_count,
    CASE WHEN o.session_id IS NOT NULL THEN o.indexed ELSE n.indexed END AS indexed
FROM (SELECT * FROM prior_sessions WHERE file_path IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_count DESC NULLS LAST, file_path) = 1) o
FULL OUTER JOIN sessions n ON o.session_id = n.session_id
"""

REBUILD_CATALOG_INCREMENTAL_SQL = UPSERTED_SESSIONS_SQL

SESSIONS_PENDING_EXTRACTION_SQL = f"""
SELECT session_id, project_id, file_path, event_count FROM ({UPSERTED_SESSIONS_SQL}) WHERE NOT indexed
"""


def with_catalog_ctes(body: str) -> str:
    """Prefix reference SQL with the event and catalog CTEs."""
    from sessionlens.sources.logs import EVENTS_REFERENCE_CTE
    return "WITH " + EVENTS_REFERENCE_CTE + ",\n" + CATALOG_REFERENCE_CTE + " " + body
