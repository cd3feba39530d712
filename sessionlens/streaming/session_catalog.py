"""A continuously maintained ``sessions`` table.

A streaming aggregation keyed by session file keeps one state row per
session: first branch by line number (not arrival), first and last event
time, and the count of lines with a time.  State rows are never evicted
(there is no watermark: late lines always count), so state grows with the
number of session files, not lines.  Each micro-batch emits the changed
sessions with their full current measures (update mode), and
``foreachBatch`` writes just those rows to a new attempt folder of the
batch, ``<table>/batch_id=<n>/attempt=<id>``, then records the attempt in
``<table>/_commits``; a batch costs its changes, not the table size.  A
replayed batch writes a new attempt from the same inputs and its record
supersedes the earlier one, so restarts never double count and nothing is
deleted.  Readers take the newest committed batch's row per session file
(merge on read); :func:`compact` folds the batches into one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionlens.functions.events import event_time
from sessionlens.functions.paths import session_id_of
from sessionlens.sources.logs import classify_lines, json_text, json_text_or_digits

SESSION_TABLE_COLUMNS = ["file_path", "session_id", "git_branch", "started_at", "last_event_at", "event_count"]


def session_line_facts(lines: DataFrame) -> DataFrame:
    """Per line of a session file: its branch and time (NULL unless an event)."""
    t = classify_lines(lines)
    is_event = F.col("line_kind") == "event"
    return t.select(
        "file_path", session_id_of(F.col("file_path"), F.col("project_dir")).alias("session_id"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.when(is_event, json_text(F.col("_j.gitBranch"))).alias("git_branch"),
        F.when(is_event, event_time(json_text_or_digits(F.col("_j.timestamp")))).alias("ts"),
    ).where(F.col("session_id").isNotNull())


def session_measures(facts: DataFrame) -> DataFrame:
    """Session measures; the same expression serves batch and streaming."""
    return facts.groupBy("file_path", "session_id").agg(
        F.min_by("git_branch", F.when(F.col("git_branch").isNotNull(), F.col("line_no"))).alias("git_branch"),
        F.min("ts").alias("started_at"), F.max("ts").alias("last_event_at"),
        F.count("ts").alias("event_count"))


def upsert_batch(changed: DataFrame, batch_id: int, table_path: str) -> None:
    """Write one batch's changed sessions as a new attempt and commit it."""
    import datetime as dt
    import uuid

    spark = changed.sparkSession
    attempt = uuid.uuid4().hex
    changed.select(*SESSION_TABLE_COLUMNS).write.parquet(f"{table_path}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(batch_id, attempt, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                          "batch_id long, attempt string, committed_at timestamp") \
        .write.mode("append").parquet(f"{table_path}/_commits")


def read_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The current sessions table: per session file, its row from the newest
    committed batch (the last committed attempt of each batch)."""
    commits = spark.read.parquet(f"{table_path}/_commits")
    last = commits.groupBy("batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))
    rows = spark.read.option("basePath", table_path).parquet(f"{table_path}/batch_id=*") \
        .join(last, ["batch_id", "attempt"], "left_semi")
    newest = F.max_by(F.struct(*[F.col(c) for c in SESSION_TABLE_COLUMNS if c != "file_path"]), F.col("batch_id"))
    return rows.groupBy("file_path").agg(newest.alias("r")).select("file_path", "r.*")


def compact(spark: SparkSession, table_path: str, out_path: str) -> None:
    """Write the current table as one folder (for readers that cannot merge)."""
    read_sessions(spark, table_path).write.parquet(out_path)


def start_session_catalog(lines: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Maintain ``table_path`` from a streaming DataFrame of log lines."""
    agg = session_measures(session_line_facts(lines))
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, bid: upsert_batch(df, bid, table_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()



# Reference SQL (DuckDB dialect) of the drained table, over the events CTEs.
STREAM_SESSION_CATALOG_SQL = """
SELECT l.file_path,
       substr(l.file_path, length(l.project_dir) + 2, length(l.file_path) - length(l.project_dir) - 7) AS session_id,
       arg_min(t.git_branch, t.line_no) FILTER (WHERE t.git_branch IS NOT NULL) AS git_branch,
       min(t.ts) AS started_at, max(t.ts) AS last_event_at, count(t.ts) AS event_count
FROM log_lines l LEFT JOIN timed t ON t.file_path = l.file_path AND t.line_no = l.line_no
WHERE starts_with(l.file_path, l.project_dir || '/')
  AND strpos(substr(l.file_path, length(l.project_dir) + 2), '/') = 0
  AND suffix(substr(l.file_path, length(l.project_dir) + 2), '.jsonl')
GROUP BY l.file_path, l.project_dir
"""
