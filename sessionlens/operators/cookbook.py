"""Ready-made questions over the event log: searches, listings and summaries.

They group by the logged ``project`` and ``sessionId`` fields of the events
(NULL forms its own group), not by the catalog's directories and files.
Aggregates are hash aggregates with map-side partial aggregation, so a hot
project or session is pre-combined on every executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.events import newest_first, preview
from sessionlens.operators.ordering import top_k


def _usage(col: str):
    return F.when(F.col("has_usage"), F.col(col))


def search_messages(events: DataFrame, term: str, limit: int = 50, ignore_case: bool = False) -> DataFrame:
    """The ``limit`` newest events whose content contains ``term``.

    Case-sensitive by default; with ``ignore_case`` both sides are
    lower-cased.  Array content is searched as its JSON text.
    """
    if ignore_case:
        hit = F.lower(F.col("content")).contains(term.lower())
    else:
        hit = F.col("content").contains(term)
    found = events.where(hit).select("file_path", "line_no", "project", "timestamp", "content", "ts")
    return top_k(found, newest_first("file_path", "line_no"), limit) \
        .select("rank", "file_path", "line_no", "project", "timestamp", "content")


def user_messages(events: DataFrame) -> DataFrame:
    return events.where(F.col("role") == "user").select("file_path", "line_no", "project", "timestamp", "content")


def branch_messages(events: DataFrame, branch: str) -> DataFrame:
    """Events whose own ``gitBranch`` equals ``branch``."""
    return events.where(F.col("git_branch") == branch) \
        .select("file_path", "line_no", "project", "git_branch", "timestamp", "content")


def project_messages(events: DataFrame, project: str) -> DataFrame:
    return events.where(F.col("project") == project) \
        .select("file_path", "line_no", "timestamp", "logged_session_id", "role", "content")


def project_search(events: DataFrame, project: str, term: str) -> DataFrame:
    return events.where((F.col("project") == project) & F.col("content").contains(term)) \
        .select("file_path", "line_no", "timestamp", "logged_session_id", "role", "content")


def project_user_messages(events: DataFrame, project: str) -> DataFrame:
    return events.where((F.col("project") == project) & (F.col("role") == "user")) \
        .select("file_path", "line_no", "timestamp", "logged_session_id", "content")


def tool_mentions(events: DataFrame, tools: tuple[str, ...] = ("Bash", "Read")) -> DataFrame:
    """Events whose content contains any tool name, case-sensitive, anywhere."""
    hit = F.lit(False)
    for t in tools:
        hit = hit | F.col("content").contains(t)
    return events.where(hit).select("file_path", "line_no", "project", "timestamp", "content")


def recent_activity(events: DataFrame, limit: int = 20, preview_chars: int = 100) -> DataFrame:
    """The newest events with a message, with a content preview."""
    e = events.where(F.col("has_message")).select(
        "file_path", "line_no", "project", "timestamp", "role", preview(F.col("content"), preview_chars).alias("preview"),
        "ts")
    return top_k(e, newest_first("file_path", "line_no"), limit) \
        .select("rank", "file_path", "line_no", "project", "timestamp", "role", "preview")


def recent_sessions(events: DataFrame, limit: int = 10) -> DataFrame:
    """The most recently started (logged session, project) groups."""
    g = events.groupBy("logged_session_id", "project").agg(
        F.count(F.lit(1)).alias("exchanges"), F.min("ts").alias("started"), F.max("ts").alias("ended"))
    order = [F.col("started").desc_nulls_last(), F.col("logged_session_id").asc_nulls_last(),
             F.col("project").asc_nulls_last()]
    return top_k(g, order, limit).select("rank", "logged_session_id", "project", "exchanges", "started", "ended")


def project_message_stats(events: DataFrame) -> DataFrame:
    return events.groupBy("project").agg(
        F.count(F.lit(1)).alias("msg_count"), F.countDistinct("logged_session_id").alias("sessions"))


def project_token_usage(events: DataFrame) -> DataFrame:
    return events.where(F.col("has_usage")).groupBy("project").agg(
        F.sum("input_tokens").alias("total_input_tokens"), F.sum("output_tokens").alias("total_output_tokens"))


def session_role_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("logged_session_id").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("total_exchanges"),
        F.count_if(F.col("role") == "user").alias("user_messages"),
        F.count_if(F.col("role") == "assistant").alias("assistant_messages"))


def project_session_count(events: DataFrame, project: str) -> DataFrame:
    return events.where(F.col("project") == project).agg(
        F.countDistinct("logged_session_id").alias("total_sessions"))


def project_session_summary(events: DataFrame, project: str) -> DataFrame:
    return events.where(F.col("project") == project).groupBy("logged_session_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ts").alias("started"), F.max("ts").alias("last_activity"))


def session_token_usage(events: DataFrame, project: str) -> DataFrame:
    return events.where((F.col("project") == project) & F.col("has_usage")).groupBy("logged_session_id").agg(
        F.sum("input_tokens").alias("input_tokens"), F.sum("output_tokens").alias("output_tokens"))


def model_token_usage(events: DataFrame) -> DataFrame:
    return events.where(F.col("has_usage")).groupBy("model").agg(
        F.count(F.lit(1)).alias("replies"), F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"))


def model_daily_usage(events: DataFrame) -> DataFrame:
    """Replies and tokens per model and UTC day of the event's own time; events without a time count under day NULL."""
    return events.where(F.col("has_usage")).groupBy(F.to_date("ts").alias("day"), "model").agg(
        F.count(F.lit(1)).alias("replies"), F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"))


def daily_activity(events: DataFrame) -> DataFrame:
    """Per UTC day and project directory: events, messages, active session
    files and tokens, over events with a time.  ``events`` must carry
    ``project_dir``."""
    e = events.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    return e.groupBy("day", "project_dir").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("has_message")).alias("messages"),
        F.countDistinct("file_path").alias("sessions"),
        F.sum(_usage("input_tokens")).alias("input_tokens"), F.sum(_usage("output_tokens")).alias("output_tokens"))


# Reference SQL (DuckDB dialect) over the ``timed`` events CTE of
# :mod:`sessionlens.sources.logs`.  ``:project``, ``:term`` and ``:branch``
# stand for the parameters.
PROJECT_MESSAGE_STATS_SQL = """
SELECT project, count(*) AS msg_count, count(DISTINCT logged_session_id) AS sessions FROM timed GROUP BY project
"""
PROJECT_TOKEN_USAGE_SQL = """
SELECT project, CAST(sum(input_tokens) AS BIGINT) AS total_input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS total_output_tokens
FROM timed WHERE has_usage GROUP BY project
"""
SESSION_ROLE_COUNTS_SQL = """
SELECT logged_session_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS total_exchanges,
       count(*) FILTER (WHERE role = 'user') AS user_messages,
       count(*) FILTER (WHERE role = 'assistant') AS assistant_messages
FROM timed GROUP BY logged_session_id
"""
PROJECT_SESSION_COUNT_SQL = """
SELECT count(DISTINCT logged_session_id) AS total_sessions FROM timed WHERE project = :project
"""
PROJECT_SESSION_SUMMARY_SQL = """
SELECT logged_session_id, count(*) AS messages, min(ts) AS started, max(ts) AS last_activity
FROM timed WHERE project = :project GROUP BY logged_session_id
"""
SESSION_TOKEN_USAGE_SQL = """
SELECT logged_session_id, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens
FROM timed WHERE project = :project AND has_usage GROUP BY logged_session_id
"""
MODEL_TOKEN_USAGE_SQL = """
SELECT model, count(*) AS replies, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens
FROM timed WHERE has_usage GROUP BY model
"""
MODEL_DAILY_USAGE_SQL = """
SELECT CAST(ts AS DATE) AS day, model, count(*) AS replies, CAST(sum(input_tokens) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) AS BIGINT) AS output_tokens
FROM timed WHERE has_usage GROUP BY ALL
"""
DAILY_ACTIVITY_SQL = """
SELECT CAST(ts AS DATE) AS day, project_dir, count(*) AS events, count(*) FILTER (WHERE has_message) AS messages,
       count(DISTINCT file_path) AS sessions,
       CAST(sum(input_tokens) FILTER (WHERE has_usage) AS BIGINT) AS input_tokens,
       CAST(sum(output_tokens) FILTER (WHERE has_usage) AS BIGINT) AS output_tokens
FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2
"""
SEARCH_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, file_path, line_no) AS INT) AS rank,
       file_path, line_no, project, timestamp, content
FROM timed WHERE contains(content, :term) QUALIFY rank <= 50
"""
SEARCH_MESSAGES_IGNORE_CASE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, file_path, line_no) AS INT) AS rank,
       file_path, line_no, project, timestamp, content
FROM timed WHERE contains(lower(content), lower(:term)) QUALIFY rank <= 50
"""
USER_MESSAGES_SQL = """
SELECT file_path, line_no, project, timestamp, content FROM timed WHERE role = 'user'
"""
BRANCH_MESSAGES_SQL = """
SELECT file_path, line_no, project, git_branch, timestamp, content FROM timed WHERE git_branch = :branch
"""
PROJECT_MESSAGES_SQL = """
SELECT file_path, line_no, timestamp, logged_session_id, role, content FROM timed WHERE project = :project
"""
PROJECT_SEARCH_SQL = """
SELECT file_path, line_no, timestamp, logged_session_id, role, content
FROM timed WHERE project = :project AND contains(content, :term)
"""
PROJECT_USER_MESSAGES_SQL = """
SELECT file_path, line_no, timestamp, logged_session_id, content FROM timed WHERE project = :project AND role = 'user'
"""
TOOL_MENTIONS_SQL = """
SELECT file_path, line_no, project, timestamp, content
FROM timed WHERE contains(content, 'Bash') OR contains(content, 'Read')
"""
RECENT_ACTIVITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, file_path, line_no) AS INT) AS rank,
       file_path, line_no, project, timestamp, role, substring(content, 1, 100) AS preview
FROM timed WHERE has_message QUALIFY rank <= 20
"""
RECENT_SESSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY started DESC NULLS LAST, logged_session_id ASC NULLS LAST,
                                project ASC NULLS LAST) AS INT) AS rank, *
FROM (SELECT logged_session_id, project, count(*) AS exchanges, min(ts) AS started, max(ts) AS ended
      FROM timed GROUP BY logged_session_id, project)
QUALIFY rank <= 10
"""


# Blocks of structured message content; only the fields tool statistics need.
CONTENT_BLOCKS = "array<struct<type:string,name:string>>"


def tool_usage_stats(events: DataFrame) -> DataFrame:
    """Tool calls per logged project and tool name, from the ``tool_use``
    blocks of array content: calls, events holding at least one call,
    distinct logged sessions, and first and last call time.

    Blocks are parsed from the content text with a declared schema.  ``events``
    needs ``content_is_text``: a message that merely quotes such blocks calls
    no tool.
    """
    blocks = events.where(F.col("content").startswith("[") & ~F.col("content_is_text")).select(
        "project", "logged_session_id", "file_path", "line_no", "ts",
        F.explode(F.from_json("content", CONTENT_BLOCKS)).alias("b"))
    calls = blocks.where((F.col("b.type") == "tool_use") & F.col("b.name").isNotNull())
    return calls.groupBy("project", F.col("b.name").alias("tool_name")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("file_path", "line_no").alias("events"),
        F.count_distinct("logged_session_id").alias("sessions"),
        F.min("ts").alias("first_call"), F.max("ts").alias("last_call"))


TOOL_USAGE_STATS_SQL = """
SELECT project, b ->> 'name' AS tool_name, count(*) AS calls, count(DISTINCT (file_path, line_no)) AS events,
       count(DISTINCT logged_session_id) AS sessions, min(ts) AS first_call, max(ts) AS last_call
FROM (SELECT project, logged_session_id, file_path, line_no, ts,
             unnest(json_extract(CAST(content AS JSON), '$[*]')) AS b
      FROM timed WHERE starts_with(content, '[') AND json_valid(content)
        AND json_type(CAST(content AS JSON)) = 'ARRAY')
WHERE b ->> 'type' = 'tool_use' AND b ->> 'name' IS NOT NULL
GROUP BY project, b ->> 'name'
"""
