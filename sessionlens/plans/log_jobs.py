"""Questions over the parsed event log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import cookbook, requirements, timeline, tools, workflows
from sessionlens.operators.catalog import session_files
from sessionlens.plans.common import catalog, events, largest_file_lines, prepare, table
from sessionlens.session import new_run_dir, written
from sessionlens.sources.logs import parse_events
from sessionlens.sources.text_documents import write_documents

PROJECT = "/home/dev/work/platform-api"
TERM = "docker"


def project_message_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.project_message_stats(events(spark, data_dir))


def project_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.project_token_usage(events(spark, data_dir))


def session_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.session_role_counts(events(spark, data_dir))


def project_session_count(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    return cookbook.project_session_count(events(spark, data_dir), project)


def project_session_summary(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    return cookbook.project_session_summary(events(spark, data_dir), project)


def session_token_usage(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    return cookbook.session_token_usage(events(spark, data_dir), project)


def model_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.model_token_usage(events(spark, data_dir))


def model_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.model_daily_usage(events(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.daily_activity(events(spark, data_dir, keep_project_dir=True))


def search_messages(spark: SparkSession, data_dir: str, term: str = TERM) -> DataFrame:
    return cookbook.search_messages(events(spark, data_dir), term, limit=50)


def search_messages_ignore_case(spark: SparkSession, data_dir: str, term: str = TERM) -> DataFrame:
    return cookbook.search_messages(events(spark, data_dir), term, limit=50, ignore_case=True)


def user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.user_messages(events(spark, data_dir))


def branch_messages(spark: SparkSession, data_dir: str, branch: str = "main") -> DataFrame:
    return cookbook.branch_messages(events(spark, data_dir), branch)


def project_messages(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    return cookbook.project_messages(events(spark, data_dir), project)


def project_search(spark: SparkSession, data_dir: str, project: str = PROJECT, term: str = TERM) -> DataFrame:
    return cookbook.project_search(events(spark, data_dir), project, term)


def project_user_messages(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    return cookbook.project_user_messages(events(spark, data_dir), project)


def tool_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.tool_mentions(events(spark, data_dir), ("Bash", "Read"))


def tool_usage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tool calls per project and tool name."""
    return cookbook.tool_usage_stats(events(spark, data_dir, content_kind=True))


def common_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of tool calls that recur across sessions."""
    calls = tools.tool_blocks(events(spark, data_dir, content_kind=True)).where("is_call")
    return workflows.common_workflows(calls)


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.recent_activity(events(spark, data_dir), limit=20)


def recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookbook.recent_sessions(events(spark, data_dir), limit=10)


def event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.event_records(events(spark, data_dir)).drop("ts")


def list_events(spark: SparkSession, data_dir: str, session_id: str | None = None, limit: int = 100,
                offset: int = 0) -> DataFrame:
    """One page of the timeline of one session, or of every session."""
    ev = events(spark, data_dir)
    return timeline.list_events(ev if session_id is None else ev.where(ev["session_id"] == session_id), limit, offset)


def session_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.session_transcript(events(spark, data_dir), largest_file_lines(spark, data_dir))


def session_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest pause, idle gaps and active time per session file."""
    return timeline.session_idle_gaps(events(spark, data_dir))


def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.count_events(events(spark, data_dir), table(spark, data_dir, "log_files"))


def _stored_sessions(spark: SparkSession, data_dir: str, session_id: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Log lines, listed files and stored sessions, of which ``session_id`` may choose one."""
    prepare(spark)
    sessions = table(spark, data_dir, "prior_sessions")
    chosen = sessions if session_id is None else sessions.where(sessions["session_id"] == session_id)
    return table(spark, data_dir, "log_lines"), table(spark, data_dir, "log_files"), chosen


def session_events(spark: SparkSession, data_dir: str, session_id: str | None = None) -> DataFrame:
    return timeline.session_events(*_stored_sessions(spark, data_dir, session_id))


def session_event_page(spark: SparkSession, data_dir: str, session_id: str | None = None, offset: int = 20, limit: int = 20) -> DataFrame:
    """One page of the timeline of one stored session, or of each."""
    return timeline.session_event_page(*_stored_sessions(spark, data_dir, session_id), offset, limit)


def project_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requirements that users state, by project; also written as one document for each project."""
    sessions = catalog(spark, data_dir).sessions.select("session_id", "file_path", "project_id")
    lines = table(spark, data_dir, "log_lines").join(sessions, "file_path", "left_semi")
    found = written(requirements.project_requirements(requirements.file_requirements(parse_events(lines, content_kind=True)), sessions), "requirements")
    write_documents(requirements.requirement_lines(found), new_run_dir(spark, "requirement-documents"))
    return found


def list_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session files of every project directory with the count per directory."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    files = session_files(table(spark, data_dir, "log_files"))
    return files.select("file_path", "project_dir", "file_name", "size_bytes", "modified_at",
                        F.count(F.lit(1)).over(Window.partitionBy("project_dir")).alias("files_in_dir"))
