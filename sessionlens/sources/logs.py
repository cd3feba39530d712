"""Log-line parsing: the canonical ``events`` table.

Input is a DataFrame with one row per line of every log file
(``file_path, project_dir, line_no, raw``), either the stored ``log_lines``
table or lines read from disk by :mod:`sessionlens.sources.log_tree`.  Parsing is a narrow,
per-row projection (no shuffle): ``from_json`` under a declared schema, never
schema inference, so it scales with the number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.functions.events import decode_surrogate_escapes, event_time
from sessionlens.functions.paths import session_id_of

# The declared schema of one log event.  Absent and JSON-null fields are NULL.
# Scalars are read as variants, which remember whether a value was a string, a
# number or something else.  Content is read as text: a string comes back as
# is, an array or object as compact JSON in source key order, so text searches
# also see block contents.  A message or usage that is no object is NULL.
EVENT_JSON_SCHEMA = """struct<
    type variant, timestamp variant, sessionId variant, cwd variant, project variant, gitBranch variant,
    message struct<role variant, model variant, content string,
                   usage struct<input_tokens variant, output_tokens variant>>>"""
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

EVENT_COLUMNS = [
    "file_path", "line_no", "session_id", "logged_session_id", "type", "timestamp", "ts", "cwd", "project",
    "git_branch", "has_message", "role", "model", "content", "has_usage", "input_tokens", "output_tokens",
]

EVENTS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("logged_session_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("cwd", T.StringType()),
    T.StructField("project", T.StringType()),
    T.StructField("git_branch", T.StringType()),
    T.StructField("has_message", T.BooleanType()),
    T.StructField("role", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("has_usage", T.BooleanType()),
    T.StructField("input_tokens", T.LongType()),
    T.StructField("output_tokens", T.LongType()),
])

LINE_KINDS = ("event", "blank", "bad")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once and tag it ``event``, ``blank`` or ``bad``.

    A line is an event when, trimmed of white space, it parses as a JSON
    object; it is blank when nothing is left after trimming.
    """
    # As the only element of an array, the object must be all that the line holds.
    parsed = F.from_json(F.concat(F.lit("["), "raw", F.lit("]")), f"array<{EVENT_JSON_SCHEMA}>", STRICT_JSON)
    # The parse sits in a one-row generator: filters on parsed fields cannot
    # be pushed below a generator, so the optimizer does not copy the
    # (costly) parse into them and each line is parsed exactly once.
    # It is a column before that, so that Spark counts its width on both sides:
    # else it takes events for a hundredth of their size and broadcasts them.
    return (
        lines.withColumn("_parsed", parsed).select(*lines.columns, F.explode(F.array("_parsed")).alias("_elements"))
        .withColumn("_j", F.get("_elements", F.lit(0)))
        .withColumn(
            "line_kind",
            F.when(F.col("raw").rlike(r"^\s*$"), F.lit("blank"))
            .when((F.size("_elements") == 1) & F.col("_j").isNotNull(), F.lit("event"))
            .otherwise(F.lit("bad")),
        )
        .drop("_elements")
    )


def json_text(value: Column) -> Column:
    """A JSON string as text, NULL for any other value."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def json_text_or_digits(value: Column) -> Column:
    """A JSON string, or a whole number as its digits."""
    return F.when(F.schema_of_variant(value).rlike(r"^(STRING|BIGINT|DECIMAL\(\d+,0\))$"), F.variant_get(value, "$", "string"))


def _whole_number(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", F.variant_get(value, "$", "bigint"))


def _content_is_string() -> Column:
    """Whether content that looks like JSON was in fact a string; only such content is parsed again."""
    again = F.from_json("raw", "struct<message struct<content variant>>", STRICT_JSON)
    return F.coalesce(F.schema_of_variant(again["message"]["content"]) == "STRING", F.lit(False))


def _content(text: Column) -> Column:
    """Strings stay as they are, and content that is a number or a boolean gives NULL.

    Spark's JSON writer escapes characters such as emoji in arrays and objects.
    """
    written = text.rlike(r"^[\[{]") & text.contains("\\u")
    scalar = text.rlike(r"^(-?[0-9][0-9.eE+-]*|true|false)$")
    return F.when(scalar, F.when(_content_is_string(), text)).when(written, F.when(_content_is_string(), text).otherwise(decode_surrogate_escapes(text))).otherwise(text)


def content_is_text() -> Column:
    """Whether an event's content is a string, not an array or object."""
    text = F.col("_j")["message"]["content"]
    return F.when(text.rlike(r"^[\[{]"), _content_is_string()).otherwise(text.isNotNull()).alias("content_is_text")


def _event_projection(keep_project_dir: bool) -> list:
    j = F.col("_j")
    msg = j["message"]
    cols = [
        F.col("file_path"),
        F.col("line_no").cast("bigint").alias("line_no"),
        session_id_of(F.col("file_path"), F.col("project_dir")).alias("session_id"),
        json_text(j["sessionId"]).alias("logged_session_id"),
        json_text(j["type"]).alias("type"),
        json_text_or_digits(j["timestamp"]).alias("timestamp"),
        event_time(json_text_or_digits(j["timestamp"])).alias("ts"),
        json_text(j["cwd"]).alias("cwd"),
        json_text(j["project"]).alias("project"),
        json_text(j["gitBranch"]).alias("git_branch"),
        msg.isNotNull().alias("has_message"),
        json_text(msg["role"]).alias("role"),
        json_text(msg["model"]).alias("model"),
        _content(msg["content"]).alias("content"),
        msg["usage"].isNotNull().alias("has_usage"),
        _whole_number(msg["usage"]["input_tokens"]).alias("input_tokens"),
        _whole_number(msg["usage"]["output_tokens"]).alias("output_tokens"),
    ]
    if keep_project_dir:
        cols.append(F.col("project_dir"))
    return cols


def parse_events(lines: DataFrame, keep_project_dir: bool = False, content_kind: bool = False) -> DataFrame:
    """The canonical events table: one row per event line, bad and blank lines dropped.

    Repeated lines stay separate rows at their own line numbers.  With
    ``keep_project_dir`` the line's project directory is carried along, with
    ``content_kind`` the flag ``content_is_text``.
    """
    return events_of(classify_lines(lines), keep_project_dir, content_kind)


def events_of(classified: DataFrame, keep_project_dir: bool = False, content_kind: bool = False) -> DataFrame:
    """Events from lines already tagged by :func:`classify_lines`."""
    kind = [content_is_text()] if content_kind else []
    return classified.where(F.col("line_kind") == "event").select(*_event_projection(keep_project_dir), *kind)


def sorted_lines(classified: DataFrame) -> DataFrame:
    """All lines with their kind: event columns for events, ``raw`` for the others."""
    event = F.col("line_kind") == "event"
    cols = [c.alias(n) if n in ("file_path", "line_no") else F.when(event, c).alias(n)
            for n, c in zip(EVENT_COLUMNS, _event_projection(False))]
    return classified.select("line_kind", *cols, F.when(~event, F.col("raw")).alias("raw"))


def bad_lines_of(classified: DataFrame) -> DataFrame:
    """Quarantine rows from lines already tagged by :func:`classify_lines`."""
    return classified.where(F.col("line_kind") == "bad").select("file_path", "line_no", "raw")


def line_counts_of(classified: DataFrame) -> DataFrame:
    """Per-file line-kind counts from lines already tagged."""
    return classified.groupBy("file_path").agg(
        *[F.count_if(F.col("line_kind") == k).alias(f"{k}_lines") for k in LINE_KINDS])


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines (neither blank nor a JSON object), kept for inspection."""
    return classify_lines(lines).where(F.col("line_kind") == "bad").select("file_path", "line_no", "raw")


def line_counts(lines: DataFrame) -> DataFrame:
    """Per file: counts of event, blank and bad lines."""
    kinds = classify_lines(lines).select("file_path", "line_kind")
    return kinds.groupBy("file_path").agg(
        *[F.count_if(F.col("line_kind") == k).alias(f"{k}_lines") for k in LINE_KINDS]
    )


class BadLineError(ValueError):
    """Raised in fail-fast mode when the input holds a line that is not JSON."""


def assert_no_bad_lines(lines: DataFrame) -> None:
    """Fail-fast check: raise on the first bad line (smallest path, then line)."""
    first = quarantine(lines).orderBy("file_path", "line_no").limit(1).collect()
    if first:
        row = first[0]
        raise BadLineError(f"bad log line {row['file_path']}:{row['line_no']}")


# Reference SQL (DuckDB dialect) for the parse, used to test this module
# against an independent engine.  Defines common table expressions
# ``parsed``, ``events`` and ``timed`` (events with ``ts``) over a
# ``log_lines`` view; prefix a query with ``WITH`` and this text.
EVENTS_REFERENCE_CTE = r"""
parsed AS (
    SELECT file_path, project_dir, line_no,
           try_cast(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS JSON) AS j
    FROM log_lines
),
events AS (
    SELECT file_path, line_no, project_dir,
        CASE WHEN starts_with(file_path, project_dir || '/')
              AND strpos(substr(file_path, length(project_dir) + 2), '/') = 0
              AND suffix(substr(file_path, length(project_dir) + 2), '.jsonl')
             THEN substr(file_path, length(project_dir) + 2, length(file_path) - length(project_dir) - 7) END AS session_id,
        CASE WHEN json_type(j, '$.sessionId') = 'VARCHAR' THEN j ->> '$.sessionId' END AS logged_session_id,
        CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN j ->> '$.type' END AS type,
        CASE WHEN json_type(j, '$.timestamp') IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN j ->> '$.timestamp' END AS timestamp,
        CASE WHEN json_type(j, '$.cwd') = 'VARCHAR' THEN j ->> '$.cwd' END AS cwd,
        CASE WHEN json_type(j, '$.project') = 'VARCHAR' THEN j ->> '$.project' END AS project,
        CASE WHEN json_type(j, '$.gitBranch') = 'VARCHAR' THEN j ->> '$.gitBranch' END AS git_branch,
        coalesce(json_type(j, '$.message') = 'OBJECT', false) AS has_message,
        CASE WHEN json_type(j, '$.message.role') = 'VARCHAR' THEN j ->> '$.message.role' END AS role,
        CASE WHEN json_type(j, '$.message.model') = 'VARCHAR' THEN j ->> '$.message.model' END AS model,
        CASE WHEN json_type(j, '$.message.content') = 'VARCHAR' THEN j ->> '$.message.content'
             WHEN json_type(j, '$.message.content') IN ('ARRAY', 'OBJECT') THEN CAST(j -> '$.message.content' AS VARCHAR) END AS content,
        coalesce(json_type(j, '$.message.usage') = 'OBJECT', false) AS has_usage,
        CASE WHEN json_type(j, '$.message.usage.input_tokens') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$.message.usage.input_tokens' AS BIGINT) END AS input_tokens,
        CASE WHEN json_type(j, '$.message.usage.output_tokens') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$.message.usage.output_tokens' AS BIGINT) END AS output_tokens
    FROM parsed
    WHERE json_type(j) = 'OBJECT'
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(timestamp, '[0-9]{1,15}') THEN epoch_ms(CAST(timestamp AS BIGINT))
             WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?(Z|[+-][0-9]{2}:[0-9]{2})')
             THEN CAST(try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS ts
    FROM events
)
"""

INGEST_EVENT_LOG_SQL = """
SELECT file_path, line_no, session_id, logged_session_id, type, timestamp, ts, cwd, project, git_branch,
       has_message, role, model, content, has_usage, input_tokens, output_tokens
FROM timed
"""


def with_event_ctes(body: str, params: dict[str, str] | None = None) -> str:
    """Prefix reference SQL with the event CTEs, substituting ``:name`` literals."""
    for k, v in (params or {}).items():
        body = body.replace(k, v)
    return "WITH " + EVENTS_REFERENCE_CTE + " " + body
