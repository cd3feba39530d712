"""Log-line parsing on hand-made lines (all content below is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from sessionlens.sources.logs import classify_lines, line_counts, parse_events, quarantine

SESSION = "d/s1.jsonl"


def lines_df(spark, raws, path=SESSION, project_dir="d"):
    return spark.createDataFrame([(path, project_dir, i + 1, r) for i, r in enumerate(raws)],
                                 "file_path string, project_dir string, line_no long, raw string")


def test_event_blank_and_bad_lines(spark):
    raws = [json.dumps({"type": "user"}), "", "   \t", '{"type": "user", "timesta', "plain text", "[1, 2]",
            '"just a string"', "  " + json.dumps({"type": "assistant"}) + "  ", json.dumps({"type": "user"})]
    df = lines_df(spark, raws)
    kinds = [r[0] for r in classify_lines(df).orderBy("line_no").select("line_kind").collect()]
    assert kinds == ["event", "blank", "blank", "bad", "bad", "bad", "bad", "event", "event"]
    assert parse_events(df).count() == 3  # a repeated line stays a separate event
    assert [r[0] for r in quarantine(df).orderBy("line_no").select("line_no").collect()] == [4, 5, 6, 7]
    c = line_counts(df).first()
    assert (c["event_lines"], c["blank_lines"], c["bad_lines"]) == (3, 2, 4)


def test_timestamps(spark):
    ts = ["1700000000000", 1700000000000, "2026-10-12T01:21:13.304Z", "2026-10-12T03:21:13+02:00",
          "2026-02-30T00:00:00Z", "yesterday", "", None, "2026-10-12 01:21:13"]
    raws = [json.dumps({"type": "user", "timestamp": t}) for t in ts] + [json.dumps({"type": "user"})]
    got = parse_events(lines_df(spark, raws)).orderBy("line_no").select("timestamp", "ts").collect()
    epoch = dt.datetime(2023, 11, 14, 22, 13, 20)
    assert [r["ts"] for r in got] == [epoch, epoch, dt.datetime(2026, 10, 12, 1, 21, 13, 304000),
                                      dt.datetime(2026, 10, 12, 1, 21, 13), None, None, None, None, None, None]
    assert got[1]["timestamp"] == "1700000000000"
    assert got[7]["timestamp"] is None


def test_content_text_and_usage(spark):
    blocks = [{"type": "text", "text": "café \U0001F680 \"q\""}, {"type": "tool_use", "name": "Bash"}]
    raws = [
        json.dumps({"type": "assistant", "message": {"role": "assistant", "content": blocks,
                                                     "usage": {"input_tokens": 5, "output_tokens": None}}}),
        json.dumps({"type": "user", "message": {"role": "user", "content": "  Hi\tthere\n "}}),
        json.dumps({"type": "user", "message": {"role": "user", "content": None}}),
        json.dumps({"type": "system", "message": None}),
    ]
    got = parse_events(lines_df(spark, raws)).orderBy("line_no").collect()
    assert got[0]["content"] == json.dumps(blocks, separators=(",", ":"), ensure_ascii=False)
    assert (got[0]["has_usage"], got[0]["input_tokens"], got[0]["output_tokens"]) == (True, 5, None)
    assert got[1]["content"] == "  Hi\tthere\n "
    assert got[2]["content"] is None and got[2]["has_message"]
    assert not got[3]["has_message"] and got[3]["role"] is None and not got[3]["has_usage"]


# Made up: lines that look almost right, and what each field must become.
ODD_LINES = [
    ('{"type":"user","message":"hello"}', {"type": "user", "has_message": False, "role": None}),
    ('{"type":"user","message":{"role":"u","usage":"x"}}', {"role": "u", "has_message": True, "has_usage": False}),
    ('{"message":{"usage":{"input_tokens":12.5,"output_tokens":3}}}', {"has_usage": True, "input_tokens": None, "output_tokens": 3}),
    ('\t{"type":"user"}', {"type": "user"}),
    ('{"type":"user"} garbage', None),
    ('{"type":"user"},{"type":"user"}', None),
    ('{"type":"user"}{"type":"user"}', None),
    ("{'type':'user'}", None),
    ('{"type":NaN}', None),
    ("null", None),
    ('{"type":"user","cwd":5,"gitBranch":{"a":1}}', {"type": "user", "cwd": None, "git_branch": None}),
    (r'{"message":{"role":5,"content":"\\ud83d\\ude00"}}', {"role": None, "content": r"\ud83d\ude00"}),
    (r'{"message":{"content":"[\\ud83d\\ude00]"}}', {"content": r"[\ud83d\ude00]"}),
    (r'{"message":{"content":["\ud83d\ude00", {"b":1, "a":2}]}}', {"content": '["\U0001F600",{"b":1,"a":2}]'}),
]


def test_lines_of_unexpected_types(spark):
    df = lines_df(spark, [raw for raw, _ in ODD_LINES])
    got = {r["line_no"]: r.asDict() for r in parse_events(df).collect()}
    bad = {r["line_no"] for r in quarantine(df).collect()}
    for i, (raw, expected) in enumerate(ODD_LINES, 1):
        if expected is None:
            assert i in bad and i not in got, raw
        else:
            assert {k: got[i][k] for k in expected} == expected, raw


def test_nested_and_other_files_have_no_session(spark):
    df = spark.createDataFrame([("d/sub/a.jsonl", "d", 1, json.dumps({"type": "user"})),
                                ("d/x.json", "d", 1, json.dumps({"type": "user"}))],
                               "file_path string, project_dir string, line_no long, raw string")
    assert parse_events(df).where(F.col("session_id").isNotNull()).count() == 0


def test_quoted_blocks_are_no_tool_calls(spark):
    from sessionlens.operators.cookbook import tool_usage_stats

    blocks = [{"type": "tool_use", "name": "Bash"}]
    raws = [json.dumps({"type": "user", "message": {"role": "user", "content": c}}) for c in (blocks, json.dumps(blocks), "text", None)]
    got = tool_usage_stats(parse_events(lines_df(spark, raws), content_kind=True)).collect()
    assert [(r.tool_name, r.calls) for r in got] == [("Bash", 1)]


def test_events_are_not_taken_for_far_smaller_than_their_lines(spark, small_dir):
    """Joins choose the side to broadcast by Spark's estimate."""
    size = lambda df: int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    lines = spark.read.parquet(f"{small_dir}/log_lines.parquet")
    assert size(parse_events(lines).select("file_path", "line_no", "content")) > size(lines) / 4
