"""Streaming ingest and session catalog: drained results equal batch results,
and replaying a batch after a restart neither drops nor repeats rows.

The log lines are made up for the tests."""

from __future__ import annotations

import json
import os
from sessionlens.streaming.session_catalog import (
    read_sessions,
    session_line_facts,
    session_measures,
    start_session_catalog,
)

SCHEMA = "file_path string, project_dir string, line_no long, raw string"


def _lines():
    rows = []
    for s in range(3):
        path = f"p/s{s}.jsonl"
        for i in range(1, 9):
            ts = f"2026-01-0{1 + (i * 7 + s) % 5}T0{i}:00:00Z"  # later lines may hold earlier times
            raw = json.dumps({"type": "user", "timestamp": ts, "gitBranch": None if i < 3 else f"b{i}",
                              "message": {"role": "user", "content": f"m{i}"}})
            rows.append((path, "p", i, raw))
        rows.append((path, "p", 9, '{"broken'))
        rows.append((path, "p", 10, ""))
    rows.append(("p/sub/agent.jsonl", "p", 1, json.dumps({"type": "user"})))
    return rows


def _write_segments(spark, rows, folder, n=4):
    # Each segment is one file, arriving as its own micro-batch.
    for i in range(n):
        spark.createDataFrame([r for j, r in enumerate(rows) if j % n == i], SCHEMA) \
            .coalesce(1).write.parquet(f"{folder}/seg{i}")


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(folder)


def _drop_last_commit(checkpoint):
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_stream_session_catalog_equals_batch_after_replay(spark, tmp_dir):
    rows = _lines()
    src = f"{tmp_dir}/src"
    _write_segments(spark, rows, src)
    table, ck = f"{tmp_dir}/sessions", f"{tmp_dir}/ck"
    start_session_catalog(_stream(spark, src), table, ck).awaitTermination()
    _drop_last_commit(ck)
    start_session_catalog(_stream(spark, src), table, ck).awaitTermination()
    got = sorted(tuple(r) for r in read_sessions(spark, table).collect())
    batch = session_measures(session_line_facts(spark.createDataFrame(rows, SCHEMA)))
    want = sorted(tuple(r) for r in batch.select("file_path", "session_id", "git_branch", "started_at",
                                                 "last_event_at", "event_count").collect())
    assert got == want and len(got) == 3
    assert {r[2] for r in got} == {"b3"}   # first branch by line number, not arrival
