"""Physical-plan properties: log lines are parsed once per query, event
queries stay on the JVM, and filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from sessionlens.plans import log_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [log_jobs.project_messages, log_jobs.search_messages, log_jobs.daily_activity,
                                 log_jobs.project_token_usage, log_jobs.recent_sessions])
def test_event_queries_parse_once_without_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert plan.count("from_json(ArrayType") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_listing_filters_reach_the_scan(spark, small_dir):
    df = log_jobs.list_session_files(spark, small_dir)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(file_name), Not(StringContains(file_name,/)), StringEndsWith(file_name,.jsonl)" \
        in plan
