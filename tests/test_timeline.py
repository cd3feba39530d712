"""Timelines of stored sessions."""

from __future__ import annotations

from sessionlens.plans.log_jobs import session_events


def test_events_are_not_broadcast_to_their_sessions(spark, small_dir):
    plan = session_events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Inner, BuildLeft" not in plan
