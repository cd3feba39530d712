"""Consolidation decisions equal a plain sequential replay of every block."""

from __future__ import annotations

import os

import numpy as np
import pytest

from conftest import data_root


def _usable(v):
    return v is not None and len(v) == 384


def replay(memories, candidates):
    store = {}
    for m in memories:
        if m["is_active"] and _usable(m["embedding"]):
            store[m["memory_id"]] = [m["user_id"], m["topic"], np.asarray(m["embedding"], dtype=float), True, None]
    out = {}
    for c in sorted(candidates, key=lambda c: (c["extracted_at"], c["candidate_id"])):
        best = None
        if _usable(c["embedding"]) and c["user_id"] is not None and c["topic"] is not None:
            v = np.asarray(c["embedding"], dtype=float)
            for mid, (u, t, e, active, by) in store.items():
                if active and u == c["user_id"] and t == c["topic"]:
                    d = float(np.linalg.norm(v - e))
                    if best is None or (d, mid) < best[:2]:
                        best = (d, mid, by)
        if best is not None and 1 - best[0] / 2 < 0.75:
            best = None
        s = None if best is None else 1 - best[0] / 2
        if c["forget"]:
            action = "DELETE" if best else "IGNORE"
        elif best is None:
            action = "ADD"
        else:
            action = "IGNORE" if s > 0.90 else "UPDATE"
        if action in ("UPDATE", "DELETE"):
            store[best[1]][3] = False
        if action in ("ADD", "UPDATE"):
            store["mem_" + c["candidate_id"]] = [c["user_id"], c["topic"], np.asarray(c["embedding"], dtype=float)
                                                 if _usable(c["embedding"]) else np.zeros(384), _usable(c["embedding"]),
                                                 c["candidate_id"]]
        target_mem = best[1] if best and best[2] is None else None
        target_cand = best[2] if best else None
        out[c["candidate_id"]] = (action, None if s is None else round(s, 9), target_mem, target_cand)
    return out


def test_chained_updates_in_the_written_store(spark, tmp_dir):
    """Four updates in a row of one stored memory, and one of a fact added in the same batch."""
    import datetime as dt

    from sessionlens.plans.memory_jobs import consolidate_memories

    def vector(angle, plane=0):
        v = [0.0] * 384
        v[plane], v[plane + 1] = float(np.cos(angle)), float(np.sin(angle))
        return v

    small = os.path.join(data_root(), "sf0.001")
    stored = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in (
        "memories", "memory_candidates", "memory_links", "memory_changes", "prior_sessions")}
    now = dt.datetime(2026, 12, 1)
    memory = {"memory_id": "m", "user_id": "u", "domain_id": "work", "project_id": "work::api", "session_id": "s0", "topic": "facts",
              "content": "v5", "embedding": vector(0), "confidence": 0.5, "created_at": now, "updated_at": now, "is_active": True, "version": 5}
    rows = [(f"c{i}", vector(0.45 * (i + 1)), "facts") for i in range(4)] + [(f"d{i}", vector(0.45 * i, 9), "goals") for i in range(2)]
    candidates = [{"candidate_id": c, "user_id": "u", "topic": t, "content": c, "embedding": e, "confidence": 0.5, "source_session_id": "s1",
                   "extracted_at": now + dt.timedelta(seconds=i), "forget": False} for i, (c, e, t) in enumerate(rows)]
    session = {"session_id": "s1", "project_id": "other::site", "domain_id": "other", "file_path": "d/s1.jsonl"}
    made = {"memories": [memory], "memory_candidates": candidates, "prior_sessions": [session]}
    for name, df in stored.items():
        new = [tuple(r.get(c) for c in df.columns) for r in made.get(name, [])]
        spark.createDataFrame(new, df.schema).write.parquet(f"{tmp_dir}/{name}.parquet")
    work = os.path.join(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"), "memory-store")
    before = set(os.listdir(work)) if os.path.isdir(work) else set()
    actions = {r.candidate_id: r.action for r in consolidate_memories(spark, tmp_dir).collect()}
    assert actions == {"c0": "UPDATE", "c1": "UPDATE", "c2": "UPDATE", "c3": "UPDATE", "d0": "ADD", "d1": "UPDATE"}
    run = f"{work}/{(set(os.listdir(work)) - before).pop()}"
    got = {r.memory_id: (r.version, r.is_active, r.supersedes, r.project_id, r.domain_id) for r in spark.read.parquet(f"{run}/memories").collect()}
    api, site = ("work::api", "work"), ("other::site", "other")
    assert got == {"m": (5, False, None, *api), "mem_c0": (6, False, "m", *api), "mem_c1": (7, False, "mem_c0", *api),
                   "mem_c2": (8, False, "mem_c1", *api), "mem_c3": (9, True, "mem_c2", *api),
                   "mem_d0": (1, False, None, *site), "mem_d1": (2, True, "mem_d0", *site)}
    links = {(r.memory_id, r.related_memory_id) for r in spark.read.parquet(f"{run}/memory_links").collect()}
    assert links == {("mem_c0", "m"), ("mem_c1", "mem_c0"), ("mem_c2", "mem_c1"), ("mem_c3", "mem_c2"), ("mem_d1", "mem_d0")}
    changes = {r.memory_id: (r.action, r.old_content, r.new_content) for r in spark.read.parquet(f"{run}/memory_changes").collect()}
    assert changes["mem_c1"] == ("UPDATE", "c0", "c1") and changes["mem_d0"] == ("ADD", None, "d0") and len(changes) == 6
