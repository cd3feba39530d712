"""Properties across operators: pages concatenate to the timeline, rebuilds
are idempotent, and counts agree between levels of the catalog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from sessionlens.operators.catalog import build_catalog, incremental_catalog

SCAN = dt.datetime(2027, 1, 1)


def _tables(spark, folder):
    return (spark.read.parquet(f"{folder}/log_lines.parquet"), spark.read.parquet(f"{folder}/log_files.parquet"))


def test_rebuilding_twice_changes_nothing(spark, small_dir):
    lines, files = _tables(spark, small_dir)
    first = build_catalog(lines, files, home="/home/dev", scan_time=SCAN)
    manifest = files.select("file_path", "size_bytes", "modified_at")
    again, _ = incremental_catalog(lines, files, first, manifest, home="/home/dev", scan_time=SCAN)
    for name in ("sessions", "projects", "domains"):
        a = sorted(tuple(r) for r in getattr(first, name).collect())
        b = sorted(tuple(r) for r in getattr(again, name).select(*getattr(first, name).columns).collect())
        assert a == b, name


def test_counts_agree_between_levels(spark, small_dir):
    lines, files = _tables(spark, small_dir)
    cat = build_catalog(lines, files, home="/home/dev", scan_time=SCAN)
    dom = cat.domains.agg(F.sum("session_count"), F.sum("project_count")).first()
    proj = cat.projects.agg(F.sum("session_count"), F.count(F.lit(1))).first()
    assert tuple(dom) == tuple(proj)
    dirs = cat.projects.select("project_dir").unionByName(cat.reports["merged_directories"].select("project_dir"))
    catalogued_files = files.join(dirs.distinct(), "project_dir", "left_semi") \
        .where(~F.col("file_name").contains("/") & F.col("file_name").endswith(".jsonl")).count()
    assert proj[0] == catalogued_files
    repeated = cat.reports["repeated_stems"].where(~F.col("kept")).count()
    assert cat.sessions.count() == catalogued_files - repeated
