"""Jobs see new part files, in one session and across rebuilds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

TABLES = ("log_lines", "log_files", "prior_sessions", "prior_projects", "prior_domains", "prior_manifest")


@pytest.fixture()
def folder(spark, small_dir, tmp_dir):
    """A copy of the log tables as folders of part files, without the lines of every third session file."""
    late = F.crc32(F.col("file_path")) % 3 == 0
    for name in TABLES:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (df.where(~late) if name in ("log_lines", "log_files") else df).repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")

    def add():
        for name in ("log_lines", "log_files"):
            df = spark.read.parquet(f"{small_dir}/{name}.parquet").where(late)
            df.write.mode("append").parquet(f"{tmp_dir}/{name}.parquet")

    return tmp_dir, add


def rows(df):
    return sorted(map(repr, df.collect()))


def test_only_a_missing_snapshot_is_none(spark, tmp_dir):
    from pyspark.errors import AnalysisException

    from sessionlens.operators.catalog import latest_snapshot
    assert latest_snapshot(spark, f"{tmp_dir}/none") is None
    os.makedirs(f"{tmp_dir}/broken/_log")
    with pytest.raises(AnalysisException):
        latest_snapshot(spark, f"{tmp_dir}/broken")
