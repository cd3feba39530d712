"""Shared settings and loaders for the data-folder jobs."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators.catalog import DEFAULT_HOME, Catalog, build_catalog, latest_snapshot, read_snapshot
from sessionlens.session import work_dir
from sessionlens.sources.logs import parse_events
from sessionlens.sources.tables import read_table

# The instant the stored file listing was taken; catalog scan times, rebuild
# stamps and age computations are relative to it, so results are repeatable.
LISTED_AT = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
HOME = DEFAULT_HOME


def prepare(spark: SparkSession) -> None:
    """Catalog times are UTC; day boundaries and labels depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def events(spark: SparkSession, data_dir: str, keep_project_dir: bool = False, content_kind: bool = False) -> DataFrame:
    prepare(spark)
    return parse_events(read_table(spark, data_dir, "log_lines"), keep_project_dir=keep_project_dir,
                        content_kind=content_kind)


def catalog_root(spark: SparkSession, data_dir: str) -> str:
    """Where all catalog snapshots of one data folder lie."""
    return f"{work_dir(spark)}/catalogs/{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def catalog(spark: SparkSession, data_dir: str, stored: bool = False) -> Catalog:
    """The catalog of the current log, or with ``stored`` the one that the last
    rebuild wrote, which needs no look at the log."""
    prepare(spark)
    if stored:
        last = latest_snapshot(spark, catalog_root(spark, data_dir))
        if last is None:
            raise FileNotFoundError(f"no catalog was rebuilt for {data_dir}")
        return read_snapshot(spark, last)
    return build_catalog(read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "log_files"),
                         home=HOME, scan_time=LISTED_AT)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def largest_file_lines(spark: SparkSession, data_dir: str) -> int:
    """Lines of the largest log file: an upper bound on the events of one
    session, read from one column without parsing."""
    from sessionlens.operators.ordering import largest_group_size
    return largest_group_size(read_table(spark, data_dir, "log_lines").select("file_path"), "file_path")
