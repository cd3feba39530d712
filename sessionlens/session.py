"""Spark session settings and the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: UTC timestamps, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast
# conversion from measured sizes), and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sessionlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for snapshots, stream checkpoints and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir`` setting; jobs never fall back
    to a machine-local folder, because executors elsewhere could not read it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # Single-process runs (tests, laptops) get a fresh private folder.
        import tempfile
        path = tempfile.mkdtemp(prefix="sessionlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique folder below the work folder for one job run's output."""
    import uuid
    return f"{work_dir(spark)}/{kind}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    path = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
    return path


def written(df: DataFrame, kind: str) -> DataFrame:
    """Write an intermediate table to a new run folder and read it back.

    It is computed once, later readers see one state of the source, and lost
    executors take none of it with them.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
