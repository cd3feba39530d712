"""Sequences of tool calls that recur across sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from sessionlens.session import written

MIN_SHARE, MIN_SESSIONS = 0.01, 2


def common_workflows(calls: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Every sequence of two or more tool names that occurs in enough session files.

    ``calls`` has ``file_path``, ``line_no``, ``block`` and ``tool_name``.  A
    sequence must occur in two files, and in the share ``min_share`` of those
    that have calls.  A longer one can only be common if both its beginning and
    its end are, so each round looks at places where common sequences overlap,
    and ends when there are none; length has no limit.
    """
    nth = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no", "block"))
    named = written(calls.where("tool_name is not null").select("file_path", "tool_name", nth.alias("place")), "tool-calls")
    least = max(MIN_SESSIONS, named.select("file_path").distinct().count() * min_share)
    places, result = named.withColumn("tools", F.array("tool_name")), None
    length = 1
    while True:
        length += 1
        following = places.select("file_path", (F.col("place") - 1).alias("place"), F.element_at("tools", -1).alias("last"))
        longer = places.join(following, ["file_path", "place"]).select("file_path", "place", F.array_append("tools", F.col("last")).alias("tools"))
        # Calls of one file are counted first, so a sequence found very often is no heavy key.
        common = written(longer.groupBy("tools", "file_path").agg(F.count("*").alias("n")).groupBy("tools").agg(
            F.count("*").alias("sessions"), F.count_distinct(F.split("file_path", "/")[0]).alias("projects"), F.sum("n").alias("occurrences"))
            .where(F.col("sessions") >= least), "workflows")
        found = common.select(F.array_join("tools", " > ").alias("tools"), F.lit(length).alias("length"), "sessions", "projects", "occurrences")
        result = found if result is None else result.unionByName(found)
        if common.isEmpty():
            return result
        places = written(longer.join(common.select("tools"), "tools", "left_semi"), "workflow-places")
