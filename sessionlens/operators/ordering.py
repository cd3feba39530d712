"""Ranked top-k and per-group positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def largest_group_size(df: DataFrame, group: str) -> int:
    """Row count of the largest group (0 for no rows)."""
    return df.groupBy(group).count().agg(F.max("count")).first()[0] or 0


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be unique), ranked 1..k.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top k
    and only those rows meet in one task, so the final step handles at most
    k x partitions rows whatever the input size.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank", size_bound: int | None = None) -> DataFrame:
    """Rank every row by a unique order: one window task when the table is
    small enough, else a range-partitioned count (see :func:`positions_in_groups`).
    ``size_bound`` is a known upper bound on the rows, saving the count."""
    one = df.withColumn("_all", F.lit(0))
    return positions_in_groups(one, "_all", order, col=rank_col, largest_group=size_bound).drop("_all")


def positions(df: DataFrame, group: list[str], order: list[Column], col: str = "position",
              first: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order``.

    With ``first`` only positions up to that value are kept; Spark then plans a
    partial ``WindowGroupLimit`` before the shuffle, so a very large group is
    cut to ``first`` rows per input partition before it meets in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(col, F.row_number().over(w).cast("int"))
    if first is not None:
        out = out.where(F.col(col) <= first)
    return out


def _edge_runs(group: str, weight: str | None):
    """Per partition: the first and the last group of its sorted rows, with
    their row counts and weight sums (one output row per partition)."""

    def run(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        first, cur = None, None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            g = pdf[group].to_numpy()
            w = pdf[weight].to_numpy(dtype=np.float64) if weight else np.ones(len(pdf))
            starts = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
            ends = np.r_[starts[1:], len(g)]
            for s, e in zip(starts, ends):
                if cur is not None and cur[0] == g[s]:
                    cur[1] += int(e - s)
                    cur[2] += float(w[s:e].sum())
                else:
                    if cur is not None and first is None:
                        first = cur
                    cur = [g[s], int(e - s), float(w[s:e].sum())]
        if cur is None:
            return
        first = first or cur
        yield pd.DataFrame({"pid": [pid], "g_first": [first[0]], "n_first": [first[1]], "w_first": [first[2]],
                            "g_last": [cur[0]], "n_last": [cur[1]], "w_last": [cur[2]]})

    return run


def _numbered(group: str, weight: str | None, offsets: dict, col: str, cum_col: str | None):
    """Number rows within groups, continuing the count of a group that began
    in earlier partitions from ``offsets[partition]``."""

    def run(batches):
        import numpy as np
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        off_n, off_w = offsets.get(pid, (0, 0.0))
        cur_g, cur_n, cur_w, started = None, off_n, off_w, False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            g = pdf[group].to_numpy()
            w = pdf[weight].to_numpy(dtype=np.float64) if weight else np.ones(len(pdf))
            pos = np.empty(len(pdf), dtype=np.int64)
            cum = np.empty(len(pdf), dtype=np.float64)
            starts = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
            ends = np.r_[starts[1:], len(g)]
            for s, e in zip(starts, ends):
                if not (started and cur_g == g[s]):
                    if started:
                        cur_n, cur_w = 0, 0.0
                    cur_g, started = g[s], True
                pos[s:e] = cur_n + np.arange(1, e - s + 1)
                cum[s:e] = cur_w + np.cumsum(w[s:e])
                cur_n += int(e - s)
                cur_w += float(w[s:e].sum())
            pdf[col] = pos.astype(np.int32)
            if cum_col:
                pdf[cum_col] = cum
            yield pdf

    return run


# Largest group that one task numbers with a window; larger groups are
# range-partitioned over several tasks.
MAX_WINDOW_GROUP_ROWS = 2_000_000


def positions_in_groups(df: DataFrame, group: str, order: list[Column], col: str = "position",
                        weight: str | None = None, cum_col: str | None = None,
                        num_partitions: int | None = None,
                        max_window_rows: int | None = MAX_WINDOW_GROUP_ROWS,
                        largest_group: int | None = None) -> DataFrame:
    """Number every row 1, 2, ... within its group in ``order`` (unique within
    the group), optionally with a running sum of ``weight``.

    The largest group is measured first (a hash aggregate), unless the
    caller passes an upper bound as ``largest_group``.  If it fits
    ``max_window_rows`` a plain window numbers the groups.  Otherwise rows
    are range-partitioned on (group, order), so a very large group is spread
    over many partitions instead of one task; each partition is numbered in
    one pass, and the only data that meets on the driver is the first and
    last group of every partition (two rows per partition), from which the
    counts carried across partition boundaries follow.
    """
    if max_window_rows is not None:
        largest = largest_group if largest_group is not None else \
            (df.groupBy(group).count().agg(F.max("count")).first()[0] or 0)
        if largest <= max_window_rows:
            w = Window.partitionBy(group).orderBy(*order)
            out = df.withColumn(col, F.row_number().over(w).cast("int"))
            if cum_col:
                running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                out = out.withColumn(cum_col, F.sum(F.col(weight).cast("double") if weight else F.lit(1.0))
                                     .over(running))
            return out
    return _range_positions(df, group, order, col, weight, cum_col, num_partitions)


def _range_positions(df: DataFrame, group: str, order: list[Column], col: str, weight: str | None,
                     cum_col: str | None, num_partitions: int | None) -> DataFrame:
    from pyspark import StorageLevel
    from pyspark.sql import types as T

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc()] + order
    ordered = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    gtype = df.schema[group].dataType
    edge_schema = T.StructType([
        T.StructField("pid", T.IntegerType()), T.StructField("g_first", gtype),
        T.StructField("n_first", T.LongType()), T.StructField("w_first", T.DoubleType()),
        T.StructField("g_last", gtype), T.StructField("n_last", T.LongType()),
        T.StructField("w_last", T.DoubleType()),
    ])
    edges = sorted(ordered.mapInPandas(_edge_runs(group, weight), edge_schema).collect(), key=lambda r: r["pid"])
    offsets, carry = {}, (None, 0, 0.0)
    for r in edges:
        base = (carry[1], carry[2]) if r["g_first"] == carry[0] else (0, 0.0)
        offsets[r["pid"]] = base
        if r["g_first"] == r["g_last"]:
            carry = (r["g_last"], base[0] + r["n_last"], base[1] + r["w_last"])
        else:
            carry = (r["g_last"], r["n_last"], r["w_last"])
    fields = list(df.schema.fields) + [T.StructField(col, T.IntegerType())]
    if cum_col:
        fields.append(T.StructField(cum_col, T.DoubleType()))
    return ordered.mapInPandas(_numbered(group, weight, offsets, col, cum_col), T.StructType(fields))
