"""Tiled vector joins against NumPy brute force, with several tiles per block."""

from __future__ import annotations

import numpy as np
import pytest


def _vectors(rng, n, dim=16, blocks=3):
    v = rng.standard_normal((n, dim))
    v[n // 2] = v[n // 2 - 1] * 1.0001  # a near duplicate
    return [(f"b{i % blocks}", f"id{i:03d}", [float(x) for x in v[i]]) for i in range(n)]


def test_positions_in_groups_spans_partitions(spark):
    import random

    from pyspark.sql import functions as F

    from sessionlens.operators.ordering import positions_in_groups
    rnd = random.Random(4)
    # One hot group with most rows, a few small ones, and NULL sort keys.
    rows = [("hot", i, rnd.choice([None, rnd.randint(0, 50)]), 1.5) for i in range(400)]
    rows += [(f"g{j}", i, rnd.randint(0, 5), 2.0) for j in range(6) for i in range(rnd.randint(1, 9))]
    df = spark.createDataFrame(rows, "g string, line long, t int, w double")
    order = [F.col("t").asc_nulls_last(), F.col("line").asc()]
    got = positions_in_groups(df, "g", order, weight="w", cum_col="cum", num_partitions=7,
                              max_window_rows=10).collect()
    small = positions_in_groups(df, "g", order, weight="w", cum_col="cum").collect()
    want = {}
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2] is None, r[2] or 0, r[1]))
        total = 0.0
        for pos, r in enumerate(mine, 1):
            total += r[3]
            want[(g, r[1])] = (pos, total)
    assert {(r["g"], r["line"]): (r["position"], r["cum"]) for r in got} == want
    assert {(r["g"], r["line"]): (r["position"], r["cum"]) for r in small} == want


def _peak_mb(work) -> float:
    import tracemalloc

    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
