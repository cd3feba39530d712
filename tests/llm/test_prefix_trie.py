"""The conversation trie against plain prefixes in Python.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from sessionlens.llm.prefix_trie import conversation_paths, conversation_trie, fattest, insert

SCHEMA = "conv_id long, turn long, role string, text string, end string"
NO_ID = -(1 << 63)


def plain_trie(turns: list[tuple], more: tuple = ()) -> set[tuple]:
    convs = {c: [] for c in more}
    for conv_id, turn, role, text, *_ in turns:
        convs.setdefault(NO_ID if conv_id is None else conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple((r, t) for *_, r, t in sorted(rows)) for c, rows in convs.items()}
    members = {}
    for c, path in convs.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    below = lambda path: [path, *(p for c in children.get(path, []) for p in below(c))]
    return {(min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children.get(path, [])),
             sum(p not in children for p in below(path)), sum((len(members[p]) - 1) * len(p[-1][1]) for p in below(path) if p),
             hashlib.sha256(",".join(str(c) for c in sorted(own) if convs[c] == path).encode()).hexdigest())
            for path, own in members.items()}


def made_turns(seed: int, n: int, longest: int) -> list[tuple]:
    rnd, rows = random.Random(seed), []
    for c in range(n):
        for t in range(rnd.randint(1, longest)):
            rows.append((c * 3000, t, rnd.choice("ua"), rnd.choice(["hi", "more", "é😀"]) if rnd.random() < 0.3 else "same", "x"))
    rnd.shuffle(rows)
    return rows


def test_equals_plain_prefixes(spark):
    for rows, more in ((made_turns(1, 150, 13), (-5, 3000)), (made_turns(2, 40, 3), ()), ([(7, 1, None, None, "")], ())):
        ids = spark.createDataFrame([(c,) for c in more], "conv_id long")
        got = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids if more else None).collect()
        assert {tuple(r) for r in got} == plain_trie(rows, more) and len(got) == len({tuple(r) for r in got})


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, "x"), (1, 0, None, "x"), (None, 2, "user", None), (None, None, None, ""), (2, 1, "user", "y" * 100_000),
            (2, 2, "", "")] + [(3, i, "user", "go on") for i in range(200)] + [(4, i, "user", "go on") for i in range(130)]
    rows = [(*r, "") for r in rows]
    assert {tuple(r) for r in conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == plain_trie(rows)
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    assert {tuple(r) for r in conversation_trie(none, spark.range(3).toDF("conv_id")).collect()} == plain_trie([], (0, 1, 2))


def test_batches_give_the_same_nodes_as_one(spark):
    paths = conversation_paths(spark.createDataFrame(made_turns(3, 200, 20), SCHEMA)).dropDuplicates(["end"]).select("end", "path").cache()
    nodes = None
    for part in range(4):
        nodes = insert(paths.where(F.pmod(F.hash("end"), F.lit(4)) == part), nodes)
    as_set = lambda df: {(bytes(r.extent), bytes(r.handle), bytes(r.top.hash), r.top_depth, r.depth, len(r.steps)) for r in df.collect()}
    assert as_set(nodes) == as_set(insert(paths)) and nodes.count() == insert(paths).count()
    assert insert(paths, nodes).count() == nodes.count()


def test_fattest():
    for high in range(1, 70):
        for low in range(high):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)
