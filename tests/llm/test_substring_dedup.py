from __future__ import annotations

import random

import pytest

from made_rows import ODD_ROWS, SCHEMA
from sessionlens.llm.substring_dedup import remove_repeated_passages


def plain(rows, window):
    """Each window looked up in a dictionary of where it first starts."""
    words = [(float("inf") if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for order, own in sorted(words, key=lambda x: x[0]):
        for s in range(len(own) - window + 1):
            first.setdefault(tuple(own[s:s + window]), order)
    out = []
    for (doc_id, _), (order, own) in zip(rows, words):
        gone = set()
        for s in range(len(own) - window + 1):
            if first[tuple(own[s:s + window])] < order:
                gone.update(range(s, s + window))
        out.append((doc_id, b" ".join(w for i, w in enumerate(own) if i not in gone).decode(), len(own), len(gone)))
    return out


@pytest.mark.parametrize("window", [8, 50])
def test_equals_plain_lookup(spark, window):
    rnd = random.Random(window)
    passages = [" ".join(rnd.choice("abc") for _ in range(rnd.randint(window - 2, 2 * window))) for _ in range(6)]
    rows = [r for r in ODD_ROWS if len(r[1] or "") < 100_000]
    for i in range(60):
        parts = [rnd.choice(passages) if rnd.random() < .5 else " ".join(rnd.choice("abc") for _ in range(rnd.randint(0, 30)))
                 for _ in range(rnd.randint(0, 5))]
        rows.append((i // 2 if i < 10 else i, "\n ".join(parts)))
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window)
    key = lambda r: tuple(map(repr, r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain(rows, window), key=key)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
