from __future__ import annotations

import re

from made_rows import ODD_ROWS, SCHEMA, make_words
from sessionlens.llm.quality_rules import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    again = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


def test_measures_and_verdict(spark):
    good = [(i, " ".join(make_words(i, 60, "abcde"))) for i in range(40)]
    junk = [(100 + i, " ".join(make_words(i, 60, "vwxyz#"))) for i in range(10)]
    rows = ODD_ROWS + good + junk + [(200, "same line é\n" * 3 + " ".join(make_words(3, 8) * 2))]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(5, 1, 0), (100, 0, 0), (None, 1, 0), (1000, None, None)],
                                   "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA)
    got = judge_quality(docs, labels).collect()
    measured = sorted(repr((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in got)
    assert measured == sorted(repr((i, *plain(t or ""))) for i, t in rows)
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert not any(r.kept for r in got if r.base_failed)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].kept for i, _ in good)
    assert max(by_id[i].score for i, _ in junk) < min(by_id[i].score for i, _ in good)
    assert {r.score for r in judge_quality(docs, labels.limit(0)).collect()} == {0.0}
    assert judge_quality(docs.limit(0), labels).count() == 0


def test_every_trusted_document_counts(spark):
    docs = spark.range(21_000).selectExpr("id as doc_id", "concat('word ', id) as text")
    labels = docs.selectExpr("doc_id", "1 as quality", "0 as toxic")
    assert {r.score for r in judge_quality(docs, labels).select("score").distinct().collect()} == {0.0}
