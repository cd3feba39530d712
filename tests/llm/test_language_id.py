from __future__ import annotations

import random

from made_rows import ODD_ROWS
from sessionlens.llm.language_id import drop_unidentified, identify_languages, train

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ri"], "bb": ["sch", "ein", "ung", "äu", "ka"], "cc": ["жи", "шо", "ру", "ла"]}


def make_text(lang: str, seed: int) -> str:
    rnd = random.Random(f"{lang}{seed}")
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(rnd.randint(3, 40)))


def test_held_out_accuracy_and_odd_texts(spark):
    labelled = [(i, make_text(lang, i), lang) for i in range(60) for lang in SYLLABLES] + [(1, None, "aa"), (2, "text", None), (3, "", "bb")]
    model = train(spark.createDataFrame(labelled, "doc_id long, text string, lang string"), sample=120)
    assert model.languages == sorted(SYLLABLES)
    fresh = [(1000 * k + i, make_text(lang, 5000 + i), lang) for k, lang in enumerate(SYLLABLES) for i in range(50)]
    docs = spark.createDataFrame([*fresh, *((None if i is None else i + 10**6, t, None) for i, t in ODD_ROWS)], "doc_id long, text string, lang string")
    got = identify_languages(docs, model).collect()
    truth = {i: lang for i, _, lang in fresh}
    right = [r.lang_pred == truth[r.doc_id] for r in got if r.doc_id in truth]
    assert len(got) == len(fresh) + len(ODD_ROWS) and sum(right) >= 0.98 * len(right)
    assert all(0 <= r.score <= 1 for r in got)
    blank = {i + 10**6 for i, t in ODD_ROWS if i is not None and not any(map(str.isalpha, t or ""))}
    assert all((r.lang_pred, r.score) == ("und", 0) for r in got if r.doc_id in blank)
    kept = drop_unidentified(docs, model)
    assert kept.schema == docs.schema and not blank & {r.doc_id for r in kept.collect()}
    assert sum(r.doc_id in truth for r in kept.collect()) >= 0.95 * len(truth)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert train(empty) is None and identify_languages(empty, None).count() == 0
    one = spark.createDataFrame([(1, "words", None)], empty.schema)
    assert identify_languages(one, train(one)).first().lang_pred == "und"
