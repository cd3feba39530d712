from __future__ import annotations

import corpus_pipeline
from made_rows import make_words


def test_each_stage_takes_effect(spark, tmp_dir):
    item = " ".join(make_words(1, 40))
    body = lambda seed: "\n".join(" ".join(make_words(100 * seed + i, 15)) for i in range(5))
    rows = [(1, body(1)), (2, body(2)), (3, body(1)), (4, f"{body(4)}\n{item}"), (5, "12345 !!"), (6, None), (7, body(7).replace("\n", " ")),
            (8, body(7).replace("\n", "  "))]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, tmp_dir).collect()} == {1, 2, 7}
