from __future__ import annotations

import numpy as np
import pyarrow as pa

from made_rows import ODD_ROWS, SCHEMA, make_words
from sessionlens.llm.decontamination import _HammingIndex, _Items, _step, drop_contaminated, find_leaks, item_size, window_size
from sessionlens.llm.text_arrays import TextBatch


def test_index_finds_all_within_the_radius():
    rng = np.random.default_rng(1)
    entries = rng.integers(0, 2**63, 400, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for _ in entries], np.uint64)
    queries = entries[::-1] ^ flips
    near = np.argwhere(np.bitwise_count(queries[:, None] ^ entries[None]) <= 3)
    assert _HammingIndex(entries).within(queries, 3).tolist() == near.tolist()


def test_leaks(spark):
    items = [(i, " ".join(make_words(500 + i, n))) for i, n in enumerate((1, 4, 12, 14, 20, 37, 60, 90, 300))]
    rows, planted = list(ODD_ROWS), set()
    for i, text in items:
        for doc_id, at in enumerate((0, 7, 150), 10 * i):
            planted.add((doc_id, i))
            rows.append((doc_id, " ".join([*make_words(i + at, at, "klmnop"), text, *make_words(i, 33, "klmnop")])))
    words = items[7][1].split()
    words[44] = "changed"  # one word in ninety keeps most shingles
    rows += [(800, " ".join(words)), (801, " ".join(items[7][1].split()[:45])), (802, " ".join(make_words(9, 500, "qrstuv")))]
    benchmark = spark.createDataFrame([*items, items[2], (90, None), (91, ""), (92, "  ")], "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(got) == planted | {(800, 7)}
    assert all(got[p].similarity == 1 for p in planted) and 0.8 <= got[800, 7].similarity < 1
    clean = drop_contaminated(docs, benchmark)
    assert clean.count() == len(rows) - len(planted) - 1 and clean.schema == docs.schema
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_in_other_case_and_punctuation(spark):
    # Made-up passages; a dash alone counts as a word of the document.
    item = "Der Ärger über the old river, which nobody (not even she) had crossed - was gone by noon."
    copy = "“DER ÄRGER ÜBER THE OLD RIVER WHICH – NOBODY, NOT EVEN SHE, HAD CROSSED WAS GONE BY NOON”"
    rows = [(1, f"- before , it {copy} and after"), (2, item), (3, "nothing of the kind stands in here - not a word of it")]
    found = find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(7, item), (8, "- ... !")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.similarity, r.first_word, r.n_words) for r in found.collect()) == [
        (1, 7, 1.0, 4, len(copy.split())), (2, 7, 1.0, 0, len(item.split()))]


def test_a_similar_copy_keeps_an_unchanged_window():
    for n in range(10, 500):
        for changes in range(1, n):
            places = np.linspace(-1, n, changes + 2).round().astype(int)
            gaps = np.diff(places) - 1
            kept = np.maximum(gaps - 4, 0).sum()
            if kept / (2 * (n - 4) - kept) < 0.8:
                break
            size = window_size(n, 0.8)
            assert gaps.max() >= size + _step(size) - 1


def test_long_windows_are_found_by_near_fingerprints():
    # Every long window of these copies holds the changed word, so only fingerprints with differing bits can match.
    items = [(i, " ".join(make_words(i, 150))) for i in range(60)]
    index = _Items(items, 0.8)
    index.sizes = [s for s in index.sizes if s[0] == item_size(150)]
    copies = TextBatch(pa.array([" ".join([*text.split()[:75], "changed", *text.split()[76:]]) for _, text in items]))
    found = {(text, item) for text, item, _ in index.candidates(copies, copies.word_hashes()).tolist()}
    assert found <= {(i, i) for i in range(60)} and len(found) >= 0.9 * 60
