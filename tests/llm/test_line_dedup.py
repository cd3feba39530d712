from __future__ import annotations

import numpy as np
from hypothesis import given, strategies as st

from made_rows import ODD_ROWS, make_words
from sessionlens.llm.line_dedup import common_blocks, deduplicate_lines, line_runs, patience_align, remove_common_blocks


@given(st.lists(st.integers(0, 8)), st.lists(st.integers(0, 8)))
def test_alignment_matches_equal_lines_in_order(a, b):
    matched = patience_align(a, b)
    assert all(a[i] == b[j] for i, j in matched)
    assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(matched, matched[1:]))
    assert sum(end - start for start, end in common_blocks(matched)) == len(matched)


@given(st.lists(st.integers(), unique=True), st.sets(st.integers(0, 20)))
def test_alignment_finds_all_of_a_shortened_copy(a, gone):
    b = [x for i, x in enumerate(a) if i not in gone]
    assert [a[i] for i, _ in patience_align(a, b)] == b


def line(seed: int) -> str:
    return " ".join(make_words(seed, 12))


def test_blocks_go_from_the_later_document(spark):
    rows = [(i, t, len(t or ""), "kept") for i, t in ODD_ROWS] + [
        (1, "\n".join(line(i) for i in range(6)), 0, "a"),
        (2, "\n".join([line(90), line(2), "", line(3), line(91)]), 0, "b"),
        (3, "\n".join(line(i) for i in range(6)), 0, "c"),
        (4, "\n".join([line(92), "short", line(93)]), 0, None), (5, "\n".join([line(94), "short", line(95)]), 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, gone string")
    got = {r.document.doc_id: r for r in remove_common_blocks(docs).collect() if (r.document.doc_id or 1000) < 1000}
    assert got[1].text == rows[-5][1] and got[1].lines_removed == 0
    assert got[2].text == "\n".join([line(90), line(91)]) and got[2].overlaps == [1]
    assert got[3].text == "" and got[3].lines_removed == 6
    assert got[5].text == rows[-1][1]
    left = deduplicate_lines(docs)
    assert left.schema == docs.schema
    kept = left.collect()
    assert sorted(r.doc_id for r in kept if (r.doc_id or 1000) < 1000) == [1, 2, 4, 5]
    assert next(r.n_chars for r in kept if r.doc_id == 2) == len(got[2].text)
    assert sum(r.text is None for r in kept) == 2
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_a_large_group_of_near_copies(spark):
    body = [line(i) for i in range(8)]
    rows = [(i, "\n".join(body[:4] + [line(1000 + i)] + body[4:])) for i in range(120)]
    got = {r.document.doc_id: r.text for r in remove_common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1] and all(got[i] == line(1000 + i) for i in range(1, 120))


def test_a_long_line_goes_however_many_documents_hold_it(spark):
    rows = [(i, "\n".join([*(line(1000 * i + j) for j in range(3)), line(7), line(1000 * i + 9)])) for i in range(1, 121)]
    got = {r.document.doc_id: r.text for r in remove_common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i, text in got.items() if line(7) in text.split("\n")] == [1]


def test_a_block_goes_whose_lines_were_first_seen_apart(spark):
    # Made-up lines of three to five words; only the third document holds them together before the last one.
    a, b, c = "alpha beta gamma delta", "one two three", "red green blue black white"
    pad = [line(i) for i in range(20)]
    rows = [(1, "\n".join([*pad[:4], a])), (2, "\n".join([b, *pad[4:8], c])), (3, "\n".join([*pad[8:11], a, b, c])),
            (4, "\n".join([*pad[11:15], a, b, c, *pad[15:]])), (5, f"{b}\n{c}")]
    got = {r.document.doc_id: r for r in remove_common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[4].text == "\n".join(pad[11:]) and got[4].overlaps == [3]
    assert got[5].text == "" and got[5].overlaps == [3]
    assert all(got[i].text == text for i, text in rows[:3])


@given(st.lists(st.integers(1, 12), min_size=1, max_size=12), st.data())
def test_runs_cover_every_block(words, data):
    a = data.draw(st.integers(0, len(words) - 1))
    b = data.draw(st.integers(a + 1, len(words)))
    n = len(words)
    start, stop, pairing = line_runs(np.arange(n, dtype=np.uint64), np.array(words), np.zeros(n, np.int64), 10)
    runs = set(zip(start[pairing].tolist(), stop[pairing].tolist()))
    if sum(words[a:b]) >= 10 or b - a == n:
        assert {i for x, y in runs if a <= x and y <= b for i in range(x, y)} == set(range(a, b))
