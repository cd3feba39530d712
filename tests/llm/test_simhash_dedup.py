from __future__ import annotations

import numpy as np
import xxhash
from hypothesis import given, settings, strategies as st

from made_rows import ODD_ROWS, SCHEMA, make_words
from sessionlens.llm.simhash_dedup import codeword_keys, drop_near_duplicates, fingerprint, near_duplicate_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=2))
def test_prints_within_two_bits_share_a_key(value, bits):
    other = value ^ sum(1 << b for b in bits)
    keys, owners = codeword_keys(np.array([value, other], np.uint64))
    assert set(keys[owners == 0]) & set(keys[owners == 1])


def test_groups_equal_all_comparisons(spark):
    base = make_words(1, 400)
    rows = ODD_ROWS + [(i, " ".join(base[:400 - i % 4] + make_words(i, i % 3))) for i in range(30)]
    rows += [(100 + i, " ".join(make_words(i, 20))) for i in range(30)]
    prints = [plain_fingerprint(t) for _, t in rows]
    assert prints == [fingerprint(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    expected = sorted(repr((rows[i][0], prints[i], smallest[group[i]])) for i in range(len(rows)))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = near_duplicate_groups(docs).collect()
    assert sorted(repr((r.doc_id, r.fingerprint % 2**64, r.component_id)) for r in got) == expected
    assert drop_near_duplicates(docs).count() == len(set(group))


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a b c d", 5, "x"), (2, "a b c d", 6, "y"), (3, "other words here", 7, None)],
                                 "doc_id int, text string, text_key int, fingerprint string")
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
