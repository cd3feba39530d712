"""Word-wise encoding, binary records and packing."""

from __future__ import annotations

import io

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from made_rows import ODD_ROWS, SCHEMA, make_words
from sessionlens.llm.packing import Packer, pack_documents
from sessionlens.llm.token_ids import tokenizer_path, word_encoder
from sessionlens.llm.token_records import frame, read_frame, read_record, read_token_records, write_token_records

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"
pieces = st.sampled_from(["a", "B", "É", "ß", " ", "  ", "\n", "\t", "1", "²", ",", "'s", "<|endoftext|>", "　", "Σ", "😀", "\x00", "the"])


@pytest.mark.parametrize("name", [BYTE, WORD])
@settings(max_examples=300, deadline=None)
@given(text=st.lists(pieces).map("".join))
def test_ids_equal_those_of_the_whole_text(name, text):
    encoder = word_encoder(tokenizer_path(name))
    assert encoder.encode([text]) == [encoder.whole(text)]


def expected_ids(name, text):
    return np.frombuffer(word_encoder(tokenizer_path(name)).whole(text or "") + b"\1\0\0\0", "<u4").tolist()


def test_records_come_back_in_order(spark, tmp_dir):
    rows = ODD_ROWS + [(i * 7 % 50, " ".join(make_words(i, 9))) for i in range(50)]
    manifest = write_token_records(spark.createDataFrame(rows, SCHEMA), tmp_dir, tokenizer_path(WORD))
    got = sorted(read_token_records(manifest, tmp_dir).collect(), key=lambda r: r.start)
    order = lambda i: -1 if i is None else i
    assert [order(r.doc_id) for r in got] == sorted(order(i) for i, _ in rows)
    assert sorted((order(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted(
        (order(i), expected_ids(WORD, t)) for i, t in rows)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    part = manifest.orderBy("part").first()
    doc_id, ids = read_record(tmp_dir, part.file, part.n_records - 1)
    assert (doc_id, ids.tobytes()) == (got[part.n_records - 1].doc_id, got[part.n_records - 1].ids)
    assert read_token_records(write_token_records(spark.createDataFrame([], SCHEMA), tmp_dir, tokenizer_path(WORD)), tmp_dir).count() == 0


def test_damage_is_noticed():
    record = frame(b"some data")
    assert read_frame(io.BytesIO(record)) == b"some data" and read_frame(io.BytesIO(b"")) is None
    for i in range(len(record)):  # deliberately corrupted
        with pytest.raises(ValueError):
            read_frame(io.BytesIO(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:]))
        if i:
            with pytest.raises(ValueError):
                read_frame(io.BytesIO(record[:i]))


@given(st.lists(st.integers(1, 64)))
def test_packer_leaves_one_open_window(lengths):
    packer = Packer((64, 32, 16))
    for i, n in enumerate(lengths):
        packer.add(i, 0, n)
    windows = [*packer.windows(), *packer.windows(end=True)]
    sizes = [(tier, sum(n for *_, n in window)) for tier, window in windows]
    assert sum(n for _, n in sizes) == sum(lengths)
    assert all(tier == n for tier, n in sizes[:-1]) and all(n <= tier for tier, n in sizes[-1:])


def test_every_id_is_packed_once(spark):
    rows = [(i, t) for i, t in ODD_ROWS if i != 1003 and i is not None] + [(i, " ".join(make_words(i, 40 * i))) for i in range(40)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_path(BYTE)).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in rows:
        own, ids = sorted(by_doc[doc_id], key=lambda r: r.start), expected_ids(BYTE, text)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids and own[0].doc_tokens == len(ids)
    steps = {}
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) <= own[0].tier
        steps.setdefault(own[0].step_id, []).append(own[0].tier)
    assert sum(sum(r.length for r in s) < s[0].tier for s in by_sequence.values()) <= 3
    assert all(len(set(tiers)) == 1 and sum(tiers) <= 65_536 for tiers in steps.values())
    small = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), tokenizer_path(BYTE), step_tokens=4096).dropDuplicates(["sequence_id"])
    sizes = [(r.tier, r["sum(tier)"]) for r in small.groupBy("tier", "step_id").sum("tier").collect()]
    assert all(sum(t == tier and size < 4096 for t, size in sizes) <= 1 for tier, _ in sizes) and len(sizes) > len({t for t, _ in sizes})
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path(BYTE)).count() == 0


def test_packed_pieces_are_not_moved_to_be_numbered(spark):
    packed = pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path(BYTE))
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join Inner" in line and "rightHint=(strategy=broadcast)" in line for line in plan.splitlines())
