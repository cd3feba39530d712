"""SentencePiece ids and texts against the library."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings, strategies as st
from sentencepiece import SentencePieceProcessor

from made_rows import ODD_ROWS, SCHEMA, make_words
from sessionlens.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces, piece_codec, piece_codec_report, segment_pattern
from sessionlens.llm.token_ids import tokenizer_path

PIECE = "piece_bpe_32k.model"
parts = st.sampled_from(["a", "the", "ing", " ", "  ", "▁", "\n", "é", "😀", "\x00", "<s>", "<0x0A>", "12", "();", "==", "'t", "中文", "на", "w" * 120])


@settings(max_examples=500, deadline=None)
@given(st.lists(parts).map("".join))
def test_ids_equal_the_librarys(text):
    codec = piece_codec(tokenizer_path(PIECE))
    (ids,), agree = codec.encode([text])
    assert np.frombuffer(ids, np.int32).tolist() == codec.library.encode(text) and agree == [True]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 400), st.integers(0, 31_999), st.just(28705)), max_size=8))
def test_any_ids_decode_as_the_library_does(ids):
    codec = piece_codec(tokenizer_path(PIECE))
    assert codec.decode(ids) == codec.library.decode(ids)


def test_disagreement_is_reported():
    codec = PieceCodec(tokenizer_path(PIECE))
    codec.costs["xq"] = -1e9  # deliberately wrong: such a piece would be merged first
    codec.pieces["xq"] = 5
    for _ in range(2):
        assert codec.encode(["a b", "a xq"])[1] == [True, False]


def test_pieces_stay_within_segments():
    assert segment_pattern(["ab", "▁a", "b", ")", "();"]).findall("▁▁ab)▁x();▁") == ["▁▁ab", ")", "▁x", "();", "▁"]
    assert segment_pattern(["a▁b"]).findall("a▁bc") == ["a▁b", "c"]


def test_whole_tables(spark, tmp_dir):
    rows = ODD_ROWS + [(i, " ".join(make_words(i, 30))) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], f"{SCHEMA}, ids string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    library = SentencePieceProcessor(model_file=tokenizer_path(PIECE))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in rows:
        ids = library.encode(text or "")
        expected.append((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)), True))
    report = piece_codec_report(spark, tmp_dir)
    assert report.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string"),
                             ("library_agrees", "boolean")]
    assert sorted(map(tuple, report.collect()), key=lambda r: (r[0] or 0, r[1:])) == sorted(expected, key=lambda r: (r[0] or 0, r[1:]))
    none = encode_pieces(docs.limit(0), tokenizer_path(PIECE))
    assert decode_pieces(none, tokenizer_path(PIECE)).collect() == []
