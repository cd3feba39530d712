"""The report of each corpus operator over a whole small table: every column against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from conftest import data_root
from tokenizers import Tokenizer

from sessionlens.llm import decontamination, language_id, line_dedup, packing, quality_rules, secret_scan, simhash_dedup, substring_dedup, token_records
from sessionlens.llm.token_ids import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRETS = {"assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
           "access": re.compile("AKIA[A-Z0-9]+"), "hex": re.compile("[0-9a-f]+")}
LEAST = {"assign": 6, "access": 20, "hex": 24}
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table(spark, request):
    folder = os.path.join(data_root(), request.param)
    return folder, {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")


def test_secrets(spark, table):
    folder, docs = table
    got = secret_scan.secrets_report(spark, folder)
    assert got.dtypes[:6] == [("doc_id", "bigint"), *((f"n_{k}", "bigint") for k in SECRETS), ("base_sha256", "string"), ("spans", "string")]
    rows = got.collect()
    assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    for r in rows:
        spans = sorted((m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern) in enumerate(SECRETS.items())
                       for m in pattern.finditer(docs[r.doc_id].text or "") if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind])
        counts = Counter(i for _, i, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts[0], counts[1], counts[2])
        assert r.base_sha256 == sha(",".join(s for *_, s in spans)) and {s for *_, s in spans} <= set(r.spans.split(","))


def test_repeated_passages(spark, table):
    folder, docs = table
    words = {i: WORD.findall(d.text or "") for i, d in docs.items()}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][a:a + 50]), i)
    expected = set()
    for i, own in words.items():
        gone = {j for a in range(len(own) - 49) if first[tuple(own[a:a + 50])] < i for j in range(a, a + 50)}
        expected.add((i, len(own), len(gone), sha(" ".join(w for j, w in enumerate(own) if j not in gone))))
    rows = substring_dedup.repeated_passages_report(spark, folder).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(docs)


def test_near_duplicates(spark, table):
    folder, docs = table
    prints = {}
    for i, d in docs.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), d.text or ""))
        shingles = [" ".join(words[a:a + 3]) for a in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in docs}
    find = lambda i: i if group[i] == i else find(group[i])
    for a in docs:
        for b in docs:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                group[high] = low
    rows = simhash_dedup.near_duplicates_report(spark, folder).collect()
    assert {tuple(r) for r in rows} == {(i, f"{prints[i]:016x}", find(i)) for i in docs} and len(rows) == len(docs)


def test_token_records(spark, table):
    folder, docs = table
    encode, start, expected = encoder("word_bpe_49k.json"), 0, []
    for i in sorted(docs):
        ids = encode(docs[i].text)
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_records.token_records_report(spark, folder).collect())) == expected


def test_packing(spark, table):
    folder, docs = table
    encode, left, sequences = encoder("byte_bpe_50k.json"), {}, {}
    for r in packing.packing_report(spark, folder).collect():
        left.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(left) == set(docs)
    for i, pieces in left.items():
        ids, at = encode(docs[i].text), 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_languages(spark, table):
    folder, docs = table
    rows = language_id.languages_report(spark, folder).collect()
    known = {d.lang for d in docs.values()} | {"und"}
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in docs} and len(rows) == len(docs)
    assert all(0 <= r.score <= 1 and r.lang_pred in known for r in rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in docs[r.doc_id].text or "")) for r in rows)


def test_one_row_for_each_document(spark, table):
    folder, docs = table
    quality = quality_rules.quality_report(spark, folder).collect()
    lines = line_dedup.line_dedup_report(spark, folder).collect()
    for rows in (quality, lines):
        assert {r.doc_id for r in rows} == set(docs) and len(rows) == len(docs)
    assert all(r.n_words == len(WORD.findall(docs[r.doc_id].text or "")) for r in quality) and not any(r.kept and r.base_failed for r in quality)
    assert all(r.lines_removed or r.text == docs[r.doc_id].text for r in lines)
    assert {r.doc_id for r in decontamination.leaks_report(spark, folder).collect()} <= set(docs)
