"""Near-duplicate documents by SimHash fingerprints, found with a Golay code.

Two fingerprints of 64 bits are linked if at most two bits differ.  Each is
cut into three segments.  Two errors leave at least one segment untouched, and
the next one has two errors at most.  That one is decoded with the binary
Golay code of length 23: any two values that differ in at most two bits have a
codeword in common among those within four bits of each (six at most).  So the
untouched segment together with the index of a nearby codeword makes a few
keys for each fingerprint, linked fingerprints share one of them, and a join
on the keys, followed by the exact bit count, finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from sessionlens.llm.components import connected_components
from sessionlens.llm.documents import ROW_KEY, keyed_rows, keyed_texts, saved
from sessionlens.llm.text_arrays import small_slices

MAX_BITS = 2
_GENERATOR, _LENGTH = 0b110001110101, 23
_SEGMENTS = ((42, 22), (21, 21), (0, 21))  # shift and width


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are what ASCII white space separates.  A bit
    is set if more than half of the shingles' XXH64 hashes have it.  A text of
    fewer words is one shingle, and a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    pieces = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(p, seed) for p in pieces]), np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(hashes[i:i + 4096], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 4096))
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            prints = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield batch.drop_columns(["text"]).append_column("fingerprint", pa.array(prints.view(np.int64)))
    return run


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit values modulo the code's generator polynomial."""
    for bit in range(_LENGTH - 1, 10, -1):
        values = values ^ (((values >> bit) & 1) * (_GENERATOR << (bit - 11)))
    return values


def _near_patterns() -> np.ndarray:
    """For each remainder, all error patterns of up to four bits that have it; -1 where there are fewer than six."""
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(_LENGTH), n)])
    for pattern, remainder in zip(patterns.tolist(), _syndromes(patterns).tolist()):
        found[remainder].append(pattern)
    return np.array([x + [-1] * (6 - len(x)) for x in found])


def codeword_keys(prints: np.ndarray, patterns: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints (unsigned), and the index of the fingerprint that each belongs to."""
    patterns = _near_patterns() if patterns is None else patterns
    parts = [((prints >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64) for shift, width in _SEGMENTS]
    keys, owners = [], []
    for i, exact in enumerate(parts):
        fuzzy = parts[(i + 1) % 3]
        errors = patterns[_syndromes(fuzzy)]
        owner, column = np.nonzero(errors >= 0)
        codeword = fuzzy[owner] ^ errors[owner, column]
        keys.append((i << 34) | (exact[owner] << 12) | (codeword >> 11))
        owners.append(owner)
    return np.concatenate(keys), np.concatenate(owners)


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns = _near_patterns()
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        keys, owners = codeword_keys(prints.view(np.uint64), patterns)
        yield pa.RecordBatch.from_pydict({"code_key": keys, "fingerprint": prints[owners]})


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between different values of ``fingerprint`` with at most ``max_bits`` (up to 2) differing bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the codeword keys find links of up to {MAX_BITS} bits")
    keys = prints.select("fingerprint").distinct().mapInArrow(_key_rows, "code_key long, fingerprint long")
    left, right = keys.withColumnRenamed("fingerprint", "a"), keys.withColumnRenamed("fingerprint", "b")
    return left.join(right, "code_key").filter(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Documents are in one group if a chain of links leads from one to the
    other.  Returns, for each row of ``docs``: ``doc_id``, ``fingerprint`` (a
    signed long), ``component_id`` (the smallest id in the group), the row's
    key, and ``kept`` (true for the one row key of each group that stands for
    it).  Null and empty texts have fingerprint zero and are linked like any
    other.  Rows without an id stand behind all others; a group of such rows
    alone has a null ``component_id``.
    """
    prints = saved(keyed_texts(docs).mapInArrow(
        _fingerprints(shingle), "doc_id long, doc_order long, text_key long, fingerprint long"), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct(*ROW_KEY)).alias("first_row"))
    roots = connected_components(link_fingerprints(prints, max_bits))
    rooted = firsts.join(roots, firsts.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", "first_row", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.min("first_row").alias("keeper"))
    labels = rooted.select("fingerprint", "root").join(groups, "root").drop("root")
    return prints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", *ROW_KEY, (F.struct(*ROW_KEY) == F.col("keeper")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest id."""
    keepers = near_duplicate_groups(docs, shingle, max_bits).filter("kept").select(*ROW_KEY)
    return keyed_rows(docs).join(keepers, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY).select("row.*")


def near_duplicates_report(spark, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
