"""Keeps documents that resemble a trusted target corpus more than the raw one.

Words and pairs of neighbouring words are hashed into buckets.  Their shares
among trusted documents and among all documents are two multinomials, and a
document's score is the log-likelihood ratio of its words and pairs under
them, divided by their number.  Every document at or above a fixed threshold is
kept; nothing is drawn at random.  Documents that break basic rules (too
short, or too many repeated passages) are dropped whatever their score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sessionlens.llm.text_arrays import StretchHash, TextBatch, covered, mix, repeated, repeats_earlier, small_slices

BUCKETS = 1 << 20
#: Added to both counts of a bucket, so that rare words say little.
SMOOTHING = 50
#: Nats per word or pair.
THRESHOLD = -0.003
#: Size of the table that tells which documents may be trusted.
FILTER_BITS = 1 << 24
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs of a batch, and the text of each."""
    codes, pairs, text = texts.word_hashes(), texts.windows(2), texts.word_texts()
    hashes = np.concatenate([codes, StretchHash(codes).of(pairs, pairs + 2)])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[pairs]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts over all texts of a partition."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in small_slices(batches):
        counts += np.bincount(_ngrams(TextBatch(batch.column("text")))[0], minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": seen, "n": counts[seen]})


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is in ``ids``, at every size by the same kind of join.

    A table of hashed ids, of at most FILTER_BITS bits, keeps most other texts from being moved.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits"))
    likely = docs.withColumns({"place": place, "word": F.shiftright(place, 6)}).join(F.broadcast(bits), "word").where(
        "shiftright(bits, cast(place & 63 as int)) & 1 = 1")
    # An inner join, as the optimizer would move a semi join before the filter.
    return likely.join(ids.hint("shuffle_hash"), "doc_id").select("text")


def _ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        raw[bucket], target[bucket] = (batch.column(c).fill_null(0).to_numpy() for c in ("raw", "target"))
    expected = raw * (target.sum() / max(1, raw.sum()))
    ratios = np.log((target + SMOOTHING) / (expected + SMOOTHING)).astype(np.float32)
    yield pa.RecordBatch.from_pydict({"ratios": [ratios.tobytes()]})


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's count among trusted documents to the count that its share of all documents would give."""
    count = lambda texts, name: texts.mapInArrow(_count, "bucket long, n long").select("bucket", F.col("n").alias(name))
    counts = count(docs.select("text"), "raw").unionByName(count(_chosen(docs, trusted), "target"), allowMissingColumns=True).groupBy(
        "bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    # One task puts the buckets together; their number is fixed.
    row = counts.repartition(1).mapInArrow(_ratios, "ratios binary").first()
    return np.frombuffer(row.ratios, np.float32) if row else np.zeros(BUCKETS, np.float32)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids whose labels all say good quality and none says toxic."""
    return labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    ).filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id")


def _measure(ratios: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            texts = TextBatch(batch.column("text"))
            size, of_word = texts.size, texts.word_texts()
            bytes_hash = texts.byte_hash()

            start, end, text = texts.lines()
            full = np.searchsorted(texts.word_start, end) > np.searchsorted(texts.word_start, start)
            start, end, text = start[full], end[full], text[full]
            lines = bytes_hash.of(start, end) ^ mix(text.astype(np.uint64))

            at = texts.windows(8)
            windows = StretchHash(texts.word_hashes(bytes_hash)).of(at, at + 8) ^ mix(of_word[at].astype(np.uint64))
            at = at[repeated(windows)]

            buckets, of_ngram = _ngrams(texts)
            n_ngrams = np.bincount(of_ngram, minlength=size)
            score = np.bincount(of_ngram, ratios[buckets], minlength=size) / np.maximum(n_ngrams, 1)
            columns = {
                "n_words": texts.n_words,
                "word_chars": texts.sums(texts.inside & ((texts.data & 0xC0) != 0x80)),
                "n_symbols": texts.sums(_SYMBOLS[texts.data]),
                "n_dup_lines": np.bincount(text[repeats_earlier(lines)], minlength=size),
                "n_repeat_words": np.bincount(of_word[covered(at, at + 8, len(of_word))], minlength=size),
                "score": score}
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns.values())], ["doc_id", *columns])
    return measure


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Measures, score and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines equal
    to an earlier one), ``n_repeat_words`` (words in 8-word windows that occur
    twice or more), ``score``, ``base_failed`` (under 20 words, or over 30 %
    of them repeated) and ``kept``.

    A null text counts as empty and fails.  Without trusted documents all
    scores are zero.  The default threshold suits thousands of trusted
    documents; with a few hundred, it costs good ones whose words they lack.
    """
    ratios = log_ratios(docs, trusted_documents(labels))
    measured = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _measure(ratios), "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
                          " n_repeat_words long, score double")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def quality_report(spark, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, trusting those labelled good."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
