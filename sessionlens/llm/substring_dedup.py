"""Removes passages that an earlier document already holds, word for word.

Seed and extend over sequences of words:

1. **Seeds.** Every document is winnowed: of the 25-word pieces that start in
   any 26 places in a row, the one with the smallest hash is an anchor.  Every
   window of 50 words therefore holds an anchor, and equal windows hold the
   same one.  A join on the anchors' hashes leaves those that two documents
   share.
2. **Extension.** Around a shared anchor, all windows that contain it span a
   context of up to 75 words.  Documents with the same context share all of
   these windows, so each but the first of them is done.  Where contexts
   differ, one document for each context is extended window by window, and
   the windows are joined by their hashes.
3. **Maximal repeats.** Overlapping windows of a document merge into the
   longest repeated passages, which are removed.

No pairs of documents are formed: a passage with a million copies costs a
million rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sessionlens.llm.documents import ROW_KEY, keyed_texts, saved
from sessionlens.llm.text_arrays import StretchHash, TextBatch, covered, mix, small_slices


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Best value of each ``width`` neighbours, by doubling the reach."""
    reach = 1
    while reach * 2 <= width:
        values, reach = best(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return best(values[:-rest], values[rest:]) if rest else values


def _anchors(texts: TextBatch, stretch: StretchHash, window: int, piece: int) -> np.ndarray:
    """Words at which an anchor starts, for all texts of a batch at once."""
    n = len(texts.word_start)
    starts = np.arange(n - piece + 1)
    hashes = stretch.of(starts, starts + piece)
    reach = window - piece + 1
    least = np.zeros(n - window + 1, np.uint64)
    within = texts.windows(window)  # windows across two texts stay at zero and select nothing
    least[within] = _sliding(hashes, reach, np.minimum)[within]
    edge = np.zeros(reach - 1, np.uint64)
    chosen = _sliding(np.concatenate([edge, least, edge]), reach, np.maximum)
    return np.flatnonzero((chosen == hashes) & (chosen > 0))


def _places(batch: pa.RecordBatch, texts: TextBatch, words: np.ndarray) -> dict:
    """Document keys of words, and their place within the document."""
    text = np.searchsorted(texts.first_word, words, side="right") - 1
    return {"doc_order": batch.column("doc_order").to_numpy()[text], "text_key": batch.column("text_key").to_numpy()[text],
            "at": (words - texts.first_word[text]).astype(np.int32)}


def _find_anchors(window: int, piece: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            texts = TextBatch(batch.column("text"))
            if texts.n_words.max() < window:
                continue
            stretch = StretchHash(texts.word_hashes())
            at = _anchors(texts, stretch, window, piece)
            text = np.searchsorted(texts.first_word, at, side="right") - 1
            low = np.maximum(at - (window - piece), texts.first_word[text])
            high = np.minimum(at + window, texts.first_word[text + 1])
            context = stretch.of(low, high) ^ (at - low).astype(np.uint64)
            yield pa.RecordBatch.from_pydict({
                "anchor": stretch.of(at, at + piece).view(np.int64), "context": context.view(np.int64),
                **_places(batch, texts, at)})
    return find


def _extend(window: int, piece: int):
    """All windows of a document that contain one of the given anchors."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            texts = TextBatch(batch.column("text"))
            anchors = batch.column("anchors")
            text = np.repeat(np.arange(texts.size), anchors.value_lengths().to_numpy())
            at = texts.first_word[text] + anchors.flatten().to_numpy()
            low = np.maximum(at - (window - piece), texts.first_word[text])
            high = np.minimum(at, texts.first_word[text + 1] - window) + 1
            start = np.flatnonzero(covered(low, high, len(texts.word_start)))
            codes = texts.word_hashes()
            yield pa.RecordBatch.from_pydict({
                "window": StretchHash(codes).of(start, start + window).view(np.int64),
                "window_check": StretchHash(mix(codes)).of(start, start + window).view(np.int64),
                **_places(batch, texts, start)})
    return extend


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the covered words of each text and join the others by one space."""
    for batch in small_slices(batches):
        kept, n_words, n_removed = [], [], []
        for text, low, high in zip(*(batch.column(c) for c in ("text", "low", "high"))):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            if low.is_valid:
                gone = covered(low.values.to_numpy(), np.minimum(high.values.to_numpy(), len(words)), len(words))
                words = [words[i] for i in np.flatnonzero(~gone)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        rest = batch.drop_columns(["text", "low", "high"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            [*rest.schema.names, "kept_text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a repeated window of ``window`` words.

    A window counts as repeated if its sequence of words also starts in a
    document with a smaller ``doc_id``.  Windows are judged on the input, not
    on what is left of it.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored.

    Returns one row per input row: ``doc_id``, ``kept_text`` (the words left,
    joined by one space), ``n_words`` and ``n_removed``.  A null or empty text
    has no words.  Rows with the same id don't remove each other's words, and
    rows without an id count as one document behind all others.
    """
    piece = window // 2
    keyed, row = keyed_texts(docs), ROW_KEY
    anchors = keyed.select(*row, "text").mapInArrow(
        _find_anchors(window, piece), "anchor long, context long, doc_order long, text_key long, at int")
    # What is looked up by a key is written first.  Both sides of each join are then dealt out
    # anew, and Spark can split a key that very many documents share.
    shared = saved(anchors.groupBy("anchor").agg(
        F.min("doc_order").alias("first_doc"), F.max("doc_order").alias("last_doc")
    ).filter("first_doc < last_doc").select("anchor"), "anchor-hashes")
    seeds = saved(anchors.join(shared, "anchor"), "shared-anchors")
    first = saved(seeds.groupBy("anchor", "context").agg(F.min("doc_order").alias("first_doc")), "first-contexts")
    differ = saved(first.groupBy("anchor").agg((F.min("context") < F.max("context")).alias("contexts_differ")), "differing-contexts")
    contexts = saved(first.join(differ, "anchor"), "anchor-contexts")
    placed = seeds.join(contexts, ["anchor", "context"])

    whole = placed.filter("doc_order > first_doc").select(
        *row, F.greatest(F.col("at") - (window - piece), F.lit(0)).alias("low"), (F.col("at") + window).alias("high"))
    open_seeds = placed.filter("doc_order = first_doc and contexts_differ").groupBy(*row).agg(
        F.collect_set("at").alias("anchors"))
    # The texts are dealt out by key once: this join and the last one share the exchange.
    windows = keyed.join(open_seeds, row).mapInArrow(
        _extend(window, piece), "window long, window_check long, doc_order long, text_key long, at int")
    earliest = saved(windows.groupBy("window", "window_check").agg(
        F.min("doc_order").alias("first_doc"), F.max("doc_order").alias("last_doc")
    ).filter("first_doc < last_doc").drop("last_doc"), "repeated-windows")
    partly = windows.join(earliest, ["window", "window_check"]).filter("doc_order > first_doc").select(
        *row, F.col("at").alias("low"), (F.col("at") + window).alias("high"))

    repeats = whole.union(partly).groupBy(*row).agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return keyed.join(repeats, row, "left").select(
        "doc_id", "text", F.col("spans.low").alias("low"), F.col("spans.high").alias("high")
    ).mapInArrow(_cut, "doc_id long, kept_text string, n_words long, n_removed long")


def repeated_passages_report(spark, data_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of every document."""
    left = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
