"""Deletes blocks of lines that an earlier document already holds.

1. **Overlaps.** Runs of neighbouring lines are hashed.  A document is paired
   with the first document that holds one of its shortest runs of at least
   ``min_words`` words, or all of its lines if they have fewer.  These runs
   cover every block that can be deleted, and pairing with the first holder
   only keeps the number of pairs in proportion to the number of lines, however
   many copies there are.
2. **Alignment.** The two sequences of lines are aligned with patience diff:
   lines that occur once on either side and stand in the same order are
   anchors, and equal lines next to an anchor join it.
3. **Deletion.** Aligned blocks of at least ``min_words`` words, and blocks
   that make up the whole document, are deleted from the later document.

Only hashes of lines are joined; texts are read again to cut them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from sessionlens.llm.documents import ROW_KEY, keyed_texts, row_key, saved
from sessionlens.llm.text_arrays import StretchHash, TextBatch, small_slices


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest run of pairs, sorted by their second place, whose first places rise too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (place, _) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before.append(ends[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(place)
            ends.append(i)
        else:
            tops[pile], ends[pile] = place, i
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def patience_align(earlier: Sequence, later: Sequence) -> list[tuple[int, int]]:
    """Places of lines that patience diff matches, in rising order."""
    matched, todo = [], [(0, len(earlier), 0, len(later))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and earlier[a] == later[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and earlier[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        counts = Counter(earlier[a:a_end]), Counter(later[b:b_end])
        place = {x: i for i, x in enumerate(earlier[a:a_end], a) if counts[0][x] == 1 and counts[1][x] == 1}
        anchors = _in_order([(place[x], j) for j, x in enumerate(later[b:b_end], b) if x in place])
        # Between two anchors the next round matches from both ends inwards.
        for i, j in anchors:
            todo.append((a, i, b, j))
            matched.append((i, j))
            a, b = i + 1, j + 1
        if anchors:
            todo.append((a, a_end, b, b_end))
    return sorted(matched)


def common_blocks(matched: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Ranges of the later document's lines that stand together in both."""
    start = 0
    for i in range(1, len(matched) + 1):
        if i == len(matched) or (matched[i][0] - matched[i - 1][0], matched[i][1] - matched[i - 1][1]) != (1, 1):
            yield matched[start][1], matched[i - 1][1] + 1
            start = i


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and number of words of each line that has a word."""
    for batch in small_slices(batches):
        texts = TextBatch(batch.column("text"))
        start, end, text = texts.lines()
        words = np.searchsorted(texts.word_start, end) - np.searchsorted(texts.word_start, start)
        full = words > 0
        offsets = pa.array(np.searchsorted(text[full], np.arange(texts.size + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (
            texts.byte_hash().of(start[full], end[full]).view(np.int64), words[full].astype(np.int32))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_order"), batch.column("text_key"), *lists], ["doc_order", "text_key", "lines", "words"])


def line_runs(codes: np.ndarray, words: np.ndarray, text: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """First lines and ends of runs of lines, and whether a document is paired by them.

    Runs grow from each line until they have ``min_words`` words, and back from
    each line likewise.  Those that stay shorter only pair a document that has
    no other lines.
    """
    total = np.r_[0, np.cumsum(words)]
    text_start, text_end = np.searchsorted(text, text), np.searchsorted(text, text, side="right")
    ends = np.arange(1, len(codes) + 1)
    back = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    full = back >= text_start
    starts, stops, start, size = [back[full]], [ends[full]], ends - 1, 1
    while len(start):
        start = start[start + size <= text_end[start]]
        starts.append(start)
        stops.append(start + size)
        start = start[total[start + size] - total[start] < min_words]
        size += 1
    start, stop = np.concatenate(starts), np.concatenate(stops)
    whole = (start == text_start[start]) & (stop == text_end[start])
    return start, stop, whole | (total[stop] - total[start] >= min_words)


def _hash_runs(min_words: int):
    """Hashes of the runs of lines of each document."""
    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, words = batch.column("lines"), batch.column("words").flatten().to_numpy()
            codes, text = lines.flatten().to_numpy().view(np.uint64), pc.list_parent_indices(lines).to_numpy()
            start, stop, pairing = line_runs(codes, words, text, min_words)
            rows = batch.select(ROW_KEY).take(pa.array(text[start]))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(StretchHash(codes).of(start, stop).view(np.int64)), pa.array(pairing)],
                [*ROW_KEY, "run", "pairing"])
    return hash_runs


def _align(min_words: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = []
            for earlier, later, words in zip(*(batch.column(c).to_pylist() for c in ("earlier", "lines", "words"))):
                gone.append([i for a, b in common_blocks(patience_align(earlier, later))
                             if sum(words[a:b]) >= min_words or b - a == len(later) for i in range(a, b)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_order"), batch.column("text_key"), batch.column("first_doc"), pa.array(gone, pa.list_(pa.int32()))],
                ["doc_order", "text_key", "first_doc", "gone"])
    return align


def cut_lines(text: str, gone: set[int]) -> str:
    """Drop lines by their place among those that have a word; blank lines go with the line before them."""
    out, place, dropped = [], -1, False
    for line in text.split("\n"):
        if line.strip(" \t\n\v\f\r"):
            place += 1
            dropped = place in gone
        if not dropped:
            out.append(line)
    return "\n".join(out)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [cut_lines(text, {i for part in gone for i in part}) if gone and text else text
                 for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist())]
        at = batch.schema.get_field_index("text")
        n_gone = [len({i for part in gone for i in part}) if gone else 0 for gone in batch.column("gone").to_pylist()]
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["gone"]).append_column(
            "lines_removed", pa.array(n_gone, pa.int64()))


def remove_common_blocks(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """Delete aligned common blocks from every document but the first that holds them.

    Documents are ordered by ``doc_id``.  Returns one row per row of ``docs``:
    ``document`` (the row without its text, as a struct), ``text``,
    ``lines_removed`` and ``overlaps`` (ids of the earlier documents that its
    removed lines were aligned with).

    Null texts stay null and have no lines.  Rows with the same id are not
    compared with each other, and rows without an id stand behind all others.
    """
    lines = saved(keyed_texts(docs).mapInArrow(
        _hash_lines, "doc_order long, text_key long, lines array<long>, words array<int>"), "line-hashes")
    runs = lines.mapInArrow(_hash_runs(min_words), "doc_order long, text_key long, run long, pairing boolean")
    # Written, so that the join below can split a run that very many documents hold.
    shared = saved(runs.groupBy("run").agg(
        F.min("doc_order").alias("first_doc"), F.max(F.when(F.col("pairing"), F.col("doc_order"))).alias("last_doc")
    ).filter("first_doc < last_doc").select("run", "first_doc"), "shared-runs")
    pairs = runs.filter("pairing").join(shared, "run").filter("doc_order > first_doc").select(*ROW_KEY, "first_doc").distinct()

    # One row for each id; written out, so that a much-copied document's partners can be split over tasks.
    sources = saved(lines.groupBy(F.col("doc_order").alias("first_doc")).agg(
        F.min_by("lines", "text_key").alias("earlier")), "first-holders")
    gone = pairs.join(sources, "first_doc").join(lines.dropDuplicates(ROW_KEY), ROW_KEY).select(
        *ROW_KEY, "first_doc", "earlier", "lines", "words"
    ).mapInArrow(_align(min_words), "doc_order long, text_key long, first_doc long, gone array<int>").filter(
        F.size("gone") > 0).groupBy(*ROW_KEY).agg(
        F.collect_list("gone").alias("gone"), F.sort_array(F.collect_set("first_doc")).alias("overlaps"))

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "text"]
    rows = docs.select(F.struct(*others).alias("document"), "text", *row_key())
    joined = rows.join(gone, ROW_KEY, "left").select("document", "text", "overlaps", "gone")
    cut = joined.mapInArrow(_cut, joined.drop("gone").schema.add("lines_removed", "long"))
    return cut.withColumn("overlaps", F.coalesce("overlaps", F.array().cast("array<long>")))


def deduplicate_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``docs`` without repeated blocks, and without documents of which nothing is left.

    Columns stay as they are, but ``n_chars``, where there is one, counts the
    new text.  Documents that had no text to begin with stay.
    """
    cut = remove_common_blocks(docs, min_words)
    left = cut.filter((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    columns = {c: F.col(f"document.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("lines_removed") > 0, size).otherwise(columns["n_chars"])
    return left.select(*(columns[c].alias(c) for c in docs.columns))


def line_dedup_report(spark, data_dir: str) -> DataFrame:
    """Every document's text after line deduplication, with what was removed and where it overlapped."""
    return remove_common_blocks(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "document.doc_id", "text", "lines_removed", "overlaps")
