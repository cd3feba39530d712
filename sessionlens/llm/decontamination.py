"""Finds benchmark items that leaked into documents.

Words are compared in lower case and without punctuation.

1. **Windows.** Documents are cut into overlapping windows whose sizes follow
   the items'.  An item is looked for by windows of about its own size (two
   thirds of its length or more, up to 192 words), and by short ones of under
   half of it, which start so densely that every similar copy has one without a
   change.  The item itself is cut into all its windows of either size.
2. **Fingerprints.** Each window gets a SimHash of 64 bits.  Fingerprints are
   filed under each of four blocks of 16 bits.  Two that differ in at most
   three bits agree in a whole block, so looking up the four blocks finds all
   fingerprints within that distance.  Long windows often stay within it when
   a word changes; short ones find the copies where they don't.
3. **Verification.** A hit says where the item would start.  The item and the
   document's words from there on are compared by their five-word shingles,
   counted with their repeats, and matches of 0.8 or more are reported.

The benchmark is the fixed side of the search.  It goes to the tasks in blocks
of bounded size, and each block is matched in one pass over the documents,
which are neither shuffled nor paired with each other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from sessionlens.llm.documents import ROW_KEY, keyed_rows, keyed_texts, saved
from sessionlens.llm.text_arrays import StretchHash, TextBatch, small_slices

SHINGLE = 5
MAX_BITS = 3
#: Items and characters that one pass over the documents looks for.
BLOCK_ITEMS, BLOCK_CHARS = 5_000, 4_000_000
_SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192)
# Windows of an item's own size come in finer steps.
_ITEM_SIZES = (*_SIZES, 20, 28, 40, 56, 80, 112, 160)
_BLOCK_SHIFTS = (0, 16, 32, 48)


def _step(size: int) -> int:
    return max(1, size // 4)


def unchanged_words(n_words: int, least: float) -> int:
    """Words that stand together unchanged, at least, in a copy of an item with this similarity."""
    shingles = n_words - min(SHINGLE, n_words) + 1
    lost = int(shingles * (1 - least) / (1 + least) + 1e-9)
    # A changed word between two unchanged stretches costs SHINGLE shingles, an added one costs one less.
    stretches = lost // (SHINGLE - 1) + 1
    return -(-(shingles - lost) // stretches) + min(SHINGLE, n_words) - 1


def item_size(n_words: int) -> int:
    """The largest window of which any copy of an item holds a whole one."""
    return max((s for s in _ITEM_SIZES if s + _step(s) - 1 <= n_words), default=1)


def window_size(n_words: int, least: float) -> int:
    """The largest window of which any half of an item, and the unchanged words of any similar copy, hold a whole one."""
    room = min(n_words // 2, unchanged_words(n_words, least))
    return max((s for s in _SIZES if s + _step(s) - 1 <= room), default=1)


class _PlainWords:
    """Texts in lower case without punctuation, and where their words stood before."""

    def __init__(self, column: pa.Array):
        self.marked = pc.replace_substring_regex(pc.utf8_lower(column), r"\pP+", "\x01")
        self.texts = TextBatch(pc.replace_substring(self.marked, "\x01", ""))

    def places(self) -> np.ndarray:
        """Place of each word among all words of its text, with those that are punctuation only."""
        before = TextBatch(self.marked)
        letters = np.r_[0, np.cumsum(before.inside & (before.data != 1))]
        full = letters[before.word_end] > letters[before.word_start]
        return (np.arange(len(full)) - np.repeat(before.first_word[:-1], before.n_words))[full]


class _BitCounts:
    """SimHashes of windows of words from running counts of each hash bit.

    Eight counts share an integer.  They overflow into each other, but the
    difference of two such integers is right for windows of up to 255 words.
    """

    def __init__(self, codes: np.ndarray):
        bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1).view(np.uint64)
        self.counts = np.zeros((len(codes) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self.counts[1:])

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        ones = (self.counts[starts + size] - self.counts[starts]).view(np.uint8)
        return np.packbits(ones > size // 2, axis=1).view(np.uint64).ravel()


class _HammingIndex:
    """Fingerprints filed under each block of their bits."""

    def __init__(self, prints: np.ndarray):
        self.prints, self.files = prints, []
        for shift in _BLOCK_SHIFTS:
            block = self._block(prints, shift)
            order = np.argsort(block, kind="stable")
            self.files.append((shift, order, np.searchsorted(block[order], np.arange((1 << 16) + 1))))

    @staticmethod
    def _block(prints: np.ndarray, shift: int) -> np.ndarray:
        return ((prints >> np.uint64(shift)) & np.uint64(0xFFFF)).astype(np.int64)

    def within(self, queries: np.ndarray, bits: int) -> np.ndarray:
        """Pairs (query, entry) that differ in at most ``bits`` bits, as two columns."""
        found = [np.zeros((0, 2), np.int64)]
        for shift, order, starts in self.files:
            block = self._block(queries, shift)
            counts = starts[block + 1] - starts[block]
            for part in np.array_split(np.flatnonzero(counts), counts.sum() // 4_000_000 + 1):
                query = np.repeat(part, counts[part])
                rank = np.arange(len(query)) - np.repeat(np.cumsum(counts[part]) - counts[part], counts[part])
                entry = order[starts[block[query]] + rank]
                near = np.bitwise_count(queries[query] ^ self.prints[entry]) <= bits
                found.append(np.stack([query[near], entry[near]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _shingles(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a sequence of words, and how often each occurs."""
    size = min(SHINGLE, len(codes))
    starts = np.arange(len(codes) - size + 1)
    return np.unique(StretchHash(codes).of(starts, starts + size), return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Jaccard similarity of two bags of shingles."""
    _, of_a, of_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][of_a], b[1][of_b]).sum()
    return float(common / (a[1].sum() + b[1].sum() - common))


class _Items:
    """A block of benchmark items, indexed by window size."""

    def __init__(self, items: list[tuple[int, str]], least: float):
        texts = _PlainWords(pa.array([t for _, t in items], pa.string())).texts
        codes = texts.word_hashes()
        self.ids = [i for i, _ in items]
        self.words = [codes[a:b] for a, b in zip(texts.first_word[:-1], texts.first_word[1:])]
        self.shingles = [_shingles(w) if len(w) else None for w in self.words]
        by_size = defaultdict(list)
        for i, words in enumerate(self.words):
            if len(words):
                for size in {item_size(len(words)), window_size(len(words), least)}:
                    by_size[size].append(i)
        self.sizes = []
        for size, members in by_size.items():
            prints, item, offset = [], [], []
            for i in members:
                starts = np.arange(len(self.words[i]) - size + 1)
                prints.append(_BitCounts(self.words[i]).fingerprints(starts, size))
                item.append(np.full(len(starts), i))
                offset.append(starts)
            self.sizes.append((size, _HammingIndex(np.concatenate(prints)), np.concatenate(item), np.concatenate(offset)))

    def candidates(self, texts: TextBatch, codes: np.ndarray) -> np.ndarray:
        """Distinct (text, item, first word of the would-be copy)."""
        counts, found = _BitCounts(codes), [np.zeros((0, 3), np.int64)]
        text = np.repeat(np.arange(texts.size), texts.n_words)
        place = np.arange(len(text)) - texts.first_word[text]
        left = texts.n_words[text] - place
        for size, index, item, offset in self.sizes:
            starts = np.flatnonzero((place % _step(size) == 0) & (left >= size))
            query, entry = index.within(counts.fingerprints(starts, size), MAX_BITS).T
            found.append(np.stack([text[starts[query]], item[entry], starts[query] - offset[entry]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _search(items: list[tuple[int, str]], least: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Items(items, least)
        for batch in small_slices(batches):
            plain = _PlainWords(batch.column("text"))
            texts = plain.texts
            if not len(texts.word_start):
                continue
            codes, best = texts.word_hashes(), {}
            for text, item, start in index.candidates(texts, codes).tolist():
                low = max(start, texts.first_word[text])
                high = min(start + len(index.words[item]), texts.first_word[text + 1])
                score = similarity(index.shingles[item], _shingles(codes[low:high]))
                if score >= max(least, best.get((text, item), (0,))[0] + 1e-12):
                    best[text, item] = score, low, high - 1
            if best:
                score, first, last = map(np.array, zip(*best.values()))
                places = plain.places()
                rows = batch.drop_columns(["text"]).take(pa.array([text for text, _ in best]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([index.ids[i] for _, i in best], pa.int64()), *map(pa.array, (score, places[first], places[last] - places[first] + 1))],
                    [*rows.schema.names, "item_id", "similarity", "first_word", "n_words"])
    return search


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Distinct items with a text, in blocks of bounded size."""
    block, chars = [], 0
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.col("text").isNotNull()).distinct()
    for item in items.toLocalIterator():
        if block and (len(block) >= BLOCK_ITEMS or chars + len(item.text) > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(tuple(item))
        chars += len(item.text)
    yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``.  Returns ``doc_id``, the row's key, ``item_id``, ``similarity``
    (of the best place), ``first_word`` and ``n_words`` (where it lies in the
    document).  Null and empty texts match nothing on either side.  Items of
    under five words must occur as a whole.
    """
    texts = keyed_texts(docs).select("doc_id", *ROW_KEY, "text")
    kind = "doc_id long, doc_order long, text_key long, item_id long, similarity double, first_word long, n_words long"
    found = None
    for block in item_blocks(benchmark):
        part = saved(texts.mapInArrow(_search(block, least), kind), "leaks")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Documents without a leaked benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, least).select(*ROW_KEY).distinct()
    return keyed_rows(docs).join(leaks, ROW_KEY, "left_anti").select("row.*")


def leaks_report(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    leaks = find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return leaks.drop(*ROW_KEY)
