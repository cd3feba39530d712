"""Words, lines and their hashes for whole Arrow batches of texts, as NumPy arrays.

The texts of a batch lie in one byte buffer.  Words are runs of bytes other
than ASCII white space, lines are what newlines separate, and the hash of any
stretch of bytes or words comes from running sums, so that no Python code runs
per word.  Hashes have 64 bits: two different pieces agree by chance about
once in 10^19 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tables and powers wrap around at 64 bits on purpose.
_BASE = 0x9E3779B97F4A7C15
_MAX_SLICE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class _Powers:
    """Powers of an odd base and of its inverse, extended as longer inputs come."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)])
                for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


_powers = _Powers(_BASE)


class StretchHash:
    """Hashes of stretches ``[start, end)`` of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        up, self.down = _powers.upto(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + length * np.uint64(0xD6E8FEB86659FD93))


class TextBatch:
    """The texts of an Arrow string column; null texts are empty.

    ``offsets`` holds the byte range of each text, ``word_start`` and
    ``word_end`` those of each word, and ``first_word`` the range of words of
    each text.
    """

    def __init__(self, column: pa.Array):
        if column.null_count:
            column = column.fill_null("")
        large = pa.types.is_large_string(column.type)
        _, offsets, data = column.buffers()
        self.size = len(column)
        if self.size and offsets is not None:
            every = np.frombuffer(offsets, np.int64 if large else np.int32)
            offsets = every[column.offset:column.offset + self.size + 1].astype(np.int64)
        else:
            offsets = np.zeros(self.size + 1, np.int64)
        self.data = (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None
                     else np.zeros(0, np.uint8))
        self.offsets = offsets - offsets[0]
        n = len(self.data)
        self.inside = ~SPACE[self.data]
        first, last = self.inside.copy(), self.inside.copy()
        first[1:] &= ~self.inside[:-1]
        last[:-1] &= ~self.inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        starts, ends = self.offsets[:-1][full], self.offsets[1:][full] - 1
        if n:
            first[starts], last[ends] = self.inside[starts], self.inside[ends]
        self.word_start, self.word_end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.first_word = np.searchsorted(self.word_start, self.offsets)
        self.n_words = np.diff(self.first_word)

    def byte_hash(self) -> StretchHash:
        return StretchHash(_BYTE_CODES[self.data])

    def word_hashes(self, bytes_hash: StretchHash | None = None) -> np.ndarray:
        return (bytes_hash or self.byte_hash()).of(self.word_start, self.word_end)

    def word_texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.size), self.n_words)

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte ranges of all lines and the text of each; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        text = np.searchsorted(self.offsets, breaks, side="right") - 1
        start = np.concatenate([self.offsets[:-1], breaks + 1])
        end = np.concatenate([breaks, self.offsets[1:]])
        of_start = np.concatenate([np.arange(self.size), text])
        of_end = np.concatenate([text, np.arange(self.size)])
        by_start, by_end = np.lexsort((start, of_start)), np.lexsort((end, of_end))
        return start[by_start], end[by_end], of_start[by_start]

    def windows(self, length: int) -> np.ndarray:
        """First words of all windows of ``length`` words that lie within one text."""
        last = np.repeat(self.first_word[1:], self.n_words) - length
        at = np.arange(len(self.word_start))
        return at[at <= last]


def small_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts (or lists of ids) of one slice take about half a megabyte, or are one long text."""
    for batch in batches:
        texts = batch.column(column)
        if not len(texts):
            continue
        lengths = pc.list_value_length(texts) if pa.types.is_list(texts.type) else pc.binary_length(texts)
        sizes = np.array(lengths.fill_null(0), np.int64)
        part = np.cumsum(sizes) // _MAX_SLICE_BYTES
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def repeats_earlier(keys: np.ndarray) -> np.ndarray:
    """Which keys equal one that stands before them."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return out


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
