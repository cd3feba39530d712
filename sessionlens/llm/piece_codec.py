"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

A text is normalised and cut into segments that no vocabulary piece spans.
Within a segment, all adjacent pairs of symbols that form a piece wait in an
agenda ordered by score, then by place.  The best pair is merged, its new
neighbours join the agenda, and so on until no pair is left.  Segments met
before are looked up.  What is no piece in the end is written as bytes.

Segments that an Arrow batch brings up for the first time, and all decoded
texts, are also worked out by the sentencepiece library, and each row says
whether both agree.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from sentencepiece import SentencePieceProcessor

from sessionlens.llm.text_arrays import small_slices
from sessionlens.llm.token_ids import tokenizer_path

#: Segments that a Python worker remembers, and the longest of them; it starts afresh beyond that number.
MAX_SEGMENTS, MAX_REMEMBERED = 800_000, 64
#: Segments of more characters keep their agenda in a heap.
SHORT = 100
_SPACE = "▁"

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


def segment_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Matches the longest stretches that pieces can reach across.

    Characters that stand side by side in a piece belong to one class, so no
    piece spans a change of class.  Spaces lead a segment, unless some piece has
    one behind another character.
    """
    pieces = list(pieces)
    leads = not any(_SPACE in p.lstrip(_SPACE) for p in pieces)
    group: dict[str, set[str]] = {}
    for p in pieces:
        word = p.lstrip(_SPACE) if leads else p
        for a, b in zip(word, word[1:]):
            small, large = sorted((group.get(a, {a}), group.get(b, {b})), key=len)
            large |= small
            group.update(dict.fromkeys(small | {a, b}, large))
    classes = {id(g): "".join(map(re.escape, sorted(g))) for g in group.values()}
    kinds = "|".join([f"[{c}]+" for c in classes.values()] + ["."])
    return re.compile(f"{_SPACE}*(?:{kinds})" if leads else kinds, re.DOTALL)


class PieceCodec:
    """Encodes and decodes with one vocabulary, which must have pieces for all bytes."""

    def __init__(self, path: str):
        self.library = sp = SentencePieceProcessor(model_file=path)
        ids = range(sp.get_piece_size())
        names = [sp.id_to_piece(i) for i in ids]
        self.bytes = {int(names[i][3:5], 16): i for i in ids if sp.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        normal = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.pieces = {names[i]: i for i in normal}
        self.costs = {names[i]: -sp.get_score(i) for i in normal}
        self.segments = segment_pattern(self.pieces)
        self.surfaces = [b"" if sp.is_control(i) else " ⁇ ".encode() if sp.is_unknown(i) else
                         bytes([int(names[i][3:5], 16)]) if sp.is_byte(i) else names[i].replace(_SPACE, " ").encode() for i in ids]
        self.leading = {i for i in normal if names[i].startswith(_SPACE)}
        self.n_break = len(sp.encode("\n"))
        self.known: dict[str, bytes] = {}

    def merge(self, segment: str) -> bytes:
        """Ids of one segment, by merging its best pair again and again."""
        ids = array("i")
        for symbol in (self.merge_short if len(segment) <= SHORT else self.merge_long)(list(segment)):
            if symbol in self.pieces:
                ids.append(self.pieces[symbol])
            else:
                ids.extend([self.bytes[b] for b in symbol.encode()])
        return ids.tobytes()

    def merge_short(self, symbols: list[str]) -> list[str]:
        """The agenda is a list of costs in text order: the first of the lowest ones is next."""
        cost, never = self.costs.get, inf
        agenda = [cost(a + b, never) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < never:
            i = agenda.index(best)
            symbols[i] = pair = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(pair + symbols[i + 1], never)
            if i:
                agenda[i - 1] = cost(symbols[i - 1] + pair, never)
        return symbols

    def merge_long(self, symbols: list[str]) -> Iterable[str]:
        """The agenda is a heap, so that time grows little faster than the segment."""
        costs = self.costs
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        agenda = [(costs[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in costs]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            # Symbols of this pair may have been merged with others meanwhile.
            if j < 0 or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (right := pair + symbols[k]) in costs:
                    heappush(agenda, (costs[right], i, right))
            h = before[i]
            if h >= 0 and (left := symbols[h] + pair) in costs:
                heappush(agenda, (costs[left], h, left))
        return filter(None, symbols)

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Ids of each text as 32-bit integers, and whether the library gives the same for all its segments."""
        known = self.known
        if len(known) > MAX_SEGMENTS:
            known.clear()
        rows = [self.segments.findall(self.library.normalize(text)) for text in texts]
        new = list(set().union(*rows).difference(known))
        known.update(zip(new, map(self.merge, new)))
        # The library puts a space before every text; a line break keeps it apart from the segment.
        theirs = self.library.encode(["\n" + segment for segment in new], num_threads=1)
        wrong = {segment for segment, ids in zip(new, theirs) if array("i", ids[self.n_break:]).tobytes() != known[segment]}
        ids = [b"".join([known[segment] for segment in row]) for row in rows]
        agree = [not wrong.intersection(row) for row in rows] if wrong else [True] * len(rows)
        for segment in new:
            # Wrong ones are checked again, and reported, wherever they come up.
            if len(segment) > MAX_REMEMBERED or segment in wrong:
                del known[segment]
        return ids, agree

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the space that encoding puts before a text is taken off, and bytes that form no character are replaced."""
        data = b"".join(map(self.surfaces.__getitem__, ids))
        first = next((i for i in ids if self.surfaces[i]), None)
        return data[first in self.leading:].decode("utf-8", "replace_each_byte")


@lru_cache(maxsize=4)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each worker process, kept between tasks."""
    return PieceCodec(path)


def _lists(rows: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def _rows(lists: pa.Array) -> list[list[int]]:
    """Lists of numbers, all converted at once; null ones are empty."""
    numbers, ends = lists.flatten().to_numpy().tolist(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return [numbers[a:b] for a, b in zip([0, *ends], ends)]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``ids_agree`` for every row of ``docs`` (``doc_id``, ``text``; other columns don't matter).

    ``model`` is the path of a vocabulary file that all executors can read.
    Begin and end ids are not added.  A null text counts as empty and has no
    ids; repeated rows are encoded like any others.  ``ids_agree`` says whether
    the library gives the same ids for each segment of the text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in small_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, agree = codec.encode(texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(ids), pa.array(agree, pa.bool_())], ["doc_id", "ids", "ids_agree"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>, ids_agree boolean")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` of ``ids``, and ``text_agrees``: whether the library gives the same text.

    Null ids give an empty text.  Other columns stay; earlier ones of those two names are replaced.
    """
    encoded = encoded.drop("text", "text_agrees")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in small_slices(batches, "ids"):
            rows = _rows(batch.column("ids"))
            texts = [codec.decode(r) for r in rows]
            agree = [a == codec.library.decode(r) for a, r in zip(texts, rows)]
            yield batch.append_column("text", pa.array(texts, pa.string())).append_column("text_agrees", pa.array(agree, pa.bool_()))
    schema = T.StructType(encoded.schema.fields + [T.StructField("text", T.StringType()), T.StructField("text_agrees", T.BooleanType())])
    return encoded.mapInArrow(decode, schema)


def piece_codec_report(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids of every document, and of the text that they give back."""
    model = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return decode_pieces(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("text")).alias("decoded_sha256"), (F.col("ids_agree") & F.col("text_agrees")).alias("library_agrees"))
