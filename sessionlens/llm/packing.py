"""Packs tokenised documents into training sequences of several context sizes.

Every document is cut into whole windows of the largest size, and what remains
is routed to the tier (context size) that just holds it.  Tiers are packed
from the longest down: a remainder opens a window of its tier, and the gap is
filled from shorter tiers, cutting the last piece to fit.  Only the end of a
partition can leave a window open; it is cut into smaller tiers, so that less
than one window of the smallest is padded.

Each task packs its own partition of the documents as it reads them, a few
million tokens at a time, and nothing is shuffled.  Afterwards, the sequences of
one tier are numbered across all partitions and gathered into steps of the same
number of tokens, so that every training step costs the same: in the whole
output, only the last step of a tier may be short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from sessionlens.llm.documents import saved
from sessionlens.llm.text_arrays import small_slices
from sessionlens.llm.token_ids import tokenizer_path, word_encoder

END_ID = 1
TIERS = (2048, 1024, 512, 256, 128)
STEP_TOKENS = 65_536
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("tier", pa.int64()), ("part", pa.int64()), ("nth", pa.int64())])


class Packer:
    """Packs pieces (document, start, length) of any length into windows.

    ``windows`` takes what has been added and gives full windows as (tier,
    pieces); the last, open one is kept for later, or cut up at the end.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.pools: dict[int, list[tuple]] = {t: [] for t in tiers}

    def add(self, doc, start: int, length: int) -> None:
        """Route a piece of up to the largest size to the smallest tier that holds it."""
        if length:
            self.pools[min(t for t in self.tiers if t >= length)].append((doc, start, length))

    def windows(self, end: bool = False) -> Iterator[tuple[int, list[tuple]]]:
        for i, tier in enumerate(self.tiers):
            while self.pools[tier]:
                window, gap = [self.pools[tier].pop()], tier
                gap -= window[0][2]
                # Shorter tiers fill the gap; the window's own tier does where they are empty.
                for pool in (*self.tiers[i + 1:], tier):
                    while gap and self.pools[pool]:
                        doc, start, length = self.pools[pool].pop()
                        used = min(gap, length)
                        window.append((doc, start, used))
                        self.add(doc, start + used, length - used)
                        gap -= used
                if not gap:
                    yield tier, window
                elif end:
                    yield from self._cut(window)
                else:
                    for piece in window:
                        self.add(*piece)
                    return

    def _cut(self, window: list[tuple]) -> Iterator[tuple[int, list[tuple]]]:
        """Full windows of ever smaller tiers, then one that needs padding."""
        left = sum(length for *_, length in window)
        while left:
            tier = next((t for t in self.tiers if t <= left), self.tiers[-1])
            part, size = [], min(tier, left)
            left -= size
            while size:
                doc, start, length = window.pop(0)
                used = min(size, length)
                part.append((doc, start, used))
                if used < length:
                    window.insert(0, (doc, start + used, length - used))
                size -= used
            yield tier, part


def _pack(tokenizer: str, tiers: tuple[int, ...]):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(tokenizer), Packer(tiers)
        part = TaskContext.get().partitionId()
        sequence, of_tier = part << 32, dict.fromkeys(tiers, 0)

        def rows(end: bool) -> Iterator[tuple]:
            nonlocal sequence
            for tier, window in packer.windows(end):
                offset = 0
                for (doc_id, data), start, length in window:
                    yield (doc_id, start, length, data[4 * start:4 * (start + length)], len(data) // 4, sequence, offset,
                           tier, part, of_tier[tier])
                    offset += length
                sequence += 1
                of_tier[tier] += 1

        def batch(end: bool) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*rows(end)))
            if columns:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)

        for own in small_slices(batches):
            texts = [t or "" for t in own.column("text").to_pylist()]
            for doc_id, ids in zip(own.column("doc_id").to_pylist(), encoder.encode(texts)):
                data = ids + END_ID.to_bytes(4, "little")
                for start in range(0, len(data) // 4, tiers[0]):
                    packer.add((doc_id, data), start, min(tiers[0], len(data) // 4 - start))
            yield from batch(False)
        yield from batch(True)
    return pack


def pack_documents(docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Sequences for training, one row per piece of a document.

    ``docs`` needs ``doc_id`` and ``text`` and should come from stored tables,
    so that a repeated task packs the same rows again.  A null text counts as
    empty; every document ends with an end id.  Returns ``doc_id``, ``start``
    and ``length`` (the piece's place among the document's ids), ``ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``,
    ``offset`` (the piece's place in its sequence), ``tier`` (the sequence's
    size) and ``step_id`` (sequences to train on together).
    """
    packed = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack(tokenizer, tiers), "doc_id long, start long, length long, ids binary, doc_tokens long,"
                                 " sequence_id long, offset long, tier long, part long, nth long"), "packed")
    # Sequences of each tier in earlier partitions, and steps of longer tiers.
    counts = packed.groupBy("tier", "part").agg((F.max("nth") + 1).alias("n"))
    earlier = Window.partitionBy("tier").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select("tier", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_step = F.greatest(F.lit(1), F.expr(f"{step_tokens} div tier"))
    steps = counts.groupBy("tier").agg(F.ceil(F.sum("n") / in_step).alias("steps")).select(
        "tier", F.coalesce(F.sum("steps").over(Window.orderBy(F.desc("tier")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    step = F.col("first") + F.floor((F.col("before") + F.col("nth")) / in_step)
    # One row for each tier and partition: sent to the pieces, so that these stay where they are.
    return packed.join(F.broadcast(places.join(steps, "tier")), ["tier", "part"]).select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "tier", step.cast("long").alias("step_id"))


def packing_report(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document is packed, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
