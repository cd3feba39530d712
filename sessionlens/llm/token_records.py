"""Token ids as files of length-delimited binary records, with an index for shuffled reads.

A record is framed as

    length of the data (8 bytes) | masked checksum of these 8 bytes (4) | data | masked checksum of the data (4)

and its data is the document id (8 bytes), a byte that says whether there is
one, the bytes per token id (2 or 4), and the ids.  All numbers are
little-endian.  Checksums are CRC-32, rotated right by 15 bits plus a
constant, so that a checksum of data that holds checksums stays sound.  Beside
each file ``x.records`` lies ``x.index``: where each record starts, and where the last
one ends.

Documents are written in ascending order of their ids, over many files.  Each
task writes under a new name, and the manifest lists only the files of tasks
that ended well, so lost executors and repeated tasks leave no trace in it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from sessionlens.llm.documents import saved
from sessionlens.llm.text_arrays import small_slices
from sessionlens.llm.token_ids import tokenizer_path, word_encoder
from sessionlens.session import new_run_dir

END_ID = 1
_LENGTH, _HEAD = struct.Struct("<QI"), struct.Struct("<qBB")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = len(data).to_bytes(8, "little")
    return length + masked_checksum(length).to_bytes(4, "little") + data + masked_checksum(data).to_bytes(4, "little")


def read_frame(stream) -> bytes | None:
    """Data of the next record, or None at the end; raises ValueError if a checksum is wrong or bytes are missing."""
    head = stream.read(_LENGTH.size)
    if not head:
        return None
    if len(head) < _LENGTH.size or masked_checksum(head[:8]) != _LENGTH.unpack(head)[1]:
        raise ValueError("damaged record length")
    size = _LENGTH.unpack(head)[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or masked_checksum(body[:size]) != int.from_bytes(body[size:], "little"):
        raise ValueError("damaged record")
    return body[:size]


def pack_ids(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return _HEAD.pack(doc_id or 0, doc_id is not None, width) + ids.astype(f"<u{width}").tobytes()


def unpack_ids(data: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, known, width = _HEAD.unpack_from(data)
    return doc_id if known else None, np.frombuffer(data, f"<u{width}", offset=_HEAD.size).astype("<u4")


def file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write(folder: str, tokenizer: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), word_encoder(tokenizer)
        store, path = file_system(folder)
        name = f"{part:06d}-{uuid.uuid4().hex}"
        offsets, n_ids = [0], 0
        with store.open_output_stream(f"{path}/{name}.records") as out:
            for batch in small_slices(batches):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts)):
                    ids = np.append(np.frombuffer(ids, "<u4"), np.uint32(END_ID))
                    record = frame(pack_ids(doc_id, ids))
                    out.write(record)
                    offsets.append(offsets[-1] + len(record))
                    n_ids += len(ids)
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(np.array(offsets, "<u8").tobytes())
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "file": [name], "n_records": [len(offsets) - 1], "n_ids": [n_ids]})
    return write


def write_token_records(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Encode every text, append the end id, and write records in ascending order of ``doc_id``.

    ``folder`` must exist and be shared by all executors.  Null texts count as
    empty, and rows without an id come first.  Returns the manifest: ``part``,
    ``file`` (without its ending), ``n_records``, ``n_ids`` and ``first_id``
    (how many ids the files before it hold).
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    files = saved(ordered.mapInArrow(_write(folder, tokenizer), "part long, file string, n_records long, n_ids long"), "manifest")
    # One row for each file, so a single running sum is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for file in (row for batch in batches for row in batch.to_pylist()):
            start, rows, size = file["first_id"], [], 0
            with store.open_input_stream(f"{path}/{file['file']}.records") as stream:
                while (data := read_frame(stream)) is not None:
                    doc_id, ids = unpack_ids(data)
                    rows.append((doc_id, start, len(ids), ids.tobytes()))
                    start, size = start + len(ids), size + len(data)
                    if size > 4 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)
    return read


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], list(kinds))


def read_token_records(manifest: DataFrame, folder: str) -> DataFrame:
    """Documents of all files: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    files = manifest.select("part", "file", "first_id")
    return files.repartitionByRange(max(1, files.count()), "part").mapInArrow(
        _read(folder), "doc_id long, start long, n_tokens long, ids binary")


def read_record(folder: str, file: str, number: int) -> tuple[int | None, np.ndarray]:
    """One record by its number in a file, found through the index."""
    store, path = file_system(folder)
    with store.open_input_file(f"{path}/{file}.index") as index:
        index.seek(8 * number)
        offset = int.from_bytes(index.read(8), "little")
    with store.open_input_file(f"{path}/{file}.records") as records:
        records.seek(offset)
        return unpack_ids(read_frame(records))


def token_records_report(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records, read the files back, and digest what they hold."""
    folder = new_run_dir(spark, "token-records")
    store, path = file_system(folder)
    store.create_dir(path)
    manifest = write_token_records(
        spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return read_token_records(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
