"""Token ids as length-delimited binary records with an index for shuffled reads.

A record is framed as

    length of the data (8 bytes) | masked checksum of those 8 bytes (4) | data | masked checksum of the data (4)

and its data is the document id (8 bytes, signed) followed by the token ids, each in 2 bytes for vocabularies
of up to 65,536 ids and in 4 otherwise. Numbers are little-endian. Checksums are CRC-32, rotated and shifted
by a constant so that a checksum stored inside data doesn't check itself. Beside ``part-00000.ids`` lies
``part-00000.index``: 8 bytes with the position of each record, so any record is read with one seek.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.llm.files import open_file, write_file
from civicspark.llm.tokens import word_encoder
from civicspark.session import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MASK = 0xA282EAD8
NO_ID = -(1 << 63)  # stands for a missing document id
ROWS_OUT = 5_000


class DamagedRecord(ValueError):
    """A record whose length or data does not match its checksum."""


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(length)), data, struct.pack("<I", masked(data))))


def read_record(stream) -> bytes | None:
    """The data of the record at the stream's position; None at the end of the file."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise DamagedRecord("the length of a record is damaged")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or masked(body[:size]) != struct.unpack("<I", body[size:])[0]:
        raise DamagedRecord("the data of a record is damaged")
    return body[:size]


def read_at(folder: str, part: str, records: list[int]) -> list[bytes]:
    """Data of the records with these numbers in one file, through its index."""
    with open_file(folder, f"{part}.index") as index, open_file(folder, f"{part}.ids") as ids:
        found = []
        for record in records:
            index.seek(8 * record)
            ids.seek(struct.unpack("<Q", index.read(8))[0])
            found.append(read_record(ids))
        return found


def _write(folder: str, path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, positions, at, tokens = word_encoder(path), [], 0, 0

        def framed():
            nonlocal at, tokens
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = np.append(encoder.encode(text.as_py() or ""), encoder.width.type(end_id))
                    record = frame(struct.pack("<q", NO_ID if doc_id is None else doc_id) + ids.tobytes())
                    positions.append(at)
                    at, tokens = at + len(record), tokens + len(ids)
                    yield record

        number = TaskContext.get().partitionId()
        part = f"part-{number:05d}"
        write_file(folder, f"{part}.ids", framed())
        write_file(folder, f"{part}.index", [np.array(positions, "<u8").tobytes()])
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part]), pa.array([len(positions)]), pa.array([tokens]), pa.array([encoder.width.itemsize])],
                                         names=["number", "part", "records", "tokens", "width"])

    return write


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every document and write the record files in ascending ``doc_id`` order over all files.

    Returns one row per file, in order: ``part``, ``records``, ``tokens``, ``width`` (bytes of an id) and ``start``, the ids
    in all files before it.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(_write(folder, tokenizer, end_id), "number long, part string, records long, tokens long, width long").collect()
    rows, start = [], 0
    for f in sorted(files):
        rows.append((f.part, f.records, f.tokens, f.width, start))
        start += f.tokens
    return docs.sparkSession.createDataFrame(rows, "part string, records long, tokens long, width long, start long")


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
        for file in (row for batch in batches for row in batch.to_pylist()):
            start, rows = file["start"], []
            with open_file(folder, f"{file['part']}.ids") as stream:
                while (data := read_record(stream)) is not None:
                    doc_id = struct.unpack("<q", data[:8])[0]
                    ids = np.frombuffer(data, f"<u{file['width']}", offset=8)
                    rows.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                    if len(rows) == ROWS_OUT:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    return read


def read_records(files: DataFrame, folder: str) -> DataFrame:
    """Read record files back, checking every checksum.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as
    little-endian 32-bit numbers.
    """
    spread = files.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(_read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_to_records(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the ids of all documents as record files and return what reading them back gives.

    The folder defaults to a new one in the shared checkpoint folder. A null or empty text is written as the end id
    alone. Rows without ``doc_id`` come first. Repeated rows are written each. An empty table gives no rows.
    """
    folder = folder or Scratch(docs.sparkSession, "token-records").base
    return read_records(write_records(docs, folder, tokenizer, end_id), folder)
