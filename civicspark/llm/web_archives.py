"""Conversion of legacy ARC web archives to WARC, with repeated payloads stored once.

An ARC file opens with a record that states the format's version and names the fields of all header lines. Records
are read by those names and by their declared lengths. ARC has no record ids, types or digests, so they are made:
the id from the file's name and the record's place, the same on every run; the type from the content; digests from
the bytes. Of records with equal payloads one becomes the response, and the others become revisits that refer to it
and keep their own HTTP headers only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import sys
import uuid
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.files import open_file, write_file
from civicspark.session import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_OUT = 50_000
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
LISTED = pa.schema([("archive", pa.string()), ("position", pa.int64()), ("number", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])


class DamagedArchive(ValueError):
    """An archive whose header lines or lengths don't fit its content."""


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as WARC files state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def records_of(name: str, stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header fields, content) of every record after the opening one, read one at a time.

    ``stream`` is a seekable archive, compressed or not; positions count uncompressed bytes.
    """
    compressed = stream.read(2) == b"\x1f\x8b"
    stream.seek(0)
    data = gzip.GzipFile(fileobj=stream) if compressed else io.BufferedReader(stream)
    fields, at = [], 0
    while line := data.readline():
        start, at = at, at + len(line)
        if not line.strip(b"\r\n"):
            continue
        # before the fields are named, the last value is the length in every version; urls may hold blanks
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", max(len(fields), 2) - 1)
        valid = line.endswith(b"\n") and len(values) >= max(len(fields), 2) and values[-1].isdigit()
        content = data.read(int(values[-1])) if valid else b""
        if not valid or len(content) < int(values[-1]):
            raise DamagedArchive(f"{name}: no valid record header at byte {start}")
        at += len(content)
        if fields:
            yield start, dict(zip(fields, values)), content
            continue
        described = content.decode("utf-8", "replace").splitlines()
        if not line.startswith(b"filedesc:") or len(described) < 2 or described[0].split(" ")[0] not in ("1", "2"):
            raise DamagedArchive(f"{name}: the first record doesn't describe the file")
        fields = [f.lower() for f in described[1].split(" ")]


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the blank line that ends them, and the payload. Other content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, blank, payload = content.partition(b"\r\n\r\n")
    return head + blank, payload


def warc_date(stamp: str) -> str:
    """An archive date of 14 or fewer digits as an ISO time; missing parts are the earliest possible."""
    full = stamp + "00000101000000"[len(stamp):]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def _list(folder: str, number_header: str):
    wanted = re.compile(rb"^" + re.escape(number_header.encode()) + rb":\s*(-?\d+)\s*$", re.I | re.M)

    def entries(archive: str) -> Iterator[tuple]:
        with open_file(folder, archive) as stream:
            for position, _, content in records_of(archive, stream):
                head, payload = http_parts(content)
                number = wanted.search(head)
                yield archive, position, int(number[1]) if number else None, digest(payload), len(payload)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for archive in batch.column("archive").to_pylist() for row in entries(archive))
        while some := list(islice(rows, ROWS_OUT)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), LISTED)], schema=LISTED)

    return listed


def list_records(spark: SparkSession, folder: str, number_header: str = "X-Record-Number") -> DataFrame:
    """Every record of all ARC files in a folder: its archive, position, and the digest and size of its payload.

    ``number`` is the value of the HTTP header ``number_header``, null without one. Archives are about 100 MB by
    convention; each is read by one task, record by record.
    """
    # Only names are asked for, so Spark deals out the files by size and leaves their content to the tasks.
    names = spark.read.format("binaryFile").load(folder).select(F.element_at(F.split("path", "/"), -1).alias("archive"))
    return names.mapInArrow(_list(folder, number_header), "archive string, position long, number long, payload_digest string, payload_bytes long")


def choose_responses(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Listed records with ``of``, the record their payload is taken from: null for a response itself.

    Among equal payloads of at least ``least_bytes`` bytes the response is the record with the largest number, then the last archive
    and position. Smaller payloads are all responses.
    """
    key = F.struct("number", "archive", "position")  # a missing number comes before all others
    best = records.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.max(key).alias("best"), F.count("*").alias("copies"))
    repeated = best.filter("copies > 1").drop("copies")
    return records.join(repeated, "payload_digest", "left").withColumn("of", F.when(F.col("best") != key, F.col("best"))).drop("best")


def plain_value(value: object) -> str:
    """A header value with its control characters percent-encoded, as a line break would end the header."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))


def _record_id(archive: str, position: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def _warc(fields: dict[str, object], block: bytes) -> bytes:
    """One record, compressed by itself as readers expect."""
    lines = ["WARC/1.0", *(f"{name}: {plain_value(value)}" for name, value in fields.items() if value is not None), f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n", 5, mtime=0)


def _convert(arc_folder: str, warc_folder: str):
    def converted(archive: str, chosen: Iterator[dict]) -> Iterator[bytes]:
        with open_file(arc_folder, archive) as stream:
            for (position, line, content), r in zip(records_of(archive, stream), chosen, strict=True):
                head, payload = http_parts(content)
                of, block = r["of"], head if r["of"] else content
                yield _warc({
                    "WARC-Type": "revisit" if of else "response" if head else "resource", "WARC-Record-ID": _record_id(archive, position),
                    "WARC-Date": warc_date(line["archive-date"]), "WARC-Target-URI": line["url"], "WARC-IP-Address": line.get("ip-address"),
                    "WARC-Payload-Digest": f"sha1:{r['payload_digest']}", "WARC-Block-Digest": f"sha1:{digest(block)}", "WARC-Profile": IDENTICAL if of else None,
                    "WARC-Refers-To": _record_id(of["archive"], of["position"]) if of else None,
                    "Content-Type": "application/http; msgtype=response" if head else line.get("content-type"),
                    # fields of our own, which other readers skip
                    "X-Record-Number": r["number"], "X-Payload-Length": len(payload), "X-Refers-To-Number": of["number"] if of else None}, block)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, chosen in groupby((r for batch in batches for r in batch.to_pylist()), itemgetter("archive")):
            name = f"{archive}.warc.gz"
            write_file(warc_folder, name, converted(archive, chosen))
            yield pa.RecordBatch.from_arrays([pa.array([name])], names=["name"])

    return convert


def write_warc(records: DataFrame, arc_folder: str, warc_folder: str, least_bytes: int = 0) -> list[str]:
    """Write one WARC file for every archive of some listed records, and return the files' names.

    Only the records' places and digests are shuffled. The task that writes a file reads its archive again.
    """
    archives = records.select("archive").distinct().count()
    placed = choose_responses(records, least_bytes).repartition(max(1, archives), "archive").sortWithinPartitions("archive", "position")
    return sorted(r.name for r in placed.mapInArrow(_convert(arc_folder, warc_folder), "name string").collect())


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an open compressed WARC file."""
    with gzip.GzipFile(fileobj=stream) as data:
        while line := data.readline():
            if not line.startswith(b"WARC/"):
                raise DamagedArchive("a record doesn't start with its version")
            fields = {}
            while (line := data.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = data.read(int(fields["Content-Length"]))
            if data.read(4) != b"\r\n\r\n" or f"sha1:{digest(block)}" != fields["WARC-Block-Digest"]:
                raise DamagedArchive(f"{fields.get('WARC-Record-ID')}: the block is damaged")
            yield fields, block


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["number", "url", "record_type", "payload_bytes", "payload_digest", "refers_to"]
        for file in (n for batch in batches for n in batch.column("name").to_pylist()):
            rows = []
            with open_file(folder, file) as stream:
                for fields, block in warc_records(stream):
                    whole = fields["WARC-Type"] != "revisit"
                    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else block
                    if whole and f"sha1:{digest(payload)}" != fields["WARC-Payload-Digest"]:
                        raise DamagedArchive(f"{fields['WARC-Record-ID']}: the payload is damaged")
                    number, refers = (int(fields[n]) if n in fields else None for n in ("X-Record-Number", "X-Refers-To-Number"))
                    rows.append((number, fields["WARC-Target-URI"], fields["WARC-Type"], len(payload) if whole else int(fields["X-Payload-Length"]),
                                 fields["WARC-Payload-Digest"].removeprefix("sha1:"), refers))
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 6, kinds)], names=names)

    return read


def read_warc(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Records of WARC files, checked against their digests.

    Returns ``number``, ``url``, ``record_type``, ``payload_bytes`` and ``payload_digest`` (of the full payload, for revisits too) and ``refers_to``, the number
    of the record a revisit refers to.
    """
    files = spark.createDataFrame([(n,) for n in names], "name string").repartition(max(1, len(names)))
    return files.mapInArrow(_read(folder), "number long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long")


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Convert every ARC file of a folder and return what the WARC files hold, one row per record.

    The WARC folder defaults to a new one in the shared checkpoint folder. Empty payloads are equal to each other. A folder of
    archives without records gives an empty result.
    """
    warc_folder = warc_folder or Scratch(spark, "warc").base
    records = Scratch(spark, "archive-records").keep(list_records(spark, arc_folder))
    return read_warc(spark, warc_folder, write_warc(records, arc_folder, warc_folder, least_bytes))
