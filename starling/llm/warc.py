"""Web archives as seekable Zstandard bundles.

A bundle is a WARC file whose records are grouped into independent Zstandard
frames of about a megabyte, with a seek table in a skippable frame at the end.
Any Zstandard tool can unpack it whole; an index maps each record to its bundle,
frame and offset in the frame, so one record costs one frame to read.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.tables import read_table
from starling.session import fresh_path, materialize

#: Payloads from this size on are stored once; smaller ones cost less than a reference.
DEDUPE_BYTES = 1000
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20
#: Magic numbers and entry layout of the Zstandard seekable format.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")

INDEX = "record_id string, path string, frame int, at long, length long"
RECORD = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: packed and plain size of every frame."""
    body = b"".join(ENTRY.pack(*s) for s in sizes) + FOOTER.pack(len(sizes), 0, SEEKABLE)
    return ENTRY.pack(SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """``(offset, packed size)`` of every frame of an open bundle."""
    end = file.size()
    file.seek(end - FOOTER.size)
    n, _, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(end - FOOTER.size - n * ENTRY.size)
    frames, at = [], 0
    for packed, _ in ENTRY.iter_unpack(file.read(n * ENTRY.size)):
        frames.append((at, packed))
        at += packed
    return frames


def _header(value: str) -> str:
    """A header value on one line."""
    return "".join(c if c.isprintable() else " " for c in value)


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit that leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{_header(record_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append(f"WARC-Target-URI: {_header(url)}")
    if refers_to:
        lines.append(f"WARC-Refers-To: <urn:page:{_header(refers_to)}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple:
    """The fields of ``RECORD``.  A response's digest and size are taken from its payload, not from its header."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda v: v and v.removeprefix("<urn:page:").removesuffix(">")
    kind, payload = fields["WARC-Type"], None
    if kind == "response":
        payload, digest, size = body, hashlib.sha1(body).hexdigest(), len(body)
    else:
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        size = int(http.decode().rpartition("Content-Length: ")[2])
    return name(fields["WARC-Record-ID"]), kind, fields.get("WARC-Target-URI"), name(fields.get("WARC-Refers-To")), digest, size, payload


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it.  Spark's name for S3, ``s3a``, is understood."""
    try:
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
        raise ValueError(f"archives cannot be kept in {path}: {error}; use a local, file, hdfs, s3 or gs path") from error


class _Bundle:
    """A bundle being written under a name that no other task attempt uses."""

    def __init__(self, out_dir: str, level: int):
        system, root = file_system(out_dir)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path = posixpath.join(out_dir, name)
        self.file = system.open_output_stream(posixpath.join(root, name), compression=None)
        self.packer = zstandard.ZstdCompressor(level=level)
        self.sizes, self.open, self.rows, self.written = [], [], [], 0
        self.frame_bytes = 0

    def add(self, record_id: str, raw: bytes) -> None:
        self.rows.append((record_id, self.path, len(self.sizes), self.frame_bytes, len(raw)))
        self.open.append(raw)
        self.frame_bytes += len(raw)
        if self.frame_bytes >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.open:
            packed = self.packer.compress(b"".join(self.open))
            self.file.write(packed)
            self.sizes.append((len(packed), self.frame_bytes))
            self.written += self.frame_bytes
            self.open, self.frame_bytes = [], 0

    def close(self) -> pd.DataFrame:
        self.flush()
        self.file.write(seek_table(self.sizes))
        self.file.close()
        return pd.DataFrame(self.rows, columns=["record_id", "path", "frame", "at", "length"])


def write_archive(
    pages: DataFrame, out_dir: str, key: str = "page_id", date: str = "1970-01-01T00:00:00Z", level: int = 3
) -> DataFrame:
    """Write a record for each row of ``pages`` (``key``, ``url``, ``html``) and return the index.

    Of equal payloads of at least ``DEDUPE_BYTES``, the row with the largest key
    is stored and the others refer to it.  A null ``html`` is an empty payload,
    a null key the record ``none``, a null ``url`` leaves that header out.  Rows
    that repeat the largest key are all stored.  The index names only bundles
    of task attempts that succeeded; read archives through it.  A folder that the
    tasks cannot write to is an error before any work starts.
    """
    file_system(out_dir)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    stored = (
        rows.where(F.octet_length("payload") >= DEDUPE_BYTES)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    refers = F.when(F.coalesce(F.col("id") != F.col("stored"), F.col("stored").isNotNull()), F.col("stored"))
    records = rows.join(stored, rows["digest"] == stored["same"], "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("none")).alias("id"), "url", "payload", refers.cast("string").alias("refers")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            for record_id, url, body, refers_to in batch.itertuples(index=False, name=None):
                bundle = bundle or _Bundle(out_dir, level)
                bundle.add(record_id, record_bytes(record_id, url, bytes(body), refers_to, date))
                if bundle.written >= BUNDLE_BYTES:
                    yield bundle.close()
                    bundle = None
        if bundle:
            yield bundle.close()

    return materialize(records.mapInPandas(write, INDEX))


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` rows point to, each from its own frame.

    Pass the whole index for the whole archive or any selection of its rows.
    A frame is unpacked once for all of its records.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file, frames, number, plain = None, None, [], -1, b""
        for batch in batches:
            found, held = [], 0
            for where, frame, at, length in batch[["path", "frame", "at", "length"]].itertuples(index=False, name=None):
                if where != path:
                    if file:
                        file.close()
                    system, name = file_system(where)
                    path, file, number = where, system.open_input_file(name), -1
                    frames = read_seek_table(file)
                if frame != number:
                    start, packed = frames[frame]
                    file.seek(start)
                    plain, number = zstandard.ZstdDecompressor().decompress(file.read(packed)), frame
                record = parse_record(plain[at : at + length])
                found.append(record if with_payload else (*record[:-1], None))
                held += length if with_payload else 0
                if held >= FRAME_BYTES * 8:
                    yield pd.DataFrame(found, columns=columns)
                    found, held = [], 0
            yield pd.DataFrame(found, columns=columns)
        if file:
            file.close()

    columns = [c.split()[0] for c in RECORD.split(", ")]
    return index.repartition("path").sortWithinPartitions("path", "frame", "at").mapInPandas(read, RECORD)


def page_archive(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive all pages, read the archive back and report each record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type`` (``response`` or ``revisit``) and ``refers_to``.
    """
    pages = read_table(spark, base_dir, "pages")
    index = write_archive(pages, out_dir or fresh_path(spark, "warc"))
    kind = dict(pages.dtypes)["page_id"]
    page = F.when(F.col("record_id") != "none", F.col("record_id")).cast(kind)
    return read_records(index, with_payload=False).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )
