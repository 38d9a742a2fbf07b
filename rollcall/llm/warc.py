"""Write web pages to WARC archives and read archives, damaged ones too.

Pages with equal content are stored once; the others become revisit records that name the one stored.
The reader checks every record. Where a check fails, it looks for the next place at which a whole record
starts and goes on there; the bytes in between are reported as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import work_dir
from rollcall.sources.sinks import keep_as_table

#: A new archive begins after this many bytes, so that a task can hold a whole one.
ARCHIVE_BYTES = 32 << 20
#: Rows handed on at once hold about this many bytes.
BATCH_BYTES = 8 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
START = re.compile(rb"WARC/\d\.\d\r?\n|\x1f\x8b\x08")
HEADER_BYTES = 1 << 20


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, record_id: str, date: str, url: str | None, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record of an archive. A revisit has the page's digest and length, but not its content."""
    block = HTTP_HEAD + payload if kind == "response" else HTTP_HEAD
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              # A line break in an address would end the header.
              "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
              "WARC-Profile": REVISIT_PROFILE if refers_to else None, "WARC-Refers-To": refers_to and f"<{refers_to}>",
              "X-Payload-Length": str(len(payload)) if refers_to else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def packed(made: bytes) -> bytes:
    """A record as a gzip member of its own, as readers of archives expect it. The last byte is always zero."""
    member = gzip.compress(made, 6, mtime=0)
    # A member ends with the highest byte of its length, so one of 16 MB or more needs an empty one after it.
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


class Record(NamedTuple):
    start: int
    end: int
    headers: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    start: int
    end: int
    reason: str


class Damaged(ValueError):
    """No whole record starts here."""


def _plain(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, payload and end of the uncompressed record at ``at``."""
    if not (version := VERSION.match(data, at)):
        raise Damaged("no version line")
    head_end = data.find(b"\r\n\r\n", at, at + HEADER_BYTES)
    if head_end < 0:
        raise Damaged("no end of the headers")
    lines = data[version.end():head_end].decode("utf-8", "replace").split("\r\n")
    headers = {name.strip().lower(): value.strip() for name, mark, value in (x.partition(":") for x in lines) if mark}
    if not (length := headers.get("content-length", "")).isdecimal():
        raise Damaged("no content length")
    begin, end = head_end + 4, head_end + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("the record does not end where it should")
    block = data[begin:end]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    checks = [("warc-block-digest", block)]
    if headers.get("warc-type") != "revisit":
        checks.append(("warc-payload-digest", payload))
    for name, content in checks:
        method, _, value = headers.get(name, "").partition(":")
        if method.lower() == "sha1" and value.upper() != digest(content):
            raise Damaged(f"{name} differs")
    return headers, payload, end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member at ``at``. If it is damaged, what comes before that, and the reason."""
    unzip, parts, here, damage = zlib.decompressobj(31), [], at, None
    while not unzip.eof and here < len(data):
        before = unzip.copy()
        try:
            parts.append(unzip.decompress(data[here:here + 65_536]))
        except zlib.error:
            damage = "the compressed data are damaged"
            break
        here += 65_536
    if damage:
        try:  # byte by byte, so that nothing before the damage is lost
            while True:
                parts.append(before.decompress(data[here:here + 1]))
                here += 1
        except zlib.error:
            return b"".join(parts), here, damage
    if not unzip.eof:
        return b"".join(parts), len(data), "the compressed data end early"
    return b"".join(parts), min(here, len(data)) - len(unzip.unused_data), None


def _unpacked(content: bytes, start: int, end: int) -> tuple[list[Record], str | None]:
    """All whole records in a gzip member's content, and why the first other bytes are none."""
    found, inner, damage = [], 0, None
    while inner < len(content):
        try:
            headers, payload, inner = _plain(content, inner)
            found.append(Record(start, end, headers, payload))
        except Damaged as e:
            damage = damage or str(e)
            following = VERSION.search(content, inner + 1)
            inner = following.start() if following else len(content)
    return found, damage


def salvage(data: bytes) -> Iterator[Record | Gap]:
    """All whole records of an archive in order, and a gap for each run of bytes between them.

    A gzip member that is damaged in part gives its whole records, and a gap that starts where it does.
    """
    at, gap = 0, None
    while at < len(data):
        try:
            if data[at:at + 2] == b"\x1f\x8b":
                content, end, broken = _member(data, at)
                found, damage = _unpacked(content, at, end)
                damage = broken or damage
            else:
                headers, payload, end = _plain(data, at)
                found, broken, damage = [Record(at, end, headers, payload)], None, None
        except Damaged as e:
            found, broken, damage = [], str(e), str(e)
        if gap and (found or not damage):
            yield Gap(gap[0], at, gap[1])
            gap = None
        yield from found
        if damage:
            gap = gap or (at, damage)
        if broken or damage and not found:
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
        else:
            at = end
            if gap:
                yield Gap(gap[0], at, gap[1])
                gap = None
    if gap:
        yield Gap(gap[0], len(data), gap[1])


def write_archives(spark: SparkSession, pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                   key: str = "page_id", url: str = "url", content: str = "html") -> None:
    """Write one record per row below the folder ``path``, each compressed on its own.

    Of rows with equal content, the one with the largest key is stored whole and the others revisit it. A
    null content is an empty one. A null key sorts first; its record has no number. Rows that repeat both
    key and content are stored each.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(content), F.lit("")).cast("binary").alias("content"))
    rows = rows.withColumn("digest", F.sha1("content"))
    stored = rows.groupBy("digest").agg(F.max("key").alias("stored"))
    stored = keep_as_table(spark, stored, f"{work_dir(spark, 'warc')}/stored")
    rows = rows.join(stored, "digest").select("key", "url", "stored", "content")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, archive, size = TaskContext.get().partitionId(), 0, 0

        def name(key: int | None) -> str:
            return f"urn:page:{'' if key is None else key}"

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                out = []
                for row in batch.slice(start, 500).to_pylist():
                    first = row["key"] == row["stored"]
                    made = packed(record("response" if first else "revisit", name(row["key"]), date, row["url"],
                                         row["content"], None if first else name(row["stored"])))
                    if size > ARCHIVE_BYTES:
                        archive, size = archive + 1, 0
                    size += len(made)
                    # The writer adds the last byte.
                    out.append((made[:-1], f"{task:06d}-{archive:06d}"))
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.binary()), pa.array([x[1] for x in out])],
                                                 names=["record", "archive"])

    made = rows.mapInArrow(build, "record binary, archive string")
    made.select(F.col("record").cast("string"), "archive").write.partitionBy("archive").option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all archives below ``path``, compressed by member or not at all.

    Returns a row per record and per gap: ``archive``, ``start``, ``end`` (bytes in the file), ``damage`` (null
    for a record), ``headers`` (lower-case names) and ``payload``. An empty file gives no rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    kinds = pa.schema([("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("damage", pa.string()),
                       ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                name, out, size = batch.column("path")[row].as_py(), [], 0
                for x in salvage(batch.column("content")[row].as_py()):
                    headers, payload, damage = (None, None, x.reason) if isinstance(x, Gap) else (list(x.headers.items()), x.payload, None)
                    out.append({"archive": name, "start": x.start, "end": x.end, "damage": damage, "headers": headers, "payload": payload})
                    size += len(payload or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(out, kinds)
                        out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_pylist(out, kinds)

    return files.mapInArrow(parse, "archive string, start long, end long, damage string, headers map<string,string>, payload binary")
