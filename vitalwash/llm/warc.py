"""Web archives (WARC): a writer that stores equal payloads once, and a reader
that survives damage.

The writer compresses each record as a gzip member of its own.  The first page
with a payload becomes a ``response``; others with the same payload become a
``revisit`` that refers to it and keeps the HTTP header alone.

The reader checks every member's checksum, version line, length and payload
digest.  Where a check fails, it searches for the next gzip member or version
line that starts a valid record, goes on from there, and reports the bytes
between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.staging import staged
from vitalwash.session import scratch_path

#: Compressed bytes after which the writer starts another file.
FILE_BYTES = 64 << 20
STEP = 1 << 18
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(key, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One record; ``refers_to`` is the key of an earlier response or None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    name = f"urn:page:{key}" if key is not None else f"urn:uuid:{uuid.uuid4()}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html", *,
               file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for each row to new files in ``folder``; return ``file, records``.

    NULL html is an empty payload.  Rows that repeat the smallest key of a
    payload are responses too, and so are rows whose payload has NULL keys
    alone; other NULL keys revisit.  Only the files returned count: a task that
    is lost and run again writes under another name.
    """
    rows = pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    shared = rows.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared.select("sha", "first"), "sha", "left").select(
        "id", "url", "payload", F.when(F.coalesce(F.col("id") != F.col("first"), F.col("id").isNull()),
                                       F.col("first")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        out, name, count = None, "", 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], names=["file", "records"])

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to"))):
                if out is None:
                    name, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{path}/{name}", compression=None)
                packer = zlib.compressobj(5, zlib.DEFLATED, 31)
                out.write(packer.compress(warc_record(*(x.as_py() for x in row), date)) + packer.flush())
                count += 1
                if out.tell() >= file_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    return staged(rows.mapInArrow(run, "file string, records long"))


class ArchiveFile:
    """Records of one open file, by position."""

    def __init__(self, file):
        self.file, self.size = file, file.size()

    def _read(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def _member(self, at: int) -> tuple[bytes, int]:
        unpacker, out = zlib.decompressobj(31), []
        while not unpacker.eof:
            data = self._read(at, STEP)
            if not data:
                raise ValueError("member cut short")
            out.append(unpacker.decompress(data))
            at += len(data) - len(unpacker.unused_data)
        return b"".join(out), at

    def _plain(self, at: int) -> tuple[bytes, int]:
        head = self._read(at, 1 << 16)
        while (end := head.find(b"\r\n\r\n")) < 0 and head.startswith(b"WARC/") and at + len(head) < self.size:
            head += self._read(at + len(head), len(head))
        length = re.search(rb"(?i)\r\ncontent-length: *([0-9]{1,15})\r\n", head[:end + 2])
        if end < 0 or not length:
            raise ValueError("no record header")
        size = end + 8 + int(length[1])
        if at + size > self.size:
            raise ValueError("record cut short")
        return self._read(at, size), at + size

    def record(self, at: int) -> tuple[dict[str, str], bytes, int]:
        """Header, block and next position of the record at ``at``; fails unless all checks pass."""
        packed = self._read(at, 2) == b"\x1f\x8b"
        data, after = self._member(at) if packed else self._plain(at)
        head, _, rest = data.partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")
        if not re.fullmatch(r"WARC/1\.[01]", lines[0]):
            raise ValueError("no version line")
        header = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(header.get("content-length", -1))
        if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
            raise ValueError("wrong length")
        block = rest[:size]
        digest = header.get("warc-payload-digest", "")
        if header.get("warc-type") == "response" and digest.startswith("sha1:"):
            if payload_digest(block.partition(b"\r\n\r\n")[2]) != digest[5:]:
                raise ValueError("wrong payload digest")
        return header, block, after

    def next_start(self, at: int) -> int:
        """The next position that looks like a record, or the end of the file."""
        while at < self.size:
            data = self._read(at, STEP)
            if found := START.search(data):
                return at + found.start()
            at += max(1, len(data) - 16) if at + len(data) < self.size else len(data)
        return self.size

    def records(self) -> Iterator[tuple[int, int, dict | None, bytes | None, str | None]]:
        """``start, end, header, block, error`` of each record and each gap."""
        at, gap, error = 0, None, None
        while at < self.size:
            try:
                header, block, after = self.record(at)
            except (ValueError, zlib.error) as e:
                if gap is None:
                    gap, error = at, str(e)
                at = self.next_start(at + 1)
                continue
            if gap is not None:
                yield gap, at, None, None, error
                gap = None
            yield at, after, header, block, None
            at = after
        if gap is not None:
            yield gap, self.size, None, None, error


def read_warc(files: DataFrame) -> DataFrame:
    """Records and gaps of the archives named in the column ``file``.

    Returns ``file, start, end`` (bytes) with ``header`` (names in lower case),
    ``http`` and ``payload`` for records, or with ``error`` for bytes set aside.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.string(), pa.binary(), pa.string()]

        def rows(held: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds)],
                                              names=["file", "start", "end", "header", "http", "payload", "error"])

        for batch in batches:
            for name in batch.column(0).to_pylist():
                system, path = _open(name)
                held, size = [], 0
                with system.open_input_file(path) as file:
                    for start, end, header, block, error in ArchiveFile(file).records():
                        http, _, payload = (block or b"").partition(b"\r\n\r\n")
                        held.append((name, start, end, header and list(header.items()), http.decode("utf-8", "replace"),
                                     payload if header else None, error))
                        size += len(payload)
                        if size > 8 << 20 or len(held) >= 1000:
                            yield rows(held)
                            held, size = [], 0
                if held:
                    yield rows(held)

    parts = files.sparkSession.sparkContext.defaultParallelism * 2
    return files.select("file").repartition(parts, "file").mapInArrow(
        run, "file string, start long, end long, header map<string,string>, http string, payload binary, error string")


def page_archives(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and return what the archives say about each."""
    files = write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), folder or scratch_path(spark, "warc"))
    page = lambda name: F.regexp_extract(F.col("header")[name], "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    response = F.col("header")["warc-type"] == "response"
    return read_warc(files).where("error is null").select(
        page("warc-record-id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(
            F.regexp_extract("http", "(?i)content-length: *([0-9]+)", 1)).cast("long").alias("payload_bytes"),
        F.substring(F.col("header")["warc-payload-digest"], 6, 32).alias("payload_digest"),
        F.col("header")["warc-type"].alias("record_type"), page("warc-refers-to").alias("refers_to"))
