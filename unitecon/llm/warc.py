"""Write web pages to WARC archives and read them back record by record.

An archive is a file of gzip members, one record each, so a reader can stop or
start at any record.  A page whose content another page already holds becomes a
``revisit`` record: it keeps its headers and names the page that has the content.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm.storage import numbered, stored
from unitecon.sources.files import file_system
from unitecon.sources.tables import table_path
from unitecon.sources.workspace import new_work_dir

SMALLEST_REVISIT = 1000
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """One record: WARC headers, HTTP headers and the payload after those."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _fields(head: bytes) -> dict[str, str]:
    """Header fields after the first line, names in lower case."""
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines if x)}


def record_bytes(record_id: str, url: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A compressed ``response`` record, or a ``revisit`` if it refers to another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in url),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    press = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return press.compress(head.encode() + block + b"\r\n\r\n") + press.flush()


def read_members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, decompressed as its bytes arrive."""
    waiting = b""
    while waiting or (waiting := stream.read(CHUNK)):
        member, parts = zlib.decompressobj(GZIP), []
        while not member.eof:
            if not waiting and not (waiting := stream.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(waiting))
            waiting = member.unused_data
        yield b"".join(parts)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records in order.  Wrong framing or a digest that does not match raises ValueError."""
    for content in read_members(stream):
        head, _, rest = content.partition(b"\r\n\r\n")
        headers = _fields(head)
        length = int(headers["content-length"])
        block = rest[:length]
        if not head.startswith(b"WARC/") or len(block) < length or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} is not framed by its length")
        http, _, payload = block.partition(b"\r\n\r\n")
        checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (headers["warc-type"] != "revisit")
        for name, data in checks:
            if name in headers and headers[name] != _digest(data):
                raise ValueError(f"record {headers.get('warc-record-id')} fails its {name}")
        yield Record(headers, _fields(http), payload)


def decide(pages: DataFrame) -> DataFrame:
    """``__id`` and ``__refers_to`` (record ids) added to page_id, url and html.

    Among equal contents of at least ``SMALLEST_REVISIT`` bytes, the page with the
    largest id keeps the content.  Only digests travel to find them; the pages then
    meet their decision by row, so a content that many pages share loads no task.
    ``pages`` must come from stored files.
    """
    rows = numbered(pages).select("__row", "page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    key = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), "__row")
    digests = rows.where(F.octet_length("html") >= SMALLEST_REVISIT).select("__row", "page_id", F.sha1("html").alias("digest"), key.alias("key"))
    kept = digests.groupBy("digest").agg(F.max(F.struct("page_id", "__row", "key")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    kept = stored(kept.select("digest", F.col("kept.key").alias("__refers_to")), "warc-contents")
    again = digests.join(kept, "digest").where("key <> __refers_to").select("__row", "__refers_to")
    return rows.join(again, "__row", "left").withColumn("__id", key).drop("__row")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to archives in ``folder``; return their paths.

    Each attempt of a task writes files of its own name, and only the paths that
    successful attempts return are stored, so a lost executor leaves no false record.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = file_system(folder)
        system.create_dir(base, recursive=True)
        out, paths, size = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or size >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                    paths.append(f"{folder}/{name}")
                data = record_bytes(row["__id"], row["url"] or "", date, row["html"].encode(), row["__refers_to"])
                out.write(data)
                size += len(data)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return stored(decide(pages).mapInArrow(write, "path string"), "warc-paths")


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of the archives named in ``path``, payload included."""
    schema = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = [x.split()[0] for x in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            system, name = file_system(path)
            rows: list[tuple] = []
            size = 0
            with system.open_input_stream(name, compression=None) as stream:
                for r in read_records(stream):
                    h = r.headers
                    sha1 = base64.b32decode(h["warc-payload-digest"].removeprefix("sha1:")).hex()
                    refers = h["warc-refers-to"].strip("<>") if "warc-refers-to" in h else None
                    rows.append((h["warc-record-id"].strip("<>"), h["warc-target-uri"], h["warc-type"], refers, int(r.http["content-length"]), sha1, r.payload))
                    size += len(r.payload)
                    if size >= CHUNK * 8:
                        yield _batch(rows, kinds, names)
                        rows, size = [], 0
            if rows:
                yield _batch(rows, kinds, names)

    return paths.repartition(max(1, min(paths.count(), 10_000))).mapInArrow(read, schema)


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def page_of(record_id: str) -> Column:
    """The page id that a record id of this module holds (null for a page without one)."""
    part = F.split_part(F.col(record_id), F.lit(":"), F.lit(3))
    return F.when(part != "none", part.cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what they hold."""
    folder = new_work_dir(spark, "warc")
    records = read_archives(write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder))
    return records.select(page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_of("refers_to").alias("refers_to"))
