"""WARC archives: one gzip member per record, written and read by Spark on any file system."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridegrid.llm import arrowtext
from stridegrid.session import scratch_path, ship_package
from stridegrid.sources.tables import read_table

STEP = 1 << 16
"""Compressed bytes given to zlib at a time."""

RECORDS_PER_FILE = 2_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit that leaves out the payload, as a gzip member that ends in a zero byte."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>"]
    head += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    head += [f"WARC-Payload-Digest: sha1:{digest(payload)}", f"Content-Length: {len(block)}"]
    member = gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, least: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` (null: empty) as WARC files below ``path``.

    Pages without an id are stored in full under a random record name and come back without an id.
    Of equal payloads of at least ``least`` bytes the largest id is the response; others revisit it.
    A member ends in its length, so its last byte is zero below 16 MB (larger ones get an empty member
    behind them). Spark's text writer puts that byte there as the end of its line.
    """
    ship_package(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keys = pages.where(F.octet_length("html") >= least).select("page_id", F.sha1("html").alias("sha1"))
    first = keys.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(first, "sha1").where("page_id <> refers_to").select("page_id", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrowtext.pieces(batches, 2):
            rows = zip(*(x.to_pylist() for x in batch.columns), strict=True)
            members = [record(i, url, html.encode(), other)[:-1] for i, url, html, other in rows]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "refers_to").mapInArrow(run, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def members(content: bytes) -> Iterator[bytes]:
    """The decompressed gzip members of a file, one after another."""
    at = 0
    while at < len(content):
        stream, parts = zlib.decompressobj(wbits=31), []
        while not stream.eof and at < len(content):
            parts.append(stream.decompress(content[at : at + STEP]))
            at += STEP
        if not stream.eof:
            raise EOFError("the last gzip member is cut short")
        at = min(at, len(content)) - len(stream.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse(member: bytes) -> dict | None:
    """A record's fields; ``intact`` tells whether lengths and the payload's digest agree."""
    if not member:
        return None
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    kind = fields["warc-type"]
    said = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if fields.get(name, "").startswith("<urn:page:") else None
    framed = rest[size:] == b"\r\n\r\n"
    length = int(_fields(http).get("content-length", 0)) if kind == "revisit" else len(payload)
    return {
        "page_id": number("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": number("warc-refers-to"),
        "payload_bytes": length,
        "payload_digest": said if kind == "revisit" else digest(payload),
        "intact": framed and (kind == "revisit" or digest(payload) == said),
        "payload": None if kind == "revisit" else payload,
    }


_RECORD = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())]
)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files below ``path``; ``payload`` is null in revisits.

    A task holds one file at a time and reads it from front to back. A file that is cut short raises
    an error; a record whose length or digest is wrong comes with ``intact`` false.
    """
    ship_package(spark)
    schema = _RECORD if payloads else pa.schema(list(_RECORD)[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for found in filter(None, map(parse, members(content.as_py()))):
                    rows.append(found)
                    size += found["payload_bytes"] + 500
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean"
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, kinds + (", payload binary" if payloads else ""))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list the records found in the archives."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, sf_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
