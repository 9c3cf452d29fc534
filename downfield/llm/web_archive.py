"""WARC archives: write captured pages, and read archives record by record.

Every record is a gzip member of its own. The reader decompresses a file
incrementally, frames each record by its Content-Length, and checks the payload
against its digest, so memory holds one record however long the file is.
A page whose payload equals that of another page is written as a revisit record
without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.llm.task_files import new_task_file, one_task_each, open_file, write_manifest

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED_AT = "1970-01-01T00:00:00Z"
_CHUNK = 1 << 20
# Payloads returned at once, in bytes.
_BATCH_BYTES = 4 << 20


class BadRecord(ValueError):
    """The file breaks the WARC framing, or a payload doesn't match its digest."""


@dataclass
class Record:
    headers: dict[str, str]
    block: bytes

    @property
    def http(self) -> tuple[dict[str, str], bytes]:
        """The HTTP fields and the payload; a block of another kind is all payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return _fields(head.split(b"\r\n")[1:]), payload


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    """The record id of a page: equal ids in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record_bytes(page_id, url, payload: bytes, refers_to, is_revisit: bool) -> bytes:
    """One gzip member with the record of a page."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if is_revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": CAPTURED_AT,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": "" if page_id is None else page_id,
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = record_id(refers_to)
        fields["Refers-To-Page-ID"] = refers_to
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    body = VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n"
    return pack.compress(body) + pack.flush()


def _members(stream) -> Iterator[bytes]:
    """The content of each gzip member, read in chunks."""
    rest = b""
    while rest or (rest := stream.read(_CHUNK)):
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            rest = rest or stream.read(_CHUNK)
            if not rest:
                raise BadRecord("the file ends within a record")
            try:
                parts.append(inflate.decompress(rest))
            except zlib.error as broken:
                raise BadRecord(str(broken)) from broken
            rest = inflate.unused_data
        yield b"".join(parts)


def read_records(stream) -> Iterator[Record]:
    """All records of an archive in order; raises :class:`BadRecord` on damage."""
    for member in _members(stream):
        head, found, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.split(b"\r\n")
        headers = _fields(lines)
        length = headers.get("content-length", "")
        if not found or not version.startswith(b"WARC/") or not length.isdigit():
            raise BadRecord("a record without a WARC head and length")
        block, end = rest[: int(length)], rest[int(length) :]
        if len(block) != int(length) or end != b"\r\n\r\n":
            raise BadRecord("a record of another length than it says")
        record = Record(headers, block)
        digest = headers.get("warc-payload-digest", "")
        if headers.get("warc-type") == "response" and digest.startswith("sha1:"):
            http, payload = record.http
            # Digests of payloads in transfer encoding are of the decoded ones, or not.
            if "transfer-encoding" not in http and sha1_base32(payload) != digest[5:].upper():
                raise BadRecord("a payload that doesn't match its digest")
        yield record


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); return the manifest of files.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest page_id is the response and the others revisit it. NULL html
    is an empty payload. Rows with a NULL page_id, and rows repeating the page_id
    of a response, are responses too. An empty table makes no file.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy(F.col("digest").alias("same_digest"))
        .agg(F.min("page_id").alias("refers_to"), F.count("page_id").alias("pages"))
        .where("pages > 1")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = None
        for batch in batches:
            for row in batch.to_pylist():
                if stream is None:
                    _, path, stream = new_task_file(folder, "warc.gz")
                refers_to = row["refers_to"]
                is_revisit = None not in (refers_to, row["page_id"]) and refers_to != row["page_id"]
                stream.write(
                    record_bytes(row["page_id"], row["url"], row["payload"], refers_to, is_revisit)
                )
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    linked = rows.join(repeated, F.col("digest") == F.col("same_digest"), "left")
    linked = linked.select("page_id", "url", "payload", "refers_to")
    return write_manifest(linked.mapInArrow(write, "path string"), folder)


def _described(record: Record, payloads: bool) -> dict:
    """The row of a record. Archives from elsewhere lack page ids and perhaps digests."""
    head, (http, payload) = record.headers, record.http
    whole = head.get("warc-type") != "revisit"
    length = str(len(payload)) if whole else http.get("content-length", "")
    digest = head.get("warc-payload-digest") or (sha1_base32(payload) if whole else None)
    page_id, refers_to = head.get("page-id"), head.get("refers-to-page-id")
    return {
        "page_id": int(page_id) if page_id else None,
        "url": head.get("warc-target-uri"),
        "payload_bytes": int(length) if length.isdigit() else None,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "record_type": head.get("warc-type"),
        "refers_to": int(refers_to) if refers_to else None,
        "record_id": head.get("warc-record-id"),
        "refers_to_record": head.get("warc-refers-to"),
        "payload": payload if payloads and whole else None,
    }


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """A row per record of the WARC files at ``path``, whoever wrote them.

    ``payload`` is the content without HTTP fields: NULL for revisits, which have
    none, and for all records unless ``payloads``. page_id and refers_to are NULL
    in archives that number no pages; record_id and refers_to_record serve there.
    """
    fields = [
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("record_id", pa.string()), ("refers_to_record", pa.string()), ("payload", pa.binary()),
    ]
    spark_types = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    schema = pa.schema(fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with open_file(path) as stream:
                    for record in read_records(stream):
                        rows.append(_described(record, payloads))
                        held += len(rows[-1]["payload"] or b"") + 1000
                        if held > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = ", ".join(f"{name} {spark_types[kind]}" for name, kind in fields)
    return one_task_each(manifest.select("path")).mapInArrow(read, columns)
