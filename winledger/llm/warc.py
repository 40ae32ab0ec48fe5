"""Write pages to WARC 1.1 archives and read individual records by byte range.

Each record is a separate gzip member, so files support both sequential reads by any WARC reader and
random access through an index. Each task attempt writes under a unique name and reports a file only
after closing it. A failed attempt may leave an orphaned file, but no capture refers to it.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from winledger.llm.batches import rebatch_by_bytes
from winledger.llm.members import LOCATION_SCHEMA, read_members, write_members
from winledger.operators.joins import lookup_join
from winledger.storage.files import HadoopPath
from winledger.storage.scratch import materialize

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_url": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 28,
) -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html`; return `page_id`, `url` and the record's location.

    A location is a `file` in `output_dir`, an `offset` and a `length`. Payloads are deduplicated: the page
    with the smallest id gets a response record and the others get revisit records. Null html is an empty payload.
    A null or empty URL is written as `about:blank`, and characters not allowed in a header are
    percent-encoded. Null ids sort last. Duplicate rows each get a record.
    """
    output_dir = HadoopPath(pages.sparkSession, output_dir).absolute()
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    # Compare payloads by SHA-256, since the SHA-1 used in the record headers has known collisions.
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    original_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias(
        "original"
    )
    duplicate_groups = (
        hashed_pages.groupBy("content")
        .agg(original_page, F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    pages_to_write = lookup_join(
        hashed_pages, materialize(duplicate_groups), ["content"]
    ).select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            (
                batch.select(["page_id", "url"]),
                [_build_page_record(**page, date=date) for page in batch.to_pylist()],
            )
            for batch in rebatch_by_bytes(batches, column="payload")
        )
        return write_members(records, output_dir, ".warc.gz", file_bytes)

    return materialize(
        pages_to_write.mapInArrow(
            write_partition, f"page_id long, url string, {LOCATION_SCHEMA}"
        )
    )


def read_records(locations: DataFrame, archive_dir: str) -> DataFrame:
    """Read the record at each `file`, `offset` and `length` without scanning the rest of its archive.

    Returns `page_id`, `url`, `record_type`, `payload`, `payload_bytes`, `payload_digest` (base32 SHA-1),
    `refers_to` and `refers_to_url`. A revisit record has no payload, but reports the size and digest of
    the original. A response whose payload does not match its digest fails the job.
    """

    def parse(_location: dict, record: bytes) -> list[dict]:
        return [_parse_record(record)]

    return read_members(
        locations.select("file", "offset", "length"),
        archive_dir,
        parse,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _build_record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = _compute_digest(payload)
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(original["page_id"], digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields and up to `Content-Length` bytes of body."""
    header, _, body = message.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])]


def _parse_record(record: bytes) -> dict[str, object]:
    fields, block = _split_message(record)
    http_fields, payload = _split_message(block)
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(
            f"the payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload": payload if is_response else None,
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "refers_to": refers_to,
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
    }
