"""Write web pages to WARC 1.1 archives and read individual records by byte range.

Each record is a separate gzip member, which allows random access. Identical payloads are deduplicated: one page is
stored as a `response`, and the others as `revisit` records that refer to it.
"""

import base64
import gzip
import hashlib
import itertools
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    sha2,
    shiftright,
    struct,
    unhex,
)

from tillroll.llm import runtime

# The conventional size at which to roll over to a new archive.
MAX_ARCHIVE_BYTES = 1 << 30

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that do not need percent-encoding in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"
_BLANK_LINE = b"\r\n\r\n"

_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "archive": "string",
        "offset": "int64",
        "length": "int64",
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "refers_to": "int64",
        "refers_to_url": "string",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "payload": "binary",
    }
)


def to_target_uri(url: str | None) -> str:
    """Percent-encode a URL for a WARC header, or return `about:blank` if it is null or empty."""
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to `folder`, which must be empty and on shared storage.

    Returns the capture index: `page_id`, `url`, and the record's `archive`, `offset` and `length`. The payload is the
    UTF-8 encoded HTML, or empty for null. Among identical payloads of at least `min_revisit_bytes`, the page with the
    largest `page_id` is stored as the response. Rows with a null id are always responses, and duplicate rows each get
    their own record. Other columns are ignored.
    """
    folder = runtime.create_output_folder(pages.sparkSession, folder)
    payload = runtime.coerce_text("html").cast("binary")
    url = make_valid_utf8("url")
    records = pages.select(
        col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records is vulnerable to collision attacks.
    records = records.withColumn("content", unhex(sha2("payload", 256)))

    eligible = records.filter(
        col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    ).drop("payload")
    canonical_page = F.max(struct("page_id", "url")).alias("original")
    originals = (
        eligible.groupBy("content")
        .agg(canonical_page, count("*").alias("copies"))
        .filter("copies > 1")
    )
    # Sort deterministically so that a retried task writes the same files as its first attempt.
    sorted_records = runtime.join_materialised(
        records, originals, "content", "left"
    ).sortWithinPartitions("page_id", "url", "content")

    write_partition = partial(
        _write,
        folder,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes,
    )
    return runtime.stored(
        runtime.map_batches(sorted_records, write_partition, _CAPTURE_SCHEMA)
    )


def read_records(captures: DataFrame) -> DataFrame:
    """Read the record at each `archive`, `offset` and `length`, in file order.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload. A revisit has a null `payload` and
    holds the id and URL of the response it `refers_to`. A truncated record or digest mismatch fails the job.
    """
    locations = captures.select("archive", "offset", "length")
    sorted_locations = locations.repartition(
        "archive", shiftright("offset", 18)
    ).sortWithinPartitions("archive", "offset")
    return runtime.map_batches(sorted_locations, _read_record_batches, _RECORD_SCHEMA)


def _write(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = runtime.iter_rows(batches)
    for archive_index, first_page in enumerate(pages):
        filename = (
            f"pages-{TaskContext.get().partitionId():06d}-{archive_index:04d}.warc.gz"
        )
        path, captures = f"{folder}/{filename}", []
        with runtime.task_file(path) as archive:
            fields = {
                "WARC-Record-ID": _make_record_id(path, 0),
                "WARC-Date": date,
                "WARC-Filename": filename,
            }
            offset = archive.write(
                _build_record(
                    "warcinfo",
                    fields,
                    "application/warc-fields",
                    b"software: tillroll\r\n",
                )
            )
            for page in itertools.chain([first_page], pages):
                length = archive.write(
                    _build_page_record(page, _make_record_id(path, offset), date)
                )
                location = {"archive": path, "offset": offset, "length": length}
                captures.append(
                    {"page_id": page["page_id"], "url": page["url"], **location}
                )
                if (offset := offset + length) >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist(captures, _CAPTURE_SCHEMA)


def _make_record_id(path: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _build_page_record(page: dict, record_id: str, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": to_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Page-ID": page["page_id"],
    }
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original or page["page_id"] in (None, original["page_id"]):
        return _build_record(
            "response",
            fields,
            "application/http; msgtype=response",
            http_header + payload,
        )
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To-Target-URI": to_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_record(
        "revisit", fields, "application/http; msgtype=response", http_header
    )


def _build_record(
    record_type: str, fields: Mapping, content_type: str, block: bytes
) -> bytes:
    header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": record_type,
            **fields,
            "Content-Type": content_type,
            "Content-Length": len(block),
        },
    )
    return gzip.compress(header + block + _BLANK_LINE, compresslevel=3, mtime=0)


def _build_header(first_line: str, fields: Mapping) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for path, locations in itertools.groupby(
            runtime.iter_rows(batches), itemgetter("archive")
        ):
            with runtime.open_file(path) as archive:
                for location in locations:
                    yield _parse_record(
                        gzip.decompress(
                            archive.read_at(location["length"], location["offset"])
                        ),
                        location,
                    )

    return runtime.to_record_batches(iter_records(), _RECORD_SCHEMA)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes, location: dict) -> dict:
    fields, body = _split_header(record)
    http_fields, payload = _split_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(
            f"The record at byte {location['offset']} of {location['archive']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
        "payload_bytes": (
            len(payload) if is_response else int(http_fields["Content-Length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
