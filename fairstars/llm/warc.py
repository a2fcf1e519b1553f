"""Read and write web pages as WARC 1.1 archives, with one gzip member per record to support range reads.

Payloads are deduplicated: each is stored once, in a ``response`` record, and duplicates get a ``revisit`` record that
references it. Page ids are stored in the extension fields ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``.
"""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, sha2, struct, unhex

from fairstars.llm.capture_index import url_key, write_index
from fairstars.llm.support import files
from fairstars.llm.support.batches import map_rows
from fairstars.llm.support.expressions import sanitize_text
from fairstars.llm.support.steps import materialize
from fairstars.operators.skew import join_summary
from fairstars.settings import shuffle_partitions

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
BYTES_PER_READER = 16 << 20
RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, payload binary"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row under ``archives/`` and index the records by URL.

    Payloads of at least ``min_revisit_bytes`` are deduplicated and stored with the page that has the largest id.
    Records are dated ``captured_at``, which defaults to now. ``output_dir`` must be new or empty.

    Null html becomes an empty payload. A null or empty URL is written as ``about:blank``, and whitespace, control
    and non-ASCII characters in a URL are percent-encoded. Null ids sort first, ties are broken by URL, and
    duplicate rows produce duplicate records. Empty input produces an empty index.
    """
    output_dir = files.require_empty_folder(pages.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(captures: Iterator[dict]) -> Iterator[tuple]:
        file_name = files.task_file("archives", "warc.gz")
        with files.create(f"{output_dir}/{file_name}") as stream:
            for capture in captures:
                offset = stream.tell()
                length = stream.write(
                    gzip.compress(
                        _serialize_record(capture, warc_date), compresslevel=4, mtime=0
                    )
                )
                yield capture["key"], file_name, offset, length

    payload = sanitize_text("html").cast("binary")
    captures = pages.select(
        struct(
            col("page_id").cast("long").alias("page_id"), sanitize_text("url")
        ).alias("page"),
        url_key(col("url")).alias("key"),
        payload.alias("payload"),
        # Deduplicate on SHA-256, since the WARC SHA-1 digest is vulnerable to collision attacks.
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    resolved = join_summary(
        captures, materialize(originals), ["content"], "n_copies", "left"
    )
    # Sort so that a retried task writes the same bytes at the same offsets.
    ordered = resolved.sortWithinPartitions("page", "content")
    write_index(
        materialize(
            map_rows(ordered, write_partition, f"key string, {files.LOCATION_SCHEMA}")
        ),
        output_dir,
    )


def read_records(locations: DataFrame, input_dir: str) -> DataFrame:
    """Range-read the record at each ``file``, ``offset`` and ``length``, such as those returned by ``find_captures``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. For a revisit, ``payload`` is
    null and ``refers_to`` identifies the page that stores it. A digest mismatch fails the job.
    """
    input_dir = files.full_uri(locations.sparkSession, input_dir)

    def read_partition(ranges: Iterator[dict]) -> Iterator[tuple]:
        return (
            _parse_record(gzip.decompress(member))
            for _, member in files.read_ranges(input_dir, ranges)
        )

    split_id = floor(col("offset") / BYTES_PER_READER)
    partitioned = locations.select("file", "offset", "length").repartition(
        shuffle_partitions(locations), "file", split_id
    )
    return map_rows(
        partitioned.sortWithinPartitions("file", "offset"),
        read_partition,
        RECORD_SCHEMA,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=string.punctuation) or "about:blank"


def _record_id(page: dict, digest: str, warc_date: str) -> str:
    name = f"{page['page_id']} {warc_date} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_headers(first_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *[f"{name}: {value}" for name, value in headers.items() if value is not None],
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _serialize_record(capture: dict, warc_date: str) -> bytes:
    page = capture["page"]
    original = capture["original"]
    payload = capture["payload"]
    digest = _digest(payload)
    is_revisit = original not in (None, page)
    block = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, warc_date),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + BLANK_LINE


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> tuple:
    headers, body = _split_headers_and_body(record)
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["Content-Length"])]
    )
    record_type = headers["WARC-Type"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload_size = int(http_headers["Content-Length"])
    if record_type == "revisit":
        payload = None
    elif (len(payload), _digest(payload)) != (payload_size, digest):
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} does not match its length or digest"
        )
    page_id, refers_to = (
        headers.get(name) and int(headers[name])
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return (
        page_id,
        payload_size,
        digest,
        record_type,
        refers_to,
        headers["WARC-Target-URI"],
        payload,
    )
