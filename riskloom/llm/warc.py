"""Read and write WARC 1.1 web archives with payload deduplication.

Each record is a separate gzip member, so it can be fetched by its file, offset and length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, struct, unix_seconds

from riskloom.llm.batches import batch_by_size, map_rows
from riskloom.llm.frames import utf8_bytes
from riskloom.operators.lookup import Lookup
from riskloom.sources.files import glob, rename

COMPRESSION_LEVEL = 4
READ_BYTES = 16 * 1024
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, record_id string, url string, date string,"
    " page_id bigint, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
)

_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 32 * 1024 * 1024,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new directory.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the largest ``page_id`` is written as a response and the others as revisits that
    refer to it. Null ids sort lowest. Ties are broken by URL and then time; rows that still tie get identical records.

    ``captured_at`` is a timestamp column that defaults to the time of this call when null or omitted. A null URL
    becomes ``about:blank``, and whitespace and control characters in a URL are percent-encoded.

    Files roll over after the record that reaches ``file_bytes``. This bounds task memory when writing or reading a
    file, however large the pages are.
    """
    now = lit(datetime.now(UTC))
    captures = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(col("url").cast("string"), lit(UNKNOWN_URL)).alias("url"),
        unix_seconds(
            now if captured_at is None else coalesce(captured_at.cast("timestamp"), now)
        ).alias("time"),
        utf8_bytes("html").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url", "time")).alias("last"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "digest",
            "last.page_id AS original_id",
            "last.url AS original_url",
            "last.time AS original_time",
        )
    )
    joined = Lookup.of(originals, ["digest"]).attach(captures, ["page_id", "url"])
    columns = (
        "digest",
        "payload",
        "page_id",
        "url",
        "time",
        "original_id",
        "original_url",
        "original_time",
    )
    files = map_rows(
        joined.select(*columns),
        partial(_serialize_files, file_bytes=file_bytes),
        "content binary",
    )
    # Spark's text writer preserves raw bytes, commits each task's files exactly once, and supports any file system.
    writer = files.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    for path in glob(pages.sparkSession, f"{output_dir}/part-*.txt"):
        rename(pages.sparkSession, path, path.removesuffix(".txt") + ".warc.gz")


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the records of the ``.warc`` and ``.warc.gz`` files in a directory, using ``RECORD_SCHEMA``.

    ``offset`` and ``length`` locate the record's gzip member, or the record itself in an uncompressed file.
    ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` are computed from the payload for a response and taken from
    the headers for a revisit. Each task loads one whole file at a time. Truncated or malformed files raise an error.
    """

    def parse_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for path, content in files:
            try:
                for offset, length, headers, block in _parse_gzip_records(content):
                    *metadata, payload = _extract_record_fields(headers, block)
                    yield path.rpartition("/")[2], offset, length, *metadata, (
                        payload if with_payloads else None
                    )
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(f"{path} is no complete WARC file: {error}") from error

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return map_rows(files.select("path", "content"), parse_files, RECORD_SCHEMA)


def _serialize_files(rows: Iterator[tuple], file_bytes: int) -> Iterator[tuple]:
    """Yield each archive's content without its trailing zero byte, which the text writer adds as the line separator.

    That byte is the most significant byte of the last record's length. If it is nonzero, an empty gzip member is
    appended so that the file ends in zero.
    """
    records = (
        _serialize_record(digest, payload, captures[:3], captures[3:])
        for digest, payload, *captures in rows
    )
    for members in batch_by_size(
        (gzip.compress(record, COMPRESSION_LEVEL, mtime=0) for record in records),
        len,
        file_bytes,
    ):
        last_member = gzip.compress(b"", mtime=0) if members[-1][-1] else members.pop()
        yield (b"".join([*members, last_member[:-1]]),)


def _serialize_record(
    digest: str, payload: bytes, capture: list, original_capture: list
) -> bytes:
    is_revisit = original_capture[1] is not None and capture != original_capture
    record_id, url, date = _capture_identity(digest, *capture)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": capture[0],
    }
    if is_revisit:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        headers |= zip(header_names, _capture_identity(digest, *original_capture))
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "Refers-To-Page-ID": original_capture[0],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _BLANK_LINE


def _capture_identity(
    digest: str, page_id: int | None, url: str, timestamp: int
) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date. Ids are deterministic, so revisits can reference originals."""
    target_uri = re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{target_uri} {timestamp} {page_id} {digest}"
    )
    return (
        f"<{record_id.urn}>",
        target_uri,
        datetime.fromtimestamp(timestamp, UTC).isoformat().replace("+00:00", "Z"),
    )


def _parse_gzip_records(
    content: bytes,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    if not content.startswith(b"\x1f\x8b"):
        yield from _parse_uncompressed_records(content)
        return
    offset, view = 0, memoryview(content)
    while offset < len(content):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = []
        end = offset
        while not decompressor.eof:
            if end >= len(content):
                raise ValueError(f"the gzip member at byte {offset} is cut off")
            chunks.append(decompressor.decompress(view[end : end + READ_BYTES]))
            end = min(end + READ_BYTES, len(content))
        end -= len(decompressor.unused_data)
        for _, _, headers, block in _parse_uncompressed_records(b"".join(chunks)):
            yield offset, end - offset, headers, block
        offset = end


def _parse_uncompressed_records(
    data: bytes,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    offset = 0
    while offset < len(data):
        if not data.startswith(b"WARC/", offset):
            raise ValueError("a record does not begin with its version")
        start = data.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
        headers = _parse_headers(data[offset:start])
        end = start + int(headers["content-length"])
        if end < start or not data.startswith(_BLANK_LINE, end):
            raise ValueError("a record does not end where its length says")
        yield offset, end + len(_BLANK_LINE) - offset, headers, data[start:end]
        offset = end + len(_BLANK_LINE)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (
        raw_headers.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _extract_record_fields(headers: dict[str, str], block: bytes) -> tuple:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if headers["warc-type"] == "revisit":
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        size = _parse_optional_int(_parse_headers(http_headers).get("content-length"))
        payload = None
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        size = len(payload)
    string_fields = (
        headers.get(f"warc-{name}")
        for name in ("type", "record-id", "target-uri", "date")
    )
    return (
        *string_fields,
        _parse_optional_int(headers.get("page-id")),
        _parse_optional_int(headers.get("refers-to-page-id")),
        digest,
        size,
        payload,
    )


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None
