"""Read web archives (WARC, ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_to_timestamp

from lanewright.llm.batches import flat_map_rows

# Maps WARC header fields to output column names.
WARC_HEADER_COLUMNS = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
    "warc-profile": "profile",
    "warc-payload-digest": "payload_digest",
    "warc-truncated": "truncated",
}

_SCHEMA = (
    ", ".join(f"{name} string" for name in ("archive", *WARC_HEADER_COLUMNS.values()))
    + ", status int, headers array<struct<name: string, value: string>>"
    + ", payload binary, error string"
)
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\r\n]*")
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path``. Each task loads whole files into memory."""
    files_df = spark.read.format("binaryFile").load(path)
    return parse_archives(files_df.select(col("path").alias("archive"), "content"))


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the ``content`` of each ``archive`` into one row per record; no rows if null or empty.

    Each row has the ``WARC_HEADER_COLUMNS`` plus the ``status``, ``headers`` and ``payload`` of its
    HTTP response. If the record has no HTTP response, its whole block is the payload. An
    unparseable ``date`` is null. Corrupt data produces a row with an ``error``, and parsing resumes
    at the next record where possible.
    """
    records_df = flat_map_rows(
        archives.select("archive", "content"), _iter_archive_records, _SCHEMA
    )
    return records_df.withColumn("date", try_to_timestamp("date"))


def _iter_archive_records(archive: dict) -> Iterator[dict]:
    content = archive["content"] or b""
    base_record = {"archive": archive["archive"]}
    stream = io.BytesIO(content)
    try:
        for record in _parse_records(
            gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
        ):
            yield base_record | record
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield base_record | {"error": "broken compression"}


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    out_of_sync = False
    for line in stream:
        if not line.startswith(b"WARC/"):
            if line.strip() and not out_of_sync:
                out_of_sync = True
                yield {"error": "bytes outside any record"}
            continue
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        warc_headers = {
            name.lower(): value
            for name, value in _parse_headers(b"".join(header_lines))
        }
        record = {
            column: warc_headers.get(name)
            for name, column in WARC_HEADER_COLUMNS.items()
        }
        content_length = warc_headers.get("content-length", "")
        out_of_sync = (
            not re.fullmatch("[0-9]{1,10}", content_length)
            or int(content_length) >= 1 << 31
        )
        if out_of_sync:
            yield record | {"error": "no usable length"}
        elif len(block := stream.read(int(content_length))) < int(content_length):
            yield record | {"error": "cut off"}
        elif status_match := _STATUS_LINE.match(block):
            headers_end = _END_OF_HEADERS.search(block, status_match.end())
            http_headers = _parse_headers(
                block[status_match.end() : headers_end.start()]
            )
            payload = block[headers_end.end() :]
            yield record | {
                "status": int(status_match[1]),
                "headers": http_headers,
                "payload": payload,
            }
        else:
            yield record | {"payload": block}


def _parse_headers(raw_headers: bytes) -> list[tuple[str, str]]:
    try:
        text = raw_headers.decode()
    except UnicodeDecodeError:
        text = raw_headers.decode("latin-1")
    split_lines = (
        line.partition(":") for line in _HEADER_CONTINUATION.sub(" ", text).split("\n")
    )
    return [
        (name.strip(), value.strip()) for name, colon, value in split_lines if colon
    ]
