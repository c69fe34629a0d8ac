"""Tests for WARC parsing and revisit resolution. All records, valid or corrupt, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from lanewright.llm.revisits import canonical_url, resolve_revisits
from lanewright.llm.warc import parse_archives, read_warc
from tests.helpers import collect_dict, collect_rows
from tests.llm.corpora import with_clashing_columns

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def record(warc_type, record_id, path, offset_seconds, block, *fields):
    date = (
        "soon"
        if offset_seconds is None
        else f"{datetime(2024, 1, 1) + timedelta(0, offset_seconds):%FT%TZ}"
    )
    url = f"http://example.com/{path}" if path else ""
    headers = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
        *fields,
    ]
    headers += [f"WARC-Target-URI: {url}", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def message(status, headers, payload=b""):
    return (
        "\r\n".join([f"HTTP/1.1 {status} Words", *headers, "", ""]).encode("latin-1")
        + payload
    )


def response(
    record_id, path, offset_seconds, *headers, status=200, payload=b"body", fields=()
):
    return record(
        "response",
        record_id,
        path,
        offset_seconds,
        message(status, headers, payload),
        *fields,
    )


def revisit(record_id, path, offset_seconds, *headers, fields=()):
    profile = PROFILE_HEADER_PREFIX + "server-not-modified"
    return record(
        "revisit",
        record_id,
        path,
        offset_seconds,
        message(304, headers),
        profile,
        *fields,
    )


def resolved(spark, records, **options):
    archives_df = spark.createDataFrame(
        [("a", r) for r in records], "archive string, content binary"
    )
    return resolve_revisits(
        with_clashing_columns(parse_archives(archives_df)), **options
    )


def test_urls_are_normalized_to_canonical_form(spark):
    expected = {
        "<HTTP://me@Example.COM:80>": "http://example.com/",
        "https://example.com.:443/A/./b/../c/..?z=1&utm_source=x&&a=2#top": (
            "https://example.com/A/?a=2&z=1"
        ),
        "https://example.com:80/../.hidden?utm_medium=x": "https://example.com:80/.hidden",
        "http://example.com?q": "http://example.com/?q",
        "/relative": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    assert (
        collect_dict(urls_df.withColumn("one", canonical_url(col("url"))), "url", "one")
        == expected
    )


def test_assigns_expected_outcome_to_each_revisit(spark):
    etag = 'ETag: "1"'
    weak_etag = 'etag: W/"1"'
    last_modified = "Last-Modified: Monday"
    records = [
        *[
            revisit("early", "a", 1, etag),
            response("first", "a", 1, etag, last_modified),
        ]
        * 2,
        response("error", "a", 2, status=500),
        response("partial", "a", 3, fields=["WARC-Truncated: length"]),
        revisit("strong", "a#x", 4, etag),
        revisit("weak", "a", 4, weak_etag),
        revisit("dated", "a", 5, last_modified),
        revisit("other tag", "a", 6, 'ETag: "2"', last_modified),
        revisit("bare", "a", 7),
        response("tie 1", "a", 8, weak_etag),
        response("tie 2", "a", 8, weak_etag, fields=["WARC-Payload-Digest: sha1:AA"]),
        revisit("stronger", "a", 9, etag),
        revisit("digest", "a", 9, etag, fields=["WARC-Payload-Digest: sha1:aa"]),
        revisit("elsewhere", "b", 9, etag),
        revisit("undated", "a", None, etag),
        revisit("nowhere", None, 9, etag),
        record(
            "revisit",
            "copy",
            "a",
            9,
            message(200, []),
            PROFILE_HEADER_PREFIX + "identical-payload-digest",
        ),
    ]
    result_df = resolved(spark, records, require_validator=True)
    assert collect_rows(
        result_df, "record_id", "outcome", "validator", "original_id", "payload"
    ) == [
        ("bare", "no_validator", None, "first", None),
        ("dated", "resolved", "last_modified", "first", b"body"),
        ("digest", "resolved", "digest", "tie 2", b"body"),
        ("early", "no_original", None, None, None),
        ("elsewhere", "no_original", None, None, None),
        ("nowhere", "unusable", None, None, None),
        ("other tag", "validator_mismatch", "etag", "first", None),
        ("strong", "resolved", "etag", "first", b"body"),
        ("stronger", "validator_mismatch", "etag", "tie 2", None),
        ("undated", "unusable", None, None, None),
        ("weak", "resolved", "etag", "first", b"body"),
    ]


def test_updates_only_allowed_headers_and_preserves_payload(spark):
    payload = b"\xff\r\n\r\nWARC/1.1\r\n" * 200_000
    stored_headers = (
        "Content-Length: 9",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: caf\xe9,\r\n  folded",
    )
    revisit_headers = (
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 5",
    )
    records = [
        response("1", "a", 1, *stored_headers, payload=payload),
        revisit("2", "a", 2, *revisit_headers),
    ]
    (row,) = resolved(spark, records).collect()
    assert (row.status, row.payload) == (200, payload)
    assert row.headers == [
        ("Content-Length", "9"),
        ("Server", "café, folded"),
        ("set-cookie", "c"),
        ("Age", "5"),
    ]


def test_skewed_url_across_partitions_matches_brute_force(spark, many_tasks):
    rng = random.Random(6)
    captures = [
        (rng.choice(["hot", f"p{rng.randrange(9)}"]), rng.randrange(400), f"r{i}")
        for i in range(900)
    ]
    originals, revisits = captures[:12], captures[12:]
    records = [
        response(record_id, path, ts, payload=record_id.encode())
        for path, ts, record_id in originals
    ]
    records += [revisit(record_id, path, ts) for path, ts, record_id in revisits]
    expected = {}
    for path, ts, record_id in revisits:
        earlier = [
            (orig_ts, orig_id.encode())
            for orig_path, orig_ts, orig_id in originals
            if orig_path == path and orig_ts < ts
        ]
        expected[record_id] = max(earlier)[1] if earlier else None
    assert collect_dict(resolved(spark, records), "record_id", "payload") == expected


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    valid_records = [response(record_id, "a", 1) for record_id in "1234"]
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, valid_records[:2])) + b"junk"
    )
    (tmp_path / "plain.warc").write_bytes(
        b"junk\nWARC/1.0\r\n\r\n" + valid_records[2] + valid_records[3][:-9]
    )
    records_df = read_warc(spark, str(tmp_path))
    assert collect_rows(records_df, "record_id", "error") == [
        *[
            ("1", None),
            ("2", None),
            ("3", None),
            ("4", "cut off"),
            (None, "broken compression"),
        ],
        *[(None, "bytes outside any record"), (None, "no usable length")],
    ]
    assert records_df.filter("record_id = '1'").first().date == datetime(
        2024, 1, 1, 0, 0, 1
    )


def test_null_and_empty_archives_return_no_rows(spark):
    assert resolved(spark, [None, b""]).collect() == []
