"""Test that web archives round-trip records losslessly. All pages and records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from reelmood.llm import web_archive

FETCHED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
PAGES = [
    (5, "https://example.org/a", "<p>same é</p>"),
    (-2, "https://example.org/ü b\r\nWARC-Type: revisit", "<p>same é</p>"),
    (9, None, "<p>same é</p>"),
    (9, None, "<p>same é</p>"),
    (3, "https://example.org/empty", ""),
    (4, "https://example.org/null", None),
    (6, "https://example.org/tricky", "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (7, "https://example.org/long", "語" * 400_000),
    (None, "https://example.org/unnamed", "left out"),
]


def record(record_type: bytes, content_type: bytes, block: bytes) -> bytes:
    headers = b"warc-type: %s\r\nContent-Type: %s\r\nX-Odd:  \xff " % (
        record_type,
        content_type,
    )
    return b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


RECORDS = [
    record(b"warcinfo", b"application/warc-fields", b"software: test\r\n"),
    record(b"resource", b"image/png", bytes(range(256))),
    record(
        b"response", b"application/http", b"HTTP/1.1 200 OK\r\n\r\n" + bytes(range(256))
    ),
    record(b"request", b"application/http", b"GET / HTTP/1.1"),
    *[record(b"resource", b"text/plain", b"a crowd")] * 2_500,
]


def round_trip_archive(spark, pages, archive_dir, **options):
    schema = "page_id long, url string, html string"
    pages_df = spark.createDataFrame(pages, schema).selectExpr(
        "*", "1 AS payload", "2 AS first"
    )
    web_archive.archive_pages(pages_df, str(archive_dir), FETCHED_AT, **options)
    return web_archive.read_archive(spark, str(archive_dir))


def count_records(records_df) -> Counter:
    return Counter(bytes(row.record) for row in records_df.collect())


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_duplicate_payloads_become_revisits_of_first_page(
    spark, tmp_path, min_revisit_bytes
):
    records_df = round_trip_archive(
        spark, PAGES, tmp_path, min_revisit_bytes=min_revisit_bytes
    )
    valid_pages = [
        (page_id, (html or "").encode())
        for page_id, _, html in PAGES
        if page_id is not None
    ]
    expected = Counter()
    for page_id, payload in valid_pages:
        first_id = min(
            other_id
            for other_id, other_payload in valid_pages
            if other_payload == payload
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = page_id != first_id and len(payload) >= min_revisit_bytes
        record_fields = (
            ("revisit", first_id, b"") if is_revisit else ("response", None, payload)
        )
        expected[page_id, len(payload), digest, *record_fields] += 1
    page_id_col, refers_to_col = map(web_archive.page_id_in, ("record_id", "refers_to"))
    parsed_df = web_archive.describe_records(records_df).select(
        page_id_col,
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to_col,
        "payload",
    )
    assert Counter(map(tuple, parsed_df.collect())) == expected
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == len(
        {p for _, p in valid_pages}
    )

    web_archive.write_warc_files(records_df, f"{tmp_path}/files")
    assert count_records(
        web_archive.read_warc_files(spark, f"{tmp_path}/files")
    ) == count_records(records_df)


def test_records_round_trip_losslessly_through_files_and_archives(spark, tmp_path):
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS)))
    records_df = web_archive.read_warc_files(spark, f"{tmp_path}/in.warc.gz")
    malformed = [b"", b"\r\n", b"no header at all", RECORDS[1][:-9]]
    malformed_df = spark.createDataFrame(
        [(content,) for content in [*malformed, None]], "record binary"
    )
    web_archive.archive_records(records_df.union(malformed_df), f"{tmp_path}/archive")
    restored_df = web_archive.read_archive(spark, f"{tmp_path}/archive")
    assert count_records(restored_df) == Counter(RECORDS + malformed)
    payload_rows = spark.read.parquet(f"{tmp_path}/archive/payloads").collect()
    assert [row.shares for row in payload_rows if row.payload == b"a crowd"] == [3]
    assert [row.shares for row in payload_rows if row.payload == bytes(range(256))] == [
        1
    ]


def test_corrupted_payload_raises(spark, tmp_path):
    round_trip_archive(spark, PAGES[:1], tmp_path / "good")
    spark.read.parquet(f"{tmp_path}/good/records").write.parquet(
        f"{tmp_path}/bad/records"
    )
    # The payload is corrupted on purpose.
    corrupted_df = spark.read.parquet(f"{tmp_path}/good/payloads").withColumn(
        "payload", F.lit(b"other")
    )
    corrupted_df.write.parquet(f"{tmp_path}/bad/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, f"{tmp_path}/bad").collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert round_trip_archive(spark, [], tmp_path).collect() == []
