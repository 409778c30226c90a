"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads keyed
by their SHA-256 content address. ``records`` stores that address and the exact bytes before and
after each record's payload. Reads join the tables and verify each payload against its address.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.shuffles import save_table, text_or_empty, with_group_totals
from reelmood.runtime import ship_library
from reelmood.sources.storage import Location

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# To limit join skew, records that share a payload are salted into shards of about this size.
RECORDS_PER_SHARD = 1_024
RECORDS_PER_BATCH = 256

_RECORD_SCHEMA = "head binary, tail binary, address string, share long"
_PAYLOAD_SCHEMA = "address string, payload binary, shares long"


def archive_pages(
    pages: DataFrame,
    archive_path: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
) -> None:
    """Write a WARC record for each page (``page_id, url, html``) to a new archive.

    The payload is the UTF-8 encoded HTML. When pages share a payload of at least
    ``min_revisit_bytes``, the lowest page id gets a response record and the rest get revisits.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace in URLs is
    percent-encoded. Pages with a null id are dropped, and rows with duplicate ids each get a
    record. Other columns are ignored, and empty input produces an empty archive. Each page is
    stored in full as a single value, regardless of length.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.filter(F.col("page_id").isNotNull()).select("page_id", "url", payload)
    metadata_df = pages.select(
        "page_id",
        "url",
        _content_address("payload").alias("address"),
        F.sha1("payload").alias("sha1"),
        F.octet_length("payload").alias("size"),
    )
    min_id_agg = F.min("page_id"), F.min
    with_first_id_df = with_group_totals(
        save_table(metadata_df), "address", "page_id", first=min_id_agg
    )
    is_revisit = (F.col("page_id") > F.col("first")) & (
        F.col("size") >= min_revisit_bytes
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _escape_whitespace(F.coalesce("url", F.lit("about:blank"))),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    envelopes_df = with_first_id_df.select(
        F.concat(_build_header("WARC/1.1", warc_fields), http_header)
        .cast("binary")
        .alias("head"),
        F.lit(BLANK_LINE).cast("binary").alias("tail"),
        F.when(~is_revisit, F.col("address")).alias("address"),
    )
    _write_archive(envelopes_df, pages.select("payload"), archive_path)


def archive_records(records_df: DataFrame, archive_path: str) -> None:
    """Write WARC records of any type from the binary ``record`` column to a new archive.

    Records round-trip byte for byte through :func:`read_archive`, including duplicate and
    malformed ones. Nulls are dropped.
    """
    parts_df = _split(records_df.select("record").dropna())
    envelopes_df = parts_df.select(
        "head", "tail", _content_address("payload").alias("address")
    )
    _write_archive(envelopes_df, parts_df.select("payload"), archive_path)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archive's records into the binary ``record`` column.

    The query fails if a payload is missing or does not match its content address.
    """
    archive = Location(spark, archive_path)
    records_df = spark.read.schema(_RECORD_SCHEMA).parquet((archive / "records").path)
    payloads_df = spark.read.schema(_PAYLOAD_SCHEMA).parquet(
        (archive / "payloads").path
    )
    shard_id = F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    joined_df = records_df.dropna(subset="address").join(
        payloads_df.select("address", "payload", shard_id), ["address", "share"], "left"
    )
    integrity_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), "address")
    )
    payload = F.when(
        _content_address("payload") == F.col("address"), F.col("payload")
    ).otherwise(integrity_error)
    without_payload_df = records_df.filter(F.col("address").isNull()).select(
        F.concat("head", "tail")
    )
    return joined_df.select(F.concat("head", payload, "tail").alias("record")).union(
        without_payload_df
    )


def describe_records(records_df: DataFrame) -> DataFrame:
    """Parse the metadata and payload of each WARC record.

    Returns ``record_id, record_type, target_uri, refers_to, payload, payload_bytes,
    payload_digest``. The digest is a Base32-encoded SHA-1. Revisit records have no payload, so
    their size and digest come from the headers; for other records they are computed.
    """
    parts_df = _split(records_df).withColumn("sha1", F.sha1("payload"))
    is_revisit = _extract_header_field("warc_header", "WARC-Type") == "revisit"
    declared_size = _extract_header_field("http_header", "Content-Length").try_cast(
        "long"
    )
    declared_digest = F.substring_index(
        _extract_header_field("warc_header", "WARC-Payload-Digest"), ":", -1
    )
    return parts_df.select(
        _extract_header_field("warc_header", "WARC-Record-ID").alias("record_id"),
        _extract_header_field("warc_header", "WARC-Type").alias("record_type"),
        _extract_header_field("warc_header", "WARC-Target-URI").alias("target_uri"),
        _extract_header_field("warc_header", "WARC-Refers-To").alias("refers_to"),
        "payload",
        F.when(is_revisit, declared_size)
        .otherwise(F.octet_length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(_base32(F.col("sha1")))
        .alias("payload_digest"),
    )


def page_id_in(record_id: str) -> Column:
    """Extract the page id from a record id written by :func:`archive_pages`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_warc_files(records_df: DataFrame, output_path: str) -> None:
    """Write the records as uncompressed WARC files, one per partition, for other tools to read."""
    # Strip the final CRLF: the text writer appends it and passes all other bytes through.
    body = F.substring("record", 1, F.octet_length("record") - len(LINE_END)).cast(
        "string"
    )
    records_df.select(body).write.text(output_path, lineSep=LINE_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Each task loads one raw file at a time."""
    ship_library(spark)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            content.as_py() for batch in batches for content in batch["content"]
        ):
            stream = io.BytesIO(content)
            decompressed = (
                gzip.GzipFile(fileobj=stream)
                if content.startswith(b"\x1f\x8b")
                else stream
            )
            for records in batched(_iter_warc_records(decompressed), RECORDS_PER_BATCH):
                yield pa.record_batch({"record": pa.array(records, pa.binary())})

    files_df = spark.read.format("binaryFile").load(path).select("content")
    return files_df.mapInArrow(parse_files, "record binary")


def _write_archive(
    envelopes_df: DataFrame, payloads_df: DataFrame, archive_path: str
) -> None:
    """Write both tables, payloads first so that no stored record references a missing payload."""
    archive = Location(envelopes_df.sparkSession, archive_path)
    n_shards = F.ceil(F.count("*") / RECORDS_PER_SHARD).alias("shares")
    deduplicated_df = payloads_df.groupBy(
        _content_address("payload").alias("address"), "payload"
    ).agg(n_shards)
    save_table(deduplicated_df, archive / "payloads")

    envelopes_df = save_table(
        envelopes_df.withColumn("number", F.monotonically_increasing_id())
    )
    ref_count_agg = F.count("*"), F.sum
    with_counts_df = with_group_totals(
        envelopes_df.dropna(subset="address"), "address", "number", uses=ref_count_agg
    )
    shard_id = F.pmod(
        F.xxhash64("number"), F.ceil(F.col("uses") / RECORDS_PER_SHARD)
    ).alias("share")
    records_df = with_counts_df.unionByName(
        envelopes_df.filter(F.col("address").isNull()), True
    )
    save_table(
        records_df.select("head", "tail", "address", shard_id), archive / "records"
    )


def _split(records_df: DataFrame) -> DataFrame:
    """Split each record into ``head``, ``payload`` and ``tail``, plus its headers as strings."""

    def extract_header(offset: Column) -> Column:
        remainder = F.substring("record", offset + 1, F.col("end") - offset).cast(
            "string"
        )
        header = F.concat(
            F.substring_index(remainder, BLANK_LINE, 1), F.lit(BLANK_LINE)
        )
        return F.when(remainder.contains(BLANK_LINE), header).otherwise(remainder)

    payload_end = F.greatest(F.octet_length("record") - len(BLANK_LINE), F.lit(0))
    parsed_df = records_df.select("record", payload_end.alias("end"))
    parsed_df = parsed_df.withColumn("warc_header", extract_header(F.lit(0)))
    is_http = _extract_header_field("warc_header", "Content-Type").startswith(
        "application/http"
    )
    http_header = F.when(
        is_http, extract_header(F.octet_length("warc_header"))
    ).otherwise("")
    payload_start = F.octet_length("warc_header") + F.octet_length("http_header")
    return parsed_df.withColumn("http_header", http_header).select(
        "warc_header",
        "http_header",
        F.substring("record", 1, payload_start).alias("head"),
        F.substring("record", payload_start + 1, F.col("end") - payload_start).alias(
            "payload"
        ),
        F.substring("record", F.col("end") + 1, len(BLANK_LINE)).alias("tail"),
    )


def _iter_warc_records(stream: BinaryIO) -> Iterator[bytes]:
    while header := stream.readline():
        while not header.endswith(BLANK_LINE.encode()) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        expected_size = int(length_match[1]) + len(BLANK_LINE)
        if len(body := stream.read(expected_size)) < expected_size:
            raise ValueError(f"a WARC record is cut short: {header[:200]!r}")
        yield header + body


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block from the start line and non-null fields, ending with a blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(LINE_END, F.lit(start_line), *lines, F.lit(LINE_END))


def _extract_header_field(header_col: str, name: str) -> Column:
    return F.nullif(
        F.regexp_extract(header_col, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _content_address(payload_col: str) -> Column:
    return F.sha2(payload_col, 256)


def _record_id(page_id_col: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(page_id_col).cast("string"), F.lit(">"))


def _escape_whitespace(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return url


def _base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, ten digits to eight characters at a time."""
    groups = (
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET)
