"""Queries that run each operator on a folder of tables and return a compact report for comparison.

The folder contains ``documents`` (``doc_id, text``), ``labels`` (``doc_id, quality, toxic``),
``benchmark`` (``item_id, text``), ``pages`` (``page_id, url, html``) and ``embeddings``
(``vec_id, embedding``), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm import web_archive
from reelmood.llm.decontamination import find_contamination
from reelmood.llm.jaccard_join import jaccard_join
from reelmood.llm.line_dedup import remove_common_lines
from reelmood.llm.packing import pack_documents
from reelmood.llm.pii import (
    detect_pii,
    fit_tagger,
    generate_synthetic_examples,
    filter_spans_by_kind,
)
from reelmood.llm.pii_patterns import PATTERNS
from reelmood.llm.prefix_trie import PrefixTrie
from reelmood.llm.quality_rules import apply_quality_rules, learn_quality_rules
from reelmood.llm.substring_dedup import remove_repeated_passages
from reelmood.llm.suffix_dedup import remove_repeated_bytes
from reelmood.llm.token_counts import length_histogram
from reelmood.llm.toxicity import fit_toxicity, score_toxicity
from reelmood.llm.whitening import (
    QuantisationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from reelmood.runtime import new_staging_folder
from reelmood.sources.storage import Location

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return (Location(spark, folder) / f"{name}.parquet").read_table()


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a web archive, read it back and summarise each page's record."""
    archive_path = new_staging_folder(spark).path
    web_archive.archive_pages(
        read_table(spark, folder, "pages"), archive_path, datetime.now(UTC)
    )
    return web_archive.describe_records(
        web_archive.read_archive(spark, archive_path)
    ).select(
        web_archive.page_id_in("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        web_archive.page_id_in("refers_to").alias("refers_to"),
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 35-word passage that occurs more than once and report per-document counts."""
    result = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=35
    )
    return result.select("doc_id", "n_words", "n_removed", _kept_sha256("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, excluding the ``held_out`` quarter from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_table(spark, folder, "documents"))


def without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and report per-document counts."""
    result = remove_common_lines(
        read_table(spark, folder, "documents"), min_documents=10
    )
    return result.select("doc_id", "n_lines", "n_dropped", _kept_sha256("text"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to up to 20% of an item."""
    documents, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items).drop("document")


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document counts."""
    result = remove_repeated_bytes(
        read_table(spark, folder, "documents"), min_bytes=100
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return result.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _kept_sha256("kept")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base counts, ``kept`` flag and the learned rule that rejects it."""
    documents = read_table(spark, folder, "documents")
    rules = learn_quality_rules(documents, read_table(spark, folder, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(documents, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact histogram of document lengths in tokens, with its suffix sums."""
    return length_histogram(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and report each chunk's placement."""
    return describe_pieces(pack_documents(read_table(spark, folder, "documents")))


def describe_pieces(chunks: DataFrame) -> DataFrame:
    """Return packed chunks with their token ids replaced by a checksum."""
    placement_columns = "doc_tokens", "sequence_id", "offset", "tier", "step_id"
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *placement_columns,
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's first 32 whitened components, using a quantisation step of 1/64."""
    embeddings = read_table(spark, folder, "embeddings")
    model = fit_whitening(
        embeddings, components=32, grid=QuantisationGrid(scale=64, offset=1_000_000)
    )
    whitened = whiten(embeddings, model)
    error = identity_error(whitened) if model.n else 0.0
    exploded = whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value")
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return exploded.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        explained[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return trie nodes with a checksum of the conversations ending at each. Bytes count as tokens."""
    key_columns = ("conv_id", "depth", "parent_conv_id")
    count_columns = ("n_convs", "n_children", "n_leaves")
    saved_tokens = F.col("saved_bytes").alias("saved_tokens")
    return trie.with_ending_digests().select(
        *key_columns, *count_columns, saved_tokens, "ends_sha256"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the pattern-matched spans."""
    documents = read_table(spark, folder, "documents")
    detections = detect_pii(
        documents, fit_tagger(generate_synthetic_examples(documents))
    )
    counts = {
        f"n_{kind}": F.size(filter_spans_by_kind("spans", kind)).cast("long")
        for kind in PATTERNS
    }
    checksum = F.sha2(
        _format_spans(filter_spans_by_kind("spans", *PATTERNS)), 256
    ).alias("base_sha256")
    formatted_spans = _format_spans(F.col("spans")).alias("spans")
    return detections.withColumns(counts).select(
        "doc_id", *counts, checksum, formatted_spans
    )


def _format_spans(spans: Column) -> Column:
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(span_strings, ",")


def _kept_sha256(column: str) -> Column:
    return F.sha2(column, 256).alias("kept_sha256")
