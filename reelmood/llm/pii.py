"""Detect and mask personally identifiable information (PII).

Regexes detect fixed-format PII. A skip-chain conditional random field (CRF) adds context-dependent
PII: names, addresses, free-form numbers and secrets. If one mention has a context cue, as in
"Dr. Zorn", the other mentions in that document are also detected, even if distant or without a cue.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from reelmood.llm.pii_examples import invent_example
from reelmood.llm.pii_patterns import PATTERNS, Span, find_pattern_spans
from reelmood.llm.pii_tokens import Tokens
from reelmood.llm.shuffles import text_or_empty
from reelmood.llm.skip_chain import Graph, SkipChainCrf
from reelmood.llm.units import Texts, iter_batch_slices
from reelmood.runtime import share, ship_library

LABELS = ("none", "name", "address", "contact", "account", "secret")
# Training label assigned to the matches of each pattern.
PATTERN_LABELS = {
    "email": "contact",
    "ip": "contact",
    "card": "account",
    "phone": "contact",
}

MAX_EXAMPLES = 4_000
EXAMPLES_PER_STEP = 100
SLICE_BYTES = 1 << 18

_LABEL_IDS = {label: label_id for label_id, label in enumerate(LABELS)}
_LABEL_IDS |= {kind: _LABEL_IDS[label] for kind, label in PATTERN_LABELS.items()}
_PATTERN_IDS = {kind: pattern_id for pattern_id, kind in enumerate(PATTERNS, start=1)}
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EXAMPLES_SCHEMA = pa.schema({"text": pa.string(), "spans": _SPANS_TYPE})


def generate_synthetic_examples(
    documents: DataFrame, count: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``text, spans`` for at most ``count`` short texts containing synthetic PII.

    Up to half use passages from sampled documents, so the model learns this corpus's non-PII text.
    The other half are fully synthetic, so empty input still produces a usable model.
    """
    spark = documents.sparkSession
    ship_library(spark)

    def inject_pii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = map(
                invent_example, batch["text"].to_pylist(), batch["seed"].to_pylist()
            )
            yield pa.record_batch(list(zip(*examples)), schema=_EXAMPLES_SCHEMA)

    sampled = _sample_distinct(
        documents.select(text_or_empty().alias("text")), count // 2
    )
    empty_texts = spark.range(count - count // 2).select(F.lit(""), "id")
    source_texts = sampled.withColumn("seed", F.xxhash64("text")).union(empty_texts)
    return source_texts.mapInArrow(inject_pii, from_arrow_schema(_EXAMPLES_SCHEMA))


def fit_tagger(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> SkipChainCrf:
    """Fit the CRF on a hash-based sample of at most ``max_examples`` rows of ``text, spans``.

    Span kinds must be in ``LABELS`` or ``PATTERNS``; pattern matches need no annotation. Null texts
    and null lists are treated as empty, and rows are deduplicated. A model fitted on no examples
    detects nothing.
    """
    rows = examples.select(text_or_empty().alias("text"), "spans")
    return fit_tagger_from_table(_sample_distinct(rows, max_examples).toArrow())


def detect_pii(documents: DataFrame, tagger: SkipChainCrf) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` and the ``masked`` text, without a shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted
    by start. ``PATTERNS`` matches are always included and may overlap each other; tagger spans have
    a kind from ``LABELS`` and never overlap another span. Masking replaces a span with ``[kind]``.

    Each input row produces one output row regardless of its id, and identical texts get identical
    spans. Null texts are treated as empty, other columns are ignored, and empty input returns no
    rows. Each text is tagged in full, with time and memory linear in its length.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), _to_span_lists(spans)), pa.string()
        )

    tagged = documents.select(
        "doc_id", "text", _detect_spans(documents, tagger).alias("spans")
    )
    return tagged.select(
        "doc_id", "spans", mask_texts(text_or_empty(), "spans").alias("masked")
    )


def evaluate_tagger(examples: DataFrame, tagger: SkipChainCrf) -> DataFrame:
    """Return ``kind, n_wanted, n_found, n_right, precision, recall`` over all ``text, spans`` rows.

    A predicted span is correct if its example has a span with the same kind, start and end. Only
    tagger kinds that occur are reported, and a metric with a zero denominator is null. Null texts
    and null lists are treated as empty. Duplicate rows all count; spans are deduplicated per row.
    """
    expected = F.array_distinct("spans")
    predicted = _detect_spans(examples, tagger)
    predictions = examples.select(expected.alias("wanted"), predicted.alias("found"))
    span_columns = {
        "wanted": "wanted",
        "found": "found",
        "right": F.array_intersect("wanted", "found"),
    }
    spans_by_role = F.map_from_arrays(
        F.lit(list(span_columns)), F.array(*span_columns.values())
    )
    spans = predictions.select(F.explode(spans_by_role).alias("role", "spans")).select(
        "role", F.inline("spans")
    )
    counts = (
        F.count_if(F.col("role") == role).alias(f"n_{role}") for role in span_columns
    )
    return (
        spans.where(F.col("kind").isin(*LABELS))
        .groupBy("kind")
        .agg(*counts)
        .withColumn("precision", F.try_divide("n_right", "n_found"))
        .withColumn("recall", F.try_divide("n_right", "n_wanted"))
    )


def filter_spans_by_kind(spans: str | Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def tag_texts(texts: Texts, tagger: SkipChainCrf) -> list[list[Span]]:
    """Return each text's spans: pattern matches plus tagger predictions on the remaining tokens."""
    tokens = Tokens(texts)
    pattern_spans = find_pattern_spans(texts)
    pattern_ids = tokens.labels(pattern_spans, _PATTERN_IDS)
    predicted_labels = tagger.marginals(tokens.graph(pattern_ids)).argmax(axis=1)
    tagger_spans = tokens.spans(np.where(pattern_ids, 0, predicted_labels), LABELS)
    return [
        sorted(matched + predicted, key=lambda span: span.start)
        for matched, predicted in zip(pattern_spans, tagger_spans)
    ]


def fit_tagger_from_table(examples: pa.Table) -> SkipChainCrf:
    """Fit the CRF on an in-memory Arrow table of ``text, spans``."""

    def build_labelled_graph(batch: pa.Table) -> tuple[Graph, np.ndarray]:
        texts = batch["text"].combine_chunks()
        tokens = Tokens(texts)
        pattern_spans = find_pattern_spans(texts)
        gold_spans = [
            matched + annotated
            for matched, annotated in zip(pattern_spans, _to_span_lists(batch["spans"]))
        ]
        graph = tokens.graph(tokens.labels(pattern_spans, _PATTERN_IDS))
        return graph, tokens.labels(gold_spans, _LABEL_IDS)

    batch_starts = range(0, max(len(examples), 1), EXAMPLES_PER_STEP)
    batches = [
        build_labelled_graph(examples.slice(start, EXAMPLES_PER_STEP))
        for start in batch_starts
    ]
    return SkipChainCrf.fit(batches, len(LABELS))


def _detect_spans(df: DataFrame, tagger: SkipChainCrf) -> Column:
    broadcast_tagger = share(df.sparkSession, tagger)

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def tag_batch(texts: pa.Array) -> pa.Array:
        results = (
            tag_texts(texts[row_slice], broadcast_tagger.value)
            for row_slice in iter_batch_slices(texts, SLICE_BYTES)
        )
        return pa.array([spans for result in results for spans in result], _SPANS_TYPE)

    return tag_batch("text")


def _sample_distinct(df: DataFrame, count: int) -> DataFrame:
    """Sample at most ``count`` distinct rows, prefiltering by hash to keep the shuffle small."""
    text_hash = F.xxhash64("text")
    prefiltered = df.where(F.pmod(text_hash, F.lit(max(df.count(), 1))) < 2 * count)
    return prefiltered.distinct().orderBy(text_hash, *df.columns).limit(count)


def _to_span_lists(spans: pa.Array | pa.ChunkedArray) -> list[list[Span]]:
    return [
        [Span(**span) for span in row_spans or []] for row_spans in spans.to_pylist()
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for kind, start, end in spans:
        segments += [text[cursor:start], f"[{kind}]"] if start >= cursor else []
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
