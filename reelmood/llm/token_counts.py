"""Exact token statistics from a histogram of document lengths.

A corpus of T tokens has fewer than sqrt(2 T) + 1 distinct lengths, so the histogram is small, and
all totals can be derived from its suffix sums without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.llm.shuffles import save_table
from reelmood.llm.tokenization import broadcast_encoder
from reelmood.llm.units import iter_batch_slices

SLICE_BYTES = 4 << 20
LENGTHS_PER_RANGE = 4_096


def length_histogram(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return one row per distinct document ``length`` in tokens, with these columns:

    * ``n_documents``: the number of documents of that length,
    * ``documents_at_least`` and ``tokens_at_least``: document and token counts for documents of
      at least that length; the row with the minimum length holds the corpus totals,
    * ``truncated_tokens``: the tokens that remain if every document is truncated to that length,
    * ``cumulative_share``: the fraction of documents of at most that length.

    All rows are counted, including duplicates, and only ``text`` is read. Null or empty text has
    length 0, long texts are encoded without truncation, and empty input returns no rows.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], SLICE_BYTES):
                _, offsets = encoder.value.encode(batch["text"][row_slice])
                lengths, counts = np.unique(np.diff(offsets), return_counts=True)
                yield pa.record_batch({"length": lengths, "n_documents": counts})

    partial = documents.select("text").mapInArrow(
        count_lengths, "length long, n_documents long"
    )
    counts = partial.groupBy("length").agg(F.sum("n_documents").alias("n_documents"))
    return _add_suffix_sums(save_table(counts))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``n_truncated`` documents, ``kept_tokens`` and ``lost_tokens`` per context ``limit``."""
    limit = F.col("limit")
    with_limits = histogram.withColumn(
        "limit", F.explode(F.lit(list(limits)).cast("array<long>"))
    )
    exceeds_limit = F.col("length") > limit
    n_truncated = F.zeroifnull(
        F.max(F.when(exceeds_limit, F.col("documents_at_least")))
    )
    lost_tokens = (
        F.zeroifnull(F.max(F.when(exceeds_limit, F.col("tokens_at_least"))))
        - n_truncated * limit
    )
    return with_limits.groupBy("limit").agg(
        n_truncated.alias("n_truncated"),
        (F.max("tokens_at_least") - lost_tokens).alias("kept_tokens"),
        lost_tokens.alias("lost_tokens"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each quantile (``share``), return the minimum ``length`` whose cumulative share reaches it."""
    with_quantiles = histogram.withColumn(
        "share", F.explode(F.lit([float(q) for q in quantiles]))
    )
    candidates = with_quantiles.filter(F.col("cumulative_share") >= F.col("share"))
    return candidates.groupBy("share").agg(F.min("length").alias("length"))


def _add_suffix_sums(counts: DataFrame) -> DataFrame:
    """Compute suffix sums within each length range, then across the ranges (at most 2^19)."""
    length = F.col("length")
    n_documents = F.col("n_documents")
    binned = counts.withColumns(
        {"range": F.floor(length / LENGTHS_PER_RANGE), "n_tokens": length * n_documents}
    )
    range_totals = binned.groupBy("range").agg(
        F.sum(n_documents).alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    by_range = Window.orderBy(F.desc("range"))
    higher_ranges = by_range.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = by_range.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_offsets = range_totals.select(
        "range",
        F.zeroifnull(F.sum(n_documents).over(higher_ranges)).alias("documents_above"),
        F.zeroifnull(F.sum("n_tokens").over(higher_ranges)).alias("tokens_above"),
        F.sum(n_documents).over(all_ranges).alias("all_documents"),
        F.sum("n_tokens").over(all_ranges).alias("all_tokens"),
    )
    within_range = Window.partitionBy("range").orderBy(length.desc())
    documents_at_least = F.col("documents_above") + F.sum(n_documents).over(
        within_range
    )
    tokens_at_least = F.col("tokens_above") + F.sum("n_tokens").over(within_range)
    documents_at_most = F.col("all_documents") - documents_at_least + n_documents
    truncated_tokens = (
        F.col("all_tokens") - tokens_at_least + length * documents_at_least
    )
    return binned.join(range_offsets, "range").select(
        length,
        n_documents,
        documents_at_least.alias("documents_at_least"),
        tokens_at_least.alias("tokens_at_least"),
        truncated_tokens.alias("truncated_tokens"),
        (documents_at_most / F.col("all_documents")).alias("cumulative_share"),
    )
