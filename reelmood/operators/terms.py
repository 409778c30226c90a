"""Exact and approximate corpus-wide counts of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrays import explode_rows
from reelmood.functions.batches import iter_slices, list_offsets
from reelmood.runtime import ship_library, stage

# One in this many hash buckets is retained, along with about that fraction of the rare terms.
BUCKETS_PER_RETAINED_TERM = 16
# Merge summaries in this many partitions, because a hash table is far larger than its terms.
MERGE_FAN_IN = 16

_PHRASE_COUNTS_SCHEMA = "term string, occurrences long, df long"


def count_terms(df: DataFrame, terms: Column, *group_cols: str) -> DataFrame:
    """Return ``term``, ``occurrences`` and document frequency (column ``df``) for each group.

    Each row's distinct terms are prepended to its full term list, so both counts come from a
    single aggregation with a map-side combine, and no row key is needed.
    """
    return _aggregate_term_counts(_explode_terms(df, terms, *group_cols), *group_cols)


def count_ngrams(df: DataFrame, words: Column, max_ngram: int) -> DataFrame:
    """Compute :func:`count_terms` for all space-joined n-grams of 1 to ``max_ngram`` words.

    N-grams are counted as integer ids, and each distinct string is built only once per batch.
    """
    ship_library(df.sparkSession)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_ngram_counts(batch["words"], max_ngram)

    counts_df = df.select(words.alias("words")).mapInArrow(
        count_batches, _PHRASE_COUNTS_SCHEMA
    )
    sums = (F.sum(name).alias(name) for name in ("occurrences", "df"))
    return counts_df.groupBy("term").agg(*sums)


def count_heavy_hitters(
    df: DataFrame, terms: Column, top_k: int
) -> tuple[DataFrame, int]:
    """Return :func:`count_terms` for candidate terms and an upper bound on any other term's count.

    A first pass counts a fixed number of hash buckets, independent of corpus size. Only terms in
    the ``top_k`` largest buckets are then counted, so most rare n-grams are never shuffled.
    """
    bucket = F.pmod(F.xxhash64("term"), F.lit(top_k * BUCKETS_PER_RETAINED_TERM))
    bucket_counts_df = (
        explode_rows(df, terms, "term").groupBy(bucket.alias("bucket")).count()
    )
    top_buckets_df = stage(
        bucket_counts_df.orderBy(F.desc("count"), "bucket").limit(top_k)
    )
    n_buckets, min_count = top_buckets_df.agg(F.count("*"), F.min("count")).first()
    exploded_df = _explode_terms(df, terms).withColumn("bucket", bucket)
    candidates_df = exploded_df.join(F.broadcast(top_buckets_df), "bucket", "left_semi")
    return _aggregate_term_counts(candidates_df), min_count if n_buckets == top_k else 0


def count_occurrences(df: DataFrame, terms: Column) -> DataFrame:
    """Count each term across all rows, returning ``term, occurrences``."""
    return (
        explode_rows(df, terms, "term")
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"))
    )


def smoothed_idf(doc_freq: Column, n_docs: Column | int) -> Column:
    """Return the IDF (at least 1), smoothed as if one extra document contained every term."""
    return F.log((F.lit(n_docs) + 1) / (doc_freq + 1)) + 1


def estimate_frequent_terms(
    df: DataFrame, terms: Column, top_k: int, n_counters: int
) -> DataFrame:
    """Return ``term, estimate`` for the ``top_k`` most frequent terms using Misra-Gries summaries.

    Each task emits at most ``n_counters`` terms, so the long tail of rare n-grams is never
    shuffled. Estimates undercount by at most the total occurrences divided by ``n_counters``.
    """
    if n_counters < top_k:
        raise ValueError(
            "a summary needs at least as many counters as terms are asked for"
        )
    ship_library(df.sparkSession)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: list[pa.Table] = []
        for term_lists in iter_slices(batch.column(0) for batch in batches):
            counts = pc.value_counts(term_lists.flatten())
            summaries.append(pa.table(counts.flatten(), names=["term", "estimate"]))
            if sum(map(len, summaries)) > 2 * n_counters:
                summaries = [_merge_and_prune_summaries(summaries, n_counters)]
                pa.default_memory_pool().release_unused()
        if summaries:
            yield from _merge_and_prune_summaries(summaries, n_counters).to_batches()

    return (
        df.select(terms.alias("terms"))
        .mapInArrow(summarise, "term string, estimate bigint")
        .groupBy("term")
        .agg(F.sum("estimate").alias("estimate"))
        .orderBy(F.desc("estimate"), "term")
        .limit(top_k)
    )


def _explode_terms(df: DataFrame, terms: Column, *group_cols: str) -> DataFrame:
    terms_df = df.select(*group_cols, terms.alias("every")).withColumn(
        "once", F.array_distinct("every")
    )
    sized_df = terms_df.withColumn("n_once", F.size("once"))
    return explode_rows(
        sized_df, F.concat("once", "every"), "term", "n_once", *group_cols
    )


def _aggregate_term_counts(exploded_df: DataFrame, *group_cols: str) -> DataFrame:
    in_distinct_prefix = F.col("position") < F.col("n_once")
    return exploded_df.groupBy(*group_cols, "term").agg(
        F.count_if(~in_distinct_prefix).alias("occurrences"),
        F.count_if(in_distinct_prefix).alias("df"),
    )


def _iter_ngram_counts(
    word_lists: pa.ListArray, max_ngram: int
) -> Iterator[pa.RecordBatch]:
    """Yield counts for each n-gram length, encoding an n-gram as its prefix plus its last word."""
    encoded = word_lists.flatten().dictionary_encode()
    offsets = list_offsets(word_lists)
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    word_rows = np.arange(len(word_lists)).repeat(np.diff(offsets))
    end_positions = np.arange(len(word_ids))
    ngram_ids = np.zeros(len(word_ids), np.int64)
    terms = None
    for _ in range(max_ngram):
        if not len(end_positions):
            return
        keys = ngram_ids * vocab_size + word_ids[end_positions]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        end_positions = end_positions[order]
        is_new_key = np.diff(keys, prepend=-1) != 0
        ngram_ids, (prefix_ids, last_word_ids) = np.cumsum(is_new_key) - 1, np.divmod(
            keys[is_new_key], vocab_size
        )
        ngrams = encoded.dictionary.take(last_word_ids)
        if terms is not None:
            ngrams = pc.binary_join_element_wise(
                terms.take(prefix_ids), ngrams, pa.scalar(" ", ngrams.type)
            )
        terms = ngrams
        ngram_rows = word_rows[end_positions]
        doc_freq = np.bincount(
            ngram_ids[is_new_key | (np.diff(ngram_rows, prepend=-1) != 0)]
        )
        yield pa.record_batch(
            {"term": terms, "occurrences": np.bincount(ngram_ids), "df": doc_freq}
        )
        has_next_word = end_positions + 1 < offsets[ngram_rows + 1]
        end_positions = end_positions[has_next_word] + 1
        ngram_ids = ngram_ids[has_next_word]


def _merge_and_prune_summaries(summaries: list[pa.Table], n_counters: int) -> pa.Table:
    """Merge summaries, keep the top ``n_counters`` and subtract the largest evicted count."""
    combined = pa.concat_tables(summaries)
    partition_ids = (
        pc.binary_length(combined["term"]).fill_null(0).to_numpy() % MERGE_FAN_IN
    )
    merged = pa.concat_tables(
        _sum_estimates(combined.filter(partition_ids == n)) for n in range(MERGE_FAN_IN)
    )
    estimates = merged["estimate_sum"].to_numpy()
    keep_mask = np.ones(len(merged), bool)
    decrement = 0
    if len(merged) > n_counters:
        evicted = np.argpartition(-estimates, n_counters)[n_counters:]
        keep_mask[evicted], decrement = False, estimates[evicted[0]]
    return pa.table(
        {
            "term": merged["term"].filter(keep_mask),
            "estimate": estimates[keep_mask] - decrement,
        }
    )


def _sum_estimates(counts: pa.Table) -> pa.Table:
    return counts.group_by("term", use_threads=False).aggregate([("estimate", "sum")])
