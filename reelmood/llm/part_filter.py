"""Find the parts of a cluster that may contain matches for a text, without enumerating pairs.

Implements the extended prefix filter (Wang, Li and Feng, SIGMOD 2012), with a multi-text part on
one side of the join. A match at similarity t is missing at most (1 - t) n of a text's n shingles.
Under any global ordering, their first k shared shingles are thus in the first (1 - t) n + k of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.shuffles import salted_join, save_table
from reelmood.llm.units import (
    WordUnits,
    iter_batch_slices,
    compute_ngram_hashes,
    is_run_start,
    get_ngram_positions,
)
from reelmood.runtime import ship_library

# k as a fraction of the overlap between matching texts; common phrases alone do not reach it.
WITNESS_FRACTION = 0.25


def find_candidate_parts(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``doc_id, other`` for each part that may contain a match, with no false negatives.

    ``texts`` has the columns ``cluster, doc_id, text``, the text's own ``part`` and ``kind``, and
    ``meets``, the kinds to compare it with. Texts without shingles produce no rows.
    """
    ship_library(texts.sparkSession)

    def explode_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            text_indices, shingles, min_overlap = _shingle_prefixes(
                WordUnits(rows["text"]), shingle_words, threshold
            )
            exploded = rows.drop_columns("text").take(text_indices)
            yield exploded.append_column("shingle", shingles).append_column(
                "needed", min_overlap
            )

    texts = texts.select("cluster", "doc_id", "part", "kind", "meets", "text")
    schema = f"{texts.drop('text').schema.toDDL()}, shingle long, needed long"
    prefixes = save_table(texts.mapInArrow(explode_prefixes, schema))

    join_key = F.xxhash64("cluster", "shingle", "kind").alias("key")
    postings = prefixes.withColumn("kind", F.explode("meets"))
    inverted_index = postings.groupBy(join_key).agg(
        F.collect_set("part").alias("others")
    )
    matches = salted_join(
        prefixes.select(join_key, "doc_id", "needed"), inverted_index, "key", "doc_id"
    )
    hits = matches.select("doc_id", "needed", F.explode("others").alias("other"))
    return (
        hits.groupBy(hits.columns)
        .count()
        .filter("count >= needed")
        .select("doc_id", "other")
    )


def _shingle_prefixes(
    words: WordUnits, shingle_words: int, threshold: float
) -> tuple[pa.Array, ...]:
    """Return the text index, hash and minimum overlap for each hash-ordered prefix shingle."""
    text_indices, starts = get_ngram_positions(words.bounds, shingle_words)
    hashes = compute_ngram_hashes(words.codes(), shingle_words)[starts].view(np.int64)
    order = np.lexsort((hashes, text_indices))
    order = order[is_run_start(text_indices[order]) | is_run_start(hashes[order])]
    text_indices, hashes = text_indices[order], hashes[order]

    sizes = np.bincount(text_indices)[text_indices]
    prefix_extension = WITNESS_FRACTION * threshold * sizes
    rank = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    in_prefix = rank < sizes - np.floor(threshold * sizes) + np.ceil(prefix_extension)
    # The shortest possible match has t n shingles, so its prefix extension k is smaller.
    min_overlap = np.maximum(np.floor(threshold * prefix_extension), 1).astype(np.int64)
    return tuple(
        pa.array(values[in_prefix]) for values in (text_indices, hashes, min_overlap)
    )
