"""Count the shingles exclusive to each text within its cluster, without pairwise comparisons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.units import (
    WordUnits,
    iter_batch_slices,
    compute_ngram_hashes,
    is_run_start,
    get_ngram_positions,
)
from reelmood.runtime import ship_library


def count_exclusive_shingles(members: DataFrame, shingle_size: int) -> DataFrame:
    """Count exclusive shingles in ``members`` (``cluster, doc_id, text``) as ``doc_id, private``.

    Documents with none are omitted. Shingles are shuffled as hashes, deduplicated per batch slice,
    so a template shared by millions of texts causes no skew. Hash collisions can only undercount.
    """
    ship_library(members.sparkSession)

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"]):
                yield _find_shingle_owners(batch[row_slice], shingle_size)

    texts = members.select("cluster", "doc_id", "text")
    shingles = texts.mapInArrow(extract_shingles, "shingle long, doc_id long")
    exclusive_doc_id = F.when(F.count("*") == 1, F.max("doc_id")).alias("doc_id")
    exclusive_shingles = shingles.groupBy("shingle").agg(exclusive_doc_id).dropna()
    return exclusive_shingles.groupBy("doc_id").agg(F.count("*").alias("private"))


def _find_shingle_owners(batch: pa.RecordBatch, shingle_size: int) -> pa.RecordBatch:
    """Return each cluster's distinct shingles, with ``doc_id`` null for those in multiple texts."""
    words = WordUnits(batch["text"])
    text_idx, starts = get_ngram_positions(words.bounds, shingle_size)
    hashes = compute_ngram_hashes(words.codes(), shingle_size)[starts].view(np.int64)
    hashes ^= batch["cluster"].to_numpy()[text_idx]
    order = np.argsort(hashes)
    hashes, text_idx = hashes[order], text_idx[order]
    run_starts = np.flatnonzero(is_run_start(hashes))
    is_shared = np.minimum.reduceat(text_idx, run_starts) != np.maximum.reduceat(
        text_idx, run_starts
    )
    doc_ids = pa.array(batch["doc_id"].to_numpy()[text_idx[run_starts]], mask=is_shared)
    return pa.record_batch({"shingle": hashes[run_starts], "doc_id": doc_ids})
