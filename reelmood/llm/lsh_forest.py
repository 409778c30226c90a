"""MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005) for near-duplicate candidate generation.

Each tree maps a text to a path of MinHash labels. A tree is stored as its sorted paths, so the
texts under any trie node are adjacent, and no node has to be collected into a single partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmood.llm.shuffles import Saver, save_table
from reelmood.llm.units import (
    WordUnits,
    compute_ngram_hashes,
    is_run_start,
    mix64,
    sorted_unique,
    get_ngram_positions,
)

# A path packs eight one-byte labels into a long, with the first label in the high byte.
PATH_LABELS = 8


@dataclass(frozen=True)
class LshForest:
    """Finds pairs at Jaccard similarity ``threshold`` with probability at least ``recall``."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9995
    trees: int = 40

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and recall are shares, and a shingle holds a word or more"
            )
        if self.expected_recall(1) < self.recall:
            raise ValueError(
                "the forest needs more trees to reach this recall at this threshold"
            )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares ``depth`` labels in some tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def paths(self, words: WordUnits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of texts with shingles, their path per tree, and their probe depths.

        A probe is a text with as many random shingles removed as the threshold allows. Its depth
        is the length of the longest prefix it shares with the original text in any tree.
        """
        text_indices, starts = get_ngram_positions(words.bounds, self.shingle_words)
        hashes = compute_ngram_hashes(words.codes(), self.shingle_words)[
            starts
        ] >> np.uint64(32)
        pairs = sorted_unique(text_indices << 32 | hashes.view(np.int64))
        text_offsets = np.flatnonzero(is_run_start(pairs >> 32))
        sizes = np.diff(text_offsets, append=len(pairs))
        n_removed = sizes - np.ceil(self.threshold * sizes).astype(np.int64)
        segment_starts = np.column_stack(
            [text_offsets, text_offsets + n_removed]
        ).ravel()

        shingles = pairs.astype(np.uint32)
        seeds = mix64(
            mix64(np.arange(1, self.trees * PATH_LABELS + 1, dtype=np.uint64))
        )
        multipliers = (seeds >> np.uint64(32)).astype(np.uint32) | 1
        minima = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, segment_starts)
                for multiplier in multipliers
            ]
        ).T
        minhashes = np.minimum(minima[0::2], minima[1::2])
        probe_minhashes = minima[1::2]

        shape = len(text_offsets), self.trees, PATH_LABELS
        prefix_lengths = np.logical_and.accumulate(
            (minhashes == probe_minhashes).reshape(shape), axis=2
        ).sum(axis=2)
        labels = (mix64(minhashes.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
        paths = np.ascontiguousarray(labels).view(">i8").astype(np.int64)
        return pairs[text_offsets] >> 32, paths, prefix_lengths.max(axis=1)

    def prefix_length(self, probe_depths: Mapping[int, int]) -> int:
        """Return the longest prefix length whose expected and probe recall meet the target, or 1."""
        n_matched = 0
        n_probes = sum(probe_depths.values())
        for depth in range(PATH_LABELS, 1, -1):
            n_matched += probe_depths.get(depth, 0)
            if (
                n_matched >= self.recall * n_probes
                and self.expected_recall(depth) >= self.recall
            ):
                return depth
        return 1

    def candidate_edges(
        self, sketches: DataFrame, save: Saver = save_table
    ) -> DataFrame:
        """Return edges connecting all texts (``doc_id, paths, probe_depth``) that share a prefix.

        There is at most one edge per text and tree, regardless of how many texts share a bucket.
        """
        depth_counts = (
            sketches.dropna(subset="probe_depth").groupBy("probe_depth").count()
        )
        dropped_bits = 8 * (
            PATH_LABELS - self.prefix_length(dict(depth_counts.collect()))
        )

        def link_bucket_members(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                trees = batch["tree"].to_numpy()
                doc_ids = batch["doc_id"].to_numpy()
                prefixes = batch["path"].to_numpy() >> dropped_bits
                is_bucket_start = is_run_start(trees) | is_run_start(prefixes)
                buckets = np.cumsum(is_bucket_start) - 1
                min_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_bucket_start))[
                    buckets
                ]
                # The first and last buckets may span batch boundaries.
                keep_mask = (
                    (doc_ids != min_ids) | (buckets == 0) | (buckets == buckets[-1])
                )
                columns = {
                    "tree": trees,
                    "prefix": prefixes,
                    "doc_id": doc_ids,
                    "least": min_ids,
                }
                yield pa.record_batch(columns).filter(keep_mask)

        sort_keys = "tree", "path", "doc_id"
        leaves = sketches.select("doc_id", F.posexplode("paths").alias("tree", "path"))
        sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = "tree int, prefix long, doc_id long, least long"
        edges = save(sorted_leaves.mapInArrow(link_bucket_members, schema))
        bucket_min_id = F.min("least").over(Window.partitionBy("tree", "prefix"))
        cross_batch_edges = edges.filter("doc_id = least").select(
            "doc_id", bucket_min_id
        )
        return edges.select("doc_id", "least").union(cross_batch_edges)
