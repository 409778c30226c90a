"""Exact nearest-neighbour search over sparse vectors with a block-max inverted index.

Posting lists for the few terms that contribute most to similarity are split into blocks, with the
maximum weight stored per block. This gives an upper bound on a query's similarity to any example in
a block, so a block is scored only if it could improve the current top k (Ding and Suel, SIGIR
2011). Among the remaining posting lists, long ones with a low query weight are skipped and their
contribution is bounded. All candidates that survive pruning are then rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmood.functions.batches import lengths_to_offsets
from reelmood.llm.units import (
    to_binary_array,
    iter_chunk_bounds,
    get_parent_indices,
    concat_ranges,
)

BLOCK_EXAMPLES = 256
BLOCKED_LISTS = 384
# Skipped posting lists can contribute at most this fraction of the current top-k threshold.
SKIPPED_FRACTION = 0.125
QUERIES_PER_STEP = 96
POSTINGS_PER_STEP = 1 << 16
# Bounds are accumulated in float32; the relative error per term is below this tolerance.
SCORE_TOLERANCE = 2.0**-21
# Round similarities so that ties do not depend on summation order.
DECIMALS = 12

_POSTING = np.dtype([("example", np.int32), ("weight", np.float32)])


class SparseRows(NamedTuple):
    """A CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` in ``terms`` and ``values``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = np.diff(self.offsets)[rows]
        offsets = lengths_to_offsets(lengths)
        terms, values = (
            np.empty(offsets[-1], array.dtype) for array in (self.terms, self.values)
        )
        for start, end in iter_chunk_bounds(offsets, POSTINGS_PER_STEP):
            src = concat_ranges(self.offsets[rows[start:end]], lengths[start:end])
            dst = slice(offsets[start], offsets[end])
            terms[dst], values[dst] = self.terms[src], self.values[src]
        return SparseRows(offsets, terms, values)

    def pieces(self) -> Iterator[tuple[slice, SparseRows]]:
        """Yield ``(row slice, view)`` chunks of consecutive rows to keep temporary arrays small."""
        for start, end in iter_chunk_bounds(self.offsets, POSTINGS_PER_STEP):
            offsets = self.offsets[start : end + 1]
            entries = slice(offsets[0], offsets[-1])
            chunk = SparseRows(
                offsets - offsets[0], self.terms[entries], self.values[entries]
            )
            yield slice(start, end), chunk


class Neighbours(NamedTuple):
    """Search results for each query, nearest first. Unfilled slots have similarity 0."""

    examples: np.ndarray
    similarities: np.ndarray
    blocks_read: int


class BlockMaxIndex:
    """An index of vectors with positive values. Pruning works best if similar ones are adjacent."""

    def __init__(self, examples: SparseRows, n_terms: int) -> None:
        self.n_blocks = max(1, -(-(len(examples.offsets) - 1) // BLOCK_EXAMPLES))
        self._examples, n_slots = examples, self.n_blocks * BLOCK_EXAMPLES
        lengths = np.zeros(n_terms, np.int64)
        sum_squares = np.zeros(n_terms)
        for _, chunk in examples.pieces():
            np.add.at(lengths, chunk.terms, 1)
            np.add.at(sum_squares, chunk.terms, chunk.values**2)
        blocked_terms = np.argsort(-lengths * sum_squares, kind="stable")[
            :BLOCKED_LISTS
        ]
        self._columns = np.full(n_terms, -1, np.int16)
        self._columns[blocked_terms] = np.arange(len(blocked_terms))

        self._rest, self._longest = np.zeros(n_slots, np.float32), np.zeros(
            self.n_blocks, np.float32
        )
        self._blocks = np.empty(
            (self.n_blocks, len(blocked_terms), BLOCK_EXAMPLES), np.float32
        )
        example_ids = np.arange(len(examples.offsets) - 1)
        for block in range(self.n_blocks):
            block_rows = slice(block * BLOCK_EXAMPLES, (block + 1) * BLOCK_EXAMPLES)
            weights = np.zeros((BLOCK_EXAMPLES, len(blocked_terms)), np.float32)
            self._split(
                examples.take(example_ids[block_rows]), weights, self._rest[block_rows]
            )
            self._blocks[block] = weights.T
            self._longest[block] = np.linalg.norm(weights, axis=1).max()
        self._maxima = self._blocks.max(axis=2).T

        lengths[blocked_terms] = 0
        postings = self._postings(lengths_to_offsets(lengths))
        # Arrow's take on binary values is much faster than gathering slices in NumPy.
        self._lists = to_binary_array(
            postings.view(np.uint8), lengths_to_offsets(lengths) * _POSTING.itemsize
        )
        self._lengths = lengths.astype(np.int32)

    def __reduce__(self) -> tuple:
        """Pickle only the examples; posting lists would double the size and rebuild in a second."""
        return BlockMaxIndex, (self._examples, len(self._lengths))

    def search(self, queries: SparseRows, k: int) -> Neighbours:
        """Return each query's top ``k`` examples by dot product, breaking ties by lowest index."""
        n_queries = len(queries.offsets) - 1
        blocks_read = 0
        examples = np.zeros((n_queries, k), np.int64)
        similarities = np.zeros((n_queries, k))
        dense_query = np.zeros(len(self._lengths))
        for start in range(0, n_queries, QUERIES_PER_STEP):
            rows = np.arange(start, min(start + QUERIES_PER_STEP, n_queries))
            batch = queries.take(rows)
            scores, n_read = self._read_blocks(batch, k)
            blocks_read += n_read
            skipped_norms = self._read_lists(batch, scores, k)
            for row, row_scores, skipped_norm, threshold in zip(
                rows, scores, skipped_norms, _top_k_lower_bounds(batch, scores, k)
            ):
                candidates = np.flatnonzero(
                    row_scores + skipped_norm * self._rest >= threshold
                )
                entries = slice(*queries.offsets[row : row + 2])
                dense_query[queries.terms[entries]] = queries.values[entries]
                exact_scores = self._products(candidates, dense_query).round(DECIMALS)
                dense_query[queries.terms[entries]] = 0
                top_k = np.argsort(-exact_scores, kind="stable")[:k]
                examples[row, : len(top_k)], similarities[row, : len(top_k)] = (
                    candidates[top_k],
                    exact_scores[top_k],
                )
        return Neighbours(examples, similarities, blocks_read)

    def _postings(self, offsets: np.ndarray) -> np.ndarray:
        """Build the posting lists for non-blocked terms, each starting at its offset."""
        postings = np.empty(offsets[-1], _POSTING)
        write_offsets = offsets[:-1].copy()
        for rows, chunk in self._examples.pieces():
            entries = np.flatnonzero(self._columns[chunk.terms] < 0)
            entries = entries[np.argsort(chunk.terms[entries], kind="stable")]
            terms = chunk.terms[entries]
            positions = (
                write_offsets[terms]
                + np.arange(len(terms))
                - np.searchsorted(terms, terms)
            )
            postings["example"][positions] = (
                rows.start + get_parent_indices(chunk.offsets)[entries]
            )
            postings["weight"][positions] = chunk.values[entries]
            np.add.at(write_offsets, terms, 1)
        return postings

    def _split(
        self, vectors: SparseRows, weights: np.ndarray, residual_norms: np.ndarray
    ) -> None:
        """Fill ``weights`` for blocked terms and ``residual_norms`` with the norm of the rest."""
        row = get_parent_indices(vectors.offsets)
        column = self._columns[vectors.terms]
        weights[row[column >= 0], column[column >= 0]] = vectors.values[column >= 0]
        residual_norms[:] = np.sqrt(
            np.bincount(row, vectors.values**2 * (column < 0), len(residual_norms))
        )

    def _read_blocks(self, queries: SparseRows, k: int) -> tuple[np.ndarray, int]:
        """Score unpruned blocks; return partial query-example scores and the block read count."""
        n_queries = len(queries.offsets) - 1
        weights = np.zeros((n_queries, len(self._maxima)), np.float32)
        residual_norms = np.zeros(n_queries)
        self._split(queries, weights, residual_norms)
        norm_bounds = np.outer(np.linalg.norm(weights, axis=1), self._longest)
        block_bounds = np.minimum(weights @ self._maxima, norm_bounds)
        residual_bounds = np.outer(
            residual_norms, self._rest.reshape(self.n_blocks, -1).max(axis=1)
        )
        upper_bounds = np.where(block_bounds > 0, block_bounds + residual_bounds, 0)
        block_scores = np.zeros((n_queries, self.n_blocks, BLOCK_EXAMPLES), np.float32)
        scores = block_scores.reshape(n_queries, -1)

        def score_blocks(mask: np.ndarray) -> int:
            for block in np.flatnonzero(mask.any(axis=0)):
                query_ids = np.flatnonzero(mask[:, block])
                block_scores[query_ids, block] = (
                    weights[query_ids] @ self._blocks[block]
                )
            upper_bounds[mask] = 0
            return int(mask.sum())

        n_initial_reads = score_blocks(
            (upper_bounds > 0)
            & (upper_bounds == upper_bounds.max(axis=1, keepdims=True))
        )
        return scores, n_initial_reads + score_blocks(
            upper_bounds >= _top_k_lower_bounds(queries, scores, k)
        )

    def _read_lists(
        self, queries: SparseRows, scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Add non-blocked postings to ``scores``; return the norm of each query's skipped terms."""
        query_ids = get_parent_indices(queries.offsets)
        lengths = self._lengths[queries.terms]
        # Split each query's skip budget across its posting lists in proportion to their length.
        n_postings = np.maximum(np.bincount(query_ids, lengths, len(scores)), 1)
        skip_budgets = (
            SKIPPED_FRACTION * _top_k_lower_bounds(queries, scores, k)[:, 0]
        ) ** 2 / n_postings
        is_skipped = queries.values**2 < skip_budgets[query_ids] * lengths
        selected = np.flatnonzero(~is_skipped & (lengths > 0))
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(lengths[selected]), POSTINGS_PER_STEP
        ):
            chunk = selected[start:end]
            postings = np.frombuffer(
                self._lists.take(queries.terms[chunk]).buffers()[2], _POSTING
            )
            flat_indices = (
                np.repeat(query_ids[chunk] * scores.shape[1], lengths[chunk])
                + postings["example"]
            )
            query_weights = np.repeat(
                queries.values[chunk].astype(np.float32), lengths[chunk]
            )
            np.add.at(
                scores.reshape(-1), flat_indices, query_weights * postings["weight"]
            )
        sum_squares = np.bincount(
            query_ids, queries.values**2 * is_skipped, len(scores)
        )
        return np.sqrt(sum_squares).astype(np.float32)

    def _products(self, example_ids: np.ndarray, dense_query: np.ndarray) -> np.ndarray:
        offsets, terms, values = self._examples
        row_slices = map(
            slice, offsets[example_ids].tolist(), offsets[example_ids + 1].tolist()
        )
        return np.array(
            [
                dense_query.take(terms[entries]) @ values[entries]
                for entries in row_slices
            ]
        )


def _top_k_lower_bounds(queries: SparseRows, scores: np.ndarray, k: int) -> np.ndarray:
    """Return a positive lower bound on the score needed to reach each query's top ``k``.

    Taking the maximum per block slot is safe, since ``k`` distinct slots give distinct examples.
    """
    if k <= BLOCK_EXAMPLES:
        scores = scores.reshape(len(scores), -1, BLOCK_EXAMPLES).max(axis=1)
    kth_scores = np.sort(scores)[:, -k:][:, :1]
    rounding_step = 10.0**-DECIMALS
    lower_bounds = (
        kth_scores * (1 - SCORE_TOLERANCE * (1 + np.diff(queries.offsets)[:, None]))
        - rounding_step
    )
    return np.maximum(lower_bounds, rounding_step / 4).astype(np.float32)
