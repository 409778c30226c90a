"""Exact Jaccard similarity over word shingles for a bounded batch of texts."""

from __future__ import annotations

import numpy as np

from reelmood.llm.units import sorted_unique

SHINGLES_PER_PRODUCT = 2_048


class ShingleSets:
    """The distinct shingles of each text, built from parallel arrays of shingle and text ids."""

    def __init__(
        self, shingle_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
    ) -> None:
        pairs = sorted_unique(shingle_ids << 32 | text_ids)
        self._shingles = pairs >> 32
        self._texts = pairs % (1 << 32)
        self.sizes = np.bincount(self._texts, minlength=n_texts)

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise Jaccard similarities between the non-empty texts selected by two masks.

        If both masks select the same text, its self-similarity is not meaningful.
        """
        entry_masks = [text_mask[self._texts] for text_mask in (left, right)]
        is_shared = np.bincount(self._shingles) > 1
        for entry_mask in entry_masks:
            is_shared &= np.bincount(self._shingles, entry_mask) > 0
        columns = (np.cumsum(is_shared) - 1)[self._shingles]
        entry_masks = [
            entry_mask & is_shared[self._shingles] for entry_mask in entry_masks
        ]
        coords = [
            ((np.cumsum(text_mask) - 1)[self._texts[entry_mask]], columns[entry_mask])
            for text_mask, entry_mask in zip((left, right), entry_masks)
        ]
        intersection, n_columns = np.zeros((left.sum(), right.sum())), is_shared.sum()
        for start in range(0, n_columns, SHINGLES_PER_PRODUCT):
            end = min(start + SHINGLES_PER_PRODUCT, n_columns)
            a, b = (
                _incidence_matrix(*coo, n, start, end)
                for coo, n in zip(coords, intersection.shape)
            )
            intersection += a @ b.T
        return intersection / (
            self.sizes[left, None] + self.sizes[None, right] - intersection
        )


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, start: int, end: int
) -> np.ndarray:
    """Build columns ``start:end`` of a binary matrix from nonzero coordinates sorted by column."""
    entries = slice(*np.searchsorted(columns, [start, end]))
    matrix = np.zeros((n_rows, end - start), np.float32)
    matrix[rows[entries], columns[entries] - start] = 1
    return matrix
