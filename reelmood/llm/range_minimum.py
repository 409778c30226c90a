"""Constant-time range minimum queries with a sparse table (Bender and Farach-Colton, LATIN 2000)."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """Precomputed minima of all ranges with a power-of-two width. All queries are vectorised."""

    def __init__(self, values: np.ndarray) -> None:
        self._minima = {1: values}
        while 2 * (width := max(self._minima)) <= len(values):
            prev_level = self._minima[width]
            self._minima[2 * width] = np.minimum(
                prev_level[:-width], prev_level[width:]
            )

    def minimum(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty ``values[start:end]`` from two covering ranges."""
        result = np.empty(len(starts), self._minima[1].dtype)
        lengths = ends - starts
        for width, minima in self._minima.items():
            query_idx = np.flatnonzero((width <= lengths) & (lengths < 2 * width))
            result[query_idx] = np.minimum(
                minima[starts[query_idx]], minima[ends[query_idx] - width]
            )
        return result

    def reach_left(self, ends: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each end, return the smallest start with all ``values[start:end] >= threshold``."""
        starts = ends.copy()
        for width, minima in reversed(self._minima.items()):
            in_bounds = np.flatnonzero(starts >= width)
            starts[in_bounds] -= width * (
                minima[starts[in_bounds] - width] >= thresholds[in_bounds]
            )
        return starts

    def reach_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each start, return the largest end with all ``values[start:end] >= threshold``."""
        ends = starts.copy()
        for width, minima in reversed(self._minima.items()):
            in_bounds = np.flatnonzero(ends < len(minima))
            ends[in_bounds] += width * (
                minima[ends[in_bounds]] >= thresholds[in_bounds]
            )
        return ends
