"""Sparse matrix-vector products between a batch of rows and the vectors of multiple fits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


class SparseRows:
    """A batch of non-empty ``active_entries``. Operand and result arrays have one row per fit."""

    def __init__(self, entries: pa.StructArray, size: int) -> None:
        indices, values = entries.flatten()
        self._size = size
        self._values = values.flatten().to_numpy()
        self._lengths = values.value_lengths().to_numpy().astype(np.intp)
        self._features = indices.flatten().to_numpy().astype(np.intp)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of every row with each of the vectors."""
        row_offsets = np.cumsum(self._lengths) - self._lengths
        products = (vector.take(self._features) * self._values for vector in vectors)
        return np.array([np.add.reduceat(product, row_offsets) for product in products])

    def summed(self, weights: np.ndarray, squared: bool = False) -> np.ndarray:
        """Return each fit's weighted sum of the rows, squaring the values first if ``squared``."""
        values = self._values**2 if squared else self._values
        products = (
            row_weights.repeat(self._lengths) * values for row_weights in weights
        )
        return np.array(
            [np.bincount(self._features, product, self._size) for product in products]
        )
