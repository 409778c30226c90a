"""Vectorized conversion of list columns between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ROWS_PER_SLICE = 1_000


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield small slices of each batch, for operations that use far more memory than the input."""
    for batch in batches:
        for offset in range(0, len(batch), ROWS_PER_SLICE):
            yield batch.slice(offset, ROWS_PER_SLICE)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return start offsets into ``lists.flatten()``, plus the end. Null lists count as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unflatten_like(values: pa.Array, template: pa.ListArray) -> pa.ListArray:
    """Split flat ``values`` into lists with the same lengths as those in ``template``."""
    return pa.ListArray.from_arrays(
        pa.array(list_offsets(template), pa.int32()), values
    )


def build_word_index(words: pa.ChunkedArray) -> pd.Index:
    """Build an index for :func:`lookup_positions`. ``words`` must be unique."""
    return pd.Index(words.to_numpy(), dtype=object)


def lookup_positions(index: pd.Index, tokens: pa.Array) -> np.ndarray:
    """Return each token's position in ``index``, or -1 if not found.

    The pandas index reuses its hash table across batches, whereas Arrow would rebuild it.
    """
    encoded = tokens.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return index.get_indexer(distinct)[encoded.indices.to_numpy()]


def lookup_sorted_positions(words: pa.Array, tokens: pa.Array) -> np.ndarray:
    """Return each token's position in ``words`` (sorted ascending), or -1 if not found.

    Binary search avoids building a hash table and a Python string per word, which would use
    several times the memory of the Arrow array.
    """
    if not len(words):
        return np.full(len(tokens), -1)
    encoded = tokens.dictionary_encode()
    distinct = encoded.dictionary
    positions = np.zeros(len(distinct), np.int64)
    for bit in reversed(range(len(words).bit_length())):
        candidates = np.minimum(positions + (1 << bit), len(words) - 1)
        positions = np.where(
            pc.less_equal(words.take(candidates), distinct), candidates, positions
        )
    return np.where(pc.equal(words.take(positions), distinct), positions, -1)[
        encoded.indices.to_numpy()
    ]


def lists_to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a 2D NumPy array with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat = lists.flatten().to_numpy()
    return flat.reshape(len(lists), len(flat) // max(len(lists), 1))


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2D NumPy array to an Arrow list array with one list per row."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))
