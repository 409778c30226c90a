"""Delta-encode a text's shingles against a pivot text: exact, and compact for near-duplicates.

A shingle that occurs in the pivot is identified by its first position there. These ids are
run-length encoded in ``held`` as alternating start ids and lengths. The remaining shingles come
from the passages in ``added``. Texts that share a pivot can thus be compared without its text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmood.functions.batches import list_offsets, lengths_to_offsets
from reelmood.llm.shingle_sets import ShingleSets
from reelmood.llm.units import (
    WordUnits,
    compute_ngram_ids,
    is_run_start,
    get_parent_indices,
    concat_ranges,
    sorted_unique,
    get_ngram_positions,
)


class PivotDifferences(NamedTuple):
    """Per-text deltas, with distinct shingle counts for the text, its pivot and their overlap."""

    held: pa.ListArray
    added: pa.ListArray
    sizes: np.ndarray
    pivot_sizes: np.ndarray
    shared: np.ndarray


def compute_pivot_differences(
    texts: pa.Array, pivots: pa.Array, shingle_size: int
) -> PivotDifferences:
    """Diff each text against the pivot in the same row. Every pivot needs at least one shingle."""
    pivots = pivots.dictionary_encode()
    n_texts = len(texts)
    pivot_idx = pivots.indices.to_numpy() + len(texts)
    words = WordUnits(pa.concat_arrays([texts, pivots.dictionary]))
    row_idx, starts = get_ngram_positions(words.bounds, shingle_size)
    shingles = compute_ngram_ids(words.ids(), shingle_size)[starts] << 32
    is_text = row_idx < n_texts
    sizes = np.bincount(sorted_unique(shingles | row_idx) % (1 << 32))

    pivot_keys, first_idx = np.unique((shingles | row_idx)[~is_text], return_index=True)
    pivot_shingle_ids = (starts - words.bounds[row_idx])[~is_text][first_idx]
    text_idx = row_idx[is_text]
    starts = starts[is_text]
    lookup_keys = shingles[is_text] | pivot_idx[text_idx]
    match_idx = np.searchsorted(pivot_keys, lookup_keys)
    in_pivot = pivot_keys.take(match_idx, mode="clip") == lookup_keys

    shared_text_idx, start_ids, run_lengths = _runs(
        text_idx[in_pivot], pivot_shingle_ids[match_idx[in_pivot]]
    )
    shared_runs = pa.array(
        np.column_stack([start_ids, run_lengths]).ravel(), pa.int32()
    )
    added_text_idx, first_word, n_added = _runs(text_idx[~in_pivot], starts[~in_pivot])
    added_passages = words.passages(first_word, first_word + n_added + shingle_size - 1)
    return PivotDifferences(
        held=_group_by_text(shared_runs, shared_text_idx.repeat(2), n_texts),
        added=_group_by_text(added_passages, added_text_idx, n_texts),
        sizes=sizes[:n_texts],
        pivot_sizes=sizes[pivot_idx],
        shared=np.bincount(shared_text_idx, run_lengths, n_texts).astype(np.int64),
    )


def reconstruct_shingle_sets(
    shared_runs: pa.ListArray, added_passages: pa.ListArray, shingle_size: int
) -> ShingleSets:
    """Reconstruct the shingle sets of texts that are delta-encoded against the same pivot."""
    start_ids, run_lengths = shared_runs.flatten().to_numpy().reshape(-1, 2).T
    shared_text_idx = get_parent_indices(list_offsets(shared_runs) // 2).repeat(
        run_lengths
    )
    shared_ids = concat_ranges(start_ids, run_lengths)
    words = WordUnits(added_passages.flatten())
    passage_idx, starts = get_ngram_positions(words.bounds, shingle_size)
    added_ids = (
        compute_ngram_ids(words.ids(), shingle_size)[starts]
        + shared_ids.max(initial=0)
        + 1
    )
    added_text_idx = get_parent_indices(list_offsets(added_passages))[passage_idx]
    return ShingleSets(
        np.append(shared_ids, added_ids),
        np.append(shared_text_idx, added_text_idx),
        len(shared_runs),
    )


def _runs(
    text_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and length of each run of consecutive values within a text."""
    pairs = sorted_unique(text_idx << 32 | values)
    run_starts = np.flatnonzero(is_run_start(pairs - np.arange(len(pairs))))
    return *np.divmod(pairs[run_starts], 1 << 32), np.diff(
        run_starts, append=len(pairs)
    )


def _group_by_text(
    values: pa.Array, text_idx: np.ndarray, n_texts: int
) -> pa.ListArray:
    offsets = lengths_to_offsets(np.bincount(text_idx, minlength=n_texts))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
