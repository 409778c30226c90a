"""Remove repeated byte strings using a depth-limited radix sort of suffixes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from reelmood.llm.repeats import BucketedPassages, RepeatSearch
from reelmood.llm.units import (
    ByteUnits,
    read_uint64_windows,
    is_run_start,
    get_ngram_positions,
)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, **layout: int
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then start offset, and the first is kept. Substrings are
    matched against the original input and never cross document boundaries.

    Returns ``doc_id, n_bytes, n_removed``, the removed ``spans`` as byte offsets (end exclusive),
    and the remaining bytes as ``kept``, which is binary because a span may end inside a character.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with a
    null id are dropped; for duplicate ids, the longest text is kept. Other columns are ignored.
    Empty input returns no rows. Long texts are searched in full, so each must fit in one task.
    ``layout`` overrides the size settings of :class:`RepeatSearch` without affecting the result.
    """
    search = RepeatSearch(ByteUnits, min_bytes, later_occurrences, **layout)
    return search.apply(documents).withColumnRenamed("n_units", "n_bytes")


def later_occurrences(
    passages: BucketedPassages, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of duplicate windows, excluding each first occurrence."""
    passage_idx, suffixes = get_ngram_positions(passages.units.bounds, depth)
    buckets = passages.buckets[passage_idx]
    suffixes, groups = group_equal_suffixes(
        passages.units.data, suffixes, buckets, depth
    )
    first_starts = np.full(groups.max(initial=0) + 1, len(passages.units.data))
    np.minimum.at(first_starts, groups, suffixes)
    duplicate_starts = np.sort(suffixes[suffixes > first_starts[groups]])
    return duplicate_starts, duplicate_starts + depth


def group_equal_suffixes(
    data: bytes, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffixes sharing a ``depth``-byte prefix within their group, and their new group ids.

    Each pass sorts every group by the next radix digit, most significant first, and drops singleton
    groups. A digit has as many bytes as fit alongside the group id in a 64-bit key.
    """
    has_match = np.bincount(groups)[groups] > 1
    suffixes = suffixes[has_match]
    groups = groups[has_match]
    byte_windows = read_uint64_windows(data, ">")
    offset = 0
    while offset < depth and len(suffixes):
        width = min(depth - offset, (63 - int(groups.max()).bit_length()) // 8)
        digits = byte_windows[suffixes + offset] >> np.uint64(64 - 8 * width)
        keys = groups << 8 * width | digits.astype(np.int64)
        order = np.argsort(keys, kind="stable")
        is_group_start = is_run_start(keys[order])
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[order[has_match]]
        groups = np.cumsum(is_group_start[has_match]) - 1
        offset += width
    return suffixes, groups
