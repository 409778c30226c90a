"""Remove repeated word sequences using relative Lempel-Ziv parsing.

The reference is the corpus itself, partitioned into blocks by anchor (see
:mod:`reelmood.llm.repeats`). A factor of at least one window can only come from the block for the
passage's own anchor, so parsing against that block is equivalent to parsing against all blocks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.repeats import BucketedPassages, RepeatSearch
from reelmood.llm.units import WordUnits, is_run_start, get_parent_indices


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 35, **layout: int
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and not normalised. All occurrences are removed, including
    the first and repeats within one document. Sequences are matched against the original input
    and never cross document boundaries.

    Returns ``doc_id, n_words, n_removed``, the removed ``spans`` as word offsets (end exclusive),
    and ``text``, the remaining words joined by single spaces.

    Null text has no words, and nothing is removed from texts shorter than ``min_words``. Rows with
    a null id are dropped; for duplicate ids, the longest text is kept. Other columns are ignored.
    Empty input returns no rows. Long texts are searched in full, so each must fit in one task.
    ``layout`` overrides the size settings of :class:`RepeatSearch` without affecting the result.
    """
    result = RepeatSearch(WordUnits, min_words, long_factors, **layout).apply(documents)
    n_words = F.col("n_units").alias("n_words")
    text = F.col("kept").cast("string").alias("text")
    return result.select("doc_id", n_words, "n_removed", "spans", text)


def long_factors(
    passages: BucketedPassages, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily parse all passages in lockstep and return factors of at least ``min_words`` words.

    A standard parse resumes at the end of a factor and would miss a repeat spanning that boundary.
    This one resumes at the first window that extends past the factor.
    """
    reference = ReferenceBlock(passages.units)
    cursors = passages.units.bounds[:-1]
    ends = passages.units.bounds[1:]
    # A recurring passage matches its duplicate in full, so it is a single factor.
    factors = [(cursors[passages.recurs], ends[passages.recurs])]
    is_active = ~passages.recurs
    while is_active.any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        lengths = reference.longest_match(cursors)
        is_long = lengths >= min_words
        factors.append((cursors[is_long], (cursors + lengths)[is_long]))
        cursors = cursors + np.maximum(lengths - min_words + 1, 1)
        is_active = cursors + min_words <= ends
    starts, ends = zip(*factors)
    return np.concatenate(starts), np.concatenate(ends)


class ReferenceBlock:
    """Passages indexed by a suffix array of their words, built by prefix doubling."""

    def __init__(self, words: WordUnits) -> None:
        ranks = words.ids() + 1
        positions = np.arange(len(ranks))
        self._remaining = words.bounds[get_parent_indices(words.bounds) + 1] - positions
        # Level k ranks the suffixes by their first 2^k words; 0 is the end-of-passage sentinel.
        self._ranks = [ranks.astype(np.int32)]
        self._suffixes = np.argsort(ranks, kind="stable")
        for level in range(int(self._remaining.max()).bit_length()):
            offset = 1 << level
            keys = ranks << 32 | np.where(
                self._remaining > offset, np.roll(ranks, -offset), 0
            )
            self._suffixes = self._suffixes[
                np.argsort(keys[self._suffixes], kind="stable")
            ]
            ranks[self._suffixes] = np.cumsum(is_run_start(keys[self._suffixes]))
            self._ranks.append(ranks.astype(np.int32))
        self._places = np.empty_like(positions)
        self._places[self._suffixes] = positions

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of each position's longest match at any other position."""
        ranks = self._places[positions]
        before, after = (
            self._suffixes.take(ranks + step, mode="wrap") for step in (-1, 1)
        )
        return np.maximum(
            self._common(positions, before), self._common(positions, after)
        )

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits = np.minimum(self._remaining[left], self._remaining[right]) * (
            left != right
        )
        lengths = np.zeros_like(limits)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            left_rank, right_rank = ranks.take(
                [left + lengths, right + lengths], mode="clip"
            )
            lengths += (
                (left_rank == right_rank) & (lengths + (1 << level) <= limits)
            ) * (1 << level)
        return lengths
