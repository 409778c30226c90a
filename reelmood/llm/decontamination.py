"""Benchmark contamination detection using word-level approximate substring matching.

If an item is split into k + 1 segments and occurs with at most k edits, at least one segment occurs
unchanged. Edit distance therefore only needs to be computed around exact segment matches.
Any split is valid, so segments are balanced by inverse document frequency (IDF), which prevents a
prefix shared by many items from becoming a segment of its own.
Items are broadcast in shards; with a single shard, the documents are not shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.batches import lengths_to_offsets
from reelmood.llm.shuffles import ROW_OVERHEAD_BYTES, save_table
from reelmood.llm.units import (
    Texts,
    WordUnits,
    iter_batch_slices,
    iter_chunk_bounds,
    factorize,
    compute_ngram_hashes,
    get_parent_indices,
    concat_ranges,
    sorted_unique,
)
from reelmood.runtime import share

SHARD_BYTES = 32 << 20
# Each segment is indexed by its rarest n-gram of this many words.
SEED_WORDS = 4
FILTER_BITS = 22
HITS_PER_STEP = 1 << 16

_MATCHES_TYPE = "array<struct<item_id long, distance long, end_word long>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "distance": pa.int64(), "end_word": pa.int64()})
)


def find_contamination(
    documents_df: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match every document against the benchmark ``items`` (``item_id, text``).

    Words are lowercased runs of letters and digits. An item of n words matches if it occurs with at
    most ``floor(error_rate * n)`` word insertions, deletions or substitutions. Items shorter than
    ``min_words``, including null texts, are ignored because they would match by chance.

    Returns ``doc_id, contaminated``, the input row as the struct ``document``, and ``matches``
    sorted by ``item_id``, each with the minimum ``distance`` and its first ``end_word`` (exclusive).

    There is one output row per input row regardless of ID, so empty input gives empty output. Null
    or empty texts are never flagged, and nothing is flagged if there are no items. Long texts are
    searched in full. Items are deduplicated and indexed in shards of about ``shard_bytes``. Each
    shard's index takes four times that size and needs one pass over the documents; only the matches
    are materialized between passes.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("the error rate must lie in [0, 1), and an item needs a word")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = items.dropna(subset="text").distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_shards = max(1, math.ceil(total_bytes / shard_bytes))

    def broadcast_index(shard_id: int) -> Broadcast[PieceIndex]:
        shard_df = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        return share(
            documents_df.sparkSession,
            PieceIndex(shard_df.toArrow(), error_rate, min_words),
        )

    def materialize_matches(shard_id: int) -> DataFrame:
        index = broadcast_index(shard_id)
        matches_df = save_table(
            df.select(
                "version", F.explode(_find_item_matches(index, text)).alias("match")
            )
        )
        index.destroy()
        return matches_df

    join_key = F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("version")
    df, text = documents_df.select(F.struct("*").alias("document"), join_key), F.col(
        "document.text"
    )
    raw_matches = _find_item_matches(broadcast_index(0), text)
    if n_shards > 1:
        shard_matches_df = reduce(
            DataFrame.union, map(materialize_matches, range(1, n_shards))
        )
        grouped_matches_df = shard_matches_df.groupBy("version").agg(
            F.collect_set("match").alias("others")
        )
        df = df.join(grouped_matches_df, "version", "left")
        raw_matches = F.concat(
            raw_matches, F.coalesce("others", F.array().cast(_MATCHES_TYPE))
        )
    df = df.withColumn("found", raw_matches)
    is_contaminated = F.size("found") > 0
    matches = F.sort_array(F.array_distinct("found"))
    return df.select(
        "document.doc_id",
        is_contaminated.alias("contaminated"),
        matches.alias("matches"),
        "document",
    )


def min_substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    Uses Myers' bit-parallel algorithm (J. ACM 46(3), 1999): each column of the distance matrix is
    encoded as bit vectors of positive and negative deltas, with one bit per pattern symbol.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: list[int]
    budget: int


class _Pieces(NamedTuple):
    """Segments sorted by seed hash. ``leads`` holds each seed's word offset within its segment."""

    seeds: np.ndarray
    leads: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


class PieceIndex:
    """The concatenated words of benchmark items, with segments indexed by seed width and hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int) -> None:
        items = items.filter(
            np.diff(WordUnits.folded(items["text"]).bounds) >= min_words
        )
        words = WordUnits.folded(items["text"])
        self._item_ids = items["item_id"].combine_chunks()
        self._codes = words.codes()
        self._bounds = words.bounds
        n_words = np.diff(words.bounds)
        self._budgets = np.minimum(
            np.round(error_rate * n_words, 9).astype(int), n_words - 1
        )

        cumulative_idf = _cumulative_inverse_frequency(self._codes, self._bounds)
        starts = _piece_starts(cumulative_idf, self._bounds, self._budgets + 1)
        lengths = np.diff(starts, append=len(self._codes))
        widths = np.minimum(lengths, SEED_WORDS)
        self._pieces: dict[int, _Pieces] = {}
        self._filter = np.zeros(1 << FILTER_BITS, bool)
        for width in np.unique(widths).tolist():
            spans = starts[widths == width], lengths[widths == width]
            seed_positions = _find_rarest_ngrams(cumulative_idf, *spans, width)
            seeds = compute_ngram_hashes(self._codes, width)[seed_positions]
            fields, order = (seeds, seed_positions - spans[0], *spans), np.argsort(
                seeds
            )
            self._pieces[width] = _Pieces(*(field[order] for field in fields))
            self._filter[_filter_slots(seeds)] = True

    def matches(self, texts: Texts) -> list[list[tuple[int | None, int, int]]]:
        """Return the ``(item_id, distance, end_word)`` matches for each text."""
        words = WordUnits.folded(texts)
        codes = words.codes()
        bounds = words.bounds.tolist()
        results = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), candidate_starts in self._hits(
            codes, words.bounds
        ).items():
            item = self._item(item_idx)
            item_words, distances = set(item.words), []
            for start, end in _candidate_regions(
                sorted(candidate_starts), item, bounds[text_idx], bounds[text_idx + 1]
            ):
                region = codes[start:end].tolist()
                # Count filter: the region must contain all unedited item words, in any order.
                if (
                    sum(map(item_words.__contains__, region))
                    >= len(item.words) - item.budget
                ):
                    distance, match_end = min_substring_edit_distance(
                        item.words, region
                    )
                    distances.append((distance, start + match_end - bounds[text_idx]))
            if distances and min(distances)[0] <= item.budget:
                results[text_idx].append((item.item_id, *min(distances)))
        return results

    def _item(self, item_idx: int) -> _BenchmarkItem:
        words = self._codes[
            self._bounds[item_idx] : self._bounds[item_idx + 1]
        ].tolist()
        return _BenchmarkItem(
            self._item_ids[item_idx].as_py(), words, int(self._budgets[item_idx])
        )

    def _hits(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) pair to the item start offsets implied by exact segment matches."""
        candidate_starts = defaultdict(set)
        for positions, starts, lengths in self._seed_hits(codes):
            text_indices = np.searchsorted(bounds, positions, "right") - 1
            in_bounds = (positions >= 0) & (
                positions + lengths <= bounds[text_indices + 1]
            )
            text_indices, positions, starts, lengths = np.array(
                [text_indices, positions, starts, lengths]
            )[:, in_bounds]
            mismatches = (
                codes[concat_ranges(positions, lengths)]
                != self._codes[concat_ranges(starts, lengths)]
            )
            is_exact = (
                np.diff(lengths_to_offsets(mismatches)[lengths_to_offsets(lengths)])
                == 0
            )
            item_indices = np.searchsorted(self._bounds, starts, "right") - 1
            hits = np.column_stack(
                [
                    text_indices,
                    item_indices,
                    positions - starts + self._bounds[item_indices],
                ]
            )
            for text_idx, item_idx, item_start in hits[is_exact].tolist():
                candidate_starts[text_idx, item_idx].add(item_start)
        return candidate_starts

    def _seed_hits(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate segments as (start in ``codes``, start in index, length)."""
        for width, segments in self._pieces.items():
            seeds = compute_ngram_hashes(codes, width)
            positions = np.flatnonzero(self._filter[_filter_slots(seeds)])
            first_indices = np.searchsorted(segments.seeds, seeds[positions])
            counts = (
                np.searchsorted(segments.seeds, seeds[positions], "right")
                - first_indices
            )
            for chunk in starmap(
                slice, iter_chunk_bounds(lengths_to_offsets(counts), HITS_PER_STEP)
            ):
                hit_indices = concat_ranges(first_indices[chunk], counts[chunk])
                segment_positions = (
                    positions[chunk].repeat(counts[chunk]) - segments.leads[hit_indices]
                )
                yield segment_positions, segments.starts[hit_indices], segments.lengths[
                    hit_indices
                ]


def _cumulative_inverse_frequency(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return prefix sums of word IDF, starting at 0. Each item counts as one document."""
    word_ids = factorize(codes)
    doc_freqs = np.bincount(
        sorted_unique(word_ids << 32 | get_parent_indices(bounds)) >> 32
    )
    return np.append(0, np.cumsum(np.log(len(bounds) / doc_freqs)[word_ids]))


def _piece_starts(
    cumulative_idf: np.ndarray, bounds: np.ndarray, n_segments: np.ndarray
) -> np.ndarray:
    """Return start offsets that split each item into non-empty segments of similar total IDF."""
    item_idx = get_parent_indices(lengths_to_offsets(n_segments))
    segment_idx = concat_ranges(np.zeros_like(n_segments), n_segments)
    start = bounds[item_idx]
    end = bounds[item_idx + 1]
    n_segments = n_segments[item_idx]
    target_idf = (
        cumulative_idf[start]
        + (cumulative_idf[end] - cumulative_idf[start]) * segment_idx / n_segments
    )
    nearest = np.where(
        segment_idx,
        np.searchsorted((cumulative_idf[1:] + cumulative_idf[:-1]) / 2, target_idf),
        start,
    )
    return (
        np.maximum.accumulate(np.clip(nearest - segment_idx, start, end - n_segments))
        + segment_idx
    )


def _find_rarest_ngrams(
    cumulative_idf: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return the start offset of the highest-IDF n-gram of ``width`` words in each segment."""
    positions = concat_ranges(starts, lengths - width + 1)
    offsets = lengths_to_offsets(lengths - width + 1)
    order = np.lexsort(
        (
            cumulative_idf[positions] - cumulative_idf[positions + width],
            get_parent_indices(offsets),
        )
    )
    return positions[order[offsets[:-1]]]


def _candidate_regions(
    candidate_starts: list[int], item: _BenchmarkItem, text_start: int, text_end: int
) -> Iterator[tuple[int, int]]:
    """Yield the merged text spans that could contain a match near one of the candidate starts."""
    max_match_length = len(item.words) + item.budget
    region_start = candidate_starts[0]
    for start, next_start in pairwise([*candidate_starts, math.inf]):
        if next_start - item.budget > start + max_match_length:
            yield max(region_start - item.budget, text_start), min(
                start + max_match_length, text_end
            )
            region_start = next_start


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).view(np.int64)


def _find_item_matches(index: Broadcast[PieceIndex], text: Column) -> Column:
    @F.arrow_udf(_MATCHES_TYPE)
    def match_items(texts: pa.Array) -> pa.Array:
        batches = (
            index.value.matches(texts[rows]) for rows in iter_batch_slices(texts)
        )
        return pa.array(
            [matches for batch in batches for matches in batch], _ARROW_MATCHES_TYPE
        )

    return match_items(text)
