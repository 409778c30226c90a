"""Find duplicate windows in a corpus without shuffling every window.

A window's anchor (minimizer) is the minimum hash of its short n-grams, so identical windows have
the same anchor, and adjacent windows usually share one. A passage is a run of windows with the
same anchor. The search makes three passes over a single shuffle of the texts:

1. Count the anchors. A window whose anchor occurs once cannot be a duplicate.
2. Shuffle the remaining passages into buckets by anchor, where a matcher compares them unit by unit.
3. Cogroup the matched spans with the texts and remove them.

Hashes are only used for partitioning, so the result is exact. Passages are deduplicated before the
shuffle, and an anchor with too many distinct passages is split into one bucket per window.

An anchor that occurs in many blocks, such as a footer's, would cause skew by sending a row from
each block to one task. These hot anchors are detected up front by sampling the blocks. They skip
the count, and their passages are salted by block group and deduplicated before the final match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmood.functions.batches import lengths_to_offsets
from reelmood.llm.shuffles import DocumentBlocks
from reelmood.llm.units import (
    Texts,
    Units,
    factorize,
    compute_ngram_hashes,
    is_run_start,
    concat_ranges,
    reduce_sliding_windows,
    sorted_unique,
)
from reelmood.runtime import share, ship_library

BLOCK_BYTES = 1 << 20
MAX_BUCKET_PASSAGES = 32_768
WINDOWS_PER_STEP = 1 << 14
# An anchor is hot if one row per block containing it would fill this fraction of a bucket. At that
# threshold it is expected in SAMPLED_BLOCKS sampled blocks. Only the hottest anchors are broadcast.
HOT_ANCHOR_FRACTION = 0.25
SAMPLED_BLOCKS = 8
MAX_HOT_ANCHORS = 1 << 20

_PASSAGES_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "salt": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "passage": pa.binary(),
        "recurs": pa.bool_(),
    }
)
_SPAN_COLUMNS = ["doc_id", "start", "end"]
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_units": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


class BucketedPassages(NamedTuple):
    """The first occurrence of each distinct passage in a set of complete buckets, in corpus order.

    ``recurs`` flags the passages that occur again later in the corpus.
    """

    units: Units
    buckets: np.ndarray
    recurs: np.ndarray


# Takes passages and the window length; returns the start and end offsets of the units to remove.
Matcher = Callable[[BucketedPassages, int], tuple[np.ndarray, np.ndarray]]


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows, each with its anchor, start offset and window count.

    A ``periodic`` run may contain its anchor more than once, and so may contain duplicate windows.
    """

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    periodic: np.ndarray

    def take(self, mask: np.ndarray) -> _WindowRuns:
        return _WindowRuns(*(values[mask] for values in self))

    def split(self, max_windows: np.ndarray) -> _WindowRuns:
        """Split each run into chunks no longer than its entry in ``max_windows``."""
        n_chunks = -(-self.counts // max_windows)
        run = np.repeat(np.arange(len(n_chunks)), n_chunks)
        offsets = concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_windows[run]
        counts = np.minimum(self.counts[run] - offsets, max_windows[run])
        return _WindowRuns(
            self.anchors[run], self.starts[run] + offsets, counts, self.periodic[run]
        )


class _HotAnchors(NamedTuple):
    """Sorted hot anchors and their loads (estimated distinct passage counts)."""

    anchors: np.ndarray
    loads: np.ndarray

    def among(self, anchors: np.ndarray) -> _HotAnchors:
        start, end = (
            np.searchsorted(self.anchors, anchors, side) for side in ("left", "right")
        )
        return _HotAnchors(*(values[start[start < end]] for values in self))


@dataclass(frozen=True)
class RepeatSearch:
    """Finds candidate duplicate windows of ``window`` units and removes the spans ``matcher`` returns."""

    units_of: Callable[[Texts], Units]
    window: int
    matcher: Matcher
    block_bytes: int = BLOCK_BYTES
    max_bucket_passages: int = MAX_BUCKET_PASSAGES

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("a window holds at least one unit")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, n_units, n_removed, spans, kept`` for every document."""
        ship_library(documents.sparkSession)
        blocks = DocumentBlocks(documents, self.block_bytes)
        hot_anchors = share(documents.sparkSession, self._find_widespread(blocks))
        matches = self._matched(self._passages(blocks, hot_anchors))
        if len(hot_anchors.value.anchors):
            matches = self._matched(matches)
        spans = blocks.with_block(matches.select(_SPAN_COLUMNS)).groupBy("block")
        # Use lambdas: Spark would count a method's "self" as an argument and pass the grouping key.
        return (
            blocks.rows.groupBy("block")
            .cogroup(spans)
            .applyInArrow(
                lambda block, block_spans: self._cut_out(block, block_spans),
                from_arrow_schema(_RESULT_SCHEMA),
            )
        )

    @property
    def _many_blocks(self) -> int:
        return max(2, int(self.max_bucket_passages * HOT_ANCHOR_FRACTION))

    def _find_widespread(self, blocks: DocumentBlocks) -> _HotAnchors:
        if blocks.count < self._many_blocks:
            return _HotAnchors(*np.zeros((2, 0), np.int64))
        sample_weight = max(1, self._many_blocks // SAMPLED_BLOCKS)
        sample = blocks.rows.where(
            F.col("block") < blocks.count / sample_weight
        ).groupBy("block")
        sampled_passages = sample.applyInArrow(
            lambda block: self._list_passages(block),
            "anchor long, passage long, is_first boolean",
        )
        # Scale up passages seen only once in the sample to account for the unsampled blocks.
        by_passage = sampled_passages.groupBy("anchor", "passage").agg(
            (F.count_if("is_first") * sample_weight).alias("blocks"),
            F.when(F.count("*") == 1, sample_weight).otherwise(1).alias("load"),
        )
        totals = (
            by_passage.groupBy("anchor")
            .sum("load", "blocks")
            .toDF("anchor", "load", "blocks")
        )
        hot_anchors = totals.where(F.col("blocks") >= self._many_blocks).orderBy(
            F.desc("blocks")
        )
        table = hot_anchors.limit(MAX_HOT_ANCHORS).toArrow().sort_by("anchor")
        return _HotAnchors(table["anchor"].to_numpy(), table["load"].to_numpy())

    def _passages(
        self, blocks: DocumentBlocks, hot_anchors: Broadcast[_HotAnchors]
    ) -> DataFrame:
        texts = blocks.rows.groupBy("block")
        anchors = texts.applyInArrow(
            lambda block: self._count_anchors(block, hot_anchors.value),
            "block long, anchor long, load long",
        )
        totals = anchors.withColumn(
            "load", F.sum("load").over(Window.partitionBy("anchor"))
        )
        return texts.cogroup(totals.where("load > 1").groupBy("block")).applyInArrow(
            lambda block, repeated: self._send(block, repeated, hot_anchors.value),
            from_arrow_schema(_PASSAGES_SCHEMA),
        )

    def _matched(self, passages: DataFrame) -> DataFrame:
        by_bucket = passages.repartition("bucket", "salt").sortWithinPartitions(
            "bucket"
        )
        return by_bucket.mapInArrow(
            self._match_buckets, from_arrow_schema(_PASSAGES_SCHEMA)
        )

    def _runs(self, units: Units) -> _WindowRuns:
        ngram_size = -(-self.window // 3)
        codes = units.codes()
        anchors = [np.empty(0, np.uint64)]
        changes = [np.empty(0, np.int64)]
        for start in range(0, len(codes) - self.window + 1, WINDOWS_PER_STEP):
            hashes = compute_ngram_hashes(
                codes[start : start + WINDOWS_PER_STEP + self.window - 1], ngram_size
            )
            min_hashes = reduce_sliding_windows(
                hashes, self.window - ngram_size + 1, np.minimum
            )
            changed = np.flatnonzero(
                is_run_start(min_hashes) | (min_hashes == hashes[-len(min_hashes) :])
            )
            anchors.append(min_hashes[changed])
            changes.append(changed + start)
        anchors = np.concatenate(anchors).view(np.int64)
        changes = np.concatenate(changes)
        # Windows starting at or after a text's limit would cross into the next text.
        limits = np.maximum(units.bounds[1:] - self.window + 1, units.bounds[:-1])
        anchor_starts = changes[is_run_start(anchors)]
        splits = sorted_unique(np.concatenate([anchor_starts, units.bounds, limits]))
        in_bounds = splits[:-1] < limits[_text_index_at(units, splits[:-1])]
        starts = splits[:-1][in_bounds]
        counts = np.diff(splits)[in_bounds]
        first_change, last_change = (
            np.searchsorted(changes, [starts, starts + counts - 1], "right") - 1
        )
        runs = _WindowRuns(
            anchors[first_change], starts, counts, last_change > first_change
        )
        return runs.split(np.full(len(starts), self.window))

    def _ends(self, runs: _WindowRuns) -> np.ndarray:
        return runs.starts + runs.counts + self.window - 1

    def _list_passages(self, block: pa.Table) -> pa.Table:
        """Return each distinct passage's anchor and hash; ``is_first`` flags one row per anchor."""
        units = self.units_of(block["text"])
        runs = self._runs(units)
        hashes = _hash_passages(units.passages(runs.starts, self._ends(runs)))
        anchors, hashes = np.unique([runs.anchors, hashes], axis=1)
        return pa.table(
            {"anchor": anchors, "passage": hashes, "is_first": is_run_start(anchors)}
        )

    def _count_anchors(self, block: pa.Table, hot_anchors: _HotAnchors) -> pa.Table:
        """Return each non-hot anchor's load: its distinct passage count, at least 2 if it recurs."""
        units = self.units_of(block["text"])
        runs = self._runs(units)
        anchors, anchor_idx = np.unique(runs.anchors, return_inverse=True)
        occurrences = np.bincount(
            np.concatenate([anchor_idx, anchor_idx[runs.periodic]])
        )
        is_repeated = occurrences[anchor_idx] > 1
        repeated_runs = runs.take(is_repeated)
        passage_ids = factorize(
            units.passages(repeated_runs.starts, self._ends(repeated_runs))
        )
        first_idx = np.unique(passage_ids, return_index=True)[1]
        n_distinct = np.bincount(
            anchor_idx[is_repeated][first_idx], minlength=len(anchors)
        )
        load = np.maximum(n_distinct, np.minimum(occurrences, 2))
        block_ids = np.full(len(anchors), block["block"][0].as_py())
        anchor_loads = pa.table({"block": block_ids, "anchor": anchors, "load": load})
        return anchor_loads.filter(
            ~np.isin(anchors, hot_anchors.among(anchors).anchors)
        )

    def _send(
        self, block: pa.Table, repeated: pa.Table, hot_anchors: _HotAnchors
    ) -> pa.Table:
        """Bucket the block's passages that have a repeated anchor; emit duplicates as spans only."""
        units = self.units_of(block["text"])
        runs = self._runs(units)
        hot_anchors = hot_anchors.among(runs.anchors)
        anchors = np.append(repeated["anchor"], hot_anchors.anchors)
        oversized = anchors[
            np.append(repeated["load"], hot_anchors.loads) > self.max_bucket_passages
        ]
        runs = runs.take(np.isin(runs.anchors, anchors))
        runs = runs.split(np.where(np.isin(runs.anchors, oversized), 1, self.window))
        passages = units.passages(runs.starts, self._ends(runs))
        buckets = runs.anchors.copy()
        is_oversized = np.isin(runs.anchors, oversized)
        buckets[is_oversized] = _hash_passages(passages.filter(is_oversized))
        salt = 1 + block["block"][0].as_py() // self._many_blocks
        keys = buckets, salt * np.isin(runs.anchors, hot_anchors.anchors)
        text_idx = _text_index_at(units, runs.starts)
        text_starts = units.bounds[text_idx]
        spans = (
            block["doc_id"].take(text_idx),
            runs.starts - text_starts,
            self._ends(runs) - text_starts,
        )
        table = pa.table(
            [*keys, *spans, passages, np.zeros(len(text_idx), bool)],
            schema=_PASSAGES_SCHEMA,
        )
        earliest, duplicate_spans = _deduplicate_passages(table)
        return pa.concat_tables([earliest, _to_removal_rows(duplicate_spans)])

    def _match_buckets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Match buckets in order, buffering only the current bucket's distinct passages."""
        buffer = _PASSAGES_SCHEMA.empty_table()
        for batch in batches:
            rows = pa.table(batch).cast(_PASSAGES_SCHEMA)
            yield from rows.filter(rows["passage"].is_null()).to_batches()
            buffer, duplicate_spans = _deduplicate_passages(
                pa.concat_tables([buffer, rows.drop_null()])
            )
            yield from _to_removal_rows(duplicate_spans).to_batches()
            in_current_bucket = (
                buffer["bucket"].to_numpy() == rows["bucket"][-1].as_py()
            )
            yield from self._match(buffer.filter(~in_current_bucket))
            buffer = buffer.filter(in_current_bucket)
        yield from self._match(buffer)

    def _match(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Match complete buckets. Salted buckets are partial, so re-emit them unsalted for another pass."""
        is_complete = rows["salt"].to_numpy() == 0
        unsalted = rows.set_column(1, "salt", [np.zeros(len(rows), np.int64)])
        yield from unsalted.filter(~is_complete).to_batches()
        if not len(rows := rows.filter(is_complete)):
            return
        units = self.units_of(rows["passage"])
        passages = BucketedPassages(
            units, factorize(rows["bucket"].to_numpy()), rows["recurs"].to_numpy()
        )
        starts, ends = self.matcher(passages, self.window)
        row_idx = _text_index_at(units, starts)
        offsets = rows["start"].to_numpy()[row_idx] - units.bounds[row_idx]
        spans = _merge_spans(
            rows["doc_id"].to_numpy()[row_idx], starts + offsets, ends + offsets
        )
        yield from _to_removal_rows(spans).to_batches()

    def _cut_out(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        units = self.units_of(block["text"])
        spans = _merge_spans(*(matches[name].to_numpy() for name in _SPAN_COLUMNS))
        doc_ids, starts, ends = (column.to_numpy() for column in spans.columns)
        text_idx = np.searchsorted(block["doc_id"].to_numpy(), doc_ids)
        keep_mask = np.ones(units.bounds[-1], bool)
        keep_mask[concat_ranges(units.bounds[text_idx] + starts, ends - starts)] = False
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(block)))
        n_removed = np.diff(lengths_to_offsets(ends - starts)[offsets])
        span_structs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        span_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), span_structs
        )
        columns = [
            block["doc_id"],
            np.diff(units.bounds),
            n_removed,
            span_lists,
            units.only(keep_mask),
        ]
        return pa.table(columns, schema=_RESULT_SCHEMA)


def _text_index_at(units: Units, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(units.bounds, positions, "right") - 1


def _hash_passages(passages: pa.Array) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(passage) >> 1 for passage in passages.tolist()],
        np.int64,
    )


def _to_removal_rows(spans: pa.Table) -> pa.Table:
    """Convert spans marked for removal to rows with a null passage, bucketed by ``doc_id``."""
    keys = (spans["doc_id"], np.zeros(len(spans), np.int64))
    nulls = pa.nulls(len(spans))
    return pa.table([*keys, *spans.columns, nulls, nulls], schema=_PASSAGES_SCHEMA)


def _deduplicate_passages(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return each passage's first occurrence, in corpus order, and the spans of the duplicates."""
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    ids = factorize(rows["passage"].combine_chunks())
    is_first = is_run_start(np.maximum.accumulate(ids))
    recurs = np.bincount(ids, weights=1 + rows["recurs"].to_numpy().astype(int)) > 1
    earliest = (
        rows.filter(is_first).drop_columns("recurs").append_column("recurs", [recurs])
    )
    return earliest, _merge_spans(
        *(rows[name].to_numpy()[~is_first] for name in _SPAN_COLUMNS)
    )


def _merge_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Merge overlapping or adjacent spans and return them ordered by document and start."""
    unique_ids = sorted_unique(doc_ids[is_run_start(doc_ids)])
    # Offset documents by 2^32 so their spans cannot overlap; Spark strings are shorter than that.
    doc_offsets = np.searchsorted(unique_ids, doc_ids) << 32
    starts = np.sort(doc_offsets + starts)
    ends = np.sort(doc_offsets + ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    return pa.table(
        [unique_ids[starts >> 32], starts % (1 << 32), ends % (1 << 32)], _SPAN_COLUMNS
    )
