"""Build a trie of shared conversation prefixes and measure the savings from deduplicating them.

Once conversations are sorted, a node's members form a contiguous range that ends where the longest
common prefix (LCP) of two adjacent conversations is shorter than the node's depth. Each prefix's
bounds are found independently, by binary search in a sparse table of LCPs, so no stack is needed.

The sorted rows are split into blocks with a bounded number of turns, regardless of node boundaries,
so a heavily skewed prefix or conversation is spread over many tasks. Only the partial aggregates of
the few nodes that cross a block boundary are merged by a shuffle. Turns are shuffled as digests,
never as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.batches import list_offsets, lengths_to_offsets
from reelmood.llm.range_minimum import SparseTable
from reelmood.llm.shuffles import salted_join, save_table, text_or_empty
from reelmood.llm.units import flatten_bytes, get_parent_indices, concat_ranges
from reelmood.runtime import ship_library

DIGEST_BYTES = 16
TURNS_PER_BLOCK = 1 << 18
# Positions count turns within a range partition; partitions are offset by this stride.
POSITIONS_PER_RANGE = 1 << 40
MAX_POSITION = 2**63 - 1
DIGESTS_PER_BATCH = 10_000

# Node statistics and the aggregate functions that merge their partial values across blocks.
_NODE_AGGREGATES = {
    "conv_id": F.min,
    "n_convs": F.sum,
    "n_children": F.sum,
    "n_leaves": F.sum,
    "saved_bytes": F.sum,
    "first_place": F.min,
    "last_place": F.max,
}
_NODE_STATS_SCHEMA = ", ".join(f"{name} long" for name in _NODE_AGGREGATES)


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. ``members`` holds ``conv_id, n_turns`` and the sort position ``place``.

    ``nodes`` has one row per distinct prefix: the first ``depth`` turns of ``conv_id``, its lowest
    member id. Its ``n_convs`` members span ``first_place`` to ``last_place``. ``parent_conv_id``
    identifies the parent node, and ``n_children`` counts the child nodes. ``n_leaves`` and
    ``saved_bytes``, the UTF-8 bytes saved by storing text once instead of per member, cover the
    node's subtree.
    """

    turns: DataFrame
    members: DataFrame
    nodes: DataFrame

    def with_texts(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        depth = F.row_number().over(
            Window.partitionBy("conv_id").orderBy("turn", "digest")
        )
        numbered_turns = self.turns.select(
            "conv_id", depth.alias("depth"), "role", "text"
        )
        return self.nodes.join(numbered_turns, ["conv_id", "depth"], "left")

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a checksum of the conversations ending at each.

        The checksum covers their comma-separated ids in ascending order. Ids are concatenated per
        block and streamed through the hash, so no task holds all duplicates of a conversation.
        """
        ids = F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        )
        id_chunks = self.members.groupBy("path", "n_turns", "block").agg(
            F.min("place").alias("place"), ids.alias("ids")
        )
        sorted_chunks = id_chunks.repartition("path").sortWithinPartitions(
            "path", "place"
        )
        digests = sorted_chunks.mapInArrow(
            _batch_digests, "first_place long, depth long, ends string"
        )
        joined = self.nodes.join(digests, ["first_place", "depth"], "left")
        checksum = F.coalesce("ends", F.sha2(F.lit(""), 256))
        return joined.select(*self.nodes.columns, checksum.alias("ends_sha256"))


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build a trie from ``conv_id, turn, role, text`` rows; ``conv_ids`` may add empty conversations.

    Every row counts as a turn, including duplicates. Turns are ordered by ``turn``, nulls first,
    with ties broken by digest. They are compared by 128 bits of the SHA-256 of role and text, with
    null treated as empty. Rows with a null ``conv_id`` and extra columns are ignored. Empty input
    produces no nodes, not even a root. Texts may be any length; a task holds 20 bytes per turn of
    the conversations in its block.
    """
    ship_library(turns.sparkSession)
    hashed_turns = _hash_turns(turns)
    members = save_table(
        _assign_blocks(_build_paths(hashed_turns, conv_ids), turns_per_block)
    )
    blocks = _with_adjacent_paths(members).groupBy("block")
    partials = save_table(
        blocks.applyInArrow(
            _boundary_node_partials,
            f"block long, node long, key binary, {_NODE_STATS_SCHEMA}",
        )
    )
    totals = partials.groupBy("key").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _NODE_AGGREGATES.items())
    )
    merged = salted_join(
        partials.select("block", "node", "key"), totals, "key", spread_by="block"
    )
    nodes = blocks.cogroup(merged.groupBy("block")).applyInArrow(
        _finalise_nodes, f"{_NODE_STATS_SCHEMA}, depth long, parent_conv_id long"
    )
    return PrefixTrie(hashed_turns, members, nodes)


def _conv_id() -> Column:
    return F.col("conv_id").cast("long").alias("conv_id")


def _hash_turns(turns: DataFrame) -> DataFrame:
    role = text_or_empty("role")
    text = text_or_empty("text")
    content = F.concat_ws(":", F.length(role).cast("string"), role, text)
    digest = F.substring(F.unhex(F.sha2(content, 256)), 1, DIGEST_BYTES)
    return turns.dropna(subset="conv_id").select(
        _conv_id(),
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
    )


def _build_paths(hashed_turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Concatenate each conversation's digests into ``path`` and collect its text ``sizes``."""
    step = F.struct("turn", "digest", F.octet_length("text").alias("size"))
    rows = hashed_turns.select("conv_id", step.alias("step"))
    if conv_ids is not None:
        rows = rows.unionByName(
            conv_ids.select(_conv_id()).dropna(), allowMissingColumns=True
        )
    conversations = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    return conversations.select(
        "conv_id",
        F.size("steps").alias("n_turns"),
        F.unhex(F.array_join(F.transform("steps.digest", F.hex), "")).alias("path"),
        F.col("steps.size").alias("sizes"),
    )


def _assign_blocks(paths: DataFrame, turns_per_block: int) -> DataFrame:
    """Add the sort position ``place`` and a ``block``. The id tiebreaker splits identical paths."""
    sort_keys = "path", "conv_id"
    partitioned = paths.repartitionByRange(*sort_keys).withColumn(
        "range", F.spark_partition_id()
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.col("range") * POSITIONS_PER_RANGE + F.sum(F.col("n_turns") + 1).over(
        running_window
    )
    with_positions = partitioned.withColumn("place", position).drop("range")
    return with_positions.withColumn(
        "block", F.col("place") - F.col("place") % turns_per_block
    )


def _with_adjacent_paths(members: DataFrame) -> DataFrame:
    """Pad each block with the paths immediately before and after it, or null if there is none."""
    block_bounds = members.groupBy("block").agg(
        F.min("path").alias("first"), F.max("path").alias("last")
    )
    window = Window.orderBy("block")
    before = F.struct(
        F.lit(-1).alias("place"), F.lag("last").over(window).alias("path")
    )
    after = F.struct(
        F.lit(MAX_POSITION).alias("place"), F.lead("first").over(window).alias("path")
    )
    adjacent_paths = block_bounds.withColumn("both", F.array(before, after)).select(
        "block", F.inline("both")
    )
    return members.unionByName(adjacent_paths, allowMissingColumns=True)


def common_prefix_lengths(paths: pa.ChunkedArray) -> np.ndarray:
    """Return the LCP length, in turns, of each path and the next, or -1 if either is null."""
    data, offsets = flatten_bytes(paths)
    digests = np.frombuffer(data, np.uint64).reshape(-1, DIGEST_BYTES // 8)
    bounds = offsets // DIGEST_BYTES
    lengths = np.diff(bounds)
    lcp = np.minimum(lengths[:-1], lengths[1:])
    pair = get_parent_indices(lengths_to_offsets(lcp))
    turn = concat_ranges(np.zeros_like(lcp), lcp)
    is_mismatch = (
        digests[bounds[pair] + turn] != digests[bounds[pair + 1] + turn]
    ).any(axis=1)
    np.minimum.at(lcp, pair[is_mismatch], turn[is_mismatch])
    is_null = paths.is_null().to_numpy()
    return np.where(is_null[:-1] | is_null[1:], -1, lcp)


class _Block:
    """The trie nodes with members in one block; ``figures`` holds their block-local statistics.

    ``opens`` flags nodes with no members in earlier blocks, ``closes`` those with none in later ones.
    """

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("place")
        lcp = common_prefix_lengths(rows["path"])
        self.members = rows[1:-1]
        lengths = self.members["n_turns"].to_numpy()

        # Each conversation adds a node per prefix not shared with its predecessor in the block.
        min_depths = np.append(0, lcp[1:-1] + 1)
        node_offsets = lengths_to_offsets(lengths + 1 - min_depths)
        row = get_parent_indices(node_offsets)
        self.depth = concat_ranges(min_depths, np.diff(node_offsets))
        lcp_table = SparseTable(lcp[1:-1])
        start = lcp_table.reach_left(row, self.depth)
        end = lcp_table.reach_right(row, self.depth) + 1
        self.opens, self.closes = lcp[start] < self.depth, lcp[end] < self.depth

        parent_depth = np.maximum(self.depth - 1, 0)
        parent_row = lcp_table.reach_left(row, parent_depth)
        self.parent = node_offsets[parent_row] + parent_depth - min_depths[parent_row]

        # Every member after a node's first duplicates the turns it shares with its predecessor.
        cum_duplicate_bytes = lengths_to_offsets(
            self._bytes_of(np.arange(len(lengths)), np.maximum(lcp[:-1], 0))
        )
        first_duplicate = start + self.opens
        saved_bytes = (
            cum_duplicate_bytes[end]
            - cum_duplicate_bytes[first_duplicate]
            - (end - first_duplicate) * self._bytes_of(row, parent_depth)
        )
        cum_leaves = lengths_to_offsets(lcp[1:] < lengths)
        positions = self.members["place"].to_numpy()
        is_child = self.opens & (self.depth > 0)
        self.figures = {
            "conv_id": SparseTable(self.members["conv_id"].to_numpy()).minimum(
                start, end
            ),
            "n_convs": end - start,
            "n_children": np.bincount(self.parent[is_child], minlength=len(row)),
            "n_leaves": cum_leaves[end] - cum_leaves[start],
            "saved_bytes": saved_bytes,
            "first_place": positions[start],
            "last_place": positions[end - 1],
        }

    def _bytes_of(self, rows: np.ndarray, n_turns: np.ndarray) -> np.ndarray:
        sizes = self.members["sizes"].combine_chunks()
        starts = list_offsets(sizes)[rows]
        cum_bytes = lengths_to_offsets(sizes.flatten().to_numpy())
        return cum_bytes[starts + n_turns] - cum_bytes[starts]


def _prefix_keys(path: bytes) -> list[bytes]:
    """Return a hash key for each prefix of a path, indexed by depth and stable across blocks."""
    digests = map(bytes, batched(path, DIGEST_BYTES))
    return list(
        accumulate(
            digests,
            lambda key, digest: hashlib.sha256(key + digest).digest(),
            initial=b"",
        )
    )


def _boundary_node_partials(rows: pa.Table) -> pa.Table:
    block = _Block(rows)
    boundary_nodes = np.flatnonzero(~(block.opens & block.closes))
    first_keys, last_keys = (
        _prefix_keys(block.members["path"][row].as_py()) for row in (0, -1)
    )
    keys = [
        (last_keys if block.opens[node] else first_keys)[block.depth[node]]
        for node in boundary_nodes
    ]
    key_columns = {
        "block": pa.repeat(rows["block"][0], len(boundary_nodes)),
        "node": boundary_nodes,
        "key": pa.array(keys, pa.binary()),
    }
    return pa.table(
        key_columns
        | {name: values[boundary_nodes] for name, values in block.figures.items()}
    )


def _finalise_nodes(rows: pa.Table, merged: pa.Table) -> pa.Table:
    block = _Block(rows)
    for name, values in block.figures.items():
        values[merged["node"].to_numpy()] = merged[name].to_numpy()
    parent_ids = pa.array(block.figures["conv_id"][block.parent], mask=block.depth == 0)
    nodes = pa.table(
        block.figures | {"depth": block.depth, "parent_conv_id": parent_ids}
    )
    return nodes.filter(block.opens)


def _batch_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_id_chunks(chunks: Iterator[dict]) -> dict:
        first = next(chunks)
        digest = hashlib.sha256(first["ids"].encode())
        for chunk in chunks:
            digest.update(f",{chunk['ids']}".encode())
        checksum = digest.hexdigest()
        return {
            "first_place": first["place"],
            "depth": first["n_turns"],
            "ends": checksum,
        }

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        hash_id_chunks(chunks) for _, chunks in groupby(rows, itemgetter("path"))
    )
    return (
        pa.RecordBatch.from_pylist(list(records))
        for records in batched(digests, DIGESTS_PER_BATCH)
    )
