"""Test the prefix trie against brute-force prefix enumeration. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.prefix_trie import build_prefix_trie
from reelmood.llm.queries import describe_trie
from reelmood.llm.range_minimum import SparseTable

SCHEMA = (
    "conv_id long, turn long, role string, text string, digest int, path int, depth int"
)
TURNS = [
    ("user", "hi"),
    ("use", "rhi"),
    ("assistant", "grüß dich 🙂"),
    (None, None),
    ("", ""),
]


def generate_conversations() -> dict[int, list[tuple]]:
    """Generate conversations: many shared prefixes, a third duplicated, two long and some empty."""
    rng = random.Random(5)
    conversations = [rng.choices(TURNS, k=rng.randint(0, 5)) for _ in range(200)]
    conversations += [TURNS[:3]] * 100 + [
        TURNS * 60,
        TURNS * 50 + [("user", "x" * 200_000)],
    ]
    return dict(zip(rng.sample(range(-50, 2_000), len(conversations)), conversations))


def build_test_trie(spark, conversations: dict[int, list[tuple]], **options):
    rows = [
        (conv_id, 3 * pos - 9 if pos else None, *turn, 1, 2, 3)
        for conv_id, turns in [*conversations.items(), (None, TURNS)]
        for pos, turn in enumerate(turns)
    ]
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return build_prefix_trie(
        spark.createDataFrame(rows[::-1], SCHEMA), conv_ids_df, **options
    )


def group_by_prefix(conversations: dict[int, list[tuple]]) -> dict[tuple, list[int]]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        normalized_turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            ids_by_prefix[normalized_turns[:depth]].append(conv_id)
    return ids_by_prefix


def build_reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = group_by_prefix(conversations)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)

    def describe_node(prefix: tuple) -> tuple:
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        terminal_ids = [
            str(conv_id)
            for conv_id in ids_by_prefix[prefix]
            if len(conversations[conv_id]) == len(prefix)
        ]
        return (
            ids_by_prefix[prefix][0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids_by_prefix[prefix]),
            child_counts[prefix],
            sum(not child_counts[path] for path in subtree),
            sum(
                (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode())
                for path in subtree
                if path
            ),
            hashlib.sha256(",".join(terminal_ids).encode()).hexdigest(),
        )

    return sorted(map(describe_node, ids_by_prefix))


@settings(deadline=None)
@given(st.lists(st.integers(0, 4), max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values, np.int64))
    positions = np.arange(len(values) + 1)
    boundaries = [pos for pos, value in enumerate(values) if value < threshold]
    expected_left = [
        max([0] + [i + 1 for i in boundaries if i < pos]) for pos in positions
    ]
    expected_right = [
        min([len(values)] + [i for i in boundaries if i >= pos]) for pos in positions
    ]
    assert (
        table.reach_left(positions, np.full_like(positions, threshold)).tolist()
        == expected_left
    )
    assert (
        table.reach_right(positions, np.full_like(positions, threshold)).tolist()
        == expected_right
    )
    starts, ends = np.triu_indices(len(positions), 1)
    assert table.minimum(starts, ends).tolist() == [
        min(values[a:b]) for a, b in zip(starts, ends)
    ]


@pytest.mark.parametrize("turns_per_block", [7, 100_000])
def test_nodes_match_brute_force_regardless_of_block_size(
    spark, small_batches, turns_per_block
):
    conversations = generate_conversations()
    trie = build_test_trie(spark, conversations, turns_per_block=turns_per_block)
    assert sorted(describe_trie(trie).collect()) == build_reference_trie(conversations)


def test_intervals_and_texts_reconstruct_prefixes_and_duplicates_span_blocks(spark):
    conversations = generate_conversations()
    trie = build_test_trie(spark, conversations, turns_per_block=40)
    members = trie.members.collect()
    actual = [
        (
            sorted(
                m.conv_id
                for m in members
                if node.first_place <= m.place <= node.last_place
            ),
            node.depth,
            (node.role, node.text),
        )
        for node in trie.with_texts().collect()
    ]
    prefix_groups = group_by_prefix(conversations).items()
    expected = [
        (ids, len(turns), turns[-1] if turns else (None, None))
        for turns, ids in prefix_groups
    ]
    assert sorted(actual) == sorted(expected)
    assert max(Counter(member.block for member in members).values()) <= 40


def test_tied_and_duplicate_turns_are_kept_in_deterministic_order(spark):
    texts = {1: "abb", 2: "bab"}
    rows = [
        (conv_id, 0, "user", text, 1, 2, 3)
        for conv_id in texts
        for text in texts[conv_id]
    ]
    nodes = build_prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()
    assert sorted((node.depth, node.n_convs) for node in nodes) == [
        (n, 2) for n in range(4)
    ]


def test_empty_input_returns_no_nodes(spark):
    assert (
        describe_trie(build_prefix_trie(spark.createDataFrame([], SCHEMA))).collect()
        == []
    )
