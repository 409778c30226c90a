"""Test near-duplicate components and link counts against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from reelmood.llm import jaccard_join as join_module
from reelmood.llm.components import connected_components
from reelmood.llm.jaccard_join import drop_near_duplicates, jaccard_join
from reelmood.llm.lsh_forest import LshForest
from reelmood.llm.part_filter import find_candidate_parts
from reelmood.llm.private_shingles import count_exclusive_shingles
from reelmood.llm.units import WordUnits
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    get_longest_text_by_id,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    make_duplicate_rows,
    split_words,
)

SLIDING_WINDOW_WORDS = generate_text(20, 400).split()
CORPUS = [
    *make_duplicate_rows(),
    *make_edge_case_rows(),
    *(
        (200 + n, replace_random_words(generate_text(1, 300), 100 + n, 1 + n % 9))
        for n in range(60)
    ),
    *(
        (300 + n * 7 % 20, " ".join(SLIDING_WINDOW_WORDS[10 * n : 10 * n + 120]))
        for n in range(20)
    ),
    (400, generate_text(21, 104)),
    (401, generate_text(21, 84)),
    (402, generate_text(22, 104)),
    (403, generate_text(22, 83)),
    (404, "too  short"),
    (405, "too short\n"),
    (406, "too small"),
]


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.fixture(scope="module")
def links() -> list[tuple[int, int]]:
    return find_similar_pairs(CORPUS)


def find_similar_pairs(corpus) -> list[tuple[int, int]]:
    words_by_id = {
        doc_id: tuple(split_words(text))
        for doc_id, text in get_longest_text_by_id(corpus).items()
    }
    shingles = {
        i: {w[n : n + 5] for n in range(max(len(w) - 4, 1))}
        for i, w in words_by_id.items()
    }
    intersection_sizes = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    union_sizes = {
        (a, b): len(shingles[a]) + len(shingles[b]) - n
        for (a, b), n in intersection_sizes.items()
    }
    return [
        pair
        for pair in intersection_sizes
        if 5 * intersection_sizes[pair] >= 4 * union_sizes[pair]
    ]


def test_components_and_link_counts_match_brute_force(spark, small_batches, links):
    assert (400, 401) in links and (402, 403) not in links
    components = find_connected_components(get_longest_text_by_id(CORPUS), links)
    link_counts = Counter(np.ravel(links))
    rows = jaccard_join(create_documents_df(spark, CORPUS), part_texts=8).collect()
    assert sorted(rows) == [
        (doc_id, root, link_counts[doc_id]) for doc_id, root in components.items()
    ]


def test_keeps_one_document_per_component_and_preserves_columns(spark, links):
    texts = get_longest_text_by_id(CORPUS)
    expected = [
        (doc_id, texts[doc_id])
        for doc_id in set(find_connected_components(texts, links).values())
    ]
    expected += [row for row in CORPUS if row[0] is None]
    rows = (
        drop_near_duplicates(create_documents_df(spark, CORPUS))
        .fillna({"text": ""})
        .collect()
    )
    assert Counter(map(tuple, rows)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_links_templated_pages_without_all_pairs_comparison(spark, small_batches):
    template = generate_text(30, 204)
    pages = [
        (1 + n, f"{template} {generate_text(1_000 + n, 30 + n % 30)}")
        for n in range(300)
    ]
    pages += [
        (0, template),
        (400, f"{pages[29][1]} more"),
        (401, f"{template} {generate_text(31, 25)}"),
    ]
    links = find_similar_pairs(pages)
    assert {(0, 21), (30, 400)} <= set(links) and not {(0, 22), (1, 2)} & set(links)
    components = find_connected_components(get_longest_text_by_id(pages), links)
    link_counts = Counter(np.ravel(links))

    with patch.object(
        join_module, "_verify_tiles", wraps=join_module._verify_tiles
    ) as verify_spy:
        rows = jaccard_join(create_documents_df(spark, pages), part_texts=8).collect()
    assert sorted(rows) == [
        (doc_id, root, link_counts[doc_id]) for doc_id, root in components.items()
    ]
    assert verify_spy.call_args.args[0].count() < 2 * len(pages)


def test_links_revision_chain_without_all_pairs_comparison(spark):
    words = generate_text(40, 2_000).split()
    footer = generate_text(41, 12)
    chain = [
        (n * 7 % 300, f"{' '.join(words[6 * n : 6 * n + 90])} {footer}")
        for n in range(300)
    ]
    chain += [(400 + n, f"{chain[0][1]} more{n}") for n in range(10)]
    links = find_similar_pairs(chain)
    components = find_connected_components(get_longest_text_by_id(chain), links)
    link_counts = Counter(np.ravel(links))
    assert set(components.values()) == {0}

    with patch.object(
        join_module, "_verify_tiles", wraps=join_module._verify_tiles
    ) as verify_spy:
        rows = jaccard_join(create_documents_df(spark, chain), part_texts=2).collect()
    assert sorted(rows) == [(doc_id, 0, link_counts[doc_id]) for doc_id in components]
    n_parts = len(chain) / 2
    assert verify_spy.call_args.args[0].count() < len(chain) * n_parts / 5


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_part_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(60)]
    word_lists = [vocabulary[:size] for size in range(61)] + [
        vocabulary[-size:] for size in range(1, 61)
    ]
    word_lists += [rng.sample(vocabulary[:8], rng.randint(1, 8)) for _ in range(60)]
    rows = [
        (1, n, n, "rim", ["rim"], " ".join(words) or None)
        for n, words in enumerate(word_lists)
    ]
    schema = "cluster long, doc_id long, part long, kind string, meets array<string>, text string"
    candidates = find_candidate_parts(
        spark.createDataFrame(rows, schema), 1, threshold
    ).collect()
    similar_pairs = {
        (a, b)
        for a, left in enumerate(map(set, word_lists))
        for b, right in enumerate(map(set, word_lists))
        if left and len(left & right) / len(left | right) >= threshold
    }
    assert similar_pairs <= set(candidates)
    assert all(set(word_lists[a]) & set(word_lists[b]) for a, b in candidates)


def test_counts_exclusive_shingles_per_cluster_across_partitions(spark):
    rows = [
        (1, 1, "a b c a b"),
        (1, 2, "b c d"),
        (1, 3, "c d"),
        (-2, 4, "a b c"),
        (-2, 5, None),
    ]
    members_df = spark.createDataFrame(rows, "cluster long, doc_id long, text string")
    for partitioned_df in (
        members_df.coalesce(1),
        members_df.repartitionByRange(5, "doc_id"),
    ):
        assert dict(count_exclusive_shingles(partitioned_df, 2).collect()) == {
            1: 2,
            4: 2,
        }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_prefix_length_shrinks_until_expected_and_probe_recall_meet_target():
    forest = LshForest()
    assert forest.prefix_length({8: 10_000}) == 7
    assert forest.prefix_length({8: 9_000, 7: 900, 5: 100}) == 5
    assert LshForest(threshold=0.5).prefix_length({}) == 2
    with pytest.raises(ValueError, match="more trees"):
        LshForest(threshold=0.1, trees=4)


def test_probe_collision_rate_matches_expected_recall():
    forest = LshForest(recall=0.9, trees=4)
    _, paths, depths = forest.paths(
        WordUnits(pa.array([generate_text(n, 104) for n in range(1_500)]))
    )
    assert paths.shape == (1_500, 4)
    for depth in (3, 5, 8):
        assert (depths >= depth).mean() == pytest.approx(
            forest.expected_recall(depth), abs=0.04
        )


def test_connected_components_handles_paths_stars_and_self_loops(spark):
    path = random.Random(3).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((300, n) for n in range(200, 230)),
        (7_000, 7_000),
        (-1, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
