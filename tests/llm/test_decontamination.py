"""Test benchmark contamination matching against a dynamic programming edit distance reference."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.decontamination import (
    PieceIndex,
    find_contamination,
    min_substring_edit_distance,
)
from reelmood.llm.units import WordUnits
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def reference_edit_distance(pattern, text) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=1, max_size=16), max_size=4),
    st.lists(st.text("abcd", max_size=60), min_size=1, max_size=4),
    st.sampled_from([0.0, 0.125, 0.25, 0.5]),
)
def test_piece_index_finds_all_matches_within_error_rate(items, texts, error_rate):
    item_texts = pa.array([" ".join(item) for item in items], pa.string())
    index = PieceIndex(
        pa.table({"item_id": range(len(items)), "text": item_texts}), error_rate, 1
    )
    for text, matches in zip(
        texts, index.matches(pa.array([" ".join(text) for text in texts]))
    ):
        distances = [
            (item_id, *reference_edit_distance(item, text))
            for item_id, item in enumerate(items)
        ]
        assert sorted(matches) == [
            m for m in distances if m[1] <= error_rate * len(items[m[0]])
        ]


@pytest.mark.parametrize("n_items", [500, 8_000])
def test_prefix_shared_by_all_items_yields_no_candidates(n_items):
    items = [
        f"which of the following is true {generate_text(n, 9 + n % 9)}"
        for n in range(n_items)
    ]
    index = PieceIndex(pa.table({"item_id": range(n_items), "text": items}), 0.2, 5)
    texts = pa.array(
        [
            "so which of the following is true of this",
            f"and {replace_random_words(items[7], 1, 3)}",
        ]
    )
    prefix_only = WordUnits.folded(texts[:1])
    assert not index._hits(prefix_only.codes(), prefix_only.bounds)
    assert [[match[:2] for match in matches] for matches in index.matches(texts)] == [
        [],
        [(7, 3)],
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_matching_tolerates_case_punctuation_and_edits(spark, shard_bytes):
    first = generate_text(1, 30)
    second = generate_text(2, 20)
    item_rows = [
        (1, first),
        (1, first),
        (2, second),
        (3, None),
        (4, "ka"),
        (None, generate_text(5, 10)),
    ]
    cases = {
        0: (f"{generate_text(10, 7)} {first} {generate_text(11, 50)}", [(1, 0, 37)]),
        1: (f"“{second.replace('ka', 'KA').replace(' ', ',\n')}”", [(2, 0, 20)]),
        2: (
            f"{replace_random_words(first[: first.rindex(' ')], 1, 6)} {first.split()[-1]}",
            [(1, 6, 30)],
        ),
        3: (replace_random_words(first, 1, 7), []),
        4: (
            f"{generate_text(12, 20_000)} {second} {first}",
            [(1, 0, 20_050), (2, 0, 20_020)],
        ),
        5: (generate_text(5, 10), [(None, 0, 10)]),
    }
    corpus = [
        (doc_id, text) for doc_id, (text, _) in cases.items()
    ] + make_edge_case_rows()
    items_df = spark.createDataFrame(item_rows, "item_id long, text string")
    rows = find_contamination(
        create_documents_df(spark, corpus), items_df, shard_bytes=shard_bytes
    ).collect()
    assert sorted((tuple(row.document) for row in rows), key=str) == sorted(
        ((*row, *CONFLICTING_COLUMNS) for row in corpus), key=str
    )
    for row in rows:
        _, expected = cases.get(row.doc_id, (None, []))
        assert (row.contaminated, row.matches) == (bool(expected), expected)


def test_empty_inputs_yield_no_contamination(spark):
    items_df = spark.createDataFrame(
        [(1, generate_text(1, 30))], "item_id long, text string"
    )
    assert find_contamination(create_documents_df(spark, []), items_df).collect() == []
    assert not find_contamination(
        create_documents_df(spark, [(1, generate_text(1, 30))]), items_df.limit(0)
    ).first()[1]
