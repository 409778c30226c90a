"""Test encoding, length statistics and sequence packing against full-text tokenization."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmood.llm.packing import TIERS, pack_documents, pack_tiers
from reelmood.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from reelmood.llm.tokenization import DEFAULT_TOKENIZER, Encoder
from tests.llm.corpora import (
    get_longest_text_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

CORPUS = [
    (n, generate_text(n % 150, n % 150 * 7 % 600)) for n in range(200)
] + make_edge_case_rows()
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\n\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "12",
    "!",
]
EDGE_CASE_FRAGMENTS += [
    "word",
    "été",
    "語",
    "🙂",
    "<|endoftext|>",
    "<b>",
    "“",
    ",",
    ".",
    "...",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("file", "prefix_space"),
    [
        (DEFAULT_TOKENIZER, False),
        (DEFAULT_TOKENIZER, True),
        ("word_bpe_49k.json", False),
    ],
)
def test_per_word_encoding_matches_full_text_encoding(file, prefix_space):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    )
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    encoder = Encoder(json.dumps(config))

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match()


def test_histogram_totals_quantiles_and_truncation_match_reference(spark, ids_of):
    lengths = np.sort([len(ids_of(text)) for _, text in CORPUS])
    histogram_df = length_histogram(create_documents_df(spark, CORPUS))
    assert sorted(map(tuple, histogram_df.collect())) == [
        (
            length,
            count,
            (lengths >= length).sum(),
            lengths[lengths >= length].sum(),
            np.minimum(lengths, length).sum(),
            (lengths <= length).mean(),
        )
        for length, count in Counter(lengths).items()
    ]
    limits = [0, 100, int(lengths[150]), 10**7]
    assert sorted(map(tuple, truncated_totals(histogram_df, limits).collect())) == [
        (
            n,
            (lengths > n).sum(),
            np.minimum(lengths, n).sum(),
            np.maximum(lengths - n, 0).sum(),
        )
        for n in limits
    ]
    quantiles = [0.0, 0.5, 0.99, 1.0]
    assert dict(length_quantiles(histogram_df, quantiles).collect()) == {
        q: lengths[max(math.ceil(q * len(lengths)) - 1, 0)] for q in quantiles
    }


def test_packing_emits_each_token_once_and_fills_sequences(spark, ids_of):
    options = {"step_tokens": 8_192, "pool_bytes": 300_000}
    pieces = sorted(
        pack_documents(create_documents_df(spark, CORPUS), **options).collect()
    )
    tokens = defaultdict(list)
    sequences = defaultdict(list)
    steps = defaultdict(list)
    for piece in pieces:
        assert (piece.start, piece.length) == (
            len(tokens[piece.doc_id]),
            len(piece.ids) // 4,
        )
        tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens == {
        doc_id: [*ids_of(text), 1]
        for doc_id, text in get_longest_text_by_id(CORPUS).items()
    }
    assert all(piece.doc_tokens == len(tokens[piece.doc_id]) for piece in pieces)

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        lengths = sequences[piece.step_id, piece.sequence_id, piece.tier]
        assert piece.offset == sum(lengths)
        lengths.append(piece.length)
    assert len(sequences) == len({piece.sequence_id for piece in pieces})
    assert {tier for *_, tier in sequences} == set(TIERS)
    padding = [tier - sum(lengths) for (*_, tier), lengths in sequences.items()]
    num_pools = len({piece.sequence_id >> 32 for piece in pieces})
    assert (
        num_pools > 1 and min(padding) == 0 and np.count_nonzero(padding) <= num_pools
    )

    for (step, _, tier), lengths in sequences.items():
        steps[step].append((tier, sum(length**2 for length in lengths)))
    for step, sequence_costs in steps.items():
        if step + 1 in steps:
            assert sum(tier for tier, _ in sequence_costs) == 8_192
            assert min(sequence_costs) >= max(steps[step + 1])

    shuffled_df = create_documents_df(spark, CORPUS[::-1]).repartition(3)
    assert sorted(pack_documents(shuffled_df, **options).collect()) == pieces


def test_packing_fills_gaps_with_whole_shorter_tier_documents_before_splitting():
    sequences = pack_tiers([21, 11, 12, 3, 1, 6, 3, 3], [4, 8, 16])
    assert [
        (seq.tier, [piece.length for piece in seq.pieces]) for seq in sequences
    ] == [
        (16, [16]),
        (16, [12, 3, 1]),
        (16, [11, 5]),
        (8, [6, 2]),
        (4, [3, 1]),
    ]


def test_empty_input_returns_no_rows_and_invalid_tiers_raise(spark):
    assert length_histogram(create_documents_df(spark, [])).collect() == []
    assert pack_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="divide"):
        pack_documents(create_documents_df(spark, []), tiers=(300, 512))
