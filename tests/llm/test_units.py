"""Test flattened views of text batches against pure Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.units import WordUnits, iter_batch_slices
from tests.llm.corpora import split_words

PARTS = st.sampled_from(
    ["a", "é", "\x00", " ", "\t\n", " ", "abcdefgh", "abcdefgh" * 4]
)
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=12).map("".join), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_units_split_hash_and_rejoin_words(texts):
    units = WordUnits(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert np.diff(units.bounds).tolist() == [len(words) for words in expected]
    assert (
        len(set(zip(all_words, units.codes().tolist())))
        == len(set(units.codes()))
        == len(set(all_words))
    )
    joined = units.only(np.array([word != "a" for word in all_words], bool)).to_pylist()
    assert joined == [
        " ".join(word for word in words if word != "a").encode() for words in expected
    ]


def test_folding_ignores_case_and_punctuation():
    assert (
        WordUnits.folded(pa.array(["“ÉTÉ”—it's 42!", None])).data
        == "été it s 42 ".encode()
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 100))
def test_slices_cover_batch_in_order(texts, byte_limit):
    slices = list(iter_batch_slices(pa.array(texts, pa.string()), byte_limit))
    assert [text for rows in slices for text in texts[rows]] == texts
    assert all(
        sum(len((t or "").encode()) for t in texts[rows][:-1]) < byte_limit
        for rows in slices
    )
