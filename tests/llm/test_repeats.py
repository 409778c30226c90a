"""Test passage and byte-level deduplication against a brute-force sliding-window search."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmood.llm.repeats import BucketedPassages, RepeatSearch
from reelmood.llm.shuffles import save_table
from reelmood.llm.substring_dedup import long_factors, remove_repeated_passages
from reelmood.llm.suffix_dedup import later_occurrences, remove_repeated_bytes
from reelmood.llm.units import ByteUnits, WordUnits, concat_ranges
from tests.llm.corpora import (
    get_longest_text_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    make_duplicate_rows,
    split_words,
)

CORPUS = make_duplicate_rows() + make_edge_case_rows()
SMALL_BUCKET_OPTIONS = {"block_bytes": 20_000, "max_bucket_passages": 3}


def removed_words(texts: list[str], width: int) -> list[list[bool]]:
    tokenized = [tuple(split_words(text)) for text in texts]
    counts = Counter(
        w[n : n + width] for w in tokenized for n in range(len(w) - width + 1)
    )
    masks = [[False] * len(words) for words in tokenized]
    for words, mask in zip(tokenized, masks):
        for start in range(len(words) - width + 1):
            if counts[words[start : start + width]] > 1:
                mask[start : start + width] = [True] * width
    return masks


def removed_bytes(texts: list[str], width: int) -> list[list[bool]]:
    seen = set()
    masks = [[False] * len(text.encode()) for text in texts]
    for data, mask in zip(map(str.encode, texts), masks):
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = [True] * width
            seen.add(data[start : start + width])
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for removed, run in groupby(range(len(mask)), mask.__getitem__)
        if removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


@pytest.mark.parametrize(
    ("width", "layout"),
    [(35, {}), (35, SMALL_BUCKET_OPTIONS), (2, SMALL_BUCKET_OPTIONS)],
)
def test_passage_dedup_removes_all_occurrences(spark, small_batches, width, layout):
    texts = get_longest_text_by_id(CORPUS)
    rows = remove_repeated_passages(
        create_documents_df(spark, CORPUS), width, **layout
    ).collect()
    masks = removed_words(list(texts.values()), width)
    for row, (doc_id, text), mask in zip(
        sorted(rows), texts.items(), masks, strict=True
    ):
        deduped = " ".join(
            word for word, removed in zip(split_words(text), mask) if not removed
        )
        assert tuple(row) == (
            doc_id,
            len(mask),
            sum(mask),
            mask_to_spans(mask),
            deduped,
        )


@pytest.mark.parametrize(
    ("width", "layout"),
    [(100, {}), (100, SMALL_BUCKET_OPTIONS), (18, SMALL_BUCKET_OPTIONS)],
)
def test_byte_dedup_keeps_only_first_occurrence(spark, small_batches, width, layout):
    texts = get_longest_text_by_id(CORPUS)
    rows = remove_repeated_bytes(
        create_documents_df(spark, CORPUS), width, **layout
    ).collect()
    masks = removed_bytes(list(texts.values()), width)
    for row, (doc_id, text), mask in zip(
        sorted(rows), texts.items(), masks, strict=True
    ):
        deduped = bytes(
            byte for byte, removed in zip(text.encode(), mask) if not removed
        )
        assert tuple(row) == (
            doc_id,
            len(mask),
            sum(mask),
            mask_to_spans(mask),
            deduped,
        )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_dedup_handles_empty_input_and_null_text(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []
    assert [
        row[:4] for row in remove(create_documents_df(spark, [(1, None)])).collect()
    ] == [(1, 0, 0, [])]


def test_bucket_size_and_shuffle_volume_are_bounded_under_skew(spark, monkeypatch):
    bucket_sizes = []
    original_matched = RepeatSearch._matched

    def spy_matched(search, passages):
        passages = save_table(passages)
        bucket_sizes.append(
            passages.dropna().groupBy("bucket", "salt").count().toPandas()["count"]
        )
        return original_matched(search, passages)

    monkeypatch.setattr(RepeatSearch, "_matched", spy_matched)
    layout = {"block_bytes": 2_000, "max_bucket_passages": 80}
    for num_copies in (200, 1_600):
        docs_df = create_documents_df(
            spark, [(n, generate_text(1, 50)) for n in range(num_copies)]
        )
        rows = sorted(remove_repeated_bytes(docs_df, **layout).collect())
        assert [row.n_removed for row in rows] == [0] + [rows[0].n_bytes] * (
            num_copies - 1
        )
    small_run_sizes, _, large_run_sizes, merged_sizes = bucket_sizes
    assert large_run_sizes.max() == small_run_sizes.max() >= merged_sizes.max()
    assert large_run_sizes.sum() <= 8 * small_run_sizes.sum()


def test_texts_are_shuffled_once(spark, supplied):
    result_df = remove_repeated_bytes(
        spark.read.parquet(f"{supplied}/sf0.001/documents.parquet")
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=6, max_size=25), min_size=1, max_size=5),
    st.integers(1, 6),
)
def test_matchers_cover_exactly_the_repeated_windows(strings, width):
    cases = [
        (ByteUnits, later_occurrences, removed_bytes, strings),
        (WordUnits, long_factors, removed_words, [" ".join(text) for text in strings]),
    ]
    for units_cls, matcher, reference_fn, texts in cases:
        zeros = np.zeros(len(texts), int)
        starts, ends = matcher(
            BucketedPassages(units_cls(pa.array(texts)), zeros, zeros > 0), width
        )
        expected = np.flatnonzero(np.concatenate(reference_fn(texts, width)))
        assert set(concat_ranges(starts, ends - starts)) == set(expected)
