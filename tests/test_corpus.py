"""Test that approximate and sampled corpus statistics stay within their error bounds."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelmood.operators.terms import estimate_frequent_terms
from reelmood.operators.tfidf import TermSettings, Vocabulary, select_terms
from reelmood.plans import corpus, corpus_sql
from reelmood.plans import sql_fragments as sql
from reelmood.sources.storage import Location, Versions
from tests.made_up_tables import generate_table_rows, write_tables
from tests.support import assert_same_rows, run_sql, setting


def get_phrase_counts(data_dir: str, columns: str) -> list[tuple]:
    statement = sql.build_query(
        f"SELECT {columns} FROM counts JOIN docs USING (k) GROUP BY ALL",
        docs=sql.reviews("labeled", "test", "unlabeled"),
        counts=sql.term_counts(sql.PHRASE_WORDS, 3),
    )
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def test_phrase_counts_are_exact_at_low_cardinality(spark, made_up):
    estimates = corpus.approx_top_phrases(spark, made_up).collect()
    assert dict(estimates) == dict(get_phrase_counts(made_up, "term, sum(tf)"))


def test_small_frequency_sketches_stay_within_error_bound(spark):
    words = np.random.default_rng(0).zipf(1.3, (400, 50)).astype(str)
    exact_counts = Counter(words.ravel().tolist())
    num_counters = 100
    max_error = words.size / num_counters
    df = spark.createDataFrame(
        [(row,) for row in [*words.tolist(), []]], "terms array<string>"
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 10):
        estimates = dict(
            estimate_frequent_terms(df, F.col("terms"), 30, num_counters).collect()
        )
    assert len(estimates) == 30
    assert all(
        0 <= exact_counts[term] - estimate <= max_error
        for term, estimate in estimates.items()
    )
    max_omitted_count = max(
        count for term, count in exact_counts.items() if term not in estimates
    )
    assert (
        max_omitted_count <= min(exact_counts[term] for term in estimates) + max_error
    )


def test_vocabulary_sizes_are_within_five_percent(spark, supplied):
    data_dir = str(supplied / "sf0.001")
    columns = "len(string_split(term, ' ')), sum(tf), count(DISTINCT term)"
    exact = get_phrase_counts(data_dir, f"split, {columns}") + get_phrase_counts(
        data_dir, f"'all', {columns}"
    )
    estimated = corpus.approx_vocabulary_size(spark, data_dir).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        assert abs(actual[3] - expected[3]) <= 0.05 * expected[3]


def test_reports_include_empty_splits(spark, tmp_path):
    data_dir = write_tables(tmp_path, test_reviews=[], unlabeled_reviews=[])
    expected = run_sql(data_dir, corpus_sql.CORPUS_PROFILE)
    assert_same_rows(corpus.corpus_profile(spark, data_dir), expected)
    sizes = corpus.approx_vocabulary_size(spark, data_dir).collect()
    assert len(sizes) == 12 and all(
        row[2:] == (0, 0) for row in sizes if row.split == "test"
    )


def test_subsampling_is_binomial_with_duplicates_and_ignores_row_order(spark, tmp_path):
    feed_rows = generate_table_rows()["unlabeled_reviews"]
    feed_rows += [feed_rows[1]] * 1_500
    forward_dir = write_tables(tmp_path / "forward", unlabeled_reviews=feed_rows)
    backward_dir = write_tables(
        tmp_path / "backward", unlabeled_reviews=feed_rows[::-1]
    )
    rows = corpus.subsample_frequent_words(
        spark, forward_dir, str(tmp_path / "out")
    ).collect()
    threshold = 0.001 * sum(row.occurrences for row in rows)
    for _, n, keep_prob, sampled_count in rows:
        assert n >= 40 and math.isclose(
            keep_prob, min(1, math.sqrt(threshold / n) + threshold / n)
        )
        assert (
            abs(sampled_count - n * keep_prob)
            <= 5 * math.sqrt(n * keep_prob * (1 - keep_prob)) + 2
        )
    assert sorted(rows) == sorted(
        corpus.subsample_frequent_words(spark, backward_dir).collect()
    )

    output_location = Location(
        spark, str(tmp_path / "out/subsample_frequent_words/thinned_sentences")
    )
    sentences = Versions(output_location).latest().read_table().collect()
    written_counts = Counter(word for row in sentences for word in row.words)
    assert written_counts == Counter({row.term: row.kept for row in rows})


def test_max_df_is_inclusive_and_ties_are_broken_by_term(spark):
    rows = [
        ("b", 70, 63),
        ("a", 70, 63),
        ("c", 70, 63),
        ("common", 99, 64),
        ("rare", 99, 1),
    ]
    counts_df = spark.createDataFrame(rows, "term string, occurrences long, df long")
    selected_df = select_terms(
        counts_df, 90, TermSettings(2, min_df=2, max_df_share=0.7)
    )
    assert [row[:2] for row in selected_df.collect()] == [("a", 0), ("b", 1)]


def test_empty_vocabulary_produces_empty_features(spark):
    df = spark.createDataFrame([(["only", "once"],)], "tokens array<string>")
    vocabulary = Vocabulary.fit(df, TermSettings(10, min_df=2))
    assert vocabulary.weights(df).first().features.size == 0
    assert vocabulary.weighted_sum(df, np.zeros(0), "sum").first()["sum"] == 0
