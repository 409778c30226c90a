"""Test that large-scale training limits copies, tasks and passes without changing results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmood.functions.text import ngrams_up_to
from reelmood.learning import linear, packing, training
from reelmood.learning.linear import Logistic
from reelmood.learning.packing import PackedRows
from reelmood.learning.training import FitSpec, fit_models
from reelmood.operators import tfidf
from reelmood.operators.lookup import BROADCAST_LIMIT_SETTING
from reelmood.operators.terms import count_heavy_hitters, count_terms
from reelmood.operators.tfidf import TermSettings, build_vocabulary
from reelmood.plans.feature_sets import join_labels
from reelmood.runtime import MAX_CONCURRENT_JOBS, get_job_concurrency, stage
from reelmood.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    fit_logistic_regression,
    get_physical_plan,
    generate_classification_data,
    setting,
    create_training_set,
)

X, Y = generate_classification_data()
FOLD_IDS = np.arange(len(Y)) % 3


def record_calls(monkeypatch, target, name: str) -> list[tuple]:
    """Spy on the named function and return a list that collects each call's arguments."""
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(target, name, spy)
    return calls


def get_model_parameters(model) -> np.ndarray:
    return np.append(model.coefficients, model.intercept)


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the partition size so that a small dataset spans many partitions."""
    monkeypatch.setattr(training, "ENTRIES_PER_PARTITION", 40)


@pytest.fixture(scope="module")
def tokens(spark):
    """Return tokenised documents with a few frequent terms and many rare ones."""
    samples = (
        F.pmod(F.xxhash64("id", F.lit(n)), F.lit(1_000)) / 1_000 for n in range(12)
    )
    words = [
        F.floor(F.pow(3_000, sample * sample)).cast("string") for sample in samples
    ]
    return stage(spark.range(600).select(F.array(words).alias("tokens")))


def test_heavy_hitter_counts_are_exact_and_omitted_counts_are_bounded(tokens):
    terms = ngrams_up_to(F.col("tokens"), 3)
    counts_df, upper_bound = count_heavy_hitters(tokens, terms, 100)
    heavy_hitters = set(counts_df.collect())
    all_counts = set(count_terms(tokens, terms).collect())
    assert heavy_hitters < all_counts and len(heavy_hitters) < len(all_counts) / 8
    assert max(row.occurrences for row in all_counts - heavy_hitters) <= upper_bound


@pytest.mark.parametrize(("max_df_share", "full_counts"), [(0.7, 0), (0.01, 1)])
def test_heavy_hitter_vocabulary_matches_exact_vocabulary(
    tokens, monkeypatch, max_df_share, full_counts
):
    settings = TermSettings(25, max_ngram=3, min_df=2, max_df_share=max_df_share)
    expected = build_vocabulary(tokens, settings)
    monkeypatch.setattr(tfidf, "SIEVED_ROWS", 0)
    count_calls = record_calls(monkeypatch, tfidf, "count_terms")
    assert_same_rows(build_vocabulary(tokens, settings), expected)
    assert len(count_calls) == full_counts


def test_sparse_fits_stage_training_data_once(spark, as_if_large, monkeypatch):
    stage_calls = record_calls(monkeypatch, training, "stage")
    solver_calls = record_calls(monkeypatch, linear, "fit_until_converged")
    specs = [FitSpec(Logistic(c=0.5), 0), FitSpec(Logistic(c=1.5), 1)]
    for spec, model in fit_models(
        create_training_set(spark, X, Y, sparse=True), specs
    ).items():
        train_mask = FOLD_IDS != spec.without_fold
        expected = fit_logistic_regression(X[train_mask], Y[train_mask], spec.learner.c)
        assert np.allclose(get_model_parameters(model), expected, atol=1e-4)
    assert len(stage_calls) == 1
    cores = spark.sparkContext.defaultParallelism
    assert max(df.rdd.getNumPartitions() for _, df in solver_calls) <= cores


def test_job_concurrency_decreases_with_cache_size(spark):
    assert [get_job_concurrency(spark, n) for n in (0, 1_000, 10**9)] == [
        MAX_CONCURRENT_JOBS
    ] * 2 + [1]


def test_packed_rows_preserve_data_and_stay_cached_until_last_context_exits(spark):
    df = spark.range(3_000).select(F.array_repeat(F.col("id"), 800).alias("values"))

    def compute_batch_stats(batch):
        return np.array([1, len(batch), batch["values"].flatten().to_numpy().sum()])

    with PackedRows(df, 2) as packed:
        with packed:
            n_blocks, n_rows, total = packed.sum(compute_batch_stats)
        assert packed._blocks.storageLevel.useMemory
    assert not packed._blocks.storageLevel.useMemory
    assert n_blocks > 2 and (n_rows, total) == (3_000, 800 * sum(range(3_000)))


def test_dense_grid_search_limits_hessian_passes_and_partitions(
    spark, as_if_large, monkeypatch
):
    stage_calls = record_calls(monkeypatch, training, "stage")
    newton_calls = record_calls(monkeypatch, linear, "_newton_sums")
    sum_calls = record_calls(monkeypatch, packing, "sum_over_batches")
    specs = [
        FitSpec(Logistic(c=c), fold) for c in (1.0, 1.02, 1.5) for fold in range(3)
    ]
    for spec, model in fit_models(
        create_training_set(spark, X, Y, sparse=False), specs
    ).items():
        train_mask = FOLD_IDS != spec.without_fold
        expected = fit_logistic_regression(X[train_mask], Y[train_mask], spec.learner.c)
        assert np.allclose(get_model_parameters(model), expected, atol=1e-5)
    assert (
        sum(with_hessian for *_, with_hessian in newton_calls) <= len(newton_calls) / 2
    )
    assert len(stage_calls) == 1
    cores = spark.sparkContext.defaultParallelism
    assert max(df.rdd.getNumPartitions() for df, *_ in sum_calls) <= cores


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_join_labels_uses_hash_join(spark, made_up, limit, join):
    tables = Tables(spark, made_up)
    vectors_df = tables.reviews("labeled").select("split", "id")
    with (
        setting(spark, BROADCAST_LIMIT_SETTING, limit),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        labelled_df = join_labels(vectors_df, tables).select("id", "sentiment")
        assert join in get_physical_plan(labelled_df)
        assert_same_rows(labelled_df, tables.training_labels())
