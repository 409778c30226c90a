"""Test cross-validation and hyperparameter search, using NumPy fits as a reference."""

from __future__ import annotations

import numpy as np
import pytest
from reelmood.learning.linear import Logistic
from reelmood.learning.scoring import score_rows
from reelmood.learning.selection import Trial, select_best_trial, cross_validate, tune
from reelmood.learning.training import TrainingSet
from reelmood.operators.cleaning import PHRASE, Cleaner
from reelmood.operators.splits import with_folds
from reelmood.operators.tfidf import TermSettings, Vocabulary
from reelmood.sources.tables import Tables
from tests.support import (
    compute_logistic_scores,
    generate_classification_data,
    create_training_set,
)

X, Y = generate_classification_data()
FOLD_MASKS = [np.arange(len(Y)) % 3 == fold for fold in range(3)]


def test_fold_accuracies_match_independent_fits(spark):
    trials = cross_validate(
        create_training_set(spark, X, Y, sparse=True), Logistic(), c=(0.05, 10.0)
    )
    assert [trial.settings for trial in trials] == [{"c": 0.05}, {"c": 10.0}]
    for trial in trials:
        scores = [
            compute_logistic_scores(X[~mask], Y[~mask], X[mask], trial.settings["c"])
            for mask in FOLD_MASKS
        ]
        expected = [
            ((score > 0.5) == Y[mask]).mean() for score, mask in zip(scores, FOLD_MASKS)
        ]
        assert trial.fold_accuracies == pytest.approx(expected)


def test_pipeline_runs_end_to_end_on_plain_dataframes(spark, made_up):
    tables = Tables(spark, made_up)
    cleaner = Cleaner(tables.read)
    tokens_df = cleaner.clean(
        tables.read("labeled_reviews").filter("sentiment IN (0, 1)"), PHRASE
    )
    vocabulary = Vocabulary.fit(
        tokens_df, TermSettings(max_terms=20_000, max_ngram=2, min_df=3)
    )
    training_set = TrainingSet(
        with_folds(vocabulary.weights(tokens_df), fold=5), len(vocabulary)
    )
    model, best_trial = tune(
        training_set, Logistic(), c=(0.1, 1.0), penalty=("l1", "l2")
    )
    test_df = vocabulary.weights(cleaner.clean(tables.read("test_reviews"), PHRASE))
    scores = dict(score_rows(test_df, {"probability": model}).collect())
    assert best_trial.cv_accuracy > 0.85 and scores['"0_1"'] < 0.5 < scores['"1_1"']


def test_select_best_trial_prefers_earlier_trial_on_tie():
    trials = [Trial({}, [0.1, 0.1]), Trial({}, [0.3, 0.0]), Trial({}, [0.1, 0.2])]
    assert select_best_trial(trials) is trials[1]
