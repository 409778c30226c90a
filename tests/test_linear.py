"""Test that linear models satisfy their optimality conditions regardless of data layout."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from reelmood.learning import training
from reelmood.learning.linear import HingeSvm, Logistic
from reelmood.learning.training import ConvergenceWarning, TrainingSet, fit_model
from reelmood.runtime import stage
from tests.support import (
    create_features_df,
    generate_classification_data,
    create_training_set,
)

X, Y = generate_classification_data()


def test_hinge_svm_duality_gap_is_within_tolerance(spark):
    model = fit_model(create_training_set(spark, X, Y, sparse=True), HingeSvm(c=1.0))
    signs, dual = 2 * Y - 1, np.zeros(len(Y))
    hinge_losses = np.maximum(0, 1 - signs * (X @ model.coefficients + model.intercept))
    primal = model.coefficients @ model.coefficients / 2 + hinge_losses.sum()

    # Solve the dual with SMO: pairwise updates keep the signed coefficients summing to zero.
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    for _ in range(3_000):
        gradient = signs - X @ (dual @ X)
        i = np.where(dual < upper, gradient, -np.inf).argmax()
        j = np.where(dual > lower, gradient, np.inf).argmin()
        unclipped_step = (gradient[i] - gradient[j]) / (
            ((X[i] - X[j]) ** 2).sum() + 1e-12
        )
        step = max(min(unclipped_step, upper[i] - dual[i], dual[j] - lower[j]), 0)
        dual[i], dual[j] = dual[i] + step, dual[j] - step
    dual_bound = dual @ signs - (dual @ X) @ (dual @ X) / 2
    assert dual_bound <= primal <= 1.001 * dual_bound


@pytest.mark.parametrize(
    ("objectives", "stalled"),
    [
        ([0.7, 0.5, 0.4, 0.4, 0.4], True),
        ([0.7, 0.7, 0.7], True),
        ([0.7, 0.4 + 1e-13, 0.4, 0.4, 0.4], False),
        ([0.7, 0.5, 0.5, 0.4], False),
        ([0.0], False),
    ],
)
def test_line_search_failure_is_a_stall_only_before_convergence(objectives, stalled):
    assert training.has_stalled(objectives, 1e-9) == stalled


def test_fit_warns_on_line_search_failure(spark):
    examples = [(Vectors.dense(n % 5, n % 3), float(n % 7 < 3)) for n in range(30)]
    train_df = stage(spark.createDataFrame(examples, ["features", "label"]).coalesce(1))
    with pytest.warns(ConvergenceWarning, match="found no step"):
        training.fit_until_converged(
            LogisticRegression(regParam=1e30, tol=0.0), train_df
        )


def test_rejects_empty_training_set_and_unknown_penalty(spark):
    with pytest.raises(ValueError, match="no training rows"):
        TrainingSet(create_features_df(spark, X[:0], Y[:0], sparse=False))
    with pytest.raises(ValueError, match="unknown penalty"):
        Logistic(penalty="l3")
