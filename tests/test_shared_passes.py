"""Test that linear models share passes over large sparse datasets and still converge."""

from __future__ import annotations

import numpy as np
import pytest

from reelmood.learning import linear, quasi_newton, training
from reelmood.learning.linear import Logistic
from reelmood.learning.packing import PackedRows
from reelmood.learning.training import ConvergenceWarning, FitSpec, fit_models
from tests.support import (
    fit_logistic_regression,
    create_training_set,
    add_intercept_column,
)
from tests.test_large_training import FOLD_IDS, X, Y, record_calls, get_model_parameters


@pytest.fixture
def rows(spark, monkeypatch):
    """Return a small sparse training set that triggers the large-dataset code path."""
    monkeypatch.setattr(training, "ENTRIES_PER_PARTITION", 40)
    return create_training_set(spark, X, Y, sparse=True)


def test_logistic_regression_folds_share_data_passes(rows, monkeypatch):
    single_fit_calls = record_calls(monkeypatch, linear, "fit_until_converged")
    sum_calls = record_calls(monkeypatch, PackedRows, "sum")
    specs = [FitSpec(Logistic(c=5.0), fold) for fold in (0, 1, 2, None)]
    for spec, model in fit_models(rows, specs).items():
        train_mask = FOLD_IDS != spec.without_fold
        assert np.allclose(
            get_model_parameters(model),
            fit_logistic_regression(X[train_mask], Y[train_mask], 5.0),
            atol=1e-4,
        )
        assert np.diff(model.objectives).max() <= 1e-9
    assert not single_fit_calls and len(sum_calls) < 30


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_parameter_grid_converges_in_shared_passes(rows, monkeypatch, penalty):
    monkeypatch.setattr(
        linear, "fit_until_converged", lambda *_: pytest.fail("fitted alone")
    )
    learners = (
        Logistic(c, penalty, intercept_penalised=False, balanced=True)
        for c in (0.3, 10.0)
    )
    specs = [FitSpec(learner, fold) for learner in learners for fold in (0, 1)]
    for spec, model in fit_models(rows, specs).items():
        train_mask = FOLD_IDS != spec.without_fold
        params = get_model_parameters(model)
        x = add_intercept_column(X[train_mask])
        y = Y[train_mask]
        penalised_params = np.append(model.coefficients, 0)
        weights = spec.learner.c * len(y) / (2 * np.bincount(y)[y])
        gradient = weights * (1 / (1 + np.exp(-x @ params)) - y) @ x
        if penalty == "l1":
            kkt_violations = np.where(
                params == 0,
                np.abs(gradient) - 1,
                abs(gradient + np.sign(penalised_params)),
            )
            assert (params == 0).any() or spec.learner.c > 1
        else:
            kkt_violations = np.abs(gradient + penalised_params)
        assert kkt_violations.max() < 1e-3, spec


def test_warns_when_max_passes_is_reached(rows, monkeypatch):
    monkeypatch.setattr(quasi_newton, "MAX_PASSES", 2)
    with pytest.warns(ConvergenceWarning):
        fit_models(rows, [FitSpec(Logistic(), fold) for fold in range(3)])
