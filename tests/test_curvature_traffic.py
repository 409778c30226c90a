"""Test that a Newton step transfers each pairwise feature product only once."""

from __future__ import annotations

import numpy as np

from reelmood.learning.linear import Logistic
from reelmood.learning.packing import PackedRows
from reelmood.learning.training import fit_model
from tests.support import (
    fit_logistic_regression,
    generate_classification_data,
    create_training_set,
)


def test_aggregates_only_one_triangle_of_hessian(spark, monkeypatch):
    (x, y), original_sum, aggregates = (
        generate_classification_data(),
        PackedRows.sum,
        [],
    )

    def spy_sum(*args):
        aggregates.append(original_sum(*args))
        return aggregates[-1]

    monkeypatch.setattr(PackedRows, "sum", spy_sum)
    model = fit_model(create_training_set(spark, x, y, sparse=False), Logistic(c=2.0))
    weights = np.append(model.coefficients, model.intercept)
    assert np.allclose(weights, fit_logistic_regression(x, y, 2.0), atol=1e-5)
    assert (
        max(map(len, aggregates))
        == 2 * len(weights) + len(weights) * (len(weights) + 1) // 2
    )
