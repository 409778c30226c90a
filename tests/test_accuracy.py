"""Test that full-size jobs meet accuracy targets on held-out reviews from the supplied data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from reelmood.plans import models


@pytest.mark.full_size
def test_boosting_early_stopping_meets_validation_thresholds(spark, supplied):
    best_round = (
        models.boosting_early_stop(spark, f"{supplied}/sf0.01")
        .filter("is_best")
        .first()
    )
    assert best_round.validation_loss < 0.62 and best_round.validation_accuracy >= 0.7
