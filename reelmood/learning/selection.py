"""Cross-validation and grid search. Parameter combinations and folds are fitted concurrently."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from statistics import fmean
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelmood.functions.batches import lists_to_matrix
from reelmood.functions.vectors import active_entries
from reelmood.learning.linear import LinearModel, Logistic
from reelmood.learning.scoring import binarise, score_rows
from reelmood.learning.training import (
    FitSpec,
    Learner,
    Model,
    TrainingSet,
    group_fits,
    fit_family,
    fit_model,
)
from reelmood.learning.vectors import VECTOR, to_coo_entries
from reelmood.runtime import run_concurrently

# Mean accuracies this close count as tied, since they can differ by rounding error alone.
TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its accuracy on each held-out fold."""

    settings: Mapping[str, Any]
    fold_accuracies: list[float]

    @property
    def cv_accuracy(self) -> float:
        return fmean(self.fold_accuracies)

    def summary(self) -> dict[str, Any]:
        return {**self.settings, "cv_accuracy": self.cv_accuracy}


def expand_param_grid(grid: Mapping[str, Sequence]) -> list[dict[str, Any]]:
    """Return every combination of the grid's values; the first parameter varies slowest."""
    return [dict(zip(grid, values)) for values in itertools.product(*grid.values())]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean accuracy; ties go to the earliest."""
    best_accuracy = max(trial.cv_accuracy for trial in trials)
    return next(
        trial for trial in trials if trial.cv_accuracy >= best_accuracy - TIE_TOLERANCE
    )


def count_correct(training: TrainingSet, model: Model, fold: int) -> int:
    """Count the model's correct predictions on the given fold."""
    scored_df = score_rows(
        training.rows.filter(F.col("fold") == fold), {"score": model}, ["sentiment"]
    )
    return scored_df.filter(
        binarise("score", model.cut) == F.col("sentiment").cast("double")
    ).count()


def count_correct_linear(
    training: TrainingSet, models: Mapping[FitSpec, LinearModel]
) -> dict[FitSpec, int]:
    """Count each linear model's correct predictions on its held-out fold in a single pass."""
    fold_models = [(fit.without_fold, model) for fit, model in models.items()]
    is_dense = not training.is_sparse and None not in training.folds

    def make_margin_fn(entries: pa.Array) -> Callable[[np.ndarray], np.ndarray]:
        if is_dense:
            return lists_to_matrix(entries).dot
        row, feature, value = to_coo_entries(entries)
        return lambda coefs: np.bincount(row, value * coefs[feature])

    def count_batch_correct(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(len(fold_models))
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            fold_batch = batch.filter(pa.array(folds == fold))
            margin_fn = make_margin_fn(fold_batch["entries"])
            for i, (held_out_fold, model) in enumerate(fold_models):
                if held_out_fold == fold:
                    margins = margin_fn(np.append(model.coefficients, model.intercept))
                    scores = (
                        (1 + np.tanh(margins / 2)) / 2 if model.logistic else margins
                    )
                    counts[i] = (
                        (scores > model.cut) == fold_batch["label"].to_numpy()
                    ).sum()
        return counts

    if is_dense:
        return dict(
            zip(models, map(int, training.packed(dense=True).sum(count_batch_correct)))
        )
    assigned_df = training.unordered().dropna(subset="fold")
    entries_df = assigned_df.select(
        "fold", "label", active_entries(VECTOR).alias("entries")
    )
    return dict(
        zip(models, map(int, training.sum_over(entries_df, count_batch_correct)))
    )


def count_held_out_correct(
    training: TrainingSet, fits: Iterable[FitSpec]
) -> dict[FitSpec, int]:
    """Fit each model, count its correct predictions on its held-out fold, then discard it."""

    def evaluate_family(family: list[FitSpec]) -> dict[FitSpec, int]:
        models = fit_family(training, family)
        if len(family) > 1 and all(
            isinstance(model, LinearModel) for model in models.values()
        ):
            return count_correct_linear(training, models)

        def evaluate_fit(fit: FitSpec) -> int:
            return count_correct(training, models[fit], fit.without_fold)

        return dict(zip(family, run_concurrently(training.spark, evaluate_fit, family)))

    families = group_fits(fits)
    with _cache_packed_rows(training, (family[0].learner for family in families)):
        results = run_concurrently(training.spark, evaluate_family, families)
    return {
        fit: count
        for correct_counts in results
        for fit, count in correct_counts.items()
    }


def compute_held_out_accuracies(
    training: TrainingSet, fits: Iterable[FitSpec]
) -> dict[FitSpec, float]:
    """Fit each model and return its accuracy on its held-out fold."""
    correct_counts = count_held_out_correct(training, fits)
    return {
        fit: count / training.fold_size(fit.without_fold)
        for fit, count in correct_counts.items()
    }


def cross_validate(
    training: TrainingSet, learner: Learner, **grid: Sequence
) -> list[Trial]:
    """Return one trial per grid combination, overriding the matching fields of ``learner``."""
    candidates = expand_param_grid(grid)
    fits = [
        [FitSpec(replace(learner, **params), fold) for fold in training.folds]
        for params in candidates
    ]
    accuracies = compute_held_out_accuracies(
        training, itertools.chain.from_iterable(fits)
    )
    return [
        Trial(params, [accuracies[fit] for fit in fold_fits])
        for params, fold_fits in zip(candidates, fits)
    ]


def tune(
    training: TrainingSet, learner: Learner, **grid: Sequence
) -> tuple[Model, Trial]:
    """Cross-validate the grid, then refit on all rows with the best parameters."""
    with _cache_packed_rows(training, [learner]):
        best_trial = select_best_trial(cross_validate(training, learner, **grid))
        return fit_model(training, replace(learner, **best_trial.settings)), best_trial


def _cache_packed_rows(
    training: TrainingSet, learners: Iterable[Learner]
) -> AbstractContextManager:
    """Return a context that caches dense rows across logistic regression fitting and evaluation."""
    should_cache = (
        any(isinstance(learner, Logistic) for learner in learners)
        and not training.is_sparse
    )
    return training.packed(dense=True) if should_cache else nullcontext()
