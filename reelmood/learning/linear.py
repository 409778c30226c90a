"""Logistic regression and linear SVM with the standard hinge loss.

Each model minimises a penalty plus ``c`` times the summed loss. Spark ML minimises the mean loss
and never penalises its own intercept, so the penalty is rescaled, and a penalised intercept is
fitted as the coefficient of the constant 1 appended to every feature vector.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.functions.batches import lists_to_matrix
from reelmood.learning.lasso import solve_lasso
from reelmood.learning.quasi_newton import Objective, log_loss, minimise
from reelmood.learning.scoring import logistic
from reelmood.learning.training import (
    ConvergenceWarning,
    FitSpec,
    TrainingSet,
    fit_until_converged,
)
from reelmood.learning.vectors import VECTOR, with_dot_product
from reelmood.runtime import run_concurrently, get_job_concurrency

SOLVER_TOLERANCE = 1e-9
HINGE_TOLERANCE = 1e-5
MAX_ITERATIONS = 20_000
# Newton's method stops once the relative improvement in the objective falls below this value.
STEP_TOLERANCE = 1e-8
MAX_STEPS = 100
# On large datasets a Hessian is reused for up to this many steps, as long as d'Hd relative to the
# loss stays within the tolerance, where d is the displacement from where it was computed.
MAX_HESSIAN_REUSES = 3
HESSIAN_REUSE_TOLERANCE = 1e-3
# Typical second derivative of a row's loss near the optimum; only affects convergence speed.
TYPICAL_CURVATURE = 0.05
LARGE_VALUE = 1e10
MIN_CURVATURE = 1e-12
# With at least this many fits on large sparse data, shared passes beat separate Spark ML fits.
SHARED_FIT_THRESHOLD = 3

_UNSCALED_PARAMS = {
    "featuresCol": VECTOR,
    "weightCol": "weight",
    "standardization": False,
}


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier whose scores are margins, or class-1 probabilities if ``logistic``.

    For logistic regression, ``objectives`` holds the initial objective value followed by the value
    after each iteration.
    """

    coefficients: np.ndarray
    intercept: float
    logistic: bool
    cut: float
    objectives: Sequence[float] = ()

    @property
    def size(self) -> int:
        return len(self.coefficients)

    def score(self, df: DataFrame, output: str) -> DataFrame:
        margins_df = with_dot_product(
            df, np.append(self.coefficients, self.intercept), output
        )
        return (
            margins_df.withColumn(output, logistic(output))
            if self.logistic
            else margins_df
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression.

    ``penalty`` 'l2' is half the sum of squared coefficients, 'l1' the sum of their absolute
    values. ``balanced`` weights rows so that both classes have the same total weight.
    """

    c: float = 1.0
    penalty: str = "l2"
    intercept_penalised: bool = True
    balanced: bool = False

    def __post_init__(self) -> None:
        if self.penalty not in ("l1", "l2"):
            raise ValueError(f"unknown penalty {self.penalty!r}")

    def family(self, held_out_fold: int | None) -> Hashable:
        return replace(self, c=1.0)

    @staticmethod
    def fit_all(training: TrainingSet, fits: list[FitSpec]) -> list[LinearModel]:
        """Fit the models with Spark ML for sparse features, or Newton's method for dense ones.

        Dense features are few, and so correlated that a gradient method needs a hundred times as
        many passes. All folds share each pass, and each ``c`` is warm-started from the previous
        solution. Multiple fits on large sparse data also share passes, using batched L-BFGS.
        """
        if (
            training.is_sparse
            and not training.is_small
            and len(fits) >= SHARED_FIT_THRESHOLD
        ):
            results = minimise(
                training, log_loss, [_build_objective(training, fit) for fit in fits]
            )
            return [
                _build_logistic_model(coefs, objectives)
                for coefs, objectives in results
            ]
        if training.is_sparse:
            concurrency = get_job_concurrency(training.spark, len(training))
            return run_concurrently(
                training.spark,
                partial(_fit_with_gradient_solver, training),
                fits,
                concurrency,
            )
        warm_starts: dict[int | None, _LossStats] = {}
        models = {}
        with training.packed(dense=True):
            for c in sorted({fit.learner.c for fit in fits}):
                fits_for_c = (fit for fit in fits if fit.learner.c == c)
                states = [
                    _NewtonState(f, training.size, warm_starts.get(f.without_fold))
                    for f in fits_for_c
                ]
                _run_newton_steps(training, states)
                for state in states:
                    warm_starts[state.fit.without_fold] = state.best
                    models[state.fit] = _build_logistic_model(
                        state.best.point, state.objectives
                    )
        return [models[fit] for fit in fits]

    def class_weights(self, class_sizes: np.ndarray) -> np.ndarray:
        return balanced_weights(class_sizes) if self.balanced else np.ones(2)

    def penalty_of(self, coefs: np.ndarray) -> float:
        """Return the regularisation penalty for ``coefs``, whose last element is the intercept."""
        penalised = coefs if self.intercept_penalised else coefs[:-1]
        return float(
            np.abs(penalised).sum()
            if self.penalty == "l1"
            else penalised @ penalised / 2
        )


@dataclass(frozen=True)
class HingeSvm:
    """A linear support vector machine with the standard hinge loss and an unpenalised intercept."""

    c: float = 1.0

    def family(self, held_out_fold: int | None) -> Hashable:
        return self, held_out_fold

    @staticmethod
    def fit_all(training: TrainingSet, fits: list[FitSpec]) -> list[LinearModel]:
        (fit,) = fits
        c = fit.learner.c
        n_rows = int(training.class_sizes(fit.without_fold).sum())
        params = {
            "regParam": 1 / (c * n_rows),
            "tol": HINGE_TOLERANCE,
            "maxIter": MAX_ITERATIONS,
        }
        weight = F.lit(1).alias("weight")
        train_df = training.unordered(fit.without_fold).select(VECTOR, "label", weight)
        augmented_df = _add_scaling_row(training, train_df, c, n_rows)
        coefs = _extract_coefficients(
            fit_until_converged(LinearSVC(**_UNSCALED_PARAMS, **params), augmented_df)
        )
        return [LinearModel(coefs[:-1], float(coefs[-1]), logistic=False, cut=0.0)]


def balanced_weights(class_sizes: np.ndarray) -> np.ndarray:
    """Return per-class sample weights that give both classes the same total weight."""
    return class_sizes.sum() / (2 * np.maximum(class_sizes, 1))


def _build_logistic_model(
    coefs: np.ndarray, objectives: Sequence[float]
) -> LinearModel:
    return LinearModel(
        coefs[:-1], float(coefs[-1]), logistic=True, cut=0.5, objectives=objectives
    )


def _build_objective(training: TrainingSet, fit: FitSpec) -> Objective:
    learner = fit.learner
    weights = learner.c * learner.class_weights(training.class_sizes(fit.without_fold))
    return Objective(
        weights, fit.without_fold, learner.penalty, learner.intercept_penalised
    )


def _fit_with_gradient_solver(training: TrainingSet, fit: FitSpec) -> LinearModel:
    learner = fit.learner
    class_sizes = training.class_sizes(fit.without_fold)
    class_weights = learner.class_weights(class_sizes)
    weight = F.lit(class_weights.tolist())[F.col("label").cast("int")].alias("weight")
    train_df = training.unordered(fit.without_fold).select(VECTOR, "label", weight)
    total_weight = float(class_sizes @ class_weights)
    estimator = LogisticRegression(
        family="binomial",
        regParam=1 / (learner.c * total_weight),
        elasticNetParam=float(learner.penalty == "l1"),
        fitIntercept=not learner.intercept_penalised,
        tol=SOLVER_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        **_UNSCALED_PARAMS,
    )
    augmented_df = _add_scaling_row(training, train_df, learner.c, total_weight)
    model = fit_until_converged(estimator, augmented_df)
    objectives = [
        learner.c * total_weight * mean for mean in model.summary.objectiveHistory
    ]
    return _build_logistic_model(_extract_coefficients(model), objectives)


class _LossStats(NamedTuple):
    """The loss and negative gradient at ``point``, and the Hessian at a nearby ``anchor``."""

    point: np.ndarray
    loss: float
    pull: np.ndarray
    anchor: np.ndarray
    curvature: np.ndarray


class _NewtonState:
    """Solver state for one fit: the ``best`` iterate's statistics and the next ``trial`` point."""

    def __init__(self, fit: FitSpec, size: int, start: _LossStats | None) -> None:
        self.fit = fit
        self.best = start
        self.trial = np.zeros(size + 1)
        self.objectives: list[float] = []
        self.is_settled = False
        if start:
            self._advance(start)

    def has_left_its_anchor(self) -> bool:
        if self.best is None:
            return True
        delta = self.trial - self.best.anchor
        return (
            delta @ self.best.curvature @ delta
            > HESSIAN_REUSE_TOLERANCE * self.best.loss
        )

    def take(self, sums: np.ndarray) -> None:
        """Update the state with this trial point's output from :func:`_newton_sums`."""
        anchor_and_hessian = (
            (self.trial, sums[2:])
            if len(sums) > 2
            else (self.best.anchor, self.best.curvature)
        )
        self._advance(
            _LossStats(self.trial, float(sums[0, 0]), sums[1], *anchor_and_hessian)
        )

    def _advance(self, stats: _LossStats) -> None:
        """Accept the point and compute the next step, or halve the step if the objective rose."""
        coefs, loss, neg_gradient, _, hessian = stats
        learner = self.fit.learner
        best_objective = min(self.objectives, default=math.inf)
        objective = learner.c * loss + learner.penalty_of(coefs)
        self.is_settled = abs(best_objective - objective) <= STEP_TOLERANCE * objective
        if objective > best_objective and not self.is_settled:
            self.trial = (self.best.point + coefs) / 2
            return
        self.best = stats
        self.objectives.append(min(objective, best_objective))
        if self.is_settled:
            return
        penalties = (
            np.append(np.ones(len(coefs) - 1), learner.intercept_penalised) / learner.c
        )
        rhs = hessian @ coefs + neg_gradient
        if learner.penalty == "l1":
            self.trial = solve_lasso(hessian, rhs, penalties, coefs)
        else:
            self.trial = np.linalg.solve(hessian + np.diag(penalties), rhs)


def _run_newton_steps(training: TrainingSet, states: list[_NewtonState]) -> None:
    """Run Newton steps until all fits converge, with one pass over the data per step.

    The Hessian dominates the compute and network cost of a pass, but only affects the steps taken:
    the loss and its gradient determine the solution.
    """
    reuse_count = 0
    for _ in range(MAX_STEPS):
        is_stale = reuse_count == MAX_HESSIAN_REUSES or any(
            state.has_left_its_anchor() for state in states
        )
        with_hessian = training.is_small or is_stale
        reuse_count = 0 if with_hessian else reuse_count + 1
        for state, sums in zip(states, _newton_sums(training, states, with_hessian)):
            state.take(sums)
        if not (states := [state for state in states if not state.is_settled]):
            return
    warnings.warn(
        f"{states[0].fit} has not settled after {MAX_STEPS} steps", ConvergenceWarning
    )


def _newton_sums(
    training: TrainingSet, states: list[_NewtonState], with_hessian: bool
) -> np.ndarray:
    """Return a loss row, a negative gradient row and optionally the Hessian for each trial point.

    The Hessian is symmetric, so tasks send only its upper triangle.
    """
    size = training.size + 1
    folds = [state.fit.without_fold for state in states]
    trials = [state.trial for state in states]
    weights = [
        states[0].fit.learner.class_weights(training.class_sizes(fold))
        for fold in folds
    ]

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        x = lists_to_matrix(batch["entries"])
        label = batch["label"].to_numpy()

        def evaluate_trial(
            trial: np.ndarray, held_out_fold: int | None, class_weights: np.ndarray
        ) -> np.ndarray:
            weight = (batch["fold"].to_numpy() != held_out_fold) * class_weights[
                label.astype(int)
            ]
            margin = x @ trial
            loss = weight @ np.logaddexp(0, (1 - 2 * label) * margin)
            prob = (1 + np.tanh(margin / 2)) / 2
            sums = [np.full(size, loss), (weight * (label - prob)) @ x]
            if with_hessian:
                weighted_xt = x.T * np.sqrt(
                    weight * np.maximum(prob * (1 - prob), MIN_CURVATURE)
                )
                sums.append((weighted_xt @ weighted_xt.T)[np.triu_indices(size)])
            return np.concatenate(sums)

        return np.array(list(map(evaluate_trial, trials, folds, weights)))

    totals = training.packed(dense=True).sum(aggregate_batch).reshape(len(states), -1)
    losses_and_gradients = totals[:, : 2 * size].reshape(-1, 2, size)
    if not with_hessian:
        return losses_and_gradients
    hessians, (row, column) = np.zeros((len(states), size, size)), np.triu_indices(size)
    hessians[:, row, column] = hessians[:, column, row] = totals[:, 2 * size :]
    return np.concatenate([losses_and_gradients, hessians], axis=1)


def _add_scaling_row(
    training: TrainingSet, df: DataFrame, c: float, total_weight: float
) -> DataFrame:
    """Append a synthetic row that speeds up convergence of Spark ML's solver.

    The solver divides every feature by its standard deviation. That drops the constant column, and
    inflates the penalty on rare terms so much that it needs many times more passes. A row with huge
    values and near-zero weight increases every variance, which is quadratic in the values, but has
    a negligible effect on the loss, which is linear in them.
    """
    added_variance = 1 / (TYPICAL_CURVATURE * c * total_weight)
    value = LARGE_VALUE * math.sqrt(added_variance)
    vector = array_to_vector(
        F.array_append(F.array_repeat(F.lit(value), training.size), LARGE_VALUE)
    )
    single_row_df = df.sparkSession.range(0, 1, numPartitions=1)
    scaling_df = single_row_df.select(
        vector, F.lit(0.0), F.lit(total_weight / LARGE_VALUE**2)
    )
    return training.for_solver(df.union(scaling_df))


def _extract_coefficients(model: Transformer) -> np.ndarray:
    """Return the fitted coefficients, with Spark ML's own intercept added to the last one."""
    coefs = model.coefficients.toArray().copy()
    coefs[-1] += model.intercept
    return coefs
