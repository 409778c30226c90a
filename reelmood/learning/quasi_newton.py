"""Batched L-BFGS for fitting many regularised linear models on the same sparse data.

Spark ML runs one job per iteration of every fit. Here a single aggregation evaluates the next point
of all unconverged fits, and steps are preconditioned with curvature computed from the data, so
fewer are needed. With an L1 penalty, each step is constrained to one orthant.
"""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from reelmood.learning.packing import PackedRows
from reelmood.learning.sparse_products import SparseRows
from reelmood.learning.training import ConvergenceWarning, TrainingSet
from reelmood.learning.vectors import to_coo_entries

# A fit has converged when its gradient norm has shrunk by this factor.
TOLERANCE = 1e-6
# An L1 fit also converges when its relative improvement over this many steps is below this value.
LAST_STEPS, LEAST_GAIN = 10, 1e-7
MAX_PASSES = 5_000
# A step is accepted if it achieves this fraction of the decrease predicted by the gradient.
ARMIJO_CONSTANT = 1e-4
# Relative differences between objective values below this are treated as rounding error.
ROUNDING_TOLERANCE = 1e-12
# These only affect convergence speed: the number of features in the Gram matrix, the passes that
# recompute the Hessian diagonal, and the L-BFGS history size per fit and across all fits.
MAX_GRAM_FEATURES = 1_024
CURVATURE_PASSES = (0, 8, 24, 64, 160)
REMEMBERED_STEPS, REMEMBERED_IN_ALL = 40, 400

# Maps margins, multiplied by their label signs, to the losses and their first two derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True, eq=False)
class Objective:
    """A penalty plus the class-weighted loss, summed over rows outside the held-out fold."""

    class_weights: np.ndarray
    without_fold: int | None
    penalty: str = "l2"
    intercept_penalised: bool = True


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    odds = np.exp(-np.abs(margins))
    error_prob = np.where(margins > 0, odds, 1) / (1 + odds)
    return (
        np.log1p(odds) - np.minimum(margins, 0),
        -error_prob,
        error_prob * (1 - error_prob),
    )


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def minimise(
    training: TrainingSet, loss_fn: Loss, objectives: list[Objective]
) -> list[tuple[np.ndarray, list[float]]]:
    """Minimise each objective and return its coefficients (intercept last) and value history."""
    size = training.size + 1
    history_size = int(
        np.clip(REMEMBERED_IN_ALL // len(objectives), LAST_STEPS, REMEMBERED_STEPS)
    )
    with training.packed() as packed:
        has_l2 = any(objective.penalty == "l2" for objective in objectives)
        spectrum = GramSpectrum.measure(packed, size) if has_l2 else None
        states = unconverged = [
            _LbfgsState(objective, size, history_size, spectrum)
            for objective in objectives
        ]
        for pass_index in range(MAX_PASSES):
            results = _evaluate_trial_points(
                packed, loss_fn, unconverged, pass_index in CURVATURE_PASSES
            )
            for state, sums in zip(unconverged, results):
                state.take(sums[0], sums[1 : size + 1], sums[size + 1 :])
            if not (
                unconverged := [state for state in unconverged if not state.is_settled]
            ):
                break
        else:
            warnings.warn(
                f"a fit has not settled after {MAX_PASSES} passes", ConvergenceWarning
            )
    return [(state.point, state.values) for state in states]


@dataclass(frozen=True, eq=False)
class GramSpectrum:
    """Per-feature sums of squares, and the eigenpairs of the highest-norm features' Gram matrix."""

    squares: np.ndarray
    heavy: np.ndarray
    spreads: np.ndarray
    axes: np.ndarray

    @classmethod
    def measure(cls, packed: PackedRows, size: int) -> GramSpectrum:
        def sum_squares(batch: pa.RecordBatch) -> np.ndarray:
            _, feature, value = to_coo_entries(batch["entries"])
            return np.bincount(feature, value**2, size)

        squared_norms = packed.sum(sum_squares)
        top_features = np.argsort(-squared_norms, kind="stable")[:MAX_GRAM_FEATURES]
        gram_index = np.full(size, -1)
        gram_index[top_features] = np.arange(len(top_features))

        def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
            row, feature, value = to_coo_entries(batch["entries"])
            x = np.zeros((len(batch), len(top_features)))
            is_selected = gram_index[feature] >= 0
            x[row[is_selected], gram_index[feature[is_selected]]] = value[is_selected]
            return x.T @ x

        eigvals, eigvecs = np.linalg.eigh(
            packed.sum(compute_gram_matrix).reshape(len(top_features), -1)
        )
        return cls(squared_norms, top_features, eigvals.clip(0), eigvecs)

    def divide(self, gradient: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Precondition ``gradient`` using the Hessian ``diagonal`` and the Gram matrix."""
        result = gradient / diagonal
        top_diagonal = diagonal[self.heavy]
        squared_norms = self.squares[self.heavy]
        weight = (top_diagonal - 1).sum() / squared_norms.sum()
        scales = np.sqrt((1 + weight * squared_norms) / top_diagonal)
        projection = (
            (scales * gradient[self.heavy]) @ self.axes / (1 + weight * self.spreads)
        )
        result[self.heavy] = scales * (self.axes @ projection)
        return result


class _LbfgsState:
    """Solver state for one fit: the best ``point``, objective ``values`` and the next ``trial``."""

    def __init__(
        self,
        objective: Objective,
        size: int,
        history_size: int,
        spectrum: GramSpectrum | None,
    ) -> None:
        self.objective, self.is_settled = objective, False
        self.point = self.trial = self._gradient = self._slopes = self._step = np.zeros(
            size
        )
        self.values: list[float] = []
        self._is_lasso = objective.penalty == "l1"
        self._overlaps = spectrum
        self._penalised = np.append(np.ones(size - 1), objective.intercept_penalised)
        self._diagonal, self._enough = np.ones(size), 0.0
        self._changes: deque[np.ndarray] = deque(maxlen=history_size)

    def take(self, loss: float, gradient: np.ndarray, diagonal: np.ndarray) -> None:
        """Update the state with the trial point's loss, gradient and optional Hessian diagonal.

        The step is halved if it fails the Armijo condition.
        """
        if len(diagonal):
            self._diagonal = diagonal + 1
        penalised = self._penalised * self.trial
        delta = self.trial - self.point
        value = loss + (
            np.abs(penalised).sum() if self._is_lasso else penalised @ penalised / 2
        )
        gradient = gradient.copy() if self._is_lasso else gradient + penalised
        if self.values:
            armijo_bound = self.values[-1] * (
                1 + ROUNDING_TOLERANCE
            ) + ARMIJO_CONSTANT * min(self._slopes @ delta, 0)
            if not value <= armijo_bound:
                self._try(self._step / 2)
                return
            self._changes.append(
                np.array([delta, gradient - self._gradient], np.float32)
            )
        self.point, self._gradient, self._slopes = self.trial, gradient, gradient
        self.values.append(float(value))
        if self._is_lasso:
            subgradient_at_zero = -np.clip(gradient, -1, 1)
            l1_subgradient = np.where(
                self.point == 0, subgradient_at_zero, np.sign(self.point)
            )
            self._slopes = gradient + self._penalised * l1_subgradient
        gradient_norm = np.linalg.norm(self._slopes)
        self._enough = self._enough or TOLERANCE * max(gradient_norm, 1)
        self.is_settled = gradient_norm <= self._enough or (
            self._is_lasso and self._has_levelled()
        )
        if self.is_settled:
            self._changes.clear()
        else:
            self._try(self._next_step())

    def _has_levelled(self) -> bool:
        recent = self.values[-LAST_STEPS - 1 :]
        return (
            len(recent) > LAST_STEPS
            and recent[0] - recent[-1] <= LEAST_GAIN * recent[-1]
        )

    def _try(self, step: np.ndarray) -> None:
        self._step, self.trial = step, self.point + step
        if self._is_lasso:
            orthant = self._penalised * np.where(
                self.point == 0, -self._slopes, self.point
            )
            self.trial[self.trial * orthant < 0] = 0

    def _next_step(self) -> np.ndarray:
        """Run the two-loop recursion on the coefficients that the penalty does not fix at zero."""
        if not self._is_lasso:
            precondition = partial(self._overlaps.divide, diagonal=self._diagonal)
            return _two_loop_recursion(self._slopes, self._changes, precondition)
        active = np.flatnonzero((self.point != 0) | (self._slopes != 0))
        history = (pair.take(active, axis=1) for pair in self._changes)
        step = np.zeros(len(self.point))
        diagonal = self._diagonal[active]
        step[active] = _two_loop_recursion(
            self._slopes[active], history, lambda x: x / diagonal
        )
        return step


def _two_loop_recursion(
    gradient: np.ndarray,
    history: Iterable[np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute the L-BFGS descent step from a ``history`` of point (s) and gradient (y) deltas."""
    step, alphas = -gradient, []
    history = (pair.astype(float) for pair in history)
    pairs = [(s, y, curvature) for s, y in history if (curvature := s @ y) > 0]
    for s, y, curvature in reversed(pairs):
        alphas.append(s @ step / curvature)
        step -= alphas[-1] * y
    step = precondition(step)
    if pairs:
        _, y, curvature = pairs[-1]
        step *= curvature / (y @ precondition(y))
    for (s, y, curvature), alpha in zip(pairs, reversed(alphas)):
        step += (alpha - y @ step / curvature) * s
    return step


def _evaluate_trial_points(
    packed: PackedRows, loss_fn: Loss, states: list[_LbfgsState], with_hessian: bool
) -> np.ndarray:
    """Return one row per trial point: its loss, gradient and optionally its Hessian diagonal."""
    trials = np.array([state.trial for state in states])
    class_weights = np.array([state.objective.class_weights for state in states])
    held_out_folds = [state.objective.without_fold for state in states]

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = SparseRows(batch["entries"], trials.shape[1])
        folds = batch["fold"].to_numpy(False)
        labels = batch["label"].to_numpy().astype(int)
        weights = class_weights[:, labels] * [folds != fold for fold in held_out_folds]
        losses, gradients, hessians = loss_fn((2 * labels - 1) * rows.times(trials))
        sums = [
            (weights * losses).sum(axis=1),
            rows.summed(weights * gradients * (2 * labels - 1)),
        ]
        if with_hessian:
            sums.append(rows.summed(weights * hessians, squared=True))
        return np.column_stack(sums)

    return packed.sum(aggregate_batch).reshape(len(states), -1)
