"""Weighted least squares with an L1 penalty, for a few hundred dense features.

Review vector features are so highly correlated that Spark ML's solver did not converge in 20,000
iterations. Instead, Spark aggregates the normal equations and the driver solves them exactly.
"""

from __future__ import annotations

import warnings

import numpy as np

from reelmood.learning.training import ConvergenceWarning

TOLERANCE = 1e-7
MAX_CHANGES_PER_FEATURE = 20


def solve_lasso(
    gram: np.ndarray, rhs: np.ndarray, penalties: np.ndarray, initial_coef: np.ndarray
) -> np.ndarray:
    """Solve the normal equations with per-coefficient L1 ``penalties`` using an active-set method.

    Each iteration solves for the active features, then drops one whose sign would flip or, if
    there is none, adds the feature with the largest KKT violation.
    """
    gram = gram + np.eye(len(gram)) * TOLERANCE**2 * gram.trace()
    coef = initial_coef.copy()
    signs = np.sign(initial_coef)
    for _ in range(MAX_CHANGES_PER_FEATURE * len(coef)):
        active = signs != 0
        candidate = np.zeros(len(coef))
        candidate[active] = np.linalg.solve(
            gram[np.ix_(active, active)], (rhs - penalties * signs)[active]
        )
        if len(sign_flips := np.flatnonzero(candidate * signs < 0)):
            step_sizes = coef[sign_flips] / (coef - candidate)[sign_flips]
            coef += step_sizes.min() * (candidate - coef)
            coef[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        coef = candidate
        neg_gradient = rhs - gram @ candidate
        violations = np.where(active, 0, np.abs(neg_gradient) - penalties)
        if violations.max() <= TOLERANCE * penalties.max():
            return coef
        signs[violations.argmax()] = np.sign(neg_gradient[violations.argmax()])
    warnings.warn("the L1 solution has not settled", ConvergenceWarning)
    return coef
