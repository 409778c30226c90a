"""Test that L1-regularised L-BFGS steps operate only on the active set of coefficients."""

from __future__ import annotations

import tracemalloc

import numpy as np

from reelmood.learning.quasi_newton import Objective, _LbfgsState

SIZE, FREE, STEPS = 100_000, 50, 20


def build_optimizer_path(size: int, active_indices: np.ndarray) -> _LbfgsState:
    """Run ``STEPS`` L-BFGS steps on an ill-conditioned quadratic over ``active_indices`` only."""
    rng = np.random.default_rng(0)
    curvatures = np.geomspace(0.1, 1_000, FREE)
    optimum = 20 * rng.normal(size=FREE)
    state = _LbfgsState(Objective(np.ones(2), None, "l1"), size, STEPS, None)
    while len(state.values) <= STEPS:
        offset = state.trial[active_indices] - optimum
        gradient = np.zeros(size)
        gradient[active_indices] = curvatures * offset
        state.take(offset @ gradient[active_indices] / 2, gradient, np.empty(0))
    return state


def test_step_ignores_inactive_coefficients_without_copying_their_history():
    active_indices = np.arange(0, SIZE, SIZE // FREE)
    full_state = build_optimizer_path(SIZE, active_indices)
    reduced_state = build_optimizer_path(FREE, np.arange(FREE))
    tracemalloc.start()
    try:
        step = full_state._next_step()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert step[active_indices].any() and not np.delete(step, active_indices).any()
    assert np.allclose(
        step[active_indices], reduced_state._next_step(), rtol=1e-9, atol=0
    )
    assert peak_bytes < 2 * step.nbytes
