"""Batched solver for the small non-negative ridge regressions used to fold new users into a model."""

from __future__ import annotations

import numpy as np

_NOISE_TOLERANCE = 1e-5
_MAX_BLOCK_PIVOT_ATTEMPTS = 12
_ATTEMPTS = 500


def solve_normal_equations(
    grams: np.ndarray, moments: np.ndarray, ridges: np.ndarray
) -> np.ndarray:
    """For each problem, return the ``x >= 0`` that minimises ``|Ax - y|^2 + ridge |x|^2``, given ``A'A`` and ``A'y``.

    Uses block principal pivoting: solve for the passive set (the weights assumed positive) and update the set until
    the KKT conditions hold. Raises ``ArithmeticError`` on non-convergence instead of returning a suboptimal solution.
    """
    grams = grams + ridges[:, None, None] * np.eye(moments.shape[1])
    solution = np.zeros(moments.shape)
    pending = np.arange(len(moments))
    passive_set = np.ones(moments.shape, bool)
    for attempt in range(_ATTEMPTS):
        gram, moment = grams[pending], moments[pending]
        reduced_gram = np.where(
            passive_set[:, :, None] & passive_set[:, None, :],
            gram,
            np.eye(passive_set.shape[1]),
        )
        weights = np.linalg.solve(reduced_gram, (moment * passive_set)[:, :, None])
        negative_gradient = moment - (gram @ weights)[:, :, 0]
        solution[pending] = np.maximum(weights[:, :, 0], 0)
        infeasible = np.where(
            passive_set,
            weights[:, :, 0] < -_NOISE_TOLERANCE,
            negative_gradient > _NOISE_TOLERANCE,
        )
        if not infeasible.any():
            return solution
        if attempt >= _MAX_BLOCK_PIVOT_ATTEMPTS:
            # Block pivoting can cycle; pivoting on only the first infeasible variable cannot.
            infeasible &= infeasible.cumsum(axis=1) == 1
        unsolved = infeasible.any(axis=1)
        pending = pending[unsolved]
        passive_set = (passive_set ^ infeasible)[unsolved]
    raise ArithmeticError(
        f"{len(pending)} regressions did not converge in {_ATTEMPTS} attempts"
    )
