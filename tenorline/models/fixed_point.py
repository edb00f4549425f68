"""Accelerate slowly converging fixed-point iterations such as expectation maximization (EM).

Implements SQUAREM, from Varadhan and Roland, "Simple and Globally Convergent Methods for
Accelerating the Convergence of Any EM Algorithm" (2008). It is worthwhile when each step scans a
table. Iterations that overshoot the fixed point, which EM does not, benefit little.
"""

from collections.abc import Callable

import numpy as np

# Maximum per-coordinate extrapolation beyond the result of two unaccelerated steps.
_MAX_EXTRAPOLATION = 2.0


def find_fixed_point(
    step: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    has_converged: Callable[[np.ndarray, np.ndarray], bool],
) -> np.ndarray:
    """Apply ``step`` until ``has_converged`` holds, and return the result of the last step.

    Each cycle takes two steps, extrapolates from them, and applies a third, stabilizing step. The
    extrapolation is rejected if it increases the residual too much. Every real vector must be a
    valid point, so use a log or logit transform for bounded values.
    """
    point, max_alpha = start, 4.0
    while True:
        if has_converged(point, first := step(point)):
            return first
        if has_converged(first, second := step(first)):
            return second

        residual = first - point
        curvature = second - 2 * first + point
        residual_norm = np.linalg.norm(residual)
        curvature_norm = np.linalg.norm(curvature)
        alpha = (
            max_alpha
            if residual_norm >= max_alpha * curvature_norm
            else max(residual_norm / curvature_norm, 1.0)
        )
        offset = point + 2 * alpha * residual + alpha**2 * curvature - second
        extrapolated = second + offset / max(
            np.abs(offset).max() / _MAX_EXTRAPOLATION, 1.0
        )
        if has_converged(extrapolated, stabilized := step(extrapolated)):
            return stabilized
        if np.linalg.norm(stabilized - extrapolated) <= alpha * residual_norm:
            point = stabilized
            max_alpha = 4 * max_alpha if alpha == max_alpha else max_alpha
        else:
            point, max_alpha = second, max(alpha / 4, 1.0)
