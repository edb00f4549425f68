"""Test accelerated fixed-point iteration against an unaccelerated baseline."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tenorline.models.fixed_point import find_fixed_point

COUNTS = np.random.default_rng(0).poisson(np.repeat([1.3, 2.7], [400, 700]))


def settled(before: np.ndarray, after: np.ndarray) -> bool:
    return np.abs(after - before).max() < 1e-9


def slow_contraction(point: np.ndarray) -> np.ndarray:
    return point * [0.999, 0.9, 0.5] + [0.005, 0.1, 1]


def poisson_mixture(point: np.ndarray) -> np.ndarray:
    """Run one expectation-maximization step on the log odds and log means of two components."""
    log_odds = (
        point[0] + COUNTS * (point[1] - point[2]) - np.exp(point[1]) + np.exp(point[2])
    )
    responsibilities = 1 / (1 + np.exp([-log_odds, log_odds]))
    totals = responsibilities.sum(axis=1)
    return np.log([totals[0] / totals[1], *(responsibilities @ COUNTS / totals)])


@pytest.mark.parametrize("step", [slow_contraction, poisson_mixture])
def test_matches_baseline_in_under_one_fifth_of_the_steps(step):
    start = baseline = np.array([0.0, 0.0, 1.0])
    baseline_steps, visited = 1, []
    while not settled(baseline, baseline := step(baseline)):
        baseline_steps += 1

    def record_step(point: np.ndarray) -> np.ndarray:
        visited.append(point)
        return step(point)

    assert_allclose(find_fixed_point(record_step, start, settled), baseline, atol=1e-5)
    assert len(visited) < baseline_steps / 5


def test_converges_when_iteration_overshoots():
    def step(point: np.ndarray) -> np.ndarray:
        return point * [0.999, 0.9, -0.5] + [0.005, 0.1, 3]

    assert_allclose(
        find_fixed_point(step, np.array([0.0, 0.0, 1.0]), settled), [5, 1, 2], atol=1e-5
    )


def test_returns_initial_point_if_already_converged():
    assert list(find_fixed_point(lambda point: point, np.ones(2), settled)) == [1, 1]
