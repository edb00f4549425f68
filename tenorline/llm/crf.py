"""A binary linear-chain conditional random field (CRF), vectorised over many sequences.

Sequences are concatenated and delimited by ``offsets``. With labels 0 and 1, a labelling scores
``features @ weights`` for each element labelled 1, and ``transitions[a, b]`` for each transition
from label ``a`` to label ``b``. Messages are log odds, so they stay finite for any sequence length.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature weights and transition scores."""

    weights: np.ndarray
    transitions: np.ndarray


def marginals(
    model: LinearChainCRF, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each element's probability of label 1 with the forward-backward algorithm."""
    scores = features @ model.weights
    forward, backward = _forward_backward(scores, model.transitions, offsets)
    return _sigmoid(forward + backward - scores)


def fit(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Maximise the conditional log-likelihood minus the L2 term ``penalty * ||params||^2 / 2``."""
    features = features.astype(np.float64)
    to_indices = np.delete(np.arange(len(labels)), offsets[:-1])
    transition_counts = np.bincount(
        2 * labels[to_indices - 1] + labels[to_indices], minlength=4
    )
    observed = np.append(labels @ features, transition_counts)

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(params)
        scores = features @ weights
        forward, backward = _forward_backward(scores, transitions, offsets)
        left = forward[to_indices - 1]
        right = backward[to_indices]
        log_scales = np.logaddexp(transitions[0, 0], left + transitions[1, 0])
        log_partition = (
            log_scales.sum() + np.logaddexp(0, forward[offsets[1:] - 1]).sum()
        )

        pair_scores = (
            np.stack([np.zeros_like(left), right, left, left + right])
            + params[-4:, None]
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        expected = np.append(
            _sigmoid(forward + backward - scores) @ features,
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1),
        )
        loss = log_partition - observed @ params + penalty * params @ params / 2
        return loss, expected - observed + penalty * params

    return unpack(_minimise(loss_and_gradient, np.zeros(features.shape[1] + 4)))


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return each element's forward and backward log odds. Both include its own score."""
    backward = _forward(scores[::-1], transitions.T, offsets[-1] - offsets[::-1])
    return _forward(scores, transitions, offsets), backward[::-1]


def _forward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    log_odds = scores.copy()
    positions, ends = offsets[:-1] + 1, offsets[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        messages = np.logaddexp(
            transitions[0], log_odds[positions - 1, None] + transitions[1]
        )
        log_odds[positions] += messages[:, 1] - messages[:, 0]
        positions += 1
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise(
    loss_fn: Callable, params: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a strictly convex ``loss_fn`` with L-BFGS until improvement is negligible."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    while np.abs(gradient).max() > tolerance:
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ step / (s @ y))
            step = step - alphas[-1] * y
        s, y = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        step = step * (s @ y) / (y @ y)
        for s, y in history:
            step = step + (alphas.pop() - y @ step / (s @ y)) * s

        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        history.append((step, trial[1] - gradient))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(1.0, loss):
            break
    return params
