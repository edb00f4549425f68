"""Fagin, Lotem and Naor's no-random-access (NRA) top-k algorithm on one shard of integer vectors.

Each dimension is a list sorted by descending magnitude, so it supports queries of either sign. The
lists are scanned from the top in a few steps. A vector's scanned components give a partial score,
and the last scanned magnitudes bound the remainder. A vector is pruned when its upper bound falls
below the k-th best lower bound, and a query terminates once at most k candidates remain.
"""

import math

import numpy as np

_STEPS = 8
_QUERY_BATCH_SIZE = 64


class SortedLists:
    """Per-dimension sorted index over the rows of ``vectors``, built once and reused across queries."""

    def __init__(self, vectors: np.ndarray):
        n_vectors = len(vectors)
        stride = max(math.ceil(len(vectors) / _STEPS), 1)
        magnitudes = np.abs(vectors).astype(np.uint64)
        sorted_idx = np.argsort(magnitudes, axis=0)[::-1]
        self._vectors = vectors
        self._depths = np.minimum(np.arange(0, n_vectors, stride) + stride, n_vectors)
        self._last_read = np.take_along_axis(
            magnitudes, sorted_idx[self._depths - 1], axis=0
        )
        self._read_in_step = np.empty(vectors.shape, np.int8)
        np.put_along_axis(
            self._read_in_step,
            sorted_idx,
            np.arange(n_vectors)[:, None] // stride,
            axis=0,
        )
        self._greatest = magnitudes.max(axis=0, initial=0).astype(float)

    def best(
        self, queries: np.ndarray, k: int, thresholds: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices, their scores and the final scan depth for each query.

        Row indices are in ascending order, and ties go to the lower index. If per-query score
        ``thresholds`` are given and fewer than ``k`` rows exceed one, that result is padded with
        arbitrary rows. Scores that might overflow 64 bits are returned as Python integers.
        """
        n_vectors = len(self._vectors)
        k = min(k, len(self._vectors))
        score_bound = (
            2 * int((np.abs(queries.astype(float)) @ self._greatest).max(initial=0)) + 2
        )
        # Float multiplication is fastest, and is exact as long as no bound can exceed 2^53.
        dtype = float if score_bound * n_vectors < 2**52 else object
        queries = queries.astype(dtype)

        if thresholds is None:
            thresholds = np.full(len(queries), -score_bound, dtype)
            first_step = np.zeros(len(queries), int)
        else:
            thresholds = np.clip(
                thresholds.astype(object), -score_bound, score_bound
            ).astype(dtype)
            # Skip computing bounds for steps where even a completely unseen row could qualify.
            unseen_bounds = np.abs(queries) @ self._last_read[:-1].T.astype(dtype)
            first_step = np.count_nonzero(unseen_bounds > thresholds[:, None], axis=1)

        rows = np.zeros((len(queries), k), int)
        depths = np.zeros(len(queries), int)
        order = np.argsort(first_step)
        for start in range(0, len(order) if k else 0, _QUERY_BATCH_SIZE):
            batch_idx = order[start : start + _QUERY_BATCH_SIZE]
            result = self._read(
                queries[batch_idx], k, thresholds[batch_idx], first_step[batch_idx[0]]
            )
            rows[batch_idx], depths[batch_idx] = result
        rows.sort(axis=1)
        scores = (self._vectors[rows].astype(dtype) * queries[:, None, :]).sum(axis=2)
        return rows, scores.astype(np.int64) if dtype is float else scores, depths

    def _read(
        self, queries: np.ndarray, k: int, thresholds: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan from ``step`` until each query has at most ``k`` candidate rows."""
        rows = np.zeros((len(queries), k), int)
        depths = np.zeros(len(queries), int)
        active_queries = np.arange(len(queries))
        candidates = np.arange(len(self._vectors))
        while len(active_queries):
            lower, upper = self._bounds(queries[active_queries], candidates, step)
            lower.partition(-k, axis=1)
            cutoffs = np.maximum(
                lower[:, -k], thresholds[active_queries] * len(self._vectors) + 1
            )
            qualifies = upper >= cutoffs[:, None]
            done = np.count_nonzero(qualifies, axis=1) <= k
            rows[active_queries[done]] = candidates[
                np.argpartition(upper[done], -k, axis=1)[:, -k:]
            ]
            depths[active_queries[done]] = self._depths[step]
            # Always retain at least k candidates so that results can be padded to k rows.
            keep_mask = qualifies[~done].any(axis=0) | (np.arange(len(candidates)) < k)
            active_queries = active_queries[~done]
            candidates = candidates[keep_mask]
            step = step + 1
        return rows, depths

    def _bounds(
        self, queries: np.ndarray, rows: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds, encoded as ``score * n_vectors - row`` to break ties."""
        is_seen = self._read_in_step[rows] <= step
        scaled_queries = queries * len(self._vectors)
        partial_scores = scaled_queries @ (self._vectors[rows] * is_seen).T.astype(
            queries.dtype
        )
        partial_scores -= rows.astype(queries.dtype)
        slack = np.abs(scaled_queries) @ (self._last_read[step] * ~is_seen).T.astype(
            queries.dtype
        )
        return partial_scores - slack, partial_scores + slack
