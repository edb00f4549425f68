"""Fit level, slope, curvature and decay to each daily yield curve (Nelson and Siegel, 1987)."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenorline.conventions import STANDARD_TENORS, Tenor
from tenorline.functions.arrays import map_matrix
from tenorline.operators.curves import get_curves_with_maturities, yield_column

PARAMETERS = ("level", "slope", "curvature", "decay_months", "rmse")

_DECAY_GRID = np.geomspace(6, 120, 25)
_REFINEMENT_STEPS = 9
# Small enough for the working arrays to fit in the CPU cache.
_CURVES_PER_BLOCK = 512


def fit_curve_shapes(
    yields: DataFrame, tenors: Sequence[Tenor] = STANDARD_TENORS, min_points: int = 6
) -> DataFrame:
    """Fit Nelson-Siegel parameters to each curve quoting at least ``min_points`` of ``tenors``."""
    maturities = [tenor.maturity for tenor in tenors]
    months = np.array([tenor.months for tenor in tenors], dtype=float)
    fit = map_matrix(
        lambda curves: _fit(months, curves), *map(yield_column, maturities)
    )
    return (
        get_curves_with_maturities(yields, maturities, min_points)
        .withColumn("fit", fit)
        .select(
            "economy_id",
            "obs_date",
            col("quoted").alias("points"),
            *(col("fit")[index].alias(name) for index, name in enumerate(PARAMETERS)),
        )
    )


def _fit(months: np.ndarray, curves: np.ndarray) -> np.ndarray:
    offsets = range(0, len(curves), _CURVES_PER_BLOCK)
    return np.vstack(
        [_fit_block(months, curves[i : i + _CURVES_PER_BLOCK]) for i in offsets]
    )


def _fit_block(months: np.ndarray, curves: np.ndarray) -> np.ndarray:
    """Grid-search each curve's decay and solve for the other three parameters by least squares.

    The RMSE often has several local minima over the decay range, so each one on the grid is
    refined before the best is selected.
    """
    solve_all = _build_linear_solver(months, curves)
    grid_rmse = np.array([solve_all(decay)[-1] for decay in _DECAY_GRID])
    padded = np.pad(grid_rmse, ((1, 1), (0, 0)), constant_values=np.inf)
    grid_idx, curve_idx = np.nonzero(
        (grid_rmse < padded[:-2]) & (grid_rmse <= padded[2:])
    )

    solve_minima = _build_linear_solver(months, curves[curve_idx])
    decay, min_rmse = _DECAY_GRID[grid_idx], grid_rmse[grid_idx, curve_idx]
    step = _DECAY_GRID[1] / _DECAY_GRID[0]
    for _ in range(_REFINEMENT_STEPS):
        step = np.sqrt(step)
        for trial in np.clip(
            [decay / step, decay * step], _DECAY_GRID[0], _DECAY_GRID[-1]
        ):
            error = solve_minima(trial)[-1]
            decay, min_rmse = np.where(error < min_rmse, trial, decay), np.minimum(
                error, min_rmse
            )

    sort_order = np.lexsort((min_rmse, curve_idx))
    best_idx = sort_order[np.unique(curve_idx[sort_order], return_index=True)[1]]
    level, slope, curvature, rmse = solve_all(decay[best_idx])
    return np.column_stack([level, slope, curvature, decay[best_idx], rmse])


def _build_linear_solver(
    months: np.ndarray, curves: np.ndarray
) -> Callable[[np.ndarray], tuple]:
    """Build a vectorized least-squares solver mapping decays to (level, slope, curvature, RMSE)."""
    values = np.ascontiguousarray(curves.T)
    is_quoted = ~np.isnan(values)
    weights, values = is_quoted / is_quoted.sum(axis=0), np.nan_to_num(values)

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.einsum("mc,mc->c", left, right)

    def solve(decay: np.ndarray) -> tuple:
        scaled = months[:, None] / decay
        exp_decay = np.exp(-scaled)
        slope_loading = (1 - exp_decay) / scaled
        curv_loading = slope_loading - exp_decay
        a = weights * (slope_loading - dot(weights, slope_loading))
        b = weights * (curv_loading - dot(weights, curv_loading))
        aa = dot(a, slope_loading)
        ab = dot(a, curv_loading)
        bb = dot(b, curv_loading)
        ay, by = dot(a, values), dot(b, values)
        determinant = aa * bb - ab * ab
        slope = (ay * bb - by * ab) / determinant
        curvature = (by * aa - ay * ab) / determinant
        residuals = values - slope * slope_loading - curvature * curv_loading
        level = dot(weights, residuals)
        return level, slope, curvature, np.sqrt(dot(weights, (residuals - level) ** 2))

    return solve
