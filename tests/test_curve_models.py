"""Test yield curve models against brute-force calculations."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from tenorline.conventions import KEY_MATURITIES, STANDARD_TENORS
from tenorline.models.components import compute_principal_components
from tenorline.models.shape_clusters import cluster_curve_shapes
from tenorline.models.similarity import find_nearest_in_other_economies
from tests.support import make_df, to_pandas

MONTHS = dict(STANDARD_TENORS)

on_all_sources = pytest.mark.parametrize(
    "source", ["larger_sample", "awkward", "empty"], indirect=True
)


def pivot_yields(yields, maturities) -> pd.DataFrame:
    pdf = to_pandas(yields)
    curves = pdf.pivot(
        index=["economy_id", "obs_date"], columns="maturity", values="yield_pct"
    )
    return curves.reindex(columns=list(maturities)).sort_index()


def make_key_curves(spark, curves: list[tuple]):
    """Build a yields DataFrame from ``(economy, four key yields)`` pairs, one date per pair."""
    rows = [
        (economy, date(2000, 1, 1) + timedelta(day), maturity, value)
        for day, (economy, values) in enumerate(curves)
        for maturity, value in zip(KEY_MATURITIES, values)
    ]
    return make_df(spark, "stored_yields", rows)


@pytest.mark.parametrize("days", [0, 1, 5])
def test_constant_curves_have_no_principal_components(spark, days):
    rows = [
        (1, date(2020, 1, 1 + day), name, "3.33")
        for day in range(days)
        for name in MONTHS
    ]
    assert (
        compute_principal_components(make_df(spark, "stored_yields", rows)).collect()
        == []
    )


def assert_good_regimes(yields, actual):
    curves = pivot_yields(yields, KEY_MATURITIES).dropna()
    actual = to_pandas(actual, "economy_id", "obs_date")
    assert list(zip(actual.economy_id, actual.obs_date)) == list(curves.index)
    if curves.empty:
        return
    assert_allclose(actual.steepness, curves["10Y"] - curves["3M"], atol=1e-9)
    shapes = curves.sub(curves.mean(axis=1), axis=0).reset_index(drop=True)
    centroids = shapes.groupby(actual.regime).mean()
    assert (
        list(centroids.index)
        == [1, 2, 3, 4, 5][: len(shapes.round(8).drop_duplicates())]
    )
    assert actual.groupby("regime").steepness.mean().is_monotonic_increasing

    distances = np.linalg.norm(
        shapes.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert_allclose(
        actual.distance, distances[actual.index, actual.regime - 1], atol=1e-9
    )
    assert np.mean(actual.distance <= distances.min(axis=1) + 1e-9) >= 0.99
    quintiles = np.array_split(
        shapes.to_numpy()[np.argsort(actual.steepness, kind="stable")], 5
    )
    quintile_sse = sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in quintiles if len(part)
    )
    assert (actual.distance**2).sum() <= quintile_sse + 1e-9


@pytest.mark.parametrize(
    "slopes",
    [[1], [1, 1, 1, 1, 1, 1, 1], [0, 2, 2], [0] * 300 + [1, 2, 3, 4, 5, 6]],
    ids=len,
)
def test_clustering_handles_few_distinct_shapes_and_skewed_data(spark, slopes):
    yields = make_key_curves(
        spark, [(1, [n, n + s, n + s, n + 2 * s]) for n, s in enumerate(slopes)]
    )
    assert_good_regimes(yields, cluster_curve_shapes(yields))


def assert_approximate_neighbours(yields, actual, factor: float, slack: float):
    curves = pivot_yields(yields, KEY_MATURITIES).dropna()
    actual = to_pandas(actual, "economy_id", "match_rank")
    assert not actual.duplicated(["economy_id", "match_economy_id", "match_date"]).any()
    assert set(actual.economy_id) <= set(curves.index.get_level_values(0))
    for economy, economy_curves in curves.groupby("economy_id"):
        distances = ((curves.drop(economy) - economy_curves.iloc[-1]) ** 2).sum(
            axis=1
        ) ** 0.5
        matches = actual[actual.economy_id == economy]
        exact = np.sort(distances)[:5]
        assert list(matches.match_rank) == list(range(1, len(exact) + 1))
        true_distances = distances[
            list(zip(matches.match_economy_id, matches.match_date))
        ]
        assert_allclose(matches.distance, true_distances, atol=1e-9)
        assert matches.distance.is_monotonic_increasing
        assert (matches.distance <= factor * exact + slack).all()


def test_grid_search_meets_error_bound_with_duplicates_and_outliers(spark):
    rng = np.random.default_rng(5)
    random_curves = [
        (n % 40, rng.normal(0, 0.02 + n % 40 / 200, 4)) for n in range(1200)
    ]
    duplicate_curves = [(40 + n % 3 // 2, [0.1] * 4) for n in range(600)]
    outliers = [(50 + n, rng.normal(0, 1, 4)) for n in range(9)]
    yields = make_key_curves(spark, random_curves + duplicate_curves + outliers)
    actual = find_nearest_in_other_economies(yields)
    assert_approximate_neighbours(yields, actual, factor=1.2, slack=0.02)


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    yields = make_key_curves(spark, [(1, [1, 2, 3, 4])] * 7 + [(2, [1, 2, 3, 5])] * 2)
    assert_approximate_neighbours(
        yields, find_nearest_in_other_economies(yields), factor=1, slack=1e-9
    )


def test_single_economy_has_no_matches(spark):
    assert find_nearest_in_other_economies(
        make_key_curves(spark, [(1, [1, 2, 3, 4])] * 3)
    ).isEmpty()
