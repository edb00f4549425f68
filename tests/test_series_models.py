"""Tests that compare single-series models with reference computations."""

import itertools
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col

from tenorline.models import least_squares
from tenorline.models.phases import infer_spread_phases
from tenorline.models.recession import (
    build_labelled_months,
    predict_recession_probabilities,
)
from tenorline.operators.spreads import compute_term_spreads
from tenorline.queries import indicators, models, spreads, yields
from tenorline.queries.shared_sql import SPREADS_CTE
from tenorline.sources.inputs import Inputs
from tests.support import make_df, run_sql, to_pandas

on_all_sources = pytest.mark.parametrize(
    "source", ["larger_sample", "awkward", "empty"], indirect=True
)


def read_stored_spreads(source: str) -> pd.DataFrame:
    return to_pandas(
        run_sql(source, f"WITH {SPREADS_CTE} FROM spreads"), "economy_id", "obs_date"
    )


def stored_indicators(source: str) -> pd.DataFrame:
    rows = run_sql(source, "FROM stored_indicators")
    return to_pandas(rows, "economy_id", "series_name", "obs_date")


def month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def make_monthly_spreads(spark, histories: dict[int, list]):
    """Build one spread per economy and month, starting in 1960; ``None`` skips a month."""
    rows = [
        (economy, date(1960 + month // 12, month % 12 + 1, 1), maturity, yield_pct)
        for economy, values in histories.items()
        for month, value in enumerate(values)
        if value is not None
        for maturity, yield_pct in (("10Y", value), ("2Y", 0))
    ]
    return compute_term_spreads(make_df(spark, "stored_yields", rows))


def fit_plane(x, z, y) -> np.ndarray | None:
    centered = np.column_stack([x - x.mean(), z - z.mean()])
    if not (np.ptp(x) and np.ptp(z)) or np.linalg.matrix_rank(centered) < 2:
        return None
    weights = np.linalg.lstsq(centered, y - y.mean())[0]
    return np.array([y.mean() - weights @ [x.mean(), z.mean()], *weights])


@pytest.mark.parametrize("scale", [0.07, 1_234_567.89])
def test_policy_rule_skips_collinear_inputs_and_has_null_r_squared_for_constant_rate(
    spark, scale
):
    generators = {
        1: dict(
            cpi_yoy=lambda n: n * scale,
            unemployment=lambda n: 3 - n * scale,
            fed_funds=int,
        ),
        2: dict(cpi_yoy=int, unemployment=lambda n: n % 5, fed_funds=lambda n: 1.1),
    }
    rows = [
        (economy, date(2000, 1, 1) + timedelta(n), name, name, value_fn(n))
        for economy, value_fns in generators.items()
        for name, value_fn in value_fns.items()
        for n in range(30)
    ]
    [rule] = least_squares.fit_policy_rule(
        make_df(spark, "stored_indicators", rows)
    ).collect()
    assert rule == (2, 30, pytest.approx(1.1), 0, 0, None, pytest.approx(1.1))


def test_recession_model_predicts_held_out_months(spark, larger_sample):
    predictions_df = models.recession_probability(spark, larger_sample)
    held_out = to_pandas(predictions_df.where("NOT in_training"))
    ranks = held_out.probability.rank(pct=True)
    assert ranks[held_out.followed].mean() > ranks[~held_out.followed].mean()


@pytest.mark.parametrize("late_spread", [1.0, -1.0])
def test_recession_model_returns_nulls_without_unique_mle(spark, late_spread):
    spreads_df = make_monthly_spreads(spark, {1: [-1.0] * 13 + [late_spread] * 11})
    recessions_df = make_df(spark, "recessions", [(1, "1961-01-15", None)])
    predictions = predict_recession_probabilities(spreads_df, recessions_df).collect()
    assert len(predictions) == 24 and {row.probability for row in predictions} == {None}


def simulate_hidden_markov_chain(
    rng, num_months: int
) -> tuple[list[bool], list[float]]:
    """Simulate monthly states and spreads with 3% stress entry and 10% exit probabilities."""
    stressed = [False]
    for draw in rng.random(num_months - 1):
        stressed.append(bool(draw > 0.1 if stressed[-1] else draw < 0.03))
    return stressed, [
        rng.normal(*((-0.6, 0.5) if state else (0.6, 0.4))) for state in stressed
    ]


def test_phase_model_outperforms_spread_sign_baseline_on_held_out_economies(spark):
    rng = np.random.default_rng(3)
    chains = {
        economy: simulate_hidden_markov_chain(rng, 500 if economy < 10 else 10)
        for economy in range(150)
    }
    spreads_df = make_monthly_spreads(
        spark, {economy: chain[1] for economy, chain in chains.items()}
    )
    phases_df = infer_spread_phases(spreads_df, learn_from=col("economy_id") < 6)
    phases_df = to_pandas(phases_df, "economy_id", "month_start")
    phases_df["truth"] = np.concatenate(
        [true_states for true_states, _ in chains.values()]
    )
    for held_out in (
        phases_df.query("6 <= economy_id < 10"),
        phases_df.query("economy_id >= 10"),
    ):
        error_rate = np.mean((held_out.phase == "stressed") != held_out.truth)
        assert error_rate < 0.6 * np.mean((held_out.mean_spread < 0) != held_out.truth)
    transition_probs = phases_df[["enter_stress_chance", "leave_stress_chance"]].mean()
    assert_allclose(transition_probs, [0.03, 0.1], rtol=0.3)
    assert set(phases_df.inversion[phases_df.inverted_days > 0]) == {"major", "noise"}
    assert phases_df.inversion[phases_df.inverted_days == 0].isna().all()


def test_pooled_prior_is_independent_of_economy_ids(spark):
    rng = np.random.default_rng(4)
    histories = [simulate_hidden_markov_chain(rng, 40)[1] for _ in range(300)]

    def fit_phases(first_id: int) -> pd.DataFrame:
        phases_df = infer_spread_phases(
            make_monthly_spreads(spark, dict(enumerate(histories, first_id)))
        )
        return to_pandas(phases_df, "economy_id", "month_start").select_dtypes("float")

    assert_allclose(fit_phases(0), fit_phases(1000), rtol=1e-8, atol=1e-12)


def join_phases_with_recessions(spark, source: str, learn_from=None) -> pd.DataFrame:
    inputs = Inputs(spark, source)
    spreads_df = compute_term_spreads(inputs.yields)
    labels_df = build_labelled_months(spreads_df, inputs.recessions, months_ahead=24)
    return to_pandas(
        infer_spread_phases(spreads_df, learn_from).join(
            labels_df, ["economy_id", "month_start"]
        )
    )


def test_recessions_follow_stressed_months_more_often_than_calm_ones(
    spark, larger_sample
):
    recession_rates = (
        join_phases_with_recessions(spark, larger_sample)
        .groupby("phase")
        .followed.mean()
    )
    assert recession_rates["stressed"] > 2 * recession_rates["calm"]


def test_stress_predicts_recessions_better_than_inversion_on_held_out_economies(
    spark, largest_sample
):
    months = join_phases_with_recessions(
        spark, largest_sample, learn_from=col("economy_id") % 2 == 0
    )
    months = months[months.economy_id % 2 == 1]
    by_phase, by_inversion = (
        months.groupby(column).followed.mean() for column in ("phase", "inversion")
    )
    assert by_phase["stressed"] > months.followed[months.inverted_days > 0].mean()
    assert (
        by_phase["stressed"] > 2 * by_phase["calm"]
        and by_inversion["major"] > 2 * by_inversion["noise"]
    )


def test_infers_phases_for_short_constant_and_gapped_histories(spark):
    gapped_spreads = ([1.0] * 12 + [None, -0.4, -0.6, None, -0.5, -0.7]) * 4
    spreads_df = make_monthly_spreads(
        spark, {1: gapped_spreads, 2: [1.0, -1.0], 3: [0.5] * 30, 4: [-0.5]}
    )
    phases_df = to_pandas(infer_spread_phases(spreads_df), "economy_id", "month_start")
    assert list(phases_df.phase == "stressed") == list(phases_df.mean_spread < 0)


def test_all_phases_are_calm_without_inversions(spark):
    phases_df = infer_spread_phases(
        make_monthly_spreads(spark, {1: [0.5] * 30, 2: [0.0]})
    )
    assert {row.phase for row in phases_df.collect()} == {"calm"}


def test_stressed_phase_is_fitted_per_economy_with_larger_shortfall(
    spark, larger_sample
):
    months = to_pandas(models.spread_regime_switching(spark, larger_sample))
    fits = months.drop_duplicates("economy_id")
    assert (fits.stressed_shortfall > fits.calm_shortfall).all()
    assert (fits.stressed_inversion_chance > fits.calm_inversion_chance).all()
    assert fits.stressed_shortfall.round(4).nunique() > len(fits) / 2
    assert (months.inverted_days[months.phase == "stressed"] > 0).mean() > 0.95
