"""Two-state hidden Markov model of a spread's calm and stressed phases (Hamilton, 1989).

The monthly observation is the *shortfall*: the daily average of ``max(-spread, 0)``. Modelling the
spread itself would split every history into a high and a low state, even without any inversion.
Each phase has a probability of a nonzero shortfall and a mean for its size, which is assumed to be
exponentially distributed. Monthly aggregation makes histories comparable across quote frequencies.

Parameters are fitted by expectation maximization (EM) in two stages: pooled across economies, then
per economy, using the pooled sufficient statistics as a prior weighted like one average history.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    pandas_udf,
    transform,
    trunc,
    when,
)

from tenorline.functions.aggregates import collect_sorted_records
from tenorline.functions.dates import month_number
from tenorline.models.fixed_point import find_fixed_point
from tenorline.sources.scratch import materialize

PARAMETERS = (
    "calm_inversion_chance",
    "stressed_inversion_chance",
    "calm_shortfall",
    "stressed_shortfall",
    "enter_stress_chance",
    "leave_stress_chance",
)
_IS_PROBABILITY = np.array([name.endswith("chance") for name in PARAMETERS])

# A fit has converged when no parameter's relative change in one step exceeds this tolerance.
TOLERANCE = 1e-3

_ECONOMIES_PER_BLOCK = 256

# Sufficient statistics per phase: months, inverted months, total shortfall, months with a
# successor, and phase transitions. Pseudocounts keep the estimates defined if a phase never occurs.
_PSEUDOCOUNTS = (
    np.array([[2, 2], [1e-3, 2 - 1e-3], [1e-5, 1], [2, 2], [1e-3, 1]]) * 1e-3
)


def infer_spread_phases(
    spreads: DataFrame, learn_from: Column | None = None
) -> DataFrame:
    """Return the ``phase`` of each economy and month, with the economy's model parameters.

    A month with inverted days is labelled "major" in a stressed phase and "noise" in a calm one.
    Estimates for short histories are dominated by the prior, which is fitted on all economies, or
    on those whose ``economy_id`` satisfies the ``learn_from`` predicate.
    """
    months = spreads.groupBy(
        "economy_id", trunc("obs_date", "month").alias("month_start")
    ).agg(
        (F.sum("spread").cast("double") / count("*")).alias("mean_spread"),
        count_if(col("spread") < 0).alias("inverted_days"),
        (F.sum(-least("spread", lit(0))).cast("double") / count("*")).alias(
            "shortfall"
        ),
    )
    histories = materialize(
        months.groupBy("economy_id")
        .agg(collect_sorted_records(*months.columns[1:]).alias("months"))
        .withColumn("numbers", transform("months.month_start", month_number)),
        "monthly-spreads",
    )
    prior = _fit_pooled_stats(
        histories if learn_from is None else histories.where(learn_from)
    )

    @pandas_udf("stress array<double>, parameters array<double>")
    def fit_economies(month_numbers: pd.Series, shortfalls: pd.Series) -> pd.DataFrame:
        fits = []
        for start in range(0, len(month_numbers), _ECONOMIES_PER_BLOCK):
            block = slice(start, start + _ECONOMIES_PER_BLOCK)
            timeline = _build_timeline_matrix(month_numbers[block], shortfalls[block])
            stress, parameters = _fit_per_economy(timeline, prior)
            fits += [
                (s[~np.isnan(t)], p)
                for s, t, p in zip(stress.T, timeline.T, parameters.T)
            ]
        return pd.DataFrame(fits, columns=["stress", "parameters"])

    is_stressed = col("stress") > 0.5
    is_inverted = col("months.inverted_days") > 0
    inversion = when(is_inverted & is_stressed, "major").when(is_inverted, "noise")
    return (
        histories.withColumn("fit", fit_economies("numbers", "months.shortfall"))
        .withColumn("stress", col("fit.stress"))
        .select("economy_id", "fit.parameters", inline(arrays_zip("months", "stress")))
        .select(
            "economy_id",
            "months.*",
            col("stress").alias("stress_probability"),
            when(is_stressed, "stressed").otherwise("calm").alias("phase"),
            inversion.alias("inversion"),
            *(
                col("parameters")[index].alias(name)
                for index, name in enumerate(PARAMETERS)
            ),
        )
    )


def _fit_pooled_stats(histories: DataFrame) -> np.ndarray:
    """Fit one model to all histories and return the mean sufficient statistics per history.

    Each EM step scans all histories, so the iteration is accelerated.
    """
    stats = _aggregate_sufficient_stats(histories, None)

    def em_step(point: np.ndarray) -> np.ndarray:
        nonlocal stats
        stats = _aggregate_sufficient_stats(histories, _to_constrained(point))
        return _to_unconstrained(_estimate_parameters(stats + _PSEUDOCOUNTS))

    start = _to_unconstrained(_estimate_parameters(stats + _PSEUDOCOUNTS))
    find_fixed_point(
        em_step,
        start,
        lambda before, after: _has_converged(
            _to_constrained(before), _to_constrained(after)
        ),
    )
    return stats / max(histories.count(), 1) + _PSEUDOCOUNTS


def _to_unconstrained(parameters: np.ndarray) -> np.ndarray:
    """Apply a logit transform to probabilities and a log transform to mean shortfalls."""
    return np.log(parameters / (1 - parameters * _IS_PROBABILITY))


def _to_constrained(point: np.ndarray) -> np.ndarray:
    return np.exp(point) / (1 + np.exp(point) * _IS_PROBABILITY)


def _aggregate_sufficient_stats(
    histories: DataFrame, parameters: np.ndarray | None
) -> np.ndarray:
    """Sum the sufficient statistics of all histories under shared parameters, in one pass."""

    def compute_partial_stats(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _ECONOMIES_PER_BLOCK):
                block = batch[start : start + _ECONOMIES_PER_BLOCK]
                timeline = _build_timeline_matrix(block["numbers"], block["shortfall"])
                stats = _compute_batch_stats(timeline, parameters).ravel()
                yield pd.DataFrame({"entry": range(len(stats)), "value": stats})

    totals = (
        histories.select("numbers", "months.shortfall")
        .mapInPandas(compute_partial_stats, "entry long, value double")
        .groupBy("entry")
        .sum("value")
    )
    stats = np.zeros(_PSEUDOCOUNTS.size)
    for index, total in totals.collect():
        stats[index] = total
    return stats.reshape(_PSEUDOCOUNTS.shape)


def _build_timeline_matrix(
    month_numbers: pd.Series, shortfalls: pd.Series
) -> np.ndarray:
    """Build a shortfall matrix of shape (months, histories), with NaN for missing months."""
    timeline = np.full(
        (max(n[-1] - n[0] for n in month_numbers) + 1, len(month_numbers)), np.nan
    )
    for column, months, values in zip(timeline.T, month_numbers, shortfalls):
        column[months - months[0]] = values
    return timeline


def _compute_batch_stats(
    timeline: np.ndarray, parameters: np.ndarray | None
) -> np.ndarray:
    """Sum the sufficient statistics over all histories in ``timeline``.

    If ``parameters`` is None, inverted months are initialized as likely stressed.
    """
    if parameters is None:
        stress = np.where(timeline > 0, 0.9, 0.01)
        entries = (1 - stress[:-1]) * stress[1:]
        exits = stress[:-1] * (1 - stress[1:])
    else:
        stress, entries, exits = _forward_backward(timeline, parameters)
    return _compute_sufficient_stats(timeline, stress, entries, exits).sum(axis=2)


def _fit_per_economy(
    timeline: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the monthly stress probabilities and fitted parameters of each economy.

    Each economy stops iterating as soon as its own parameters converge.
    """
    stress = np.empty_like(timeline)
    active = np.arange(timeline.shape[1])
    parameters = np.tile(_estimate_parameters(prior)[:, None], len(active))
    while len(active):
        active_timeline = timeline[:, active]
        previous = parameters[:, active]
        posteriors = _forward_backward(active_timeline, previous)
        stress[:, active] = posteriors[0]
        parameters[:, active] = _estimate_parameters(
            _compute_sufficient_stats(active_timeline, *posteriors) + prior[:, :, None]
        )
        active = active[~_has_converged(previous, parameters[:, active])]
    return stress, parameters


def _has_converged(previous: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    return np.isclose(previous, parameters, rtol=TOLERANCE, atol=TOLERANCE**2).all(
        axis=0
    )


def _compute_sufficient_stats(
    timeline: np.ndarray, stress: np.ndarray, entries: np.ndarray, exits: np.ndarray
) -> np.ndarray:
    is_observed = ~np.isnan(timeline)
    phase_probs = np.stack([1 - stress, stress])
    has_successor = np.logical_or.accumulate(is_observed[::-1])[::-1][1:]
    terms = (
        phase_probs * is_observed,
        phase_probs * (timeline > 0),
        phase_probs * np.nan_to_num(timeline),
        phase_probs[:, :-1] * has_successor,
        np.stack([entries, exits]) * has_successor,
    )
    return np.stack([term.sum(axis=1) for term in terms])


def _estimate_parameters(stats: np.ndarray) -> np.ndarray:
    months, inverted, shortfall, with_successor, transitions = stats
    return np.concatenate(
        [inverted / months, shortfall / inverted, transitions / with_successor]
    )


def _forward_backward(
    timeline: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the smoothed monthly probabilities of being in, entering and exiting stress."""
    (
        calm_inversion_prob,
        stressed_inversion_prob,
        calm_mean,
        stressed_mean,
        entry_prob,
        exit_prob,
    ) = parameters

    def log_likelihood(prob: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return np.where(
            timeline == 0, np.log1p(-prob), np.log(prob / mean) - timeline / mean
        )

    log_ratio = log_likelihood(stressed_inversion_prob, stressed_mean)
    log_ratio -= log_likelihood(calm_inversion_prob, calm_mean)
    stress = np.empty_like(timeline)
    prior = entry_prob / (entry_prob + exit_prob)
    persistence = 1 - entry_prob - exit_prob
    for month, likelihood_ratio in enumerate(
        np.exp(np.clip(np.nan_to_num(log_ratio), -30, 30))
    ):
        unnormalized = prior * likelihood_ratio
        stress[month] = unnormalized / (unnormalized + 1 - prior)
        prior = entry_prob + persistence * stress[month]

    predicted = entry_prob + persistence * stress[:-1]
    given_next_calm = stress[:-1] * exit_prob / (1 - predicted)
    given_next_stressed = stress[:-1] * (1 - exit_prob) / predicted
    smoother_gain = given_next_stressed - given_next_calm
    for month in reversed(range(len(smoother_gain))):
        stress[month] = (
            given_next_calm[month] + smoother_gain[month] * stress[month + 1]
        )
    stress = np.clip(stress, 0, 1)
    return (
        stress,
        (1 - given_next_stressed) * stress[1:],
        given_next_calm * (1 - stress[1:]),
    )
