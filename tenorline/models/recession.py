"""Logistic regression on the term spread for the probability of a recession within a year."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    exp,
    explode,
    lit,
    sequence,
    trunc,
)

from tenorline.operators.spreads import get_first_spread_per_month
from tenorline.sources.scratch import materialize

TRAINING_END = date(2020, 1, 1)

_MAX_NEWTON_STEPS = 200


def build_labelled_months(
    spreads: DataFrame, recessions: DataFrame, months_ahead: int = 12
) -> DataFrame:
    """Return each month's first spread with a ``followed`` label.

    The label is true if a recession starts in the next ``months_ahead`` months.
    """
    months_before = explode(sequence(lit(1), lit(months_ahead)))
    month_start = add_months(trunc("start_date", "month"), -col("months_before"))
    positive_labels = (
        recessions.withColumn("months_before", months_before)
        .select(
            "economy_id", month_start.alias("month_start"), lit(True).alias("followed")
        )
        .distinct()
    )
    months = get_first_spread_per_month(spreads).join(
        positive_labels, ["economy_id", "month_start"], "left"
    )
    return months.fillna(False, ["followed"])


def predict_recession_probabilities(
    spreads: DataFrame, recessions: DataFrame, training_end: date = TRAINING_END
) -> DataFrame:
    """Score every month with one model, fitted on all economies' months before ``training_end``.

    The likelihood depends only on the label counts per spread value. Spreads have two decimal
    places, so the aggregate stays small and one pass over the data is enough for an exact fit.
    """
    months = materialize(
        build_labelled_months(spreads, recessions), "labelled-months"
    ).withColumn("in_training", col("month_start") < training_end)
    label_counts = (
        months.where("in_training")
        .groupBy(col("spread").cast("double"))
        .agg(count_if("followed"), count_if(~col("followed")))
    )
    weights = _fit_logistic(*np.array(sorted(label_counts.collect())).reshape(-1, 3).T)
    if weights is None:
        return months.withColumn("probability", lit(None).cast("double"))
    logit = weights[0] + weights[1] * col("spread").cast("double")
    return months.withColumn("probability", 1 / (1 + exp(-logit)))


def _fit_logistic(
    spread: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> list[float] | None:
    """Return the maximum-likelihood intercept and slope.

    Return None if either class is empty or a threshold separates the two classes.
    """
    positive_spreads = spread[positives > 0]
    negative_spreads = spread[negatives > 0]
    if not (positive_spreads.size and negative_spreads.size):
        return None
    if (
        positive_spreads.min() >= negative_spreads.max()
        or negative_spreads.min() >= positive_spreads.max()
    ):
        return None

    design = np.column_stack([np.ones_like(spread), spread])

    def log_loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return positives @ np.logaddexp(0, -logits) + negatives @ np.logaddexp(
            0, logits
        )

    weights = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * ((positives + negatives) * probs * (1 - probs)) @ design
        step = np.linalg.solve(
            hessian, design.T @ (positives - (positives + negatives) * probs)
        )
        while log_loss(weights + step) > log_loss(weights) * (1 + 1e-12):
            step /= 2
        weights += step
        if np.allclose(step, 0, atol=1e-12):
            break
    return weights.tolist()
