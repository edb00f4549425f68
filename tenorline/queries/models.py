"""Queries for curve fitting, trends, forecasts, regime detection and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.models import least_squares, similarity, zero_curve
from tenorline.models.components import compute_principal_components
from tenorline.models.curve_fit import fit_curve_shapes
from tenorline.models.phases import infer_spread_phases
from tenorline.models.recession import predict_recession_probabilities
from tenorline.models.shape_clusters import cluster_curve_shapes
from tenorline.models.trend import compute_indicator_trends
from tenorline.operators.spreads import compute_term_spreads
from tenorline.queries import shared_sql as sql
from tenorline.sources.inputs import Inputs


def bootstrap_zero_curve(spark: SparkSession, source: str) -> DataFrame:
    """Bootstrap discount factors and zero-coupon rates for each daily curve."""
    inputs = Inputs(spark, source)
    return zero_curve.bootstrap_zero_curves(inputs.yields, inputs.tenors)


def forward_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the implied forward rates between the quoted maturities of each daily curve."""
    inputs = Inputs(spark, source)
    return zero_curve.compute_forward_rates(inputs.yields, inputs.tenors)


def fit_curve_shape(spark: SparkSession, source: str) -> DataFrame:
    """Fit level, slope, curvature and decay parameters to each daily curve."""
    inputs = Inputs(spark, source)
    return fit_curve_shapes(inputs.yields, inputs.tenors)


def curve_principal_components(spark: SparkSession, source: str) -> DataFrame:
    """Compute the first three principal components of the complete curves."""
    inputs = Inputs(spark, source)
    return compute_principal_components(inputs.yields, inputs.tenors)


def curve_regime_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster daily curves into five shapes, ordered from inverted to steep."""
    return cluster_curve_shapes(Inputs(spark, source).yields)


def similar_past_curves(spark: SparkSession, source: str) -> DataFrame:
    """Find each monthly curve's three nearest neighbors in its economy, at least a year earlier."""
    return similarity.find_nearest_past_curves(Inputs(spark, source).yields)


SIMILAR_PAST_CURVES_SQL = f"""
WITH {sql.MONTHLY_POINTS_CTE},
distances AS (
    SELECT economy_id, c.obs_date, m.obs_date AS match_date,
           sum((c.yield_pct - m.yield_pct) * (c.yield_pct - m.yield_pct))::DECIMAL(18,4)
               AS squared_distance
    FROM monthly_points c JOIN monthly_points m USING (economy_id, maturity)
    WHERE maturity IN ('3M', '2Y', '5Y', '10Y') AND m.obs_date <= c.obs_date - 365
    GROUP BY economy_id, c.obs_date, m.obs_date HAVING count(*) = 4)
SELECT economy_id, obs_date,
       (row_number() OVER (PARTITION BY economy_id, obs_date
                           ORDER BY squared_distance, match_date DESC))::INTEGER AS match_rank,
       match_date, squared_distance
FROM distances QUALIFY match_rank <= 3
"""


def approx_similar_curves(spark: SparkSession, source: str) -> DataFrame:
    """Find five approximate nearest neighbors of each economy's latest curve in other economies."""
    return similarity.find_nearest_in_other_economies(Inputs(spark, source).yields)


def indicator_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each indicator value with the smoothed long-run trend of its series."""
    return compute_indicator_trends(Inputs(spark, source).indicators)


def indicator_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each indicator's next twelve observations from its own history."""
    return least_squares.forecast_indicators(Inputs(spark, source).indicators)


def policy_rate_regression(spark: SparkSession, source: str) -> DataFrame:
    """Regress each economy's policy rate on inflation and unemployment."""
    return least_squares.fit_policy_rule(Inputs(spark, source).indicators)


def recession_probability(spark: SparkSession, source: str) -> DataFrame:
    """Predict each month's probability of a recession within a year, training on pre-2020 data."""
    inputs = Inputs(spark, source)
    return predict_recession_probabilities(
        compute_term_spreads(inputs.yields), inputs.recessions
    )


def spread_regime_switching(spark: SparkSession, source: str) -> DataFrame:
    """Infer monthly hidden regimes (calm or stressed) to separate major inversions from noise."""
    return infer_spread_phases(compute_term_spreads(Inputs(spark, source).yields))
