"""Linear regressions with two predictors, solved per group from aggregated sums."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    element_at,
    isnotnull,
    lag,
    lit,
    max_by,
    posexplode,
    sequence,
    try_divide,
    try_multiply,
    try_subtract,
    when,
)

from tenorline.conventions import INDICATOR_NAMES, INFLATION, POLICY_RATE, UNEMPLOYMENT
from tenorline.functions.aggregates import series_value
from tenorline.functions.numbers import to_basis_points


def fit_linear_regression(
    samples: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Fit ``y = intercept + x_weight * x + z_weight * z`` for each group with a unique solution.

    All three columns have two decimal places, so the normal equations use exact integers and
    collinearity is detected reliably. ``extra_aggs`` are additional aggregates to return.
    """
    x, z, y = (to_basis_points(col(name)).cast("decimal(11,0)") for name in "xzy")

    def scaled_covariance(a: Column, b: Column) -> Column:
        return count("*") * F.sum(a * b) - F.sum(a) * F.sum(b)

    pairs = {
        "xx": (x, x),
        "xz": (x, z),
        "zz": (z, z),
        "xy": (x, y),
        "zy": (z, y),
        "yy": (y, y),
    }
    sums = samples.groupBy(*keys).agg(
        count("*").alias("samples"),
        *(
            (F.sum(name).cast("double") / count("*")).alias(f"{name}_mean")
            for name in "xzy"
        ),
        *(scaled_covariance(*pair).alias(name) for name, pair in pairs.items()),
        *extra_aggs,
    )
    return (
        sums.withColumn("determinant", _determinant("xx", "xz", "xz", "zz"))
        .where(col("determinant") != 0)
        .withColumn(
            "x_weight", _determinant("xy", "xz", "zy", "zz") / col("determinant")
        )
        .withColumn(
            "z_weight", _determinant("xx", "xy", "xz", "zy") / col("determinant")
        )
        .withColumn(
            "intercept", col("y_mean") - _weighted_sum(col("x_mean"), col("z_mean"))
        )
        .withColumn(
            "r_squared", try_divide(_weighted_sum(col("xy"), col("zy")), col("yy"))
        )
    )


def _determinant(a: str, b: str, c: str, d: str) -> Column:
    """Compute ``a * d - b * c``, exactly if it fits in 38 digits.

    On overflow, fall back to doubles and treat a result within rounding error as zero.
    """
    exact = try_subtract(try_multiply(a, d), try_multiply(b, c)).cast("double")
    ad = col(a).cast("double") * col(d)
    bc = col(b).cast("double") * col(c)
    approximate = when(F.abs(ad - bc) > 1e-14 * F.abs(ad), ad - bc).otherwise(0.0)
    return coalesce(exact, approximate)


def _weighted_sum(x: Column, z: Column) -> Column:
    return col("x_weight") * x + col("z_weight") * z


def forecast_indicators(
    indicators: DataFrame, steps: int = 12, min_rows: int = 36
) -> DataFrame:
    """Forecast each indicator ``steps`` observations ahead with an AR(2) model."""
    keys = ("economy_id", "series_name")
    series_window = Window.partitionBy(*keys).orderBy("obs_date")
    samples = indicators.select(
        *keys,
        "obs_date",
        col("obs_value").alias("y"),
        lag("obs_value", 1).over(series_window).alias("x"),
        lag("obs_value", 2).over(series_window).alias("z"),
    ).where(isnotnull("z"))
    last_two = array(max_by("x", "obs_date"), max_by("y", "obs_date")).cast(
        "array<double>"
    )
    last_date = F.max("obs_date").alias("last_date")
    fits = fit_linear_regression(samples, keys, last_date, last_two.alias("last_two"))

    def append_forecast(acc: Column, _: Column) -> Column:
        forecast = col("intercept") + _weighted_sum(
            element_at(acc, -1), element_at(acc, -2)
        )
        return concat(acc, array(forecast))

    path = aggregate(sequence(lit(1), lit(steps)), col("last_two"), append_forecast)
    return (
        fits.where(col("samples") + 2 >= min_rows)
        .select(
            *keys,
            "last_date",
            posexplode(F.slice(path, 3, steps)).alias("step", "forecast"),
        )
        .select(*keys, (col("step") + 1).alias("steps_ahead"), "last_date", "forecast")
    )


def fit_policy_rule(indicators: DataFrame, min_samples: int = 24) -> DataFrame:
    """Regress each economy's policy rate on inflation and unemployment."""
    samples = (
        indicators.where(col("series_name").isin(*INDICATOR_NAMES))
        .repartition("economy_id")
        .groupBy("economy_id", "obs_date")
        .agg(
            series_value(POLICY_RATE, "obs_value").alias("y"),
            series_value(INFLATION, "obs_value").alias("x"),
            series_value(UNEMPLOYMENT, "obs_value").alias("z"),
        )
        .dropna()
    )
    latest_values = (max_by(name, "obs_date").alias(f"newest_{name}") for name in "xz")
    implied_rate = col("intercept") + _weighted_sum(col("newest_x"), col("newest_z"))
    return (
        fit_linear_regression(samples, ["economy_id"], *latest_values)
        .where(col("samples") >= min_samples)
        .select(
            "economy_id",
            "samples",
            "intercept",
            col("x_weight").alias("inflation_weight"),
            col("z_weight").alias("unemployment_weight"),
            "r_squared",
            implied_rate.alias("implied_rate"),
        )
    )
