"""Yield changes between consecutive quotes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    datediff,
    inline,
    lag,
    max_by,
    row_number,
    trunc,
    when,
    year,
)

from tenorline.conventions import LONG_LEG, SHORT_LEG
from tenorline.functions.aggregates import collect_sorted_records
from tenorline.functions.arrays import map_arrays
from tenorline.operators.curves import get_curves_with_maturities, yield_column
from tenorline.operators.evaluation import repartition_by_economy


def compute_yield_moves(yields: DataFrame, max_gap_days: int) -> DataFrame:
    """Compute changes between a series' consecutive quotes at most ``max_gap_days`` apart."""
    series_window = Window.partitionBy("economy_id", "maturity").orderBy("obs_date")
    return yields.select(
        "economy_id",
        "maturity",
        "obs_date",
        lag("obs_date").over(series_window).alias("previous_date"),
        (col("yield_pct") - lag("yield_pct").over(series_window)).alias("move"),
    ).where(datediff("obs_date", "previous_date") <= max_gap_days)


def find_largest_moves(
    yields: DataFrame, top_n: int = 10, max_gap_days: int = 4
) -> DataFrame:
    """Return the ``top_n`` moves by magnitude per maturity and year, across all economies."""
    # Spark also applies the rank filter before the shuffle: a task emits ``top_n`` rows per group.
    rank_window = Window.partitionBy("maturity", "obs_year").orderBy(
        F.abs("move").desc(), "obs_date", "economy_id"
    )
    return (
        compute_yield_moves(yields, max_gap_days)
        .withColumn("obs_year", year("obs_date"))
        .withColumn("move_rank", row_number().over(rank_window))
        .where(col("move_rank") <= top_n)
        .select(
            "maturity",
            "obs_year",
            "move_rank",
            "economy_id",
            "obs_date",
            "previous_date",
            "move",
        )
    )


def classify_monthly_curve_moves(yields: DataFrame) -> DataFrame:
    """Classify month-over-month changes in the closing yields of the short and long legs.

    The shape is "steepening" if the spread rises and "flattening" if it falls. The direction is
    "bull" if the legs fall on average and "bear" if they rise, which distinguishes rate cuts from
    inflation fears.
    """
    month_window = Window.partitionBy("economy_id").orderBy("month_start")
    long_change = col("long_change")
    short_change = col("short_change")
    direction = when(long_change + short_change < 0, "bull").when(
        long_change + short_change > 0, "bear"
    )
    shape = when(long_change > short_change, "steepening").when(
        long_change < short_change, "flattening"
    )
    legs = repartition_by_economy(
        yields.where(col("maturity").isin(LONG_LEG, SHORT_LEG))
    )
    return (
        get_curves_with_maturities(legs, (SHORT_LEG, LONG_LEG))
        .groupBy("economy_id", trunc("obs_date", "month").alias("month_start"))
        .agg(
            max_by(yield_column(SHORT_LEG), "obs_date").alias("short"),
            max_by(yield_column(LONG_LEG), "obs_date").alias("long"),
        )
        .select(
            "economy_id",
            "month_start",
            (col("short") - lag("short").over(month_window)).alias("short_change"),
            (col("long") - lag("long").over(month_window)).alias("long_change"),
            lag("month_start").over(month_window).alias("month_before"),
        )
        .where(add_months("month_before", 1) == col("month_start"))
        .drop("month_before")
        .withColumn("direction", direction.otherwise("neutral"))
        .withColumn("shape", shape.otherwise("parallel"))
    )


def compute_ewma_volatility(
    yields: DataFrame, decay: float = 0.94, max_gap_days: int = 7
) -> DataFrame:
    """Compute volatility at each move as the square root of the series' EWMA of squared moves."""

    def compute_volatility(move_values: np.ndarray) -> np.ndarray:
        variance = pd.Series(move_values**2).ewm(alpha=1 - decay, adjust=False).mean()
        return np.sqrt(variance.to_numpy())

    move_values = col("moves.move").cast("array<double>")
    return (
        compute_yield_moves(yields, max_gap_days)
        .groupBy("economy_id", "maturity")
        .agg(collect_sorted_records("obs_date", "move").alias("moves"))
        .withColumn("volatility", map_arrays(compute_volatility, "double", move_values))
        .select("economy_id", "maturity", inline(arrays_zip("moves", "volatility")))
        .select("economy_id", "maturity", "moves.*", "volatility")
    )
