"""The term spread, and the forms in which charts consume it."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    get,
    inline,
    isnotnull,
    min_by,
    posexplode,
    row_number,
    transform,
    trunc,
    unix_date,
    when,
)

from tenorline.conventions import LONG_LEG, SHORT_LEG
from tenorline.functions.aggregates import curve_spread, collect_sorted_records
from tenorline.functions.arrays import map_arrays
from tenorline.functions.numbers import to_basis_points
from tenorline.operators.evaluation import repartition_by_economy


def compute_term_spreads(
    yields: DataFrame,
    long: str = LONG_LEG,
    short: str = SHORT_LEG,
    yield_count: int = 0,
) -> DataFrame:
    """The ``spread``, long minus short, on each date on which an economy quotes both legs.

    One scan stands in for a self-join. The legs are two series, so they are shuffled by economy
    alone, and the windows and aggregates that follow need no further shuffle. A named table lies
    in buckets of economies, and needs none at all. A known ``yield_count`` keeps the tasks small.
    """
    return (
        repartition_by_economy(
            yields.where(col("maturity").isin(long, short)), yield_count
        )
        .groupBy("economy_id", "obs_date")
        .agg(curve_spread(long, short).alias("spread"))
        .where(isnotnull("spread"))
    )


def build_spreads_table(yields: DataFrame, yield_count: int = 0) -> DataFrame:
    """Term spreads with the columns of the spreads table."""
    spreads = compute_term_spreads(yields, yield_count=yield_count)
    return spreads.withColumnRenamed("spread", "spread_10y_2y")


def build_export_records(spreads: DataFrame) -> DataFrame:
    """Every spread as date text and a float, numbered from each economy's oldest."""
    by_date = Window.partitionBy("economy_id").orderBy("obs_date")
    return spreads.select(
        "economy_id",
        row_number().over(by_date).cast("bigint").alias("list_no"),
        col("obs_date").cast("string").alias("date_text"),
        col("spread").cast("double"),
    )


def get_first_spread_per_month(spreads: DataFrame) -> DataFrame:
    """Each economy's earliest spread of every calendar month."""
    return spreads.groupBy(
        "economy_id", trunc("obs_date", "month").alias("month_start")
    ).agg(min_by("spread", "obs_date").alias("spread"))


def downsample_by_age(spreads: DataFrame, weekly_years: int = 5) -> DataFrame:
    """The first spread of each week in an economy's last years, and of each month before."""
    last_date = F.max("obs_date").over(Window.partitionBy("economy_id"))
    recent = col("obs_date") > add_months("last_date", -12 * weekly_years)
    tier = when(recent, "weekly").otherwise("monthly")
    bucket = when(recent, trunc("obs_date", "week")).otherwise(
        trunc("obs_date", "month")
    )
    return (
        spreads.withColumn("last_date", last_date)
        .groupBy("economy_id", tier.alias("tier"), bucket.alias("bucket_start"))
        .agg(
            F.min("obs_date").alias("obs_date"),
            min_by("spread", "obs_date").alias("spread"),
        )
    )


def compute_expanding_percentiles(spreads: DataFrame) -> DataFrame:
    """The share of an economy's spreads so far that lie at or below each one."""
    ranks = map_arrays(
        _expanding_ranks, "double", col("days.spread").cast("array<double>")
    )
    history_rows = (col("pos") + 1).cast("bigint")
    return (
        spreads.groupBy("economy_id")
        .agg(collect_sorted_records("obs_date", "spread").alias("days"))
        .withColumn("ranks", ranks)
        .select("economy_id", posexplode(arrays_zip("days", "ranks")))
        .select(
            "economy_id",
            "col.days.*",
            history_rows.alias("history_rows"),
            (100 * col("col.ranks") / history_rows).alias("percentile_pct"),
        )
    )


def _expanding_ranks(values: np.ndarray) -> np.ndarray:
    # A window would compare every pair of days; this takes logarithmic time per day.
    return pd.Series(values).expanding().rank(method="max").to_numpy()


def simplify(spreads: DataFrame, tolerance_bp: int = 5) -> DataFrame:
    """Few enough spreads that straight lines between them pass within a tolerance of the rest."""
    fields = (
        "obs_date",
        "spread",
        unix_date("obs_date").alias("day"),
        to_basis_points(col("spread")).alias("bp"),
    )
    corners = map_arrays(
        lambda days, values: _find_breakpoints(
            days.tolist(), values.tolist(), tolerance_bp
        ),
        "int",
        col("days.day"),
        col("days.bp"),
    )
    return (
        spreads.groupBy("economy_id")
        .agg(collect_sorted_records(*fields).alias("days"))
        .withColumn("corners", corners)
        .select("economy_id", inline(transform("corners", lambda at: get("days", at))))
        .select("economy_id", "obs_date", "spread")
    )


def _find_breakpoints(days: list[int], values: list[int], tolerance: int) -> np.ndarray:
    """The positions at which a line, stretched point by point, has to bend.

    Each point passed narrows the range of slopes that stay close to all of them, so one pass is
    enough. Slopes are quotients of small integers, which floats compare exactly.
    """
    corners = [0]
    flattest, steepest = -math.inf, math.inf
    for at in range(1, len(days)):
        run = days[at] - days[corners[-1]]
        rise = values[at] - values[corners[-1]]
        if not flattest <= rise / run <= steepest:
            corners.append(at - 1)
            run = days[at] - days[at - 1]
            rise = values[at] - values[at - 1]
            flattest, steepest = -math.inf, math.inf
        flattest = max(flattest, (rise - tolerance) / run)
        steepest = min(steepest, (rise + tolerance) / run)
    return np.unique([*corners, len(days) - 1]).astype(np.int32)
