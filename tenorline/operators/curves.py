"""Yield curve transformations. A curve is all of an economy's yields on one date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    element_at,
    explode,
    lag,
    lead,
    lit,
    sequence,
    trunc,
    when,
)

from tenorline.conventions import STANDARD_TENORS, Tenor
from tenorline.functions.aggregates import (
    curve_spread,
    count_distinct_days,
    collect_sorted_records,
    yield_at,
)
from tenorline.functions.dates import month_number
from tenorline.functions.labels import tenor_rank

_POINT_COLUMNS = ("maturity", "yield_pct")


def get_trading_month_bounds(yields: DataFrame) -> DataFrame:
    """Return the first and last trading day (a day with any quote) per economy and month."""
    month_start = trunc("obs_date", "month").alias("month_start")
    return yields.groupBy("economy_id", month_start).agg(
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        count_distinct_days().alias("trading_days"),
    )


def get_monthly_points(yields: DataFrame) -> DataFrame:
    """Return each economy's yields on the first trading day of each month, with ``month_start``."""
    # Spark applies a rank filter within each input partition too, so later days are not shuffled.
    month_window = Window.partitionBy("economy_id", "month_start").orderBy("obs_date")
    return (
        yields.withColumn("month_start", trunc("obs_date", "month"))
        .withColumn("day_rank", F.rank().over(month_window))
        .where(col("day_rank") == 1)
        .drop("day_rank")
    )


def get_latest_points(yields: DataFrame) -> DataFrame:
    """Return the yields on each economy's latest observation date."""
    economy_window = Window.partitionBy("economy_id").orderBy(desc("obs_date"))
    ranked = yields.withColumn("day_rank", F.rank().over(economy_window))
    return ranked.where(col("day_rank") == 1).drop("day_rank")


def collect_curves(
    points: DataFrame, tenors: Sequence[Tenor] = STANDARD_TENORS
) -> DataFrame:
    """Aggregate points into curves, grouping by all columns except ``maturity`` and ``yield_pct``.

    ``maturities`` and ``yield_values`` are in tenor order and omit unquoted maturities.
    ``spread`` is null unless both legs are quoted.
    """
    group_keys = [name for name in points.columns if name not in _POINT_COLUMNS]
    rank = tenor_rank(col("maturity"), tenors).alias("rank")
    return (
        points.groupBy(*group_keys)
        .agg(
            collect_sorted_records(rank, *_POINT_COLUMNS).alias("points"),
            curve_spread().alias("spread"),
        )
        .select(
            *group_keys,
            col("points.maturity").alias("maturities"),
            col("points.yield_pct").cast("array<double>").alias("yield_values"),
            "spread",
        )
    )


def monthly_curves(
    yields: DataFrame, tenors: Sequence[Tenor] = STANDARD_TENORS
) -> DataFrame:
    """Return each economy's curve and spread on the first trading day of every month."""
    return collect_curves(get_monthly_points(yields), tenors).select(
        "economy_id",
        "obs_date",
        "maturities",
        "yield_values",
        col("spread").cast("double"),
    )


def yield_column(maturity: str) -> str:
    """Return the wide-format column name for a maturity, e.g. ``y_10y`` for 10Y."""
    return f"y_{maturity.lower()}"


def pivot_curves(points: DataFrame, maturities: Sequence[str]) -> DataFrame:
    """Pivot ``maturities`` into columns, one row per curve; ``quoted`` counts all input points."""
    group_keys = [name for name in points.columns if name not in _POINT_COLUMNS]
    return points.groupBy(*group_keys).agg(
        *(yield_at(maturity).alias(yield_column(maturity)) for maturity in maturities),
        count("*").alias("quoted"),
    )


def get_curves_with_maturities(
    points: DataFrame, maturities: Sequence[str], at_least: int | None = None
) -> DataFrame:
    """Return pivoted curves that quote ``at_least`` or more of ``maturities`` (default: all)."""
    selected_points = points.where(col("maturity").isin(*maturities))
    return pivot_curves(selected_points, maturities).where(
        col("quoted") >= (at_least or len(maturities))
    )


def build_history_frames(yields: DataFrame) -> DataFrame:
    """Number monthly curves as timeline frames, with frame-over-frame and year-over-year changes."""
    economy_window = Window.partitionBy("economy_id").orderBy("month_no")
    series_window = Window.partitionBy("economy_id", "maturity").orderBy("month_no")
    in_previous_frame = lag("frame_no").over(series_window) == col("frame_no") - 1
    prev_frame_yield = when(in_previous_frame, lag("yield_pct").over(series_window))
    prev_year_yield = F.max("yield_pct").over(series_window.rangeBetween(-12, -12))
    return (
        get_monthly_points(yields)
        .withColumn("month_no", month_number("obs_date"))
        .withColumn("frame_no", dense_rank().over(economy_window).cast("bigint"))
        .select(
            "economy_id",
            "frame_no",
            "maturity",
            "obs_date",
            "yield_pct",
            (col("yield_pct") - prev_frame_yield).alias("frame_change"),
            (col("yield_pct") - prev_year_yield).alias("year_change"),
        )
    )


def interpolate_tenors(
    yields: DataFrame, tenors: Sequence[Tenor] = STANDARD_TENORS
) -> DataFrame:
    """Linearly interpolate missing tenors between quoted ones, by months to maturity."""
    maturities = [tenor.maturity for tenor in tenors]
    tenor_months = lit([tenor.months for tenor in tenors])
    curve_window = Window.partitionBy("economy_id", "obs_date").orderBy("from_rank")
    # Each quoted point expands to its own tenor and any unquoted tenors before the next quote.
    segments = (
        yields.where(col("maturity").isin(maturities))
        .withColumn("from_rank", tenor_rank(col("maturity"), tenors))
        .withColumn("to_rank", lead("from_rank").over(curve_window))
        .withColumn("to_yield", lead("yield_pct").over(curve_window))
    )
    segment_ranks = sequence("from_rank", coalesce(col("to_rank") - 1, "from_rank"))
    start, target, end = (
        tenor_months[col(rank) - 1] for rank in ("from_rank", "rank", "to_rank")
    )
    interpolated_yield = (
        col("yield_pct") * (end - target) + col("to_yield") * (target - start)
    ) / (end - start)
    is_interpolated = col("rank") > col("from_rank")
    value = when(is_interpolated, interpolated_yield).otherwise(col("yield_pct"))
    return segments.withColumn("rank", explode(segment_ranks)).select(
        "economy_id",
        "obs_date",
        element_at(lit(maturities), col("rank")).alias("maturity"),
        value.cast("decimal(8,4)").alias("yield_value"),
        is_interpolated.alias("interpolated"),
    )
