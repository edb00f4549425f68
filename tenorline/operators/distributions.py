"""Quantiles and distinct counts over groups that span all economies.

These groups grow with the data, so their raw rows are never sorted or collected. Yields have two
decimal places, so tasks pre-aggregate them to counts per value; distinct counts use mergeable
HyperLogLog (HLL) sketches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    regexp_replace,
    sequence,
    when,
    xxhash64,
    year,
)

from tenorline.functions.dates import utc_date

PERCENTILES = (5, 25, 50, 75, 95)
POOL_YEARS = (2, 5, 10, 50)

# Maximum steps per quantile summary, which bounds the rank error at 0.5%.
SUMMARY_STEPS = 200

# HLL sketches with 2**14 buckets have a standard error of about 0.8%.
SKETCH_BITS = 14


def build_yearly_summaries(yields: DataFrame, steps: int = SUMMARY_STEPS) -> DataFrame:
    """Build a quantile summary of at most ``steps`` rows per maturity and year.

    A yield is kept if its cumulative row count crosses a multiple of 1/``steps`` of the group
    size. ``at_or_below`` is the exact cumulative count, and ``row_count`` is the group size.
    """
    year_window = Window.partitionBy("maturity", "obs_year")
    crosses_quantile_boundary = expr(
        f"(at_or_below * {steps}) div row_count > ((at_or_below - count) * {steps}) div row_count"
    )
    return (
        yields.groupBy("maturity", year("obs_date").alias("obs_year"), "yield_pct")
        .count()
        .withColumn(
            "at_or_below", F.sum("count").over(year_window.orderBy("yield_pct"))
        )
        .withColumn("row_count", F.sum("count").over(year_window))
        .where(crosses_quantile_boundary)
        .drop("count")
    )


def compute_quantile_bands(
    summaries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the lowest yield in each summary whose cumulative share reaches each percentile."""
    return (
        summaries.withColumn("pct", explode(lit(list(percentiles))))
        .where(col("at_or_below") * 100 >= col("pct") * col("row_count"))
        .groupBy("maturity", "obs_year", "pct", "row_count")
        .agg(F.min("yield_pct").alias("quantile_yield"))
    )


def get_latest_yields(yields: DataFrame) -> DataFrame:
    """Return each series' ``latest_yield`` and the ``last_year`` in which it was quoted."""
    return yields.groupBy("economy_id", "maturity").agg(
        max_by("yield_pct", "obs_date").alias("latest_yield"),
        year(F.max("obs_date")).alias("last_year"),
    )


def compute_pooled_percentiles(
    latest_yields: DataFrame,
    summaries: DataFrame,
    pool_years: Sequence[int] = POOL_YEARS,
) -> DataFrame:
    """Compute each latest yield's percentile rank across economies over trailing calendar years.

    History is read only from the summaries. Summary steps and distinct latest yields are sorted
    together per pool, so one running total gives the ranks for all economies.
    """
    lookup_keys = ["maturity", "last_year", "latest_yield"]
    pool_keys = ["maturity", "last_year", "horizon_years"]
    horizon = explode(lit(list(pool_years))).alias("horizon_years")
    target_yields = latest_yields.select(*lookup_keys).distinct().select("*", horizon)

    year_window = Window.partitionBy("maturity", "obs_year").orderBy("yield_pct")
    step_rows = col("at_or_below") - lag("at_or_below", 1, 0).over(year_window)
    lookback_years = sequence(col("last_year") - col("horizon_years") + 1, "last_year")
    summary_steps = (
        target_yields.select(*pool_keys)
        .distinct()
        .withColumn("obs_year", explode(lookback_years))
        .join(summaries.withColumn("step_rows", step_rows), ["maturity", "obs_year"])
        .select(*pool_keys, col("yield_pct").alias("latest_yield"), "step_rows")
    )

    pool_window = Window.partitionBy(*pool_keys)
    cumulative_count = coalesce(
        F.sum("step_rows").over(pool_window.orderBy("latest_yield")), lit(0)
    )
    ranked_yields = (
        summary_steps.unionByName(target_yields, allowMissingColumns=True)
        .withColumn("at_or_below", cumulative_count)
        .withColumn("pool_rows", F.sum("step_rows").over(pool_window))
        .where(isnull("step_rows"))
    )
    return latest_yields.join(ranked_yields, lookup_keys).select(
        "economy_id",
        "maturity",
        "horizon_years",
        "latest_yield",
        "pool_rows",
        (100 * col("at_or_below") / col("pool_rows")).alias("percentile_pct"),
    )


def estimate_feed_coverage(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct series and observations per UTC day, month and overall."""
    observation_hash = when(isnotnull("obs_date"), xxhash64("series_id", "obs_date"))
    daily_sketches = feed.groupBy(utc_date("fetched_at").alias("day")).agg(
        count("*").alias("n"),
        hll_sketch_agg(xxhash64("series_id"), SKETCH_BITS).alias("series"),
        hll_sketch_agg(observation_hash, SKETCH_BITS).alias("observations"),
    )
    day = col("day").cast("string")
    periods = array(day, regexp_replace(day, r"-\d\d\z", ""), lit("all"))
    return (
        daily_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("series")).alias("distinct_series"),
            hll_sketch_estimate(hll_union_agg("observations")).alias(
                "distinct_observations"
            ),
        )
    )
