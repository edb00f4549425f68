"""Provider health metrics, based on HTTP statuses and timestamps. Response bodies are ignored."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    isnull,
    least,
    lit,
    unix_micros,
    when,
    window,
)

from tenorline.operators.hot_groups import drop_copies

OUTAGE_GAP = timedelta(minutes=90)


def is_failed_request() -> Column:
    """Return whether a request timed out or received an error response."""
    return ~col("http_status").eqNullSafe(200)


def aggregate_health_windows(
    responses: DataFrame,
    catalog: DataFrame,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> DataFrame:
    """Aggregate distinct responses, failures and maximum delay per economy and sliding window.

    Supports streaming input.
    """
    return (
        drop_copies(responses.drop("body"), ["series_id", "run_at"])
        .join(catalog, "series_id")
        .groupBy("economy_id", window("fetched_at", length, slide))
        .agg(
            count("*").alias("responses"),
            count_if(is_failed_request()).alias("failures"),
            count_if(isnull("http_status")).alias("timeouts"),
            F.max(unix_micros("fetched_at") - unix_micros("run_at")).alias(
                "max_delay_us"
            ),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def sessionize_outages(failures: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Sessionize each economy's distinct failures into outages separated by more than ``gap``.

    Failures in the same time bucket of length ``gap`` always belong to the same outage, so they
    are pre-aggregated per bucket and run, and only the aggregates are sorted.
    """
    gap_us = gap // timedelta(microseconds=1)
    time_bucket = floor(unix_micros("fetched_at") / gap_us)
    time_window = Window.partitionBy("economy_id").orderBy("first_at", "run_at")
    previous_failure_at = F.max("last_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        failures.groupBy("economy_id", "run_at", time_bucket)
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("failures"),
        )
        .withColumn(
            "opens", unix_micros("first_at") - unix_micros(previous_failure_at) > gap_us
        )
        .withColumn("outage_no", count_if("opens").over(time_window))
        .groupBy("economy_id", "outage_no")
        .agg(
            F.min("first_at").alias("first_failure_at"),
            F.max("last_at").alias("last_failure_at"),
            F.sum("failures").alias("failures"),
            count_distinct("run_at").alias("failed_runs"),
        )
        .drop("outage_no")
    )


def find_affected_time_ranges(
    existing_outages: DataFrame, failures: DataFrame, gap: timedelta = OUTAGE_GAP
) -> DataFrame:
    """Return each economy's ``since``/``until`` range in which new failures may change outages.

    The range covers the new failures and every existing outage they could merge with, and never
    splits an outage.
    """
    new_failure_ranges = failures.groupBy("economy_id").agg(
        F.min("fetched_at").alias("first_new"), F.max("fetched_at").alias("last_new")
    )
    within_gap = (col("last_failure_at") >= col("first_new") - lit(gap)) & (
        col("first_failure_at") <= col("last_new") + lit(gap)
    )
    return (
        new_failure_ranges.join(existing_outages, "economy_id", "left")
        .groupBy("economy_id")
        .agg(
            F.min(least("first_new", when(within_gap, col("first_failure_at")))).alias(
                "since"
            ),
            F.max(greatest("last_new", when(within_gap, col("last_failure_at")))).alias(
                "until"
            ),
        )
    )
