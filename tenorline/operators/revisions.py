"""Observation version history, revision statistics and daily point-in-time snapshots."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from tenorline.functions.dates import utc_date
from tenorline.operators.feed import parse_valid_observations, with_fetch_order
from tenorline.operators.hot_groups import MAX_GROUP_ROWS, split_hot_groups

_OBSERVATION_KEY = ("series_id", "obs_date")
_SLICE_KEY = (*_OBSERVATION_KEY, "slice_no")
_FETCH_ORDER = ("fetched_at", "seq")


def build_version_history(
    feed: DataFrame, catalog: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of each observation in the configured series.

    A version is a run of consecutive fetches with the same value. A withdrawal is a version with
    a null value.
    """
    unsliced, sliced = split_hot_groups(
        parse_valid_observations(feed), _OBSERVATION_KEY, _FETCH_ORDER, max_group_rows
    )
    versions = _runs(unsliced, _OBSERVATION_KEY)
    if sliced is not None:
        versions = versions.unionByName(
            _merge_runs_across_slices(_runs(sliced, _SLICE_KEY))
        )
    return versions.join(catalog, "series_id", "left_semi").select(
        *_OBSERVATION_KEY,
        "version_no",
        "obs_value",
        "valid_from",
        "valid_to",
        "sightings",
    )


def _runs(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per run of equal values. Duplicates share a dense rank and count once."""
    fetch_window = Window.partitionBy(*keys).orderBy(*_FETCH_ORDER)

    def lead(col_name: str) -> Column:
        return F.lead(col_name).over(fetch_window)

    value_changed = ~col("obs_value").eqNullSafe(lag("obs_value").over(fetch_window))
    # Only the first row of each run and the last of the group are needed to describe the runs.
    boundary_rows = rows.withColumns(
        {
            "place": dense_rank().over(fetch_window).cast("bigint"),
            "starts": lag("seq").over(fetch_window).isNull() | value_changed,
            "is_last": lead("seq").isNull(),
        }
    ).where(col("starts") | col("is_last"))
    next_run_rank = when(lead("starts"), lead("place")).otherwise(
        coalesce(lead("place"), "place") + 1
    )
    return (
        boundary_rows.select(
            *keys,
            "starts",
            row_number().over(fetch_window).cast("bigint").alias("version_no"),
            "obs_value",
            col("fetched_at").alias("valid_from"),
            when(lead("starts"), lead("fetched_at")).alias("valid_to"),
            (next_run_rank - col("place")).alias("sightings"),
        )
        .where("starts")
        .drop("starts")
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Renumber the per-slice runs and merge those that span a slice boundary."""
    slice_window = Window.partitionBy(*_OBSERVATION_KEY).orderBy("slice_no")
    is_continuation = (row_number().over(slice_window) > 1) & col(
        "first_value"
    ).eqNullSafe(lag("last_value").over(slice_window))
    slice_offsets = (
        runs.groupBy(*_SLICE_KEY)
        .agg(
            count("*").alias("runs"),
            F.min("valid_from").alias("opens_at"),
            min_by("obs_value", "version_no").alias("first_value"),
            max_by("obs_value", "version_no").alias("last_value"),
        )
        .withColumn("new_versions", col("runs") - is_continuation.cast("int"))
        .select(
            *_SLICE_KEY,
            (F.sum("new_versions").over(slice_window) - col("runs")).alias("offset"),
            F.lead("opens_at").over(slice_window).alias("next_opens_at"),
        )
    )
    return (
        runs.join(slice_offsets, list(_SLICE_KEY))
        .groupBy(
            *_OBSERVATION_KEY, (col("offset") + col("version_no")).alias("version_no")
        )
        .agg(
            F.max("obs_value").alias("obs_value"),
            F.min("valid_from").alias("valid_from"),
            F.sum("sightings").alias("sightings"),
            max_by(coalesce("valid_to", "next_opens_at"), "slice_no").alias("valid_to"),
        )
    )


def summarize_revisions(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize revisions and withdrawals of first-published values per configured series."""
    initial_value = min_by(
        "obs_value", when(isnotnull("obs_value"), col("fetch_order"))
    )
    revision = col("final") - col("initial")
    return (
        with_fetch_order(parse_valid_observations(feed))
        .groupBy(*_OBSERVATION_KEY)
        .agg(
            initial_value.alias("initial"),
            max_by("obs_value", "fetch_order").alias("final"),
        )
        .where(isnotnull("initial"))
        .groupBy("series_id")
        .agg(
            count("*").alias("observations"),
            count_if(revision > 0).alias("revised_up"),
            count_if(revision < 0).alias("revised_down"),
            count_if(isnull("final")).alias("withdrawn"),
            F.max(F.abs(revision)).alias("largest_revision"),
        )
        .join(catalog, "series_id", "left_semi")
    )


def build_daily_snapshots(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each configured series' latest observation as of the end of every polling day."""
    # There is only one row per polling day, so this is small enough to collect and broadcast.
    known_on = utc_date("fetched_at").alias("known_on")
    calendar = feed.select(known_on).distinct().toArrow().sort_by("known_on")
    indexed_calendar = calendar.append_column(
        "day_no", pa.array(range(len(calendar)), pa.int32())
    )
    polling_days = broadcast(feed.sparkSession.createDataFrame(indexed_calendar))
    last_day_no = lit(len(calendar) - 1)
    day_window = Window.partitionBy("series_id").orderBy("day_no")
    snapshot_intervals = (
        with_fetch_order(parse_valid_observations(feed))
        .groupBy("series_id", known_on, "obs_date")
        .agg(max_by("obs_value", "fetch_order").alias("obs_value"))
        .repartition("series_id")
        .groupBy("series_id", "known_on")
        .agg(F.max(struct("obs_date", "known_on", "obs_value")).alias("newest"))
        .join(polling_days, "known_on")
        .join(catalog, "series_id", "left_semi")
        .select(
            "series_id",
            F.max("newest").over(day_window).alias("newest"),
            col("day_no").alias("from_day"),
            (F.lead("day_no").over(day_window) - 1).alias("to_day"),
        )
    )
    effective_days = sequence("from_day", coalesce("to_day", last_day_no))
    return (
        snapshot_intervals.withColumn("stands_on", effective_days)
        .select("series_id", "newest", explode("stands_on").alias("day_no"))
        .join(polling_days, "day_no")
        .select("series_id", "known_on", "newest.obs_date", "newest.obs_value")
    )
