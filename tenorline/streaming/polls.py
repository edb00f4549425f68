"""Streaming jobs that compute live spreads and polling health from provider responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tenorline.operators.poll_health import (
    find_affected_time_ranges,
    is_failed_request,
    aggregate_health_windows,
    sessionize_outages,
)
from tenorline.operators.polls import run_spreads
from tenorline.sources.changes import append, upsert
from tenorline.sources.inputs import Inputs
from tenorline.sources.tables import ECONOMY_RANGE, Table, utc_day
from tenorline.sources.warehouse import Draft, Warehouse, get_partitions
from tenorline.streaming.runner import REFRESH_INTERVAL, publish_batches

LIVE_SPREADS = Table(
    "live_spreads",
    "economy_id bigint, run_at timestamp, long_yield double, short_yield double,"
    " spread_10y_2y double, same_date boolean",
    key=("economy_id", "run_at"),
    partition_by=(ECONOMY_RANGE, utc_day("run_at")),
)

POLL_HEALTH = Table(
    "poll_health",
    "economy_id bigint, window_start timestamp, responses bigint, failures bigint,"
    " timeouts bigint, max_delay_us bigint",
    key=("economy_id", "window_start"),
    partition_by=(ECONOMY_RANGE, utc_day("window_start")),
)

FAILED_REQUESTS = Table(
    "failed_requests",
    "economy_id bigint, series_id string, run_at timestamp, fetched_at timestamp",
    key=("economy_id", "series_id", "run_at", "fetched_at"),
    partition_by=(ECONOMY_RANGE, utc_day("fetched_at")),
)

OUTAGES = Table(
    "outages",
    "economy_id bigint, first_failure_at timestamp, last_failure_at timestamp, failures bigint,"
    " failed_runs bigint",
    key=("economy_id", "first_failure_at"),
    partition_by=(ECONOMY_RANGE,),
)


def emit_live_spreads(
    responses: DataFrame,
    inputs: Inputs,
    target: str,
    interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Append each polling run's spread as soon as the responses for both legs have arrived."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        append(draft, LIVE_SPREADS, draft.stage(batch))

    Warehouse(inputs.spark, target).create(LIVE_SPREADS)
    spreads = run_spreads(responses, inputs.catalog)
    return publish_batches(spreads, process_batch, "live_spreads", target, interval)


def maintain_poll_health(
    responses: DataFrame,
    inputs: Inputs,
    target: str,
    interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of failure and delay metrics per economy over sliding one-hour windows."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        upsert(draft, POLL_HEALTH, draft.stage(batch))

    Warehouse(inputs.spark, target).create(POLL_HEALTH)
    windows = aggregate_health_windows(responses, inputs.catalog)
    return publish_batches(windows, process_batch, "poll_health", target, interval)


def maintain_outages(
    responses: DataFrame,
    inputs: Inputs,
    target: str,
    interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of outages per economy, including ongoing ones.

    Spark's session windows need a watermark to emit, but a failure that arrives weeks late can
    still merge two outages. Failures are therefore persisted to a table, from which each batch
    recomputes the outages it affects. Only the daily partitions those outages span are read.
    """
    catalog = inputs.catalog

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        new_failures = draft.stage(batch.distinct().join(catalog, "series_id"))
        upsert(draft, FAILED_REQUESTS, new_failures)
        outage_partitions = get_partitions(OUTAGES, new_failures)
        existing = draft.read(OUTAGES, outage_partitions)
        time_ranges = draft.stage(find_affected_time_ranges(existing, new_failures))
        exploded_days = expr(
            f"explode(sequence({utc_day('since')}, {utc_day('until')}))"
        )
        failure_partitions = (
            time_ranges.select(expr(ECONOMY_RANGE), exploded_days).distinct().collect()
        )
        affected_failures = (
            draft.read(FAILED_REQUESTS, failure_partitions)
            .join(time_ranges, "economy_id")
            .where("fetched_at BETWEEN since AND until")
        )
        unchanged = existing.join(time_ranges, "economy_id", "left").where(
            "since IS NULL OR first_failure_at NOT BETWEEN since AND until"
        )
        draft.rewrite(
            OUTAGES,
            outage_partitions,
            sessionize_outages(affected_failures).union(
                unchanged.select(existing.columns)
            ),
        )

    Warehouse(inputs.spark, target).create(OUTAGES)
    failures = responses.where(is_failed_request()).select(
        "series_id", "run_at", "fetched_at"
    )
    return publish_batches(failures, process_batch, "outages", target, interval)
