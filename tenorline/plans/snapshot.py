"""Job that writes one JSON snapshot per economy from the provider's latest responses."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tenorline.operators import polls
from tenorline.operators.evaluation import ensure_min_parallelism
from tenorline.operators.joins import prefilter_if_broadcastable
from tenorline.operators.snapshot_documents import build_snapshot_documents
from tenorline.session import run_concurrently
from tenorline.sources.changes import upsert
from tenorline.sources.inputs import Inputs
from tenorline.sources.json_files import read_json_files, write_json_files
from tenorline.sources.tables import ECONOMY_RANGE, Table, utc_day
from tenorline.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

SNAPSHOT_RUNS = Table(
    "snapshot_runs",
    "economy_id bigint, run_at timestamp, outcome string, bad_responses bigint,"
    " absent_series bigint, indicator_series bigint, populated_tenors bigint,"
    " spread_10y_2y double, answered bigint",
    key=("economy_id", "run_at"),
    partition_by=(ECONOMY_RANGE, utc_day("run_at")),
)

POLL_CHECKSUMS = Table(
    "poll_tallies", "run_at timestamp, tally decimal(38,0)", key=("run_at",)
)


def publish_snapshots(
    spark: SparkSession,
    source: str,
    target: str,
    zero_is_missing: bool = True,
    since: datetime | None = None,
) -> None:
    """Write a JSON document to ``snapshots/`` for each economy's latest complete run.

    Every run's outcome is recorded in ``snapshot_runs``. A run that has an invalid or missing
    response, or is older than the published snapshot, leaves the previous document in place. Only
    runs with new responses since the last execution are parsed, regardless of age; a configuration
    change reprocesses all runs. Runs before ``since`` are ignored.
    """
    inputs = Inputs(spark, source)
    responses = inputs.responses
    catalog = inputs.catalog
    tenors = inputs.tenors
    if since:
        responses = responses.where(col("run_at") >= since)
    settings = lit(repr((tenors, zero_is_missing)))
    config_hash = catalog.agg(bit_xor(xxhash64(settings, *catalog.columns))).first()[0]

    with Warehouse(spark, target).publish() as draft:
        draft.create(SNAPSHOT_RUNS, POLL_CHECKSUMS)
        previous_checksums = draft.read(POLL_CHECKSUMS)
        draft.replace(POLL_CHECKSUMS, polls.poll_tallies(responses))
        if draft.progress.get("snapshot") == {"configuration": config_hash}:
            changed_polls = draft.stage(
                draft.read(POLL_CHECKSUMS).subtract(previous_checksums)
            )
            responses = _get_pending_runs(
                draft, responses, catalog, changed_polls.select("run_at")
            )
        else:
            responses = ensure_min_parallelism(responses)
        draft.progress["snapshot"] = {"configuration": config_hash}

        deduped_responses = draft.stage(polls.distinct_answers(responses, catalog))
        runs = draft.stage(
            polls.judge_runs(deduped_responses, catalog, zero_is_missing)
        )
        min_run_micros, aborted_count = runs.selectExpr(
            "min(unix_micros(run_at))", "count_if(outcome = 'aborted')"
        ).first()
        unchanged_runs = _filter_since(draft.read(SNAPSHOT_RUNS), min_run_micros).join(
            runs, [*SNAPSHOT_RUNS.key], "anti"
        )
        latest_responses = polls.newest_complete_answers(
            deduped_responses, runs.unionByName(unchanged_runs)
        )
        run_concurrently(
            spark,
            lambda: upsert(draft, SNAPSHOT_RUNS, runs),
            lambda: write_snapshots(
                build_snapshot_documents(latest_responses, tenors, zero_is_missing),
                target,
            ),
        )
    if aborted_count:
        log.warning(
            "%s runs were aborted; see the table %s", aborted_count, SNAPSHOT_RUNS.name
        )


def write_snapshots(documents: DataFrame, target: str) -> None:
    """Overwrite the snapshot files for only the economies in ``documents``."""
    counts = write_json_files(
        documents, "economy_id", "document", f"{target}/snapshots"
    )
    log.info("Published %s snapshots", counts.files)


def read_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """Return the ``economy_id`` and ``document`` of every published snapshot."""
    return read_json_files(spark, f"{target}/snapshots", "economy_id", "document")


def _get_pending_runs(
    draft: Draft, responses: DataFrame, catalog: DataFrame, run_times: DataFrame
) -> DataFrame:
    """Return all responses for the runs at ``run_times`` that have received new responses.

    The result may also include other runs, but never only part of a run.
    """
    min_run_micros = run_times.agg(F.min(unix_micros("run_at"))).first()[0]
    recent_responses = prefilter_if_broadcastable(
        _filter_since(responses, min_run_micros), run_times
    )
    processed_runs = _filter_since(draft.read(SNAPSHOT_RUNS), min_run_micros)
    return prefilter_if_broadcastable(
        recent_responses,
        draft.stage(polls.unjudged_requests(recent_responses, catalog, processed_runs)),
    )


def _filter_since(rows: DataFrame, since_micros: int | None) -> DataFrame:
    """Apply ``run_at >= since_micros`` as a pushdown filter. ``None`` matches no rows."""
    return rows.where(
        col("run_at") >= timestamp_micros(lit(since_micros).cast("bigint"))
    )
