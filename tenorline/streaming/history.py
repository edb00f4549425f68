"""Incrementally update the yields and spreads tables from the observation feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorline.operators.updates import build_yield_changes
from tenorline.plans.incremental import seed_curves, upsert_curves
from tenorline.sources.inputs import Inputs
from tenorline.sources.warehouse import Draft, Warehouse
from tenorline.streaming.runner import REFRESH_INTERVAL, publish_batches


def maintain_history(
    feed: DataFrame,
    inputs: Inputs,
    target: str,
    interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Apply new values, revisions and withdrawals to the stored yields and their spreads.

    Streaming state holds the latest row per series and date, including withdrawals, so a stale row
    that arrives late cannot overwrite it. Polling an unchanged value causes no write. A new value
    rewrites one weekly partition of its bucket, and a historical revision one yearly partition.
    """
    with Warehouse(inputs.spark, target).publish() as draft:
        seed_curves(draft, inputs)

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        upsert_curves(draft, draft.stage(batch))

    return publish_batches(
        build_yield_changes(feed, inputs.catalog),
        process_batch,
        "history",
        target,
        interval,
    )
