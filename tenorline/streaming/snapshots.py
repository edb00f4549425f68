"""Incremental updates of snapshot documents from the observation feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenorline.operators.feed import merge_latest_candidates, get_latest_per_series
from tenorline.operators.latest import join_catalog_with_latest
from tenorline.operators.snapshot_documents import (
    build_snapshot_documents,
    flatten_snapshot_documents,
)
from tenorline.plans.snapshot import read_snapshots, write_snapshots
from tenorline.sources.inputs import Inputs
from tenorline.sources.tables import ECONOMY_RANGE, Table
from tenorline.sources.warehouse import Draft, Warehouse, get_partitions
from tenorline.streaming.runner import REFRESH_INTERVAL, publish_batches

LATEST_OBSERVATIONS = Table(
    "newest_observations",
    "economy_id bigint, series_id string, obs_date date, fetched_at timestamp, seq bigint,"
    " value_text string, last_updated timestamp",
    key=("economy_id", "series_id"),
    partition_by=(ECONOMY_RANGE,),
)


def maintain_snapshots(
    feed: DataFrame,
    inputs: Inputs,
    target: str,
    interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Rewrite the documents in ``snapshots/`` for the economies affected by each micro-batch.

    The only state is a table with one row per series, regardless of how long the stream runs.
    """
    catalog, tenors = inputs.catalog, inputs.tenors
    economy_lookup = catalog.select("series_id", "economy_id")

    def update_snapshots(batch_df: DataFrame, draft: Draft) -> None:
        updates = draft.stage(
            get_latest_per_series(batch_df).join(economy_lookup, "series_id")
        )
        partitions = get_partitions(LATEST_OBSERVATIONS, updates)
        merged = merge_latest_candidates(
            updates.unionByName(draft.read(LATEST_OBSERVATIONS, partitions))
        )
        draft.rewrite(
            LATEST_OBSERVATIONS, partitions, merged.join(economy_lookup, "series_id")
        )
        latest = join_catalog_with_latest(
            catalog.join(updates, "economy_id", "left_semi"),
            draft.read(LATEST_OBSERVATIONS, partitions).drop("economy_id"),
        )
        write_snapshots(build_snapshot_documents(latest, tenors), target)

    Warehouse(inputs.spark, target).create(LATEST_OBSERVATIONS)
    return publish_batches(feed, update_snapshots, "snapshots", target, interval)


def read_current(catalog: DataFrame, target: str) -> DataFrame:
    """Return the published snapshot values and observation date for every configured series."""
    spark = catalog.sparkSession
    join_keys = ["economy_id", "series_name", "kind"]
    latest = Warehouse(spark, target).read(LATEST_OBSERVATIONS).drop("economy_id")
    obs_dates = join_catalog_with_latest(catalog, latest).select(*join_keys, "obs_date")
    return obs_dates.join(
        flatten_snapshot_documents(read_snapshots(spark, target)), join_keys, "left"
    ).select(*join_keys, "obs_date", "obs_value", "spread_10y_2y", "last_updated")
