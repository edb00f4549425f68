"""Helpers for starting streaming queries with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenorline.session import default_settings
from tenorline.sources.warehouse import Draft, Warehouse

REFRESH_INTERVAL = "15 minutes"

# Pass as the trigger interval to process all available data and then stop.
DRAIN = None

# State is unbounded without a watermark, so default to RocksDB to keep it on disk.
# Explicit session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def publish_batches(
    updates: DataFrame,
    process_batch: Callable[[DataFrame, Draft], object],
    name: str,
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Write each micro-batch to a draft with ``process_batch`` and publish it as one release.

    The release records the batch ID to make retries idempotent: if the job stops just after
    publishing and Spark replays the batch, it is not applied again. Evaluating a batch advances
    the streaming state, so ``process_batch`` must ``stage`` it and use only the staged rows.
    """
    spark = updates.sparkSession
    warehouse = Warehouse(spark, target)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with warehouse.publish() as draft:
            last_commit = draft.progress.get(name, {})
            if (
                last_commit.get("query_id") == query_id
                and last_commit["batch_id"] >= batch_id
            ):
                # A replayed batch must still be evaluated to commit the streaming state.
                batch_df.write.format("noop").mode("append").save()
                return
            process_batch(batch_df, draft)
            draft.progress[name] = {"query_id": query_id, "batch_id": batch_id}

    writer = updates.writeStream.outputMode("update").foreachBatch(publish_batch)
    return start(spark, writer, name, target, interval)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Start the query, checkpointing under ``target`` to keep checkpoint and output together."""
    trigger = (
        {"availableNow": True} if interval is DRAIN else {"processingTime": interval}
    )
    writer = writer.option(
        "checkpointLocation", f"{target}/_checkpoints/{name}"
    ).trigger(**trigger)
    # A query copies the session config on startup, so the config can be restored afterwards.
    with default_settings(spark, _STATE_DEFAULTS):
        return writer.start()
