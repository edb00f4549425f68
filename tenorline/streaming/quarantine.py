"""Exactly-once ingestion of the observation feed, with invalid rows quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tenorline.conventions import MISSING_VALUE
from tenorline.functions.numbers import is_number, parse_double
from tenorline.operators.hot_groups import drop_copies
from tenorline.operators.joins import join_dimension
from tenorline.sources.inputs import Inputs
from tenorline.sources.tables import OBSERVATION_FEED
from tenorline.streaming.runner import REFRESH_INTERVAL, start

LANDED_COLUMNS = (
    f"{OBSERVATION_FEED.columns}, verdict string, obs_value double, destination string"
)


def classify_messages(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate and validate messages, adding ``verdict``, ``obs_value`` and ``destination``."""
    configured_series = catalog.select("series_id", lit(True).alias("configured"))
    value_text = col("value_text")
    verdict = (
        when(isnull("configured"), "unknown_series")
        .when(isnull("obs_date"), "no_date")
        .when(value_text == MISSING_VALUE, "missing")
        .when(is_number(value_text), "ok")
        .otherwise("bad_value")
    )
    is_valid = col("verdict").isin("ok", "missing")
    return (
        join_dimension(
            drop_copies(feed, ["seq"]),
            configured_series,
            ["series_id"],
            salt_by="seq",
            how="left",
        )
        .select(*feed.columns, verdict.alias("verdict"))
        .withColumn("obs_value", when(col("verdict") == "ok", parse_double(value_text)))
        .withColumn("destination", when(is_valid, "accepted").otherwise("quarantine"))
    )


def land_feed(
    feed: DataFrame,
    inputs: Inputs,
    target: str,
    interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Append each message to ``landed/destination=accepted`` or ``.../destination=quarantine``.

    Both are partitions of one file sink, whose metadata log commits them atomically.
    """
    writer = (
        classify_messages(feed, inputs.catalog)
        .writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", f"{target}/landed")
    )
    return start(inputs.spark, writer, "landing", target, interval)


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """Read all landed messages. Filtering on ``destination`` enables partition pruning."""
    return spark.read.schema(LANDED_COLUMNS).parquet(f"{target}/landed")
