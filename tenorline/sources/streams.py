"""Streaming sources for logs: monitor a folder for new files, or replay an archived log."""

import math

from pyspark.sql import DataFrame, SparkSession

from tenorline.sources.inputs import Inputs
from tenorline.sources.scratch import create_scratch_folder
from tenorline.sources.tables import Table

_MIN_FILE_ROWS = 20_000


def read_stream(
    spark: SparkSession, table: Table, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the schema of ``table``."""
    # By default Spark skips files a week older than the newest one. Accept files of any age.
    reader = spark.readStream.schema(table.columns).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def replay(inputs: Inputs, table: Table, num_batches: int = 3) -> DataFrame:
    """Read an archived log as a stream of approximately ``num_batches`` micro-batches.

    A file is never split across batches. A log with enough files is read in place; otherwise its
    rows are first copied, unchanged, into smaller files.
    """
    spark = inputs.spark
    log_df = inputs.read(table)
    location = inputs.plain_location(table)
    if location is None or len(log_df.inputFiles()) < num_batches:
        rows_per_batch = math.ceil(log_df.count() / num_batches)
        num_tasks = max(
            1,
            min(
                spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_FILE_ROWS
            ),
        )
        location = f"{create_scratch_folder(spark, 'replay')}/{table.name}"
        log_df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
        ).parquet(location)
        log_df = spark.read.schema(table.columns).parquet(location)
    return read_stream(
        spark, table, location, math.ceil(len(log_df.inputFiles()) / num_batches)
    )
