"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tenorline.sources.folders import Folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, kept until the application ends."""
    return Folder(spark, _get_checkpoint_dir(spark)).make_temporary(
        f"tenorline-{purpose}"
    )


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Make a new folder under ``spark.checkpoint.dir``, kept until the block ends."""
    return Folder(spark, _get_checkpoint_dir(spark)).temporary(f"tenorline-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    This truncates lineage, makes non-deterministic results stable, and gives the planner accurate
    size statistics, so that it only broadcasts the data if it is small.
    """
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
