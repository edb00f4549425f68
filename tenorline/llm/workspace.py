"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tenorline.session import default_settings
from tenorline.sources.scratch import materialize, temporary_folder

_SETTINGS = {
    # Every job reads materialized tables, so none needs the shuffle files of an earlier job.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows hold whole texts, so the default batches of thousands of rows can be very large.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}

# Most columns are hashes, ranks or texts, which do not benefit from dictionary encoding.
_WRITE_OPTIONS = {"parquet.block.size": 32 << 20, "parquet.enable.dictionary": False}


class Workspace:
    """Manages the intermediate tables shared by the jobs of one operator."""

    def __init__(self, spark: SparkSession, purpose: str, folder: str):
        self.spark = spark
        self._purpose = purpose
        self._locations = (f"{folder}/{index}" for index in itertools.count())

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for the lifetime of the workspace."""
        path = next(self._locations)
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def step(self, build: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Run ``build`` in a temporary nested workspace and materialize its result in this one."""
        with workspace(self.spark, self._purpose) as inner:
            return self.table(build(inner, *args))

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for the lifetime of the application."""
        return materialize(rows, self._purpose)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Open a workspace and delete its tables on exit."""
    with default_settings(spark, _SETTINGS), temporary_folder(spark, purpose) as folder:
        yield Workspace(spark, purpose, folder)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
