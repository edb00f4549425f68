"""Caching, pushdown and partitioning helpers that avoid recomputation and improve parallelism."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline

from tenorline.conventions import BUCKET_KEY_COMMENT
from tenorline.functions.documents import make_struct

# A task can sort this many narrow rows several times over without spilling.
ROWS_PER_TASK = 400_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that block predicate pushdown.

    Spark pushes down a filter on a derived column by inlining the column's whole expression,
    which would parse a JSON body several times. A single-row generator prevents this.
    """
    return rows.select("*", inline(array(make_struct(**columns))))


def repartition_by_economy(rows: DataFrame, max_rows: int = 0) -> DataFrame:
    """Repartition by ``economy_id``, unless the source is already bucketed by it.

    If given, ``max_rows`` is an upper bound on the total row count and sets the partition count.
    """
    if rows.schema["economy_id"].metadata.get("comment") == BUCKET_KEY_COMMENT:
        return rows
    if max_rows:
        return rows.repartition(math.ceil(max_rows / ROWS_PER_TASK), "economy_id")
    return rows.repartition("economy_id")


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the row count.

    Spark sizes partitions by compressed bytes, capped at the session's shuffle partition count.
    Narrow rows take ten times their compressed size in memory, so the row count is used instead.
    Counting a Parquet scan only reads the file footers.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(df.count() / ROWS_PER_TASK)), *keys
    )


def repartition_for_join(
    side: DataFrame, total_rows: int, *join_keys: str
) -> DataFrame:
    """Repartition one ``side`` of a join by ``join_keys``, sized for the rows of both sides.

    Spark shuffles the other side to match, unless it can broadcast. The input is returned
    unchanged if the required partition count does not exceed the default parallelism.
    """
    parallelism = side.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(total_rows / ROWS_PER_TASK)
    return (
        side.repartition(num_partitions, *join_keys)
        if num_partitions > parallelism
        else side
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to keep the cluster busy.

    Large tables already have enough splits and are never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
