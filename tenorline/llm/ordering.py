"""Global prefix sums and ranks without a single-partition window.

Spark sorts the table into range partitions. Each partition is scanned by its own task and reports
a small summary. The summaries are then used to compute each partition's global offset.
"""

import json
from collections.abc import Callable, Generator, Iterable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, spark_partition_id
from pyspark.sql.types import StructType

from tenorline.llm.ragged import Batches, lengths_to_offsets
from tenorline.llm.workspace import Workspace

Scan = Callable[[Batches], Generator[pa.RecordBatch, None, object]]

_RANGE_COLUMN = "_range"


class _RangeAccumulatorParam(AccumulatorParam):
    """Accumulates summaries by partition id, so task retries are idempotent."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


def scan_ranges(
    work: Workspace, sorted_df: DataFrame, scan: Scan, schema: StructType | str
) -> tuple[DataFrame, list]:
    """Run the generator ``scan`` over each range partition of a sorted DataFrame.

    Returns the rows it yields and the summaries it returns, the latter in partition order. The sort
    key must be unique, so that no hot key skews a partition and a retried task sees the same rows.
    """
    accumulator = work.spark.sparkContext.accumulator({}, _RangeAccumulatorParam())

    def scan_partition(batches: Batches) -> Batches:
        summary = yield from scan(batches)
        accumulator.add({TaskContext.get().partitionId(): summary})

    scanned = sorted_df.mapInArrow(scan_partition, schema)
    table = work.table(scanned.withColumn(_RANGE_COLUMN, spark_partition_id()))
    summaries = accumulator.value
    return table, [
        summaries.get(partition_id)
        for partition_id in range(max(summaries, default=-1) + 1)
    ]


def with_prefix_sums(
    work: Workspace,
    rows: DataFrame,
    order_by: Sequence[Column | str],
    keep_columns: Sequence[str] = ("*",),
    **amounts: Column,
) -> DataFrame:
    """Return ``keep_columns`` plus an exclusive prefix sum under each name in ``amounts``.

    Amounts must be non-null integers or booleans. ``order_by`` must be a unique sort key.
    """
    names = list(amounts)
    sorted_df = rows.orderBy(*order_by).select(
        *keep_columns, *(amounts[name].alias(name) for name in names)
    )

    def compute_local_sums(batches: Batches):
        totals = dict.fromkeys(names, 0)
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in names:
                sums = lengths_to_offsets(batch[name].to_numpy(zero_copy_only=False))
                columns[name] = sums[:-1] + totals[name]
                totals[name] += int(sums[-1])
            yield pa.record_batch(columns)
        return totals

    schema = sorted_df.withColumns(
        {name: col(name).cast("long") for name in names}
    ).schema
    table, partition_totals = scan_ranges(work, sorted_df, compute_local_sums, schema)
    for name in names:
        offsets = accumulate(
            (total[name] if total else 0 for total in partition_totals), initial=0
        )
        table = table.withColumn(name, col(name) + _lookup_by_range(offsets))
    return table.drop(_RANGE_COLUMN)


def dense_ranks(
    work: Workspace, rows: DataFrame, keys: Sequence[str], ids: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Compute 1-based dense ranks over the non-null ``keys`` columns.

    Returns the ``ids`` columns with their ``rank``, and whether all keys are unique.
    """

    def compute_local_ranks(batches: Batches):
        first_key = last_key = None
        n_distinct = n_rows = 0
        for batch in batches:
            key_batch = batch.select(keys)
            is_new_key = np.zeros(len(batch), bool)
            is_new_key[0] = key_batch[:1].to_pylist() != last_key
            for column in key_batch.columns:
                is_new_key[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                    zero_copy_only=False
                )
            ranks = n_distinct + np.cumsum(is_new_key)
            yield batch.select(ids).append_column("rank", pa.array(ranks))
            first_key = first_key or key_batch[:1].to_pylist()
            last_key = key_batch[-1:].to_pylist()
            n_distinct = int(ranks[-1])
            n_rows = n_rows + len(batch)
        return (first_key, last_key, n_distinct, n_rows) if n_rows else None

    schema = rows.select(*ids, lit(0).cast("long").alias("rank")).schema
    table, summaries = scan_ranges(
        work, rows.select(*keys, *ids).sort(*keys, *ids), compute_local_ranks, schema
    )
    offsets = []
    total_distinct = 0
    total_rows = 0
    previous_key = None
    for summary in summaries:
        first_key, last_key, n_distinct, n_rows = summary or ([], previous_key, 0, 0)
        total_distinct -= first_key == previous_key
        offsets.append(total_distinct)
        total_distinct = total_distinct + n_distinct
        total_rows = total_rows + n_rows
        previous_key = last_key
    return (
        table.select(*ids, (col("rank") + _lookup_by_range(offsets)).alias("rank")),
        total_distinct == total_rows,
    )


def _lookup_by_range(values: Iterable[int]) -> Column:
    return get(
        from_json(lit(json.dumps(list(values))), "array<long>"), col(_RANGE_COLUMN)
    )
