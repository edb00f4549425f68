"""Parquet writers that count and validate rows during the write.

Parquet does not enforce key constraints. Rows are already shuffled and sorted for writing, which
makes duplicate keys adjacent, so they are detected in the same pass without reading the output
back. The sort also puts each change next to the row it replaces, so merging changes needs no join.
"""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    when,
)

from tenorline.operators.constraints import has_null, require_no_violations
from tenorline.session import default_settings
from tenorline.sources.names import sql_text
from tenorline.sources.tables import Table

# Every file has a fixed write overhead, so spread even small partitions across all cores.
_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Sort order for rows with the same key.
_STORED, _DELETION, _NEW = range(3)


def write_and_count(rows: DataFrame, location: str) -> int:
    """Write ``rows`` to an unpartitioned Parquet folder and return the row count."""
    observation = Observation()
    rows.observe(observation, count("*").alias("row_count")).write.parquet(location)
    return observation.get["row_count"]


def write_table(
    table: Table, rows: DataFrame, location: str, changes: DataFrame | None = None
) -> int:
    """Write ``rows`` to a new folder, partitioned as ``part=<label>``, and return the row count.

    For an audited table, duplicate keys or nulls in required columns raise an error after the
    write. Audited tables also accept ``changes`` to merge into the existing ``rows``: each change
    is upserted by key, or deletes the matching row if its ``deleted`` column is true.
    """
    spark, rows = rows.sparkSession, table.typed(rows)
    required_cols = [name for name in rows.columns if name not in table.nullable]
    metrics = {"row_count": count("*")}
    if changes is not None:
        rows = _union_changes(table, rows, changes)
    sort_cols: list[Column | str] = [*table.sort_by]
    if table.layout:
        sort_cols.insert(0, expr(table.partition_by[0]))
    if table.partition_by:
        rows = rows.withColumn("part", concat_ws("_", *table.partition_values()))
        sort_cols.insert(0, "part")
    if table.layout:
        num_tasks, task_id = table.layout.writers()
        rows = rows.withColumn("task", task_id).repartitionById(num_tasks, "task")
        sort_cols.insert(1, "task")

    if table.audited:
        sort_cols += [name for name in table.key if name not in table.sort_by]
        window = Window.partitionBy(*sort_cols[:-1] or sort_cols)
        order_col = col(sort_cols[-1])
        if changes is None:
            rows = rows.withColumn(
                "repeated", lag(order_col).over(window.orderBy(order_col)) == order_col
            )
        else:
            rows = _resolve_changes(rows, window.orderBy(order_col, "edit"), order_col)
        metrics["repeated_keys"] = count_if("repeated")
        metrics["rows_with_nulls"] = count_if(has_null(required_cols))
    elif sort_cols:
        rebalanced = rows.hint("rebalance", "part") if table.partition_by else rows
        rows = rebalanced.sortWithinPartitions(*sort_cols)

    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    with default_settings(spark, _SETTINGS):
        _save(observed.drop("repeated", "task"), table, location)
    if table.audited:
        require_no_violations(observation.get, table.name, table.key)
    return observation.get["row_count"]


def _union_changes(table: Table, existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Union existing rows with ``changes``, tagging each row's type in the ``edit`` column."""
    rows_by_edit = {
        _STORED: existing,
        _DELETION: table.typed(changes.where("deleted IS NOT FALSE")),
        _NEW: table.typed(changes.where("NOT deleted")),
    }
    tagged = (rows.withColumn("edit", lit(edit)) for edit, rows in rows_by_edit.items())
    return reduce(DataFrame.union, tagged)


def _resolve_changes(
    rows: DataFrame, window: WindowSpec, order_col: Column
) -> DataFrame:
    """Apply upserts and deletes, and flag duplicate keys in the ``repeated`` column.

    Within a partition of ``window``, keys differ only in ``order_col``.
    """
    edit = col("edit")
    is_unchanged = (edit == _STORED) & ~lead(order_col).over(window).eqNullSafe(
        order_col
    )
    is_duplicate = lag(when(edit == _NEW, order_col)).over(window) == order_col
    flagged = rows.withColumns(
        {"stays": is_unchanged | (edit == _NEW), "repeated": is_duplicate}
    )
    return flagged.where("stays").drop("stays", "edit")


def _save(rows: DataFrame, table: Table, location: str) -> None:
    if not table.layout:
        (rows.write.partitionBy("part") if table.partition_by else rows.write).parquet(
            location
        )
        return
    # Spark only puts bucket IDs in file names for catalog tables. Use an external table so that
    # the files remain after it is dropped.
    spark = rows.sparkSession
    temp_table = f"tenorline_write_{uuid.uuid4().hex}"
    spark.sql(f"""
        CREATE TABLE {temp_table} ({table.columns}, part string) USING parquet PARTITIONED BY (part)
        CLUSTERED BY (economy_id) SORTED BY ({", ".join(table.sort_by)})
        INTO {table.layout.buckets} BUCKETS LOCATION {sql_text(location)}""")
    try:
        rows.write.insertInto(temp_table)
    finally:
        spark.sql(f"DROP TABLE {temp_table}")
