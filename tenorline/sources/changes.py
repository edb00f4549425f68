"""Copy-on-write row updates for draft tables, rewriting only the partitions that change.

There is no merge-on-read: a partition's folder always contains only its current rows.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tenorline.operators.evaluation import ROWS_PER_TASK, repartition_for_join
from tenorline.sources.layout import Layout, Partition
from tenorline.sources.tables import Table
from tenorline.sources.warehouse import Draft, get_partitions


def append(draft: Draft, table: Table, rows: DataFrame) -> None:
    """Append rows with new keys. ``rows`` is evaluated twice, so ``stage`` it if expensive."""
    draft.create(table)
    if not draft.partitions(table):
        draft.replace(table, rows)
        return
    affected_partitions = get_partitions(draft.stored(table), rows)
    stored_df = draft.read(table, affected_partitions)
    draft.rewrite(
        table, affected_partitions, stored_df.union(rows.select(stored_df.columns))
    )
    compact_overdue_weeks(draft, table)


def upsert(draft: Draft, table: Table, changes: DataFrame) -> None:
    """Insert or replace rows by key, or delete those whose ``deleted`` column is true.

    No-op changes are not written. ``changes`` is evaluated several times, so
    ``stage`` it if it is expensive to compute.
    """
    if "deleted" not in changes.columns:
        changes = changes.withColumn("deleted", lit(False))
    draft.create(table)
    if not draft.partitions(table):
        draft.replace(table, changes.where("NOT deleted"))
        return
    apply_changes(draft, table, filter_effective_changes(draft, table, changes))
    compact_overdue_weeks(draft, table)


def filter_effective_changes(
    draft: Draft, table: Table, changes: DataFrame
) -> DataFrame:
    """Drop no-op changes, keeping those that insert a new row or modify or delete a stored one.

    A small change set prefilters the stored rows with a semi join to avoid shuffling them. A large
    one is sorted with all stored rows in its partitions, so the task count scales with both sides.
    """
    affected_partitions = get_partitions(draft.stored(table), changes)
    key_cols = list(table.key)
    if not draft.folders(table, affected_partitions):
        return changes.where("NOT deleted")
    stored_df = draft.read(table, affected_partitions)
    change_count = changes.count()
    changes = repartition_for_join(changes, change_count + stored_df.count(), *key_cols)
    candidates_df = (
        stored_df.join(changes, key_cols, "left_semi")
        if change_count <= ROWS_PER_TASK
        else stored_df
    )

    aliases = {name: f"stored_{name}" for name in stored_df.columns}
    join_condition = [col(name) == col(aliases[name]) for name in key_cols]
    column_matches = (
        col(name).eqNullSafe(col(aliases[name])) for name in stored_df.columns
    )
    is_effective = when(col("deleted"), isnotnull(aliases[key_cols[0]])).otherwise(
        ~reduce(and_, column_matches)
    )
    joined_df = changes.join(
        candidates_df.withColumnsRenamed(aliases), join_condition, "left"
    )
    return draft.stage(
        joined_df.where(is_effective).select(*stored_df.columns, "deleted")
    )


def apply_changes(draft: Draft, table: Table, changes: DataFrame) -> None:
    """Rewrite the partitions affected by ``changes``. An audited table is shuffled only once."""
    if table.audited:
        affected_partitions = get_partitions(draft.stored(table), changes)
        draft.rewrite(
            table,
            affected_partitions,
            draft.read(table, affected_partitions),
            changes=changes,
        )
    else:
        draft.rewrite(table, *rows_after(draft, table, changes))


def rows_after(
    draft: Draft, table: Table, changes: DataFrame
) -> tuple[set[Partition], DataFrame]:
    """Return the affected partitions and all their rows with ``changes`` applied."""
    affected_partitions = get_partitions(draft.stored(table), changes)
    unchanged_df = draft.read(table, affected_partitions).join(
        changes, list(table.key), "left_anti"
    )
    return affected_partitions, unchanged_df.union(
        changes.where("NOT deleted").select(unchanged_df.columns)
    )


def change_layout(draft: Draft, table: Table, layout: Layout) -> None:
    """Migrate the table to ``layout``, rewriting only the rows whose partition may change."""
    old_layout = draft.stored(table).layout
    if layout != old_layout:
        affected_partitions = [
            part
            for part in draft.partitions(table)
            if old_layout.differs_at(part, layout)
        ]
        draft.rewrite(
            table, affected_partitions, draft.read(table, affected_partitions), layout
        )


def compact_overdue_weeks(draft: Draft, table: Table) -> None:
    """Compact old weekly partitions so that the partition count does not grow every week."""
    if layout := draft.stored(table).layout:
        change_layout(draft, table, layout.aged(draft.partitions(table)))
