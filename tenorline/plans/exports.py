"""Jobs that export the stored tables as Parquet archives and JSON history documents."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators.constraints import ConstraintViolation, require_keys_and_values
from tenorline.operators.history_documents import (
    build_history_documents,
    build_history_sections,
)
from tenorline.operators.spreads import build_spreads_table, compute_term_spreads
from tenorline.plans.incremental import apply_feed
from tenorline.session import run_concurrently
from tenorline.sources.inputs import Inputs
from tenorline.sources.json_files import read_json_files, write_json_files
from tenorline.sources.outputs import current_locations, replacing
from tenorline.sources.tables import CORE_TABLES, INDICATORS, SPREADS, YIELDS, Table
from tenorline.sources.warehouse import Release, Warehouse
from tenorline.sources.writing import write_and_count

log = logging.getLogger(__name__)

# Each export is a single plain Parquet directory, ``<target>/<name>.parquet``.
ARCHIVE = (
    replace(YIELDS, name="yields_history"),
    replace(SPREADS, name="spreads_history"),
    replace(INDICATORS, name="economic_history"),
)


def export_archive(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite the Parquet exports with the stored yields, derived spreads and indicators.

    Key and null constraints are validated during the write, unless the source already did so.
    """
    inputs = Inputs(spark, source)
    release = Warehouse(spark, source).current()

    def get_validated_count(table: Table) -> int:
        if release.holds(table):
            return release.row_count(table)
        return require_keys_and_values(inputs.read(table), table.name, table.key)

    # Spreads are grouped by their key, so they are valid whenever the yields are.
    yields = inputs.yields
    table_dfs = {
        YIELDS: yields,
        SPREADS: build_spreads_table(yields),
        INDICATORS: inputs.indicators,
    }
    _publish_archive(table_dfs, get_validated_count, (YIELDS, INDICATORS), target)


def update_archive(spark: SparkSession, source: str, target: str) -> str:
    """Apply the feed to the tables, then overwrite the three Parquet exports with the result.

    Returns the backup location of the previous exports, if there were any.
    """
    apply_feed(spark, source, target)
    return archive_release(Warehouse(spark, target).current(), target)


def archive_release(release: Release, target: str) -> str:
    """Export a release's tables and return the backup location of the previous exports.

    The tables were validated on write, so the exports are only reconciled by row count.
    """
    table_dfs = {table: release.read(table) for table in CORE_TABLES}
    return _publish_archive(table_dfs, release.row_count, CORE_TABLES, target)


def _publish_archive(
    table_dfs: Mapping[Table, DataFrame],
    get_expected_count: Callable[[Table], int],
    tables_to_check: Sequence[Table],
    target: str,
) -> str:
    """Stage the exports and publish them if ``tables_to_check`` have the expected row counts."""
    spark = table_dfs[YIELDS].sparkSession
    written = {}
    expected = {}
    with replacing(spark, target) as (staging_dir, backup_dir):

        def write(table: Table, export: Table) -> None:
            written[table] = write_and_count(
                table_dfs[table], f"{staging_dir}/{export.name}.parquet"
            )
            log.info("Wrote %s rows to %s", f"{written[table]:,}", export.name)

        def check(table: Table) -> None:
            expected[table] = get_expected_count(table)

        write_tasks = (
            partial(write, table, export) for table, export in zip(CORE_TABLES, ARCHIVE)
        )
        run_concurrently(
            spark, *write_tasks, *(partial(check, table) for table in tables_to_check)
        )
        for table, count in expected.items():
            if written[table] != count:
                raise ConstraintViolation(
                    f"{table.name}: exported {written[table]} of {count} rows"
                )
    return backup_dir


def read_archive(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Return the three exports keyed by name, all from the same run."""
    paths = current_locations(
        spark, target, *(f"{table.name}.parquet" for table in ARCHIVE)
    )
    return {
        table.name: _read_export(spark, path, table)
        for table, path in zip(ARCHIVE, paths)
    }


def export_histories(
    spark: SparkSession, source: str, target: str, exported_at: datetime | None = None
) -> dict[str, int]:
    """Overwrite ``history/`` with one JSON document per configured economy and return counts."""
    inputs = Inputs(spark, source)
    yields = inputs.yields
    sections = build_history_sections(
        inputs.catalog,
        yields,
        compute_term_spreads(yields),
        inputs.indicators,
        inputs.tenors,
    )
    return write_history_documents(sections, target, exported_at)


def write_history_documents(
    sections: DataFrame, target: str, exported_at: datetime | None = None
) -> dict[str, int]:
    """Replace all documents with one per row of ``sections``; return file and entry counts."""
    documents = build_history_documents(sections, exported_at or datetime.now(UTC))
    with replacing(sections.sparkSession, target) as (staging_dir, _):
        counts = write_json_files(
            documents, "economy_id", "document", f"{staging_dir}/history"
        )
    log.info("Exported %s", counts.asDict())
    return counts.asDict()


def read_history_documents(spark: SparkSession, target: str) -> DataFrame:
    """Return the ``economy_id`` and ``document`` of every exported history."""
    [path] = current_locations(spark, target, "history")
    return read_json_files(spark, path, "economy_id", "document")


def _read_export(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.schema(table.columns).parquet(path)
