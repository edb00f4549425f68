"""Readers for a job's input tables, resolved by name under a single location."""

from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorline.conventions import HISTORY_START, STANDARD_TENORS, Tenor
from tenorline.operators.selection import filter_date_range
from tenorline.session import default_settings
from tenorline.sources import names, tables
from tenorline.sources.tables import Table
from tenorline.sources.warehouse import Draft, Warehouse

# Cap the tenor count because tenors become literals and columns in query plans.
MAX_TENORS = 64

# File names for the yields and indicators written by a previous load.
_FILE_NAMES = {tables.YIELDS: "stored_yields", tables.INDICATORS: "stored_indicators"}

_SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": 32,
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
}


class Inputs:
    """Reads tables from the warehouse at ``location``, falling back to ``<name>.parquet`` there.

    This lets one job's output location serve as the next job's input location.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        warehouse = Warehouse(spark, location)
        self._root = warehouse.root
        self._published = warehouse.current()

    def read(
        self, table: Table, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered to ``obs_date`` between ``start`` and ``end``.

        Published core tables are partition-pruned to the years in that range. If registered in the
        catalog, they are read through it so that Spark can use their bucketing metadata.
        """
        published = self._published
        if not published.holds(table):
            df = self.spark.read.schema(table.columns).parquet(
                self.plain_location(table)
            )
            return filter_date_range(df, start, end)
        if table_name := names.sync_catalog(published, table):
            return filter_date_range(self.spark.table(table_name), start, end).drop(
                "obs_year", "part"
            )
        return published.between(table, start, end)

    def plain_location(self, table: Table) -> str | None:
        """Return the table's Parquet path, or ``None`` if it is published in the warehouse."""
        return (
            None
            if self._published.holds(table)
            else self._root.child(_file_name(table))
        )

    def seed(self, draft: Draft, table: Table) -> None:
        """Initialize ``table`` in the draft from this input, unless it already exists there."""
        if not draft.holds(table):
            draft.replace(table, self.read(table))

    def stored(self, draft: Draft, table: Table) -> DataFrame:
        """Read ``table`` from the draft, falling back to this input."""
        return draft.read(table) if draft.holds(table) else self.read(table)

    @property
    def tenors(self) -> tuple[Tenor, ...]:
        """The configured tenors, shortest first. Defaults to the standard tenors."""
        if not self._root.exists(_file_name(tables.TENORS)):
            return STANDARD_TENORS
        rows = self.read(tables.TENORS).take(MAX_TENORS + 1)
        if len(rows) > MAX_TENORS:
            raise ValueError(f"At most {MAX_TENORS} tenors can be configured")
        rows.sort(key=lambda row: row.tenor_rank)
        return tuple(Tenor(row.maturity, row.tenor_months) for row in rows)

    @property
    def catalog(self) -> DataFrame:
        return self.read(tables.SERIES_CATALOG)

    @property
    def payloads(self) -> DataFrame:
        """The history payloads. Run actions that read their bodies inside ``reading_bodies``."""
        return self.read(tables.HISTORY_PAYLOADS)

    @property
    def history_start(self) -> date:
        """The start date requested for the payloads. They do not cover earlier dates."""
        recorded_start = self._published.progress.get("history_start")
        return date.fromisoformat(recorded_start) if recorded_start else HISTORY_START

    @property
    def recordings(self) -> DataFrame:
        return self.read(tables.PROVIDER_RECORDINGS)

    def reading_bodies(self) -> AbstractContextManager[None]:
        """Use small read batches, since a payload can be 1 MB and Spark defaults to 4,096 rows."""
        return default_settings(self.spark, _SMALL_BATCH_SETTINGS)

    @property
    def responses(self) -> DataFrame:
        return self.read(tables.POLL_RESPONSES)

    @property
    def feed(self) -> DataFrame:
        return self.read(tables.OBSERVATION_FEED)

    @property
    def yields(self) -> DataFrame:
        return self.read(tables.YIELDS)

    @property
    def indicators(self) -> DataFrame:
        return self.read(tables.INDICATORS)

    @property
    def price_levels(self) -> DataFrame:
        return self.read(tables.PRICE_LEVELS)

    @property
    def events(self) -> DataFrame:
        return self.read(tables.ECONOMY_EVENTS)

    @property
    def recessions(self) -> DataFrame:
        return self.read(tables.RECESSIONS)


def _file_name(table: Table) -> str:
    return f"{_FILE_NAMES.get(table, table.name)}.parquet"
