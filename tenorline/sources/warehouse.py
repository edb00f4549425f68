"""Write-audit-publish: atomic updates of partitioned Parquet tables.

Overwriting a Parquet folder leaves it partially written if the job fails. Instead, a job writes
changed partitions to a new folder. A JSON manifest, the *release*, maps partitions to folders::

    yields/00000001-9f2c41d0/part=0_2024_0/part-....parquet
    yields/00000002-5be0a7c3/part=0_2025_48/part-....parquet
    _releases/00000002.json

Readers resolve the latest release and read plain Parquet, so a job's changes become visible
atomically across tables. Published files are never modified or deleted. Concurrent writers are not
supported.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators.selection import filter_date_range
from tenorline.session import default_settings, run_concurrently
from tenorline.sources import names
from tenorline.sources.folders import Folder
from tenorline.sources.layout import Layout, Partition, label
from tenorline.sources.scratch import temporary_folder
from tenorline.sources.tables import CORE_TABLES, Table
from tenorline.sources.writing import write_table

log = logging.getLogger(__name__)

# Listing a few hundred folders on the driver is faster than launching a listing job. When a job is
# needed, cap its parallelism, as Spark would otherwise start one task per folder.
_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 256,
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": 32,
}

# A value takes about three bytes on disk, and Spark packs the largest files into the same task.
# With the default 128 MB split size, one task would read the last year of every bucket. The file
# open cost is lowered as well, so that the small files of early years still share a task.
_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "512k",
}


class Release:
    """A consistent snapshot of all tables at a location.

    ``progress`` holds job metadata committed with it, such as completed stages or batches.
    """

    def __init__(self, spark: SparkSession, root: Folder, number: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.number = number
        self.progress: dict = manifest["progress"]
        self._tables: dict[str, dict] = manifest["tables"]

    def holds(self, table: Table) -> bool:
        return table.name in self._tables

    def stored(self, table: Table) -> Table:
        """Return ``table`` with the layout recorded in this release, if any."""
        layout = self._tables.get(table.name, {}).get("layout")
        return table.laid_out(Layout(**layout)) if layout else table

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``."""
        return self._scan(table, self.folders(table, partitions))

    def between(
        self, table: Table, start: date | None, end: date | None = None
    ) -> DataFrame:
        """Read rows dated ``start`` to ``end``, pruning partitions if the table has a layout."""
        layout = self.stored(table).layout
        partitions = layout and layout.between(self.partitions(table), start, end)
        return filter_date_range(self.read(table, partitions), start, end)

    def row_count(self, table: Table) -> int:
        """Return the row count recorded at load time, or from Parquet footers after an update."""
        return self._listed(table).get("rows") or self.read(table).count()

    def partitions(self, table: Table, written_after: int = 0) -> list[Partition]:
        return [
            tuple(int(value) for value in name.split("_") if value)
            for name, folder in self._listed(table)["folders"].items()
            if folder > f"{table.name}/{written_after + 1:08d}"
        ]

    def folders(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """Return the Parquet folders of ``partitions`` (default: all), skipping missing ones."""
        folders = self._listed(table)["folders"]
        labels = folders if partitions is None else map(label, partitions)
        return [self.root.child(folders[name]) for name in labels if name in folders]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier releases and unfinished jobs, for cleanup."""
        unused = []
        for name, metadata in self._tables.items():
            referenced = set(metadata["folders"].values())
            for write_dir in (f"{name}/{entry}" for entry in self.root.names(name)):
                part_dirs = [
                    f"{write_dir}/{n}"
                    for n in self.root.names(write_dir)
                    if n.startswith("part=")
                ]
                if referenced.isdisjoint([write_dir, *part_dirs]):
                    unused.append(write_dir)
                else:
                    unused += [
                        part_dir for part_dir in part_dirs if part_dir not in referenced
                    ]
        return [self.root.child(folder) for folder in unused]

    def _listed(self, table: Table) -> dict:
        if not self.holds(table):
            raise LookupError(f"No table {table.name} is published at {self.root.uri}")
        metadata = self._tables[table.name]
        expected = _table_definition(self.stored(table))
        if any(metadata[field] != value for field, value in expected.items()):
            raise TypeError(
                f"{table.name} at {self.root.uri} is not defined as {expected}"
            )
        return metadata

    def _scan(self, table: Table, locations: list[str]) -> DataFrame:
        if not locations:
            null_array = f"CAST(NULL AS array<struct<{table.columns}>>)"
            return self.spark.sql(f"SELECT inline({null_array}) LIMIT 0")
        with default_settings(self.spark, _LISTING_SETTINGS):
            return self.spark.read.schema(table.columns).parquet(*locations)


class Draft(Release):
    """An uncommitted release. It reads its own writes, which others see only once published."""

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        number: int,
        manifest: dict,
        scratch_dir: str,
    ):
        super().__init__(spark, root, number, manifest)
        self._scratch = scratch_dir

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``. The result is valid until the draft is published or discarded."""
        location = f"{self._scratch}/{uuid.uuid4().hex}"
        rows.write.parquet(location)
        return self.spark.read.schema(rows.schema).parquet(location)

    def create(self, *tables: Table) -> None:
        """Create any missing ``tables`` as empty tables with their declared schemas."""
        for table in tables:
            self._tables.setdefault(
                table.name, _table_definition(table) | {"folders": {}}
            )

    def replace(
        self, table: Table, rows: DataFrame, layout: Layout | None = None
    ) -> None:
        """Overwrite the table with ``rows``, using ``layout`` or one derived from the data."""
        table = (
            table.laid_out(layout or Layout.fitting(rows)) if table.layout else table
        )
        self._tables[table.name] = _table_definition(table) | self._write(table, rows)

    def replace_all(
        self, rows_by_table: Mapping[Table, DataFrame], layout: Layout | None = None
    ):
        run_concurrently(
            self.spark,
            *(partial(self.replace, *item, layout) for item in rows_by_table.items()),
        )

    def rewrite(
        self,
        table: Table,
        partitions: Collection[Partition],
        rows: DataFrame,
        layout: Layout | None = None,
        changes: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, keeping all others even under a new ``layout``.

        ``changes`` are merged into the rows during the write; see ``write_table``.
        """
        self.create(table)
        if not (partitions or layout):
            return
        folders = self._listed(table)["folders"]
        replaced = set(map(label, partitions))
        retained = {
            name: folder for name, folder in folders.items() if name not in replaced
        }
        table = table.laid_out(layout) if layout else self.stored(table)
        written = self._write(table, rows, changes)["folders"]
        if written.keys() & retained.keys():
            raise ValueError(
                f"Rows of {table.name} lie outside the partitions being rewritten"
            )
        self._tables[table.name] = _table_definition(table) | {
            "folders": retained | written
        }

    def _write(
        self, table: Table, rows: DataFrame, changes: DataFrame | None = None
    ) -> dict:
        """Write ``rows`` to a new folder and return the row count and each partition's folder."""
        folder = f"{table.name}/{self.number:08d}-{uuid.uuid4().hex[:8]}"
        row_count = write_table(table, rows, self.root.child(folder), changes)
        log.info("Wrote %s rows to %s", f"{row_count:,}", table.name)
        part_dirs = (
            name for name in self.root.names(folder) if name.startswith("part=")
        )
        folders = {name.removeprefix("part="): f"{folder}/{name}" for name in part_dirs}
        return {
            "rows": row_count,
            "folders": folders if table.partition_by else {"": folder},
        }


class Warehouse:
    """The tables published at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._releases = Folder(spark, self.root.child("_releases"))
        self._newest_known = 0

    def current(self) -> Release:
        """Return the latest release, or an empty one if nothing has been published."""
        return Release(self.spark, self.root, *self._newest_listing())

    def read(
        self, table: Table, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        return self.current().between(table, start, end)

    def create(self, *tables: Table) -> None:
        """Publish any missing ``tables`` as empty tables with their declared schemas."""
        with self.publish() as draft:
            draft.create(*tables)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, publish it, and return the written data."""
        with self.publish() as draft:
            draft.replace(table, rows)
        return draft.read(table)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft and publish its writes atomically, unless the block raises."""
        number, manifest = self._newest_listing()
        original_json = json.dumps(manifest, indent=1)
        settings = default_settings(self.spark, _LISTING_SETTINGS | _SPLIT_SETTINGS)
        with settings, temporary_folder(self.spark, "draft") as scratch_dir:
            yield (
                draft := Draft(self.spark, self.root, number + 1, manifest, scratch_dir)
            )
        if (manifest_json := json.dumps(manifest, indent=1)) != original_json:
            self._releases.create_text(_release_name(number + 1), manifest_json)
            for table in CORE_TABLES:
                names.sync_catalog(draft, table)

    def _newest_listing(self) -> tuple[int, dict]:
        """Return the latest release number and its manifest.

        The releases folder is listed once. Later calls only probe for subsequent release numbers.
        """
        if not self._releases.exists(_release_name(self._newest_known)):
            name = self._releases.last_name("[0-9]*.json")
            if name is None:
                return 0, {"tables": {}, "progress": {}}
            self._newest_known = int(name.removesuffix(".json"))
        while self._releases.exists(_release_name(self._newest_known + 1)):
            self._newest_known += 1
        manifest_json = self._releases.read_text(_release_name(self._newest_known))
        return self._newest_known, json.loads(manifest_json)


def get_partitions(table: Table, rows: DataFrame) -> set[Partition]:
    """Return the partitions of ``table`` that ``rows`` map to, whether or not they exist yet."""
    if not table.partition_by:
        return {()}
    return set(map(tuple, rows.select(table.partition_values()).distinct().collect()))


def _table_definition(table: Table) -> dict:
    layout = table.layout and {
        name: value for name, value in asdict(table.layout).items() if value
    }
    return {
        "columns": table.columns,
        "partition_by": list(table.partition_by),
        "layout": layout,
    }


def _release_name(number: int) -> str:
    return f"{number:08d}.json"
