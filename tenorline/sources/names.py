"""Register the core tables in the session catalog, with their partitioning and bucketing.

``yields`` is a view, so it is read-only. It selects from a *backing table*: an external table whose
partitions point to the folders of the latest release. This lets Spark prune partitions by
``obs_year`` and group by economy without a shuffle. Spreads and indicators work the same way.

Any catalog is supported. Spark's in-memory catalog only lasts for one session, so entries are
recreated on demand.
"""

import hashlib
import threading
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tenorline.conventions import BUCKET_KEY_COMMENT, YIELD_TYPE
from tenorline.sources.layout import Partition, label
from tenorline.sources.tables import Table

if TYPE_CHECKING:
    from tenorline.sources.warehouse import Release

# The view casts spreads to the yield type, returning null on overflow.
_VIEW_EXPRESSIONS = {
    "spread_10y_2y": f"try_cast(spread_10y_2y AS {YIELD_TYPE}) AS spread_10y_2y"
}

# Table properties that record a view's backing table and a backing table's release number.
_STORE = "tenorline.store"
_RELEASE = "tenorline.release"

_catalog_lock = threading.Lock()


def sync_catalog(
    release: "Release", table: Table, take_over: bool = False
) -> str | None:
    """Sync the table's catalog entries to ``release`` and return the backing table's name.

    Returns None if the tables have not been registered or the backing table is already at a later
    release. A view owned by another warehouse is only replaced if ``take_over`` is set.
    """
    registration = release.progress.get("names")
    if not (registration and table.layout and release.holds(table)):
        return None
    spark = release.spark
    table = release.stored(table)
    database = registration["database"]
    # A query plan must never read files from another warehouse or with a different bucket count.
    warehouse_hash = hashlib.sha256(
        f"{registration['id']} {release.root.uri}".encode()
    ).hexdigest()[:12]
    prefix = f"{_quote_identifier(database)}.{table.name}_{warehouse_hash}_"
    backing_table = f"{prefix}{table.layout.buckets}"
    view = f"{_quote_identifier(database)}.{table.name}"
    with _catalog_lock:
        if not spark.catalog.tableExists(backing_table):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
            _create_backing_table(release, table, backing_table)
        synced_release = int(_get_table_property(spark, backing_table, _RELEASE))
        if synced_release > release.number:
            return None
        if synced_release < release.number:
            _sync_partitions(release, table, backing_table, synced_release)

        if not spark.catalog.tableExists(view):
            _create_view(spark, table, backing_table, view)
        elif (view_source := _get_table_property(spark, view, _STORE)) is None:
            if take_over:
                raise ValueError(f"{view} exists and is not one of these tables")
        elif view_source != backing_table and view_source.startswith(prefix):
            _create_view(spark, table, backing_table, view)
            spark.sql(f"DROP TABLE IF EXISTS {view_source}")
        elif view_source != backing_table and take_over:
            _create_view(spark, table, backing_table, view)
    return backing_table


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_backing_table(release: "Release", table: Table, backing_table: str) -> None:
    key_ddl = "economy_id bigint"
    columns = table.columns.replace(
        key_ddl, f"{key_ddl} COMMENT {sql_text(BUCKET_KEY_COMMENT)}"
    )
    release.spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {backing_table} ({columns}, obs_year int, part string) USING parquet
        PARTITIONED BY (obs_year, part)
        CLUSTERED BY (economy_id) INTO {table.layout.buckets} BUCKETS
        LOCATION {sql_text(release.root.child(table.name))} TBLPROPERTIES ('{_RELEASE}' = '0')"""
    )


def _create_view(
    spark: SparkSession, table: Table, backing_table: str, view: str
) -> None:
    columns = [
        _VIEW_EXPRESSIONS.get(name, name)
        for name in StructType.fromDDL(table.columns).names
    ]
    spark.sql(f"""
        CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{_STORE}' = {sql_text(backing_table)})
        AS SELECT {", ".join(columns)}, obs_year FROM {backing_table}""")


def _sync_partitions(
    release: "Release", table: Table, backing_table: str, synced_release: int
) -> None:
    """Add, relocate or drop only the partitions that changed since ``synced_release``."""
    spark = release.spark

    def format_spec(partition: Partition) -> str:
        return f"PARTITION (obs_year = {partition[1]}, part = '{label(partition)}')"

    registered = {
        tuple(map(int, name.rpartition("=")[2].split("_")))
        for (name,) in spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
    }
    locations = dict(
        zip(release.partitions(table), map(sql_text, release.folders(table)))
    )
    if added := locations.keys() - registered:
        specs = " ".join(
            f"{format_spec(partition)} LOCATION {locations[partition]}"
            for partition in added
        )
        spark.sql(f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {specs}")
    for partition in registered.intersection(
        release.partitions(table, written_after=synced_release)
    ):
        spark.sql(
            f"ALTER TABLE {backing_table} {format_spec(partition)} SET LOCATION {locations[partition]}"
        )
    if removed := registered - locations.keys():
        spark.sql(
            f"ALTER TABLE {backing_table} DROP IF EXISTS {', '.join(map(format_spec, removed))}"
        )
    spark.sql(
        f"ALTER TABLE {backing_table} SET TBLPROPERTIES ('{_RELEASE}' = '{release.number}')"
    )


def _get_table_property(spark: SparkSession, table_name: str, key: str) -> str | None:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(key)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
