"""Jobs that register the three core tables in the Spark catalog, load them and maintain them."""

import uuid

from pyspark.sql import SparkSession

from tenorline.plans.incremental import derive_spreads
from tenorline.session import run_concurrently
from tenorline.sources import names
from tenorline.sources.changes import change_layout
from tenorline.sources.inputs import Inputs
from tenorline.sources.layout import Layout
from tenorline.sources.tables import CORE_TABLES, INDICATORS, SPREADS, YIELDS
from tenorline.sources.warehouse import Warehouse


def name_tables(spark: SparkSession, target: str, database: str | None = None) -> str:
    """Register ``yields``, ``spreads`` and ``indicators`` in the catalog; return their database.

    Missing tables are created empty with their schema, and no data is loaded. The warehouse
    persists the database name, which initially defaults to the current database, and every job that
    publishes there keeps the catalog in sync. A new session must call this again unless its catalog
    is shared; repeated calls write nothing.
    """
    warehouse = Warehouse(spark, target)
    with warehouse.publish() as draft:
        draft.create(*CORE_TABLES)
        defaults = {"id": uuid.uuid4().hex, "database": spark.catalog.currentDatabase()}
        registration = draft.progress.setdefault("names", defaults)
        registration["database"] = database or registration["database"]
    release = warehouse.current()
    for table in CORE_TABLES:
        names.sync_catalog(release, table, take_over=True)
    return registration["database"]


def publish_tables(
    spark: SparkSession, source: str, target: str, database: str | None = None
) -> None:
    """Overwrite the registered tables with the source's yields, derived spreads and indicators.

    Missing tables are created first. A duplicate key or null value leaves the contents of all three
    tables unchanged.
    """
    inputs = Inputs(spark, source)
    name_tables(spark, target, database)
    with Warehouse(spark, target).publish() as draft:

        def load_curves() -> None:
            draft.replace(YIELDS, inputs.yields)
            derive_spreads(draft)

        run_concurrently(
            spark, load_curves, lambda: draft.replace(INDICATORS, inputs.indicators)
        )


def reorganize_tables(spark: SparkSession, target: str) -> None:
    """Rebucket the core tables for the current economies and compact all but the recent weeks.

    Full reloads do the same, and incremental updates compact overdue weeks automatically, so this
    is only needed after updates have added many economies. Row contents are unchanged.
    """
    with Warehouse(spark, target).publish() as draft:
        for base_table, *derived_tables in ([YIELDS, SPREADS], [INDICATORS]):
            if draft.holds(base_table):
                layout = Layout.fitting(draft.read(base_table))
                for table in filter(draft.holds, (base_table, *derived_tables)):
                    change_layout(draft, table, layout)
