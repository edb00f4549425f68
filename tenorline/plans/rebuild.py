"""Backfill and history export as a single resumable job."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tenorline.operators.history_documents import build_history_sections
from tenorline.plans.backfill import load_observations
from tenorline.plans.exports import write_history_documents
from tenorline.plans.incremental import derive_spreads
from tenorline.sources.inputs import Inputs
from tenorline.sources.tables import INDICATORS, SPREADS, YIELDS
from tenorline.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)


def rebuild(
    spark: SparkSession, source: str, target: str, run_id: str | None = None
) -> list[str]:
    """Load the histories, derive the spreads and export the documents; return the stages run.

    Each stage is checkpointed in the same release that publishes its tables, so the next stage
    never sees partial output. Stages completed under the same ``run_id`` are skipped. ``run_id``
    defaults to a hash of all inputs, so any input change starts a new run.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    run_id = run_id or _input_fingerprint(inputs)
    stages = {
        "load": lambda draft: load_observations(draft, inputs),
        "spreads": derive_spreads,
        "export": lambda draft: _export_histories(draft, inputs, target),
    }
    checkpoint = warehouse.current().progress.get("rebuild", {})
    finished = checkpoint["finished"] if checkpoint.get("run_id") == run_id else []
    pending = [name for name in stages if name not in finished]
    for name in pending:
        with warehouse.publish() as draft:
            stages[name](draft)
            finished = [*finished, name]
            draft.progress["rebuild"] = {"run_id": run_id, "finished": finished}
        log.info("Finished stage %s of run %s", name, run_id)
    return pending


def _export_histories(tables: Release, inputs: Inputs, target: str) -> None:
    spreads = tables.read(SPREADS).withColumnRenamed("spread_10y_2y", "spread")
    sections = build_history_sections(
        inputs.catalog,
        tables.read(YIELDS),
        spreads,
        tables.read(INDICATORS),
        inputs.tenors,
    )
    write_history_documents(sections, target)


def _input_fingerprint(inputs: Inputs) -> str:
    """Hash the catalog, the tenors and every response, including its status and body."""
    row_hash = xxhash64(lit(repr(inputs.tenors)), "*").alias("digest")
    hashes = inputs.payloads.select(row_hash).union(inputs.catalog.select(row_hash))
    with inputs.reading_bodies():
        return str(hashes.agg(bit_xor("digest")).first()[0])
