"""Jobs that load full histories into the yields, spreads and indicators tables.

A failed series never fails the job. Each series' status is recorded in the ``load_report`` table.
"""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, isnotnull, size

from tenorline.conventions import CURVE, HISTORY_START, INDICATOR, YIELD_TYPE
from tenorline.operators import payloads, updates
from tenorline.operators.coverage import build_summary_report
from tenorline.operators.evaluation import ensure_min_parallelism
from tenorline.operators.joins import prefilter_if_broadcastable
from tenorline.operators.spreads import build_spreads_table
from tenorline.plans.exports import archive_release
from tenorline.plans.incremental import (
    derive_spreads,
    seed_curves,
    update_spreads,
    upsert_curves,
)
from tenorline.session import run_concurrently
from tenorline.sources.changes import append, upsert
from tenorline.sources.inputs import Inputs
from tenorline.sources.layout import Layout
from tenorline.sources.scratch import materialize
from tenorline.sources.tables import INDICATORS, SPREADS, YIELDS, Table
from tenorline.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

LOAD_REPORT = Table(
    "load_report",
    "series_id string, status string, loaded_rows bigint, first_date date, last_date date",
    key=("series_id",),
)

SUMMARY = Table(
    "summary",
    "economy_id bigint, section string, subject string, heading string, row_count bigint,"
    " distinct_dates bigint, first_date date, last_date date, latest_spread decimal(7,2)",
    key=("economy_id", "section", "subject"),
)

# Spreads cast to the yield type, for consumers that use one type for both; null on overflow.
NARROW_SPREADS = replace(
    SPREADS,
    name="spreads_10y_2y",
    columns=f"economy_id bigint, obs_date date, spread_10y_2y {YIELD_TYPE}",
    partition_by=(),
    layout=None,
    nullable=("spread_10y_2y",),
)


def backfill(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Reload all three tables, export them as Parquet, and publish and return their summary.

    Key and null constraints are checked once, on write. Export row counts must match the tables.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    warehouse.create(YIELDS, SPREADS, INDICATORS)
    with warehouse.publish() as draft:
        load_observations(draft, inputs, with_spreads=True)
    yields = draft.read(YIELDS)
    indicators = draft.read(INDICATORS)
    run_concurrently(
        spark,
        lambda: archive_release(draft, target),
        lambda: warehouse.replace(
            SUMMARY, build_summary_report(inputs.catalog, yields, indicators)
        ),
    )
    return warehouse.read(SUMMARY)


def backfill_yields(spark: SparkSession, source: str, target: str) -> None:
    """Reload the yields and recompute the spreads. Failed series are left with no rows."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    warehouse.create(YIELDS, SPREADS)
    with warehouse.publish() as draft:
        histories = _validate_and_report(
            draft, inputs, inputs.catalog.where(col("kind") == CURVE)
        )
        yields = payloads.select_yields(payloads.explode_observations(histories))
        draft.replace(YIELDS, yields, _estimate_layout(histories))
        derive_spreads(draft)


def backfill_indicators(spark: SparkSession, source: str, target: str) -> None:
    """Reload the indicators. Failed series are left with no rows."""
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    warehouse.create(INDICATORS)
    with warehouse.publish() as draft:
        histories = _validate_and_report(
            draft, inputs, inputs.catalog.where(col("kind") == INDICATOR)
        )
        indicators = payloads.select_indicators(
            payloads.explode_observations(histories)
        )
        draft.replace(INDICATORS, indicators, _estimate_layout(histories))


def refresh_yields(spark: SparkSession, source: str, target: str) -> None:
    """Reload the yields and spreads, preserving the stored rows of failed series."""
    inputs = Inputs(spark, source)
    with Warehouse(spark, target).publish() as draft:
        stored = _require_history_coverage(inputs.stored(draft, YIELDS), inputs)
        histories = _validate_and_report(
            draft, inputs, inputs.catalog.where(col("kind") == CURVE)
        )
        draft.replace(YIELDS, updates.refreshed_yields(histories, stored))
        derive_spreads(draft)


def refresh_indicators(spark: SparkSession, source: str, target: str) -> None:
    """Reload the indicators, preserving the stored rows of failed series."""
    inputs = Inputs(spark, source)
    with Warehouse(spark, target).publish() as draft:
        stored = _require_history_coverage(inputs.stored(draft, INDICATORS), inputs)
        histories = _validate_and_report(
            draft, inputs, inputs.catalog.where(col("kind") == INDICATOR)
        )
        draft.replace(INDICATORS, updates.refreshed_indicators(histories, stored))


def refresh_recent(
    spark: SparkSession, source: str, target: str, start: date | None = None
) -> DataFrame:
    """Reload recent dates in all three tables, e.g. after an outage, and return the differences.

    Valid histories add, revise and remove values from ``start`` onward, which defaults to the start
    of the fetched range. Earlier dates and failed or unconfigured series are left unchanged. Only
    partitions from ``start`` onward are compared, and only changed partitions are rewritten.
    """
    inputs = Inputs(spark, source)
    start = start or inputs.history_start
    if start < inputs.history_start:
        raise ValueError(
            f"The histories were fetched from {inputs.history_start}, not {start}"
        )
    with Warehouse(spark, target).publish() as draft:
        seed_curves(draft, inputs)
        inputs.seed(draft, INDICATORS)
        histories = _validate_and_report(draft, inputs, inputs.catalog, start)
        stored = (draft.between(table, start) for table in (YIELDS, INDICATORS))
        differences = materialize(
            updates.compute_reload_differences(histories, *stored), "differences"
        )
        yield_changes, indicator_changes = updates.build_reload_changes(
            differences, inputs.catalog
        )
        run_concurrently(
            spark,
            lambda: upsert_curves(draft, draft.stage(yield_changes)),
            lambda: upsert(draft, INDICATORS, draft.stage(indicator_changes)),
        )
    return differences


def backfill_missing(
    spark: SparkSession, source: str, target: str
) -> tuple[DataFrame, DataFrame]:
    """Load only the series that have no stored rows; return the yields and indicators added.

    Series that are still missing afterwards have a status other than "loaded" in the load report.
    """
    inputs = Inputs(spark, source)
    with Warehouse(spark, target).publish() as draft:
        inputs.seed(draft, YIELDS)
        inputs.seed(draft, INDICATORS)
        missing = updates.find_missing_series(
            inputs.catalog, draft.read(YIELDS), draft.read(INDICATORS)
        )
        histories = _validate_and_report(draft, inputs, draft.stage(missing))
        new_rows = materialize(payloads.explode_observations(histories), "added")
        yields = payloads.select_yields(new_rows)
        indicators = payloads.select_indicators(new_rows)
        append(draft, YIELDS, yields)
        append(draft, INDICATORS, indicators)
        update_spreads(draft, yields)
    return yields, indicators


def materialize_spreads(spark: SparkSession, source: str, target: str) -> int:
    """Overwrite ``spreads_10y_2y`` with spreads from the source yields and return the row count."""
    warehouse = Warehouse(spark, target)
    warehouse.create(NARROW_SPREADS)
    spreads = build_spreads_table(Inputs(spark, source).yields)
    narrowed = spreads.withColumn(
        "spread_10y_2y", col("spread_10y_2y").try_cast(YIELD_TYPE)
    )
    return warehouse.replace(NARROW_SPREADS, narrowed).count()


def load_observations(draft: Draft, inputs: Inputs, with_spreads: bool = False) -> None:
    """Overwrite the draft's yields, indicators and optionally spreads from fetched histories."""
    histories = _validate_and_report(draft, inputs, inputs.catalog)
    rows = payloads.explode_observations(histories)
    table_dfs = {
        YIELDS: payloads.select_yields(rows),
        INDICATORS: payloads.select_indicators(rows),
    }
    layout = _estimate_layout(histories)
    if with_spreads:
        table_dfs[SPREADS] = build_spreads_table(
            table_dfs[YIELDS], sum(layout.rows_by_year)
        )
    draft.replace_all(table_dfs, layout)


def _estimate_layout(histories: DataFrame) -> Layout:
    """Estimate the layout from each series' sampled dates to avoid reading every observation."""
    weight = (col("row_count") / size("landmarks")).alias("weight")
    sampled_dates = histories.select(
        "economy_id", weight, explode("landmarks").alias("obs_date")
    )
    return Layout.fitting(sampled_dates, col("weight"))


def _sample_dates() -> Column:
    """Sample every 16th date of a series, plus the last, to estimate its distribution by year."""
    sampled_dates = F.filter("points.obs_date", lambda _, index: index % 16 == 8)
    return array_append(sampled_dates, col("last_date"))


def _require_history_coverage(stored: DataFrame, inputs: Inputs) -> DataFrame:
    """Return ``stored``, or raise if overwriting it with a partial history would lose older rows."""
    start = inputs.history_start
    if start > HISTORY_START and not stored.where(col("obs_date") < start).isEmpty():
        raise ValueError(
            f"The histories begin on {start}, after stored rows; use refresh-recent"
        )
    return stored


def _validate_and_report(
    draft: Draft, inputs: Inputs, series: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Parse and validate the histories of ``series`` once, and record them in the load report.

    Other report entries are retained only for series that are still configured.
    """
    responses = prefilter_if_broadcastable(
        ensure_min_parallelism(inputs.payloads), series.select("series_id")
    )
    validated = payloads.validate_histories(responses, series, start).where(
        isnotnull("kind")
    )
    with inputs.reading_bodies():
        histories = draft.stage(validated.withColumn("landmarks", _sample_dates()))
    report = payloads.load_report(histories)
    draft.create(LOAD_REPORT)
    other_entries = draft.read(LOAD_REPORT).join(report, "series_id", "left_anti")
    draft.replace(
        LOAD_REPORT,
        report.union(other_entries.join(inputs.catalog, "series_id", "left_semi")),
    )
    unloaded_by_status = (
        report.where(col("status") != "loaded").groupBy("status").count()
    )
    if counts := dict(sorted(unloaded_by_status.collect())):
        log.warning(
            "Series that load nothing, listed in %s: %s", LOAD_REPORT.name, counts
        )
    return histories
