"""Jobs that incrementally update the stored tables from the observation feed.

The tables are seeded from the source's stored tables. Only changed partitions are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tenorline.conventions import LONG_LEG, SHORT_LEG
from tenorline.operators import feed
from tenorline.operators.constraints import ConstraintViolation
from tenorline.operators.spreads import build_spreads_table
from tenorline.operators.updates import (
    build_indicator_changes,
    get_yields_to_append,
    build_yield_changes,
)
from tenorline.session import run_concurrently
from tenorline.sources.changes import (
    append,
    apply_changes,
    compact_overdue_weeks,
    filter_effective_changes,
    change_layout,
    rows_after,
    upsert,
)
from tenorline.sources.inputs import Inputs
from tenorline.sources.layout import Layout
from tenorline.sources.scratch import materialize
from tenorline.sources.tables import INDICATORS, SPREADS, YIELDS, Table
from tenorline.sources.warehouse import Draft, Warehouse, get_partitions

RAW_OBSERVATIONS = Table(
    "raw_observations",
    "series_id string, obs_date date, obs_value double, fetched_at timestamp, seq bigint,"
    " sightings bigint, first_fetched_at timestamp",
    key=("series_id", "obs_date"),
    sort_by=("series_id", "obs_date"),
)

YIELD_VIOLATIONS = Table(
    "yield_violations",
    "economy_id bigint, maturity string, rule_name string, bad_rows bigint, example_seq bigint",
    key=("economy_id", "maturity", "rule_name"),
)


def derive_spreads(draft: Draft) -> None:
    """Recompute all of the draft's spreads from its yields, using the same partition layout."""
    layout = draft.stored(YIELDS).layout
    draft.replace(
        SPREADS,
        build_spreads_table(draft.read(YIELDS), sum(layout.rows_by_year)),
        layout,
    )


def seed_curves(draft: Draft, inputs: Inputs) -> None:
    """Seed yields and spreads from the source's yields, unless the draft already has them."""
    if not draft.holds(YIELDS):
        yields = inputs.yields
        layout = Layout.fitting(yields)
        spreads = build_spreads_table(yields, sum(layout.rows_by_year))
        draft.replace_all({YIELDS: yields, SPREADS: spreads}, layout)
    elif not _are_copartitioned(draft):
        derive_spreads(draft)


def update_spreads(draft: Draft, changed_yields: DataFrame) -> None:
    """Recompute the spread partitions affected by ``changed_yields``, or all if none exist yet."""
    never_derived = draft.stored(SPREADS) == SPREADS
    if never_derived:
        derive_spreads(draft)
        return
    change_layout(draft, SPREADS, draft.stored(YIELDS).layout)
    partitions = get_partitions(
        draft.stored(SPREADS), _filter_spread_legs(changed_yields)
    )
    draft.rewrite(
        SPREADS, partitions, build_spreads_table(draft.read(YIELDS, partitions))
    )


def upsert_curves(draft: Draft, changes: DataFrame) -> None:
    """Upsert staged changes into the yields and concurrently update the affected spreads."""
    if not (draft.partitions(YIELDS) and _are_copartitioned(draft)):
        upsert(draft, YIELDS, changes)
        derive_spreads(draft)
        return
    changes = filter_effective_changes(draft, YIELDS, changes)

    def rewrite_yields() -> None:
        apply_changes(draft, YIELDS, changes)

    def rewrite_spreads() -> None:
        partitions, yields = rows_after(draft, YIELDS, _filter_spread_legs(changes))
        draft.rewrite(SPREADS, partitions, build_spreads_table(yields))

    run_concurrently(draft.spark, rewrite_yields, rewrite_spreads)
    compact_overdue_weeks(draft, YIELDS)
    change_layout(draft, SPREADS, draft.stored(YIELDS).layout)


def append_yields(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append and return yields after each series' latest stored date, and update the spreads."""
    inputs = Inputs(spark, source)
    with Warehouse(spark, target).publish() as draft:
        inputs.seed(draft, YIELDS)
        new_yields = materialize(
            get_yields_to_append(inputs.feed, inputs.catalog, draft.read(YIELDS)),
            "added",
        )
        append(draft, YIELDS, new_yields)
        update_spreads(draft, new_yields)
    return new_yields


def merge_indicators(spark: SparkSession, source: str, target: str) -> None:
    """Merge the feed's inserts, updates and deletes into the indicators table."""
    inputs = Inputs(spark, source)
    with Warehouse(spark, target).publish() as draft:
        _merge_indicators(draft, inputs)


def apply_feed(spark: SparkSession, source: str, target: str) -> None:
    """Merge the feed's inserts, updates and deletes into all three tables in a single release."""
    inputs = Inputs(spark, source)
    with Warehouse(spark, target).publish() as draft:
        run_concurrently(
            spark,
            lambda: _merge_yields(
                draft, inputs, build_yield_changes(inputs.feed, inputs.catalog)
            ),
            lambda: _merge_indicators(draft, inputs),
        )


def compact_feed(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish and return ``raw_observations``: the feed deduplicated by series and date."""
    inputs = Inputs(spark, source)
    compacted = feed.compact(inputs.feed, inputs.catalog)
    return Warehouse(spark, target).replace(RAW_OBSERVATIONS, compacted)


def load_feed_strictly(spark: SparkSession, source: str, target: str) -> None:
    """Load the feed's raw yields, rejecting the whole batch if any row violates a constraint.

    ``yield_violations`` is always published. A rejection raises ``ConstraintViolation`` and leaves
    all other tables unchanged.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    violations = feed.count_yield_violations(inputs.feed, inputs.catalog)
    if not warehouse.replace(YIELD_VIOLATIONS, violations).isEmpty():
        raise ConstraintViolation(
            f"The feed was refused; see the table {YIELD_VIOLATIONS.name}"
        )

    raw_yields = feed.get_raw_yields(inputs.feed).join(
        feed.get_curve_series(inputs.catalog), "series_id"
    )
    with warehouse.publish() as draft:
        _merge_yields(draft, inputs, raw_yields.withColumn("deleted", lit(False)))


def _are_copartitioned(draft: Draft) -> bool:
    """Return whether the spreads table exists and has the same partition layout as the yields."""
    return (
        draft.holds(SPREADS)
        and draft.stored(SPREADS).layout == draft.stored(YIELDS).layout
    )


def _filter_spread_legs(yields: DataFrame) -> DataFrame:
    return yields.where(col("maturity").isin(LONG_LEG, SHORT_LEG))


def _merge_yields(draft: Draft, inputs: Inputs, changes: DataFrame) -> None:
    seed_curves(draft, inputs)
    upsert_curves(draft, draft.stage(changes))


def _merge_indicators(draft: Draft, inputs: Inputs) -> None:
    inputs.seed(draft, INDICATORS)
    upsert(
        draft,
        INDICATORS,
        draft.stage(build_indicator_changes(inputs.feed, inputs.catalog)),
    )
