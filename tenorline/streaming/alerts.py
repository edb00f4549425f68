"""Market alerts from the observation feed, corrected when their data is revised."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, max_by, when
from pyspark.sql.streaming import StreamingQuery

from tenorline.conventions import LAST_52_WEEKS, LONG_LEG, SHORT_LEG, YIELD_TYPE
from tenorline.operators.feed import (
    get_curve_series,
    get_storable_values,
    deduplicate_by_latest_fetch,
    with_fetch_order,
)
from tenorline.operators.inversions import update_state_changes
from tenorline.operators.joins import join_dimension
from tenorline.operators.ranges import compute_horizon_ranges, get_latest_rows
from tenorline.sources.changes import upsert
from tenorline.sources.inputs import Inputs
from tenorline.sources.tables import ECONOMY_RANGE, YEAR, Table
from tenorline.sources.warehouse import Draft, Warehouse, get_partitions
from tenorline.streaming.runner import REFRESH_INTERVAL, publish_batches

FEED_SPREADS = Table(
    "feed_spreads",
    "economy_id bigint, obs_date date, spread decimal(7,2)",
    key=("economy_id", "obs_date"),
    partition_by=(ECONOMY_RANGE, YEAR),
)

INVERSION_ALERTS = Table(
    "inversion_alerts",
    "economy_id bigint, obs_date date, alert string, spread decimal(7,2)",
    key=("economy_id", "obs_date"),
    partition_by=(ECONOMY_RANGE,),
)

STORED_RANGES = Table(
    "stored_ranges",
    "series_id string, economy_id bigint, maturity string, anchor_date date,"
    " low decimal(6,2), high decimal(6,2)",
    key=("series_id",),
)

RANGE_BREAKS = Table(
    "range_breaks",
    "economy_id bigint, maturity string, obs_date date, yield_pct decimal(6,2), side string,"
    " low decimal(6,2), high decimal(6,2)",
    key=("economy_id", "maturity", "obs_date"),
    partition_by=(ECONOMY_RANGE, YEAR),
)


def maintain_inversion_alerts(
    feed: DataFrame,
    inputs: Inputs,
    target: str,
    interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of the dates on which an economy's yield curve inverted or recovered.

    A revision can also create or invalidate the next day's alert, so alerts for each economy in a
    batch are recomputed from its earliest changed date onward. Earlier years are not read.
    """
    legs = get_curve_series(inputs.catalog).where(
        col("maturity").isin(LONG_LEG, SHORT_LEG)
    )

    def get_latest_yield(maturity: str) -> Column:
        return max_by(
            "obs_value", when(col("maturity") == maturity, col("fetch_order"))
        )

    spreads = (
        get_storable_values(
            join_dimension(feed, legs, ["series_id"], salt_by="seq"), YIELD_TYPE
        )
        .transform(with_fetch_order)
        .groupBy("economy_id", "obs_date")
        .agg((get_latest_yield(LONG_LEG) - get_latest_yield(SHORT_LEG)).alias("spread"))
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        changes = draft.stage(batch.withColumn("deleted", isnull("spread")))
        upsert(draft, FEED_SPREADS, changes)
        min_year_by_range = dict(
            sorted(get_partitions(FEED_SPREADS, changes), reverse=True)
        )
        spread_partitions = [
            (economy_range, year)
            for economy_range, year in draft.partitions(FEED_SPREADS)
            if economy_range in min_year_by_range
            and year >= min_year_by_range[economy_range]
        ]
        alert_partitions = [(economy_range,) for economy_range in min_year_by_range]
        alerts = update_state_changes(
            draft.read(INVERSION_ALERTS, alert_partitions),
            draft.read(FEED_SPREADS, spread_partitions),
            changes,
        )
        draft.rewrite(INVERSION_ALERTS, alert_partitions, alerts)

    Warehouse(inputs.spark, target).create(INVERSION_ALERTS)
    return publish_batches(spreads, process_batch, "inversion_alerts", target, interval)


def maintain_range_breaks(
    feed: DataFrame,
    inputs: Inputs,
    target: str,
    interval: str | None = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of new yields that fall outside their series' stored 52-week range.

    The ranges are computed when the job first starts and reused after a restart.
    """
    warehouse = Warehouse(inputs.spark, target)
    with warehouse.publish() as draft:
        draft.create(RANGE_BREAKS)
        if not draft.holds(STORED_RANGES):
            series_keys = ["economy_id", "maturity"]
            stored_yields = inputs.yields.withColumnRenamed("yield_pct", "obs_value")
            recent_yields = get_latest_rows(
                stored_yields, series_keys, LAST_52_WEEKS.days
            )
            ranges = compute_horizon_ranges(recent_yields, series_keys, [LAST_52_WEEKS])
            draft.replace(
                STORED_RANGES,
                ranges.join(get_curve_series(inputs.catalog), series_keys),
            )

    def get_break_side(column: str) -> Column:
        return when(col(column) > col("high"), "high").when(
            col(column) < col("low"), "low"
        )

    # Only dates whose value has been out of range at some point can have a break to add or delete.
    min_max_exprs = F.min("obs_value").alias("lowest_seen"), F.max("obs_value").alias(
        "highest_seen"
    )
    changes = (
        deduplicate_by_latest_fetch(feed, YIELD_TYPE, *min_max_exprs)
        .join(warehouse.read(STORED_RANGES), "series_id")
        .where(col("obs_date") > col("anchor_date"))
        .where(
            coalesce(
                get_break_side("lowest_seen"), get_break_side("highest_seen")
            ).isNotNull()
        )
        .withColumnRenamed("obs_value", "yield_pct")
        .withColumn("side", get_break_side("yield_pct"))
        .withColumn("deleted", isnull("side"))
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        upsert(draft, RANGE_BREAKS, draft.stage(batch))

    return publish_batches(changes, process_batch, "range_breaks", target, interval)
