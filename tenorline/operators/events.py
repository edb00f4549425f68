"""Yield curves on and around event dates.

Any number of events can share an economy and a date, so temporal lookups run once per distinct
economy and date. The events themselves only take part in a plain equi-join, where adaptive query
execution can split skewed partitions.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    when,
)

from tenorline.conventions import NOTABLE_DATES, STANDARD_TENORS, Tenor
from tenorline.functions.aggregates import curve_spread
from tenorline.functions.dates import day_block
from tenorline.functions.documents import make_struct
from tenorline.functions.labels import tenor_rank
from tenorline.operators.curves import (
    collect_curves,
    get_latest_points,
    get_monthly_points,
)
from tenorline.operators.joins import join_as_of

_EVENT_KEY = ["economy_id", "event_date"]


def _get_distinct_event_keys(events: DataFrame) -> DataFrame:
    return events.where(isnotnull("event_date")).select(*_EVENT_KEY).distinct()


def curves_on(
    events: DataFrame, yields: DataFrame, tenors: Sequence[Tenor] = STANDARD_TENORS
) -> DataFrame:
    """Return the numbered curve points and spread on each event's exact date."""
    event_window = Window.partitionBy("event_id")
    tenor_window = event_window.orderBy(tenor_rank(col("maturity"), tenors), "maturity")
    return events.join(
        yields.withColumnRenamed("obs_date", "event_date"), _EVENT_KEY
    ).select(
        "event_id",
        "maturity",
        row_number().over(tenor_window).cast("bigint").alias("point_no"),
        "yield_pct",
        curve_spread(over=event_window).alias("spread"),
    )


def curves_as_of(
    events: DataFrame, yields: DataFrame, tenors: Sequence[Tenor] = STANDARD_TENORS
) -> DataFrame:
    """Return the latest curve on or before each event, with no age limit; nulls if none exists."""
    trading_days = yields.select("economy_id", "obs_date").distinct()
    matched_dates = join_as_of(
        _get_distinct_event_keys(events),
        trading_days.withColumn("curve_date", col("obs_date")),
        ["economy_id"],
        "event_date",
        "obs_date",
    )
    points = yields.withColumnRenamed("obs_date", "curve_date")
    curves = collect_curves(
        points.join(matched_dates, ["economy_id", "curve_date"]), tenors
    )
    return events.join(curves, _EVENT_KEY, "left").select(
        "event_id",
        "curve_date",
        datediff("event_date", "curve_date").alias("age_days"),
        "maturities",
        "yield_values",
        "spread",
    )


def curve_shifts(events: DataFrame, yields: DataFrame, days: int = 30) -> DataFrame:
    """Compute the yield change per maturity from just before each event to ``days`` after it."""
    # An event's date range spans at most two buckets, so the range join becomes an equi-join.
    date_bucket = partial(day_block, length=2 * days + 1)
    start_date = date_sub("event_date", days)
    end_date = date_add("event_date", days)
    event_buckets = _get_distinct_event_keys(events).withColumn(
        "bucket", explode(sequence(date_bucket(start_date), date_bucket(end_date)))
    )
    is_on_or_after = col("obs_date") >= col("event_date")
    yield_before = max_by("yield_pct", when(~is_on_or_after, col("obs_date")))
    yield_after = max_by("yield_pct", when(is_on_or_after, col("obs_date")))
    post_event_yields = when(is_on_or_after, col("yield_pct"))
    shifts = (
        yields.withColumn("bucket", date_bucket("obs_date"))
        .join(event_buckets, ["economy_id", "bucket"])
        .where(col("obs_date").between(start_date, end_date))
        .groupBy(*_EVENT_KEY, "maturity")
        .agg(
            yield_before.alias("yield_before"),
            yield_after.alias("yield_after"),
            (yield_after - yield_before).alias("shift"),
            count(post_event_yields).alias("after_rows"),
            F.min(post_event_yields).alias("after_low"),
            F.max(post_event_yields).alias("after_high"),
        )
        .where(isnotnull("shift"))
    )
    return (
        events.select("event_id", *_EVENT_KEY)
        .join(shifts, _EVENT_KEY)
        .drop(*_EVENT_KEY)
    )


def compare_notable_curves(
    yields: DataFrame, notable_dates: Mapping[str, date] = NOTABLE_DATES
) -> DataFrame:
    """Compare each economy's monthly curve as of each notable date with its latest curve."""
    event_structs = [
        make_struct(event_name=lit(n), event_date=lit(day))
        for n, day in notable_dates.items()
    ]
    next_date = lead("curve_date").over(
        Window.partitionBy("economy_id").orderBy("curve_date")
    )
    is_as_of_match = (col("curve_date") <= col("event_date")) & (
        isnull("next_date") | (col("event_date") < col("next_date"))
    )
    historical_points = (
        get_monthly_points(yields.where(col("obs_date") <= max(notable_dates.values())))
        .groupBy("economy_id", "month_start", col("obs_date").alias("curve_date"))
        .agg(collect_list(struct("maturity", "yield_pct")).alias("points"))
        .withColumn("next_date", next_date)
        .select("*", inline(array(*event_structs)))
        .where(is_as_of_match)
        .select(
            "economy_id", "event_name", "event_date", "curve_date", inline("points")
        )
    )
    latest_points = get_latest_points(yields).select(
        "economy_id", "maturity", col("yield_pct").alias("latest_yield")
    )
    return historical_points.join(
        latest_points, ["economy_id", "maturity"], "left"
    ).select(
        "economy_id",
        "event_name",
        "maturity",
        "event_date",
        "curve_date",
        "yield_pct",
        "latest_yield",
        (col("latest_yield") - col("yield_pct")).alias("change_since"),
    )
