"""Lows, highs and averages of a series over time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    trunc,
    unix_date,
    when,
)

from tenorline.conventions import HORIZONS, SPREAD_NAME, SPREAD_TYPE, Horizon
from tenorline.functions.dates import horizon_cutoff
from tenorline.functions.documents import make_struct
from tenorline.operators.evaluation import repartition_by_size
from tenorline.operators.spreads import compute_term_spreads

GRAINS = ("month", "quarter", "year")


def compute_horizon_ranges(
    observations: DataFrame, keys: Sequence[str], horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Compute the ``obs_value`` range and the latest value's percentile per series and horizon.

    Horizons end on each series' own last date, so discontinued series are still included.
    ``low_date`` and ``high_date`` are the most recent dates on which the extremes occurred.
    """
    series_window = Window.partitionBy(*keys)
    horizon_structs = [
        make_struct(
            horizon=lit(horizon.name), cutoff=horizon_cutoff("anchor_date", horizon)
        )
        for horizon in horizons
    ]
    value = col("obs_value")
    return (
        observations.withColumns(
            {
                "anchor_date": F.max("obs_date").over(series_window),
                "latest_value": max_by(value, "obs_date").over(series_window),
            }
        )
        .select("*", inline(array(*horizon_structs)))
        .where(col("obs_date") > col("cutoff"))
        .groupBy(*keys, "horizon", "anchor_date", "latest_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.max(struct(-value, "obs_date"))["obs_date"].alias("low_date"),
            F.max(struct(value, "obs_date"))["obs_date"].alias("high_date"),
            (100 * count_if(value <= col("latest_value")) / F.count("*")).alias(
                "percentile_pct"
            ),
        )
    )


def get_latest_rows(
    observations: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Return the latest ``count`` rows per series. Tasks drop older rows before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(desc("obs_date"))
    )
    return (
        observations.withColumn("place", row_number)
        .where(col("place") <= count)
        .drop("place")
    )


def union_yields_and_spreads(yields: DataFrame) -> DataFrame:
    """Union the yields and term spreads in long format, labelled by ``kind``."""

    def to_long_format(
        df: DataFrame, kind: str, series_name: Column, value_col: str
    ) -> DataFrame:
        return df.select(
            "economy_id",
            lit(kind).alias("kind"),
            series_name.alias("series_name"),
            "obs_date",
            col(value_col).cast(SPREAD_TYPE).alias("obs_value"),
        )

    return to_long_format(yields, "yield", col("maturity"), "yield_pct").union(
        to_long_format(
            compute_term_spreads(yields), "spread", lit(SPREAD_NAME), "spread"
        )
    )


def rolling_range(yields: DataFrame, days: int = 364) -> DataFrame:
    """Compute each yield's low and high over the trailing ``days`` and flag strictly new extremes.

    A sliding frame would rescan a year of rows for every row. Instead, dates are split into blocks
    of ``days``. A trailing window is then a prefix of the current block plus a suffix of the
    previous one, and both are running aggregates. To compute the suffix, each row is replicated
    into the next block with ``lent`` set to 1.
    """
    day = unix_date("obs_date")
    block_window = Window.partitionBy("economy_id", "maturity", "block")
    prefix_window = block_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = block_window.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    value = col("yield_pct")

    def aggregate_prior_rows(agg_func) -> tuple[Column, Column]:
        return (
            agg_func(when(col("lent") == 0, value)).over(prefix_window),
            agg_func(when(col("lent") == 1, value)).over(suffix_window),
        )

    new_extreme = when(value > col("others_high"), "high").when(
        value < col("others_low"), "low"
    )
    return (
        repartition_by_size(yields, "economy_id", "maturity")
        .withColumn("lent", explode(lit([0, 1])))
        .withColumns(
            {"block": floor(day / days) + col("lent"), "offset": pmod(day, days)}
        )
        .withColumns(
            {
                "row_count": sum(aggregate_prior_rows(F.count), lit(1)),
                "others_low": least(*aggregate_prior_rows(F.min)),
                "others_high": greatest(*aggregate_prior_rows(F.max)),
            }
        )
        .where(col("lent") == 0)
        .select(
            "economy_id",
            "maturity",
            "obs_date",
            "yield_pct",
            "row_count",
            least(value, "others_low").alias("low"),
            greatest(value, "others_high").alias("high"),
            new_extreme.alias("new_extreme"),
        )
    )


def period_averages(yields: DataFrame) -> DataFrame:
    """Compute each maturity's mean, first, last, low and high per month, quarter and year."""
    series_key = ("economy_id", "maturity")
    yields = repartition_by_size(yields, *series_key)
    monthly_stats = yields.groupBy(
        *series_key, trunc("obs_date", "month").alias("month")
    ).agg(
        F.count("*").alias("n"),
        F.sum("yield_pct").alias("total"),
        min_by("yield_pct", "obs_date").alias("first_yield"),
        max_by("yield_pct", "obs_date").alias("last_yield"),
        F.min("yield_pct").alias("low"),
        F.max("yield_pct").alias("high"),
    )
    periods = [
        make_struct(grain=lit(grain), period_start=trunc("month", grain))
        for grain in GRAINS
    ]
    return (
        monthly_stats.select("*", inline(array(*periods)))
        .groupBy(*series_key, "grain", "period_start")
        .agg(
            F.sum("n").alias("row_count"),
            (F.sum("total").cast("double") / F.sum("n")).alias("mean_yield"),
            min_by("first_yield", "month").alias("first_yield"),
            max_by("last_yield", "month").alias("last_yield"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
