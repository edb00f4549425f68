"""Latest feed values for each economy.

Every configured series is included, with nulls if it has no observations. If the latest
observation is marked missing, its date is kept and the value is null, with no fallback to an
older value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tenorline.conventions import (
    CURVE,
    INDICATOR,
    INDICATOR_NAMES,
    STANDARD_TENORS,
    Tenor,
)
from tenorline.functions.aggregates import (
    series_value,
    collect_sorted_records,
    populated_tenors,
    quoted_spread,
)
from tenorline.functions.labels import tenor_rank
from tenorline.functions.numbers import parse_double


def join_catalog_with_latest(catalog: DataFrame, latest: DataFrame) -> DataFrame:
    """Left-join each configured series to its ``get_latest_per_series`` result."""
    return catalog.join(latest, "series_id", "left").withColumns(
        {
            "obs_value": parse_double(col("value_text")),
            "date_text": col("obs_date").cast("string"),
        }
    )


def get_latest_curves(
    latest: DataFrame,
    tenors: Sequence[Tenor] = STANDARD_TENORS,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Return each economy's latest curve in tenor order. Its points may have different dates."""
    rank = tenor_rank(col("series_name"), tenors).alias("rank")
    return (
        latest.where(col("kind") == CURVE)
        .groupBy("economy_id")
        .agg(
            collect_sorted_records(rank, "series_name", "obs_value", "date_text").alias(
                "points"
            ),
            populated_tenors(zero_is_missing).alias("populated_tenors"),
            quoted_spread(zero_is_missing).alias("spread_10y_2y"),
        )
        .select(
            "economy_id",
            col("points.series_name").alias("maturities"),
            col("points.obs_value").alias("yield_values"),
            col("points.date_text").alias("date_texts"),
            "populated_tenors",
            "spread_10y_2y",
        )
    )


def get_latest_indicators(latest: DataFrame) -> DataFrame:
    """Pivot each indicator's latest value and date into one row per economy with indicators."""
    indicator_cols = (
        series_value(name, field).alias(name + suffix)
        for name in INDICATOR_NAMES
        for field, suffix in (("obs_value", ""), ("obs_date", "_date"))
    )
    return (
        latest.where(col("kind") == INDICATOR)
        .groupBy("economy_id")
        .agg(*indicator_cols)
    )
