"""Yearly report per economy across the yields, spreads and indicators named tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tenorline.conventions import UNEMPLOYMENT
from tenorline.functions.aggregates import count_distinct_days, series_value
from tenorline.functions.dates import day_block
from tenorline.operators.selection import filter_date_range

_KEY = ["economy_id", "obs_year"]
_COUNT_COLUMNS = [
    "yield_rows",
    "spread_rows",
    "indicator_rows",
    "trading_days",
    "inverted_days",
]


def build_yearly_report(
    yields: DataFrame,
    spreads: DataFrame,
    indicators: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Report row counts, trading days, curve inversion and peak unemployment per economy and year.

    Only rows from ``start`` to ``end`` are included, and other years' partitions are pruned. Each
    table is aggregated within its buckets, so only one row per table, economy and year is shuffled.
    """
    yield_stats = (
        filter_date_range(yields, start, end)
        .groupBy(*_KEY, day_block("obs_date"))
        .agg(count("*").alias("rows"), count_distinct_days().alias("days"))
        .groupBy(*_KEY)
        .agg(F.sum("rows").alias("yield_rows"), F.sum("days").alias("trading_days"))
    )
    spread_stats = (
        filter_date_range(spreads, start, end)
        .groupBy(*_KEY)
        .agg(
            count("*").alias("spread_rows"),
            count_if(col("spread_10y_2y") < 0).alias("inverted_days"),
            F.min("spread_10y_2y").alias("lowest_spread"),
        )
    )
    indicator_stats = (
        filter_date_range(indicators, start, end)
        .groupBy(*_KEY)
        .agg(
            count("*").alias("indicator_rows"),
            series_value(UNEMPLOYMENT, "obs_value").alias("peak_unemployment"),
        )
    )
    return (
        yield_stats.join(spread_stats, _KEY, "full")
        .join(indicator_stats, _KEY, "full")
        .fillna(0, _COUNT_COLUMNS)
        .select(*_KEY, *_COUNT_COLUMNS, "lowest_spread", "peak_unemployment")
    )
