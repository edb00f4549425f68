"""Aggregate expressions over the rows of one curve or one series."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from tenorline.conventions import CURVE, LONG_LEG, SHORT_LEG
from tenorline.functions.numbers import parse_double, snapshot_spread


def yield_at(maturity: str) -> Column:
    """Return the curve's yield at ``maturity``, or null if it is not quoted."""
    return F.max(when(col("maturity") == maturity, col("yield_pct")))


def curve_spread(
    long_leg: str = LONG_LEG, short_leg: str = SHORT_LEG, over: WindowSpec | None = None
) -> Column:
    """Return long minus short yield per group or ``over`` a window; null if either is missing."""
    if over is None:
        return yield_at(long_leg) - yield_at(short_leg)
    return yield_at(long_leg).over(over) - yield_at(short_leg).over(over)


def series_value(series_name: str, value: Column | str) -> Column:
    """Return ``value`` from the group's single row for ``series_name``, or null if absent."""
    value = col(value) if isinstance(value, str) else value
    return F.max(when(col("series_name") == series_name, value))


def quoted_spread(zero_is_missing: bool = True) -> Column:
    """Compute the snapshot spread for a group with one ``value_text`` per series."""
    quote = when(col("kind") == CURVE, col("value_text"))
    return snapshot_spread(
        series_value(LONG_LEG, quote), series_value(SHORT_LEG, quote), zero_is_missing
    )


def populated_tenors(zero_is_missing: bool = True) -> Column:
    """Count the curve series in a group that have a quote in ``value_text``."""
    value = parse_double(col("value_text"))
    has_quote = value != 0 if zero_is_missing else value.isNotNull()
    return count_if((col("kind") == CURVE) & has_quote)


def collect_sorted_records(*fields: Column | str) -> Column:
    """Collect a group's rows into an array of structs, sorted by ``fields`` from left to right.

    Use only for small groups whose size is bounded by the calendar or the set of maturities.
    """
    return sort_array(collect_list(struct(*fields)))


def count_distinct_days() -> Column:
    """Count distinct ``obs_date`` values in a group spanning at most 64 consecutive days.

    Days are encoded in a 64-bit mask, so tasks shuffle one number per group instead of its dates.
    """
    day_bit = expr("shiftleft(1L, pmod(unix_date(obs_date), 64))")
    return bit_count(bit_or(day_bit))


def date_span() -> list[Column]:
    """Return the ``row_count``, ``first_date`` and ``last_date`` aggregates for a group."""
    return [
        count("*").alias("row_count"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    ]
