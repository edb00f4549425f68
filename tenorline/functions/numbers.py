"""Parsing and arithmetic for provider values: decimal strings or a missing-value sentinel."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, try_mod, when

# Spark's casts also accept NaN, Infinity, "1d", hexadecimal floats and non-ASCII digits, so text
# has to match one of these patterns before it is cast.
PLAIN_DIGITS = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PLAIN_NUMBER = rf"\A *{PLAIN_DIGITS} *\z"
_ANY_NUMBER = rf"\A *{PLAIN_DIGITS}(?:[eE][+-]?[0-9]+)? *\z"

# The widest decimal type that Spark can subtract without losing scale.
_EXACT_TYPE = "decimal(37,24)"


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a finite decimal, ignoring outer spaces. Nulls propagate."""
    return text.rlike(_ANY_NUMBER) & (F.abs(text.try_cast("double")) < float("inf"))


def parse_double(text: Column) -> Column:
    """Parse ``text`` as an unrounded double, returning null if it is not numeric."""
    return when(is_number(text), text.try_cast("double"))


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse ``text`` as a decimal, rounding half away from zero; null if invalid or out of range.

    The value is never converted through a binary float, so 1.005 rounds to 1.01.
    """
    # Values such as 0e50 and 1e-999999999 are effectively zero but fail a decimal cast.
    is_near_zero = F.abs(text.try_cast("double")) < 1e-40
    castable = when(text.rlike(_PLAIN_NUMBER), text).when(
        is_number(text), when(is_near_zero, "0").otherwise(text)
    )
    return castable.try_cast(decimal_type)


def to_basis_points(percent: Column) -> Column:
    """Convert a two-decimal percentage to basis points for exact integer arithmetic."""
    return rint(percent.cast("double") * 100).cast("bigint")


def as_percent(basis_points: Column, decimal_type: str) -> Column:
    """Convert integer basis points to a two-decimal percentage."""
    return (basis_points * lit(Decimal("0.01"))).cast(decimal_type)


def snapshot_spread(
    long_text: Column, short_text: Column, zero_is_missing: bool = True
) -> Column:
    """Return the exact difference of two quoted yields, rounded to two decimals, as a double.

    A live quote of zero usually means "no quote yet", so by default it produces a null spread.
    """
    long = parse_double(long_text)
    short = parse_double(short_text)
    exact_spread = parse_decimal(long_text, _EXACT_TYPE) - parse_decimal(
        short_text, _EXACT_TYPE
    )
    spread = coalesce(F.round(exact_spread, 2).cast("double"), F.round(long - short, 2))
    return when((long != 0) & (short != 0), spread) if zero_is_missing else spread


def percent_change(level: Column, base: Column) -> Column:
    """Compute the percent change between two decimal(18,6) levels, rounded to five decimals.

    Returns null for a zero base. Decimal division rounds its last digit, so the remainder is
    subtracted first to make the quotient exact at six decimals and avoid double rounding.
    """
    change = (level - base) * 100
    remainder = try_mod(change, base * lit(Decimal("0.000001")))
    return F.round(try_divide(change - remainder, base), 5).cast("decimal(28,5)")
