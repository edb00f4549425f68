"""Validate primary key and NOT NULL constraints, which Parquet tables do not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, lit, zeroifnull

from tenorline.functions.aggregates import count_distinct_days
from tenorline.functions.dates import day_block


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's constraints."""


def has_null(columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def count_constraint_violations(
    rows: DataFrame, primary_key: Sequence[str]
) -> DataFrame:
    """Return a single row with ``row_count``, ``repeated_keys`` and ``rows_with_nulls``.

    If the key includes ``obs_date``, dates are pre-aggregated in blocks, so a daily series shuffles
    only a few rows per year.
    """
    if "obs_date" in primary_key:
        group_cols = [
            day_block(name) if name == "obs_date" else name for name in primary_key
        ]
        distinct_keys = count_distinct_days()
    else:
        group_cols, distinct_keys = primary_key, lit(1)
    counts = {
        "row_count": F.count("*"),
        "repeated_keys": F.count("*") - distinct_keys,
        "rows_with_nulls": count_if(has_null(rows.columns)),
    }
    group_counts = rows.groupBy(*group_cols).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return group_counts.agg(*(zeroifnull(F.sum(name)).alias(name) for name in counts))


def require_keys_and_values(
    rows: DataFrame, table_name: str, primary_key: Sequence[str]
) -> int:
    """Return the row count, or raise ``ConstraintViolation`` on duplicate keys or null values."""
    counts = count_constraint_violations(rows, primary_key).first()
    require_no_violations(counts.asDict(), table_name, primary_key)
    return counts.row_count


def require_no_violations(
    counts: Mapping[str, int], table_name: str, primary_key: Sequence[str]
) -> None:
    """Raise if ``counts`` has any ``repeated_keys`` or ``rows_with_nulls``."""
    if counts["repeated_keys"] or counts["rows_with_nulls"]:
        raise ConstraintViolation(
            f"{table_name}: {counts['repeated_keys']} repeated keys ({', '.join(primary_key)})"
            f" and {counts['rows_with_nulls']} rows with nulls"
        )
