"""Filter stored rows by id, name and date. Name and date filters are pushed down to Parquet."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tenorline.conventions import CURVE, INDICATOR
from tenorline.operators.coverage import (
    union_labelled_tables,
    union_stored_observations,
)


def filter_date_range(
    rows: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows with ``obs_date`` from ``start`` to ``end``, inclusive. Both bounds are optional.

    Named tables are also filtered on ``obs_year`` to enable partition pruning.
    """
    if start:
        rows = rows.where(col("obs_date") >= start)
    if end:
        rows = rows.where(col("obs_date") <= end)
    if start and "obs_year" in rows.columns:
        rows = rows.where(col("obs_year") >= start.year)
    if end and "obs_year" in rows.columns:
        rows = rows.where(col("obs_year") <= end.year)
    return rows


def select_series(
    catalog: DataFrame,
    yields: DataFrame,
    indicators: DataFrame,
    names: Sequence[str] = (),
) -> DataFrame:
    """Return stored rows of configured series with their ids, optionally filtered by ``names``."""
    join_keys = ["economy_id", "kind", "series_name"]
    observations = union_stored_observations(yields, indicators).join(
        catalog, join_keys
    )
    if names:
        observations = observations.where(col("series_name").isin(*names))
    return observations.select("series_id", *join_keys, "obs_date", "obs_value")


def select_by_id(
    ids: DataFrame, catalog: DataFrame, yields: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the stored rows for each distinct ``series_id`` in ``ids``.

    Indicator rows store their own id. Yields get theirs from the curve series in the catalog.
    """
    columns = [
        "series_id",
        "kind",
        "economy_id",
        "series_name",
        "obs_date",
        "obs_value",
    ]
    requested_series = catalog.join(ids, "series_id", "left_semi")
    join_keys = ["economy_id", "kind", "series_name"]
    curve_rows = union_labelled_tables("kind", {CURVE: yields}).join(
        requested_series, join_keys
    )
    indicator_rows = indicators.join(ids, "series_id", "left_semi").withColumn(
        "kind", lit(INDICATOR)
    )
    return curve_rows.select(columns).union(indicator_rows.select(columns))
