"""Transformations on the feed, a log of polled observations with many rows per series and date.

The feed can be heavily skewed towards one series, so rows are pre-aggregated by series, or by
series and date, within each input partition before they are joined to the catalog.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    datediff,
    dense_rank,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from tenorline.conventions import (
    CURVE,
    MISSING_VALUE,
    PROVIDER_ROW_LIMIT,
    STORED_TYPES,
    YIELD_TYPE,
)
from tenorline.functions.dates import utc_date
from tenorline.functions.documents import make_struct
from tenorline.functions.numbers import is_number, parse_decimal
from tenorline.operators.evaluation import repartition_by_size, with_pushdown_barrier
from tenorline.operators.hot_groups import MAX_GROUP_ROWS, split_hot_groups
from tenorline.sources.scratch import materialize


def is_valid() -> Column:
    """Check that a feed row has a date and either a number or the missing-value marker."""
    value_text = col("value_text")
    return isnotnull("obs_date") & (
        (value_text == MISSING_VALUE) | is_number(value_text)
    )


def parse_valid_observations(feed: DataFrame) -> DataFrame:
    """Return valid feed rows with an unrounded ``obs_value`` that is null if marked missing."""
    value_text = col("value_text")
    value = when(value_text != MISSING_VALUE, value_text.try_cast("double"))
    return feed.where(is_valid()).withColumn("obs_value", value).drop("value_text")


def get_latest_per_series(feed: DataFrame) -> DataFrame:
    """Return each series' latest valid row by date, then fetch order, even if marked missing.

    Repeated values are deduplicated by hash aggregation, so only distinct values are sorted.
    """
    distinct_values = (
        with_fetch_order(feed)
        .groupBy("series_id", "obs_date", "value_text")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            max_by("seq", "fetch_order").alias("seq"),
        )
    )
    valid_values = with_pushdown_barrier(distinct_values, valid=is_valid()).where(
        "valid"
    )
    return merge_latest_candidates(
        valid_values.withColumn("last_updated", col("fetched_at"))
    )


def merge_latest_candidates(candidates: DataFrame) -> DataFrame:
    """Merge partial ``get_latest_per_series`` results into the latest row per series."""
    return (
        candidates.groupBy("series_id")
        .agg(
            F.max(struct("obs_date", "fetched_at", "seq", "value_text")).alias(
                "newest"
            ),
            F.max("last_updated").alias("last_updated"),
        )
        .select("series_id", "newest.*", "last_updated")
    )


def get_storable_values(feed: DataFrame, decimal_type: str) -> DataFrame:
    """Return storable rows with ``obs_value`` rounded to ``decimal_type``; null is a tombstone."""
    value_text = col("value_text")
    parsed = with_pushdown_barrier(
        feed, obs_value=parse_decimal(value_text, decimal_type)
    )
    return parsed.where(
        isnotnull("obs_date") & ((value_text == MISSING_VALUE) | isnotnull("obs_value"))
    )


def with_fetch_order(feed: DataFrame) -> DataFrame:
    """Add ``fetch_order``, an exact numeric sort key equivalent to ``(fetched_at, seq)``.

    Spark can use hash aggregation for the maximum of a number, whereas a struct requires a sort.
    """
    fetched_micros = unix_micros("fetched_at").cast("decimal(18,0)")
    return feed.withColumn(
        "fetch_order", fetched_micros * lit(Decimal(2**64)) + col("seq")
    )


def deduplicate_by_latest_fetch(
    feed: DataFrame, decimal_type: str, *extra_aggs: Column
) -> DataFrame:
    """Return the most recently fetched storable value per series and date, plus ``extra_aggs``.

    Supports streaming DataFrames.
    """
    return (
        with_fetch_order(get_storable_values(feed, decimal_type))
        .groupBy("series_id", "obs_date")
        .agg(max_by("obs_value", "fetch_order").alias("obs_value"), *extra_aggs)
    )


def get_current_values(feed: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    """Return the latest value per series and date, joined to the catalog entries of ``kind``."""
    series = catalog.where(col("kind") == kind)
    return deduplicate_by_latest_fetch(feed, STORED_TYPES[kind]).join(
        series, "series_id"
    )


def compact(
    feed: DataFrame, catalog: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Compact the feed to one current row per configured series and date.

    Withdrawn values are kept as null tombstones, so replaying an older row cannot restore them.

    Deduplication shuffles every row. Partitioning by series lets the latest-row selection and the
    catalog join reuse that shuffle. Only hot series, with more than ``max_group_rows`` rows, are
    distributed across all tasks instead and shuffled again after they are reduced.
    """
    row_counts = feed.groupBy("series_id").count()
    hot_series = materialize(
        row_counts.where(col("count") > max_group_rows), "hot-series"
    )
    regular_rows = repartition_by_size(feed, "series_id").join(
        hot_series, "series_id", "left_anti"
    )
    hot_rows = feed.join(
        hot_series.join(catalog, "series_id", "left_semi"), "series_id", "left_semi"
    )
    return _compact_by_hashing(hot_rows).unionByName(
        _compact_by_sorting(regular_rows).join(catalog, "series_id", "left_semi")
    )


def _current_row_aggregates(distinct_count: Column) -> dict[str, Column]:
    """Return the aggregate expressions that build the current row for a series and date."""
    return {
        "obs_value": max_by("obs_value", "fetch_order"),
        "fetched_at": F.max("fetched_at"),
        "seq": max_by("seq", "fetch_order"),
        "sightings": distinct_count,
        "first_fetched_at": F.min("fetched_at"),
    }


def _compact_by_hashing(feed: DataFrame) -> DataFrame:
    aggs = (
        agg.alias(name) for name, agg in _current_row_aggregates(count("*")).items()
    )
    observations = with_fetch_order(parse_valid_observations(feed).distinct())
    return observations.groupBy("series_id", "obs_date").agg(*aggs)


def _compact_by_sorting(feed: DataFrame) -> DataFrame:
    """Compact using a window. Duplicates tie, so the last dense rank is the distinct row count."""
    keys = ["series_id", "obs_date"]
    observations = parse_valid_observations(feed)
    window = Window.partitionBy(*keys).orderBy(*observations.drop(*keys).columns)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    aggs = (
        agg.over(running_window).alias(name)
        for name, agg in _current_row_aggregates(dense_rank()).items()
    )
    is_last = lead("obs_date").over(window).isNull()
    return (
        with_fetch_order(observations)
        .select(*keys, *aggs, is_last.alias("is_last"))
        .where("is_last")
        .drop("is_last")
        .withColumn("sightings", col("sightings").cast("bigint"))
    )


def compute_freshness(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the days since each configured series' last valid fetch and latest numeric value.

    Ages are measured from the feed's last fetch date, so reruns are deterministic.
    """
    as_of_date = feed.agg(utc_date(F.max("fetched_at"))).scalar()
    series_stats = (
        with_fetch_order(feed.where(is_valid()))
        .groupBy("series_id", "obs_date")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            max_by(col("value_text") != MISSING_VALUE, "fetch_order").alias(
                "has_value"
            ),
        )
        .groupBy("series_id")
        .agg(
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(when(col("has_value"), col("obs_date"))).alias("newest_date"),
        )
    )
    return catalog.join(series_stats, "series_id", "left").select(
        "series_id",
        "last_fetched_at",
        datediff(as_of_date, utc_date("last_fetched_at")).alias("silent_days"),
        "newest_date",
        datediff(as_of_date, "newest_date").alias("age_days"),
    )


def get_oldest_rows(
    feed: DataFrame,
    limit: int = PROVIDER_ROW_LIMIT,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return the first ``limit`` distinct rows per series, numbered by date with nulls last."""
    sort_columns = [asc_nulls_last("obs_date"), "fetched_at", "seq"]

    def number_distinct_rows(
        df: DataFrame, keys: list[str], offset: Column
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_columns)
        row_no = (offset + dense_rank().over(window)).cast("bigint")
        is_duplicate = col("seq").eqNullSafe(lag("seq").over(window))
        return (
            df.withColumns({"row_no": row_no, "is_copy": is_duplicate})
            .where(~col("is_copy"))
            .select("series_id", "row_no", "seq", "obs_date", "value_text")
        )

    regular_rows, hot_rows = split_hot_groups(
        feed, ["series_id"], sort_columns, max_group_rows
    )
    ranked = number_distinct_rows(regular_rows, ["series_id"], lit(0))
    if hot_rows is not None:
        slice_keys = ["series_id", "slice_no"]
        cumulative_count = F.sum("count").over(
            Window.partitionBy("series_id").orderBy("slice_no")
        )
        slice_offsets = (
            hot_rows.groupBy(*slice_keys)
            .count()
            .withColumn("rows_before", cumulative_count - col("count"))
            .where(col("rows_before") < limit)
        )
        ranked = ranked.union(
            number_distinct_rows(
                hot_rows.join(slice_offsets, slice_keys), slice_keys, col("rows_before")
            )
        )
    return ranked.where(col("row_no") <= limit)


def get_raw_yields(feed: DataFrame) -> DataFrame:
    """Return feed rows not marked missing, with a parsed ``yield_pct`` and no other cleaning."""
    value_text = col("value_text")
    return feed.where(~value_text.eqNullSafe(MISSING_VALUE)).withColumn(
        "yield_pct", parse_decimal(value_text, YIELD_TYPE)
    )


def count_yield_violations(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the raw feed rows that would violate each yields table constraint, per curve series."""
    is_numeric = is_number(col("value_text")).eqNullSafe(True)
    value_rule = when(
        isnull("yield_pct"), when(is_numeric, "out_of_range").otherwise("null_value")
    )

    def build_violation(
        rule: str, violation_count: Column, example_seq: Column
    ) -> Column:
        return make_struct(
            rule_name=lit(rule), bad_rows=violation_count, example_seq=example_seq
        )

    def build_value_violation(rule: str) -> Column:
        violating_seq = when(col("value_rule") == rule, col("seq"))
        return build_violation(rule, count(violating_seq), F.min(violating_seq))

    row_count = count("*")
    has_date = isnotnull("obs_date")
    violations = array(
        build_violation("null_key", when(~has_date, row_count), F.min("seq")),
        build_violation(
            "duplicate_key", when(has_date & (row_count > 1), row_count), F.min("seq")
        ),
        build_value_violation("null_value"),
        build_value_violation("out_of_range"),
    )
    return (
        get_raw_yields(feed)
        .withColumn("value_rule", value_rule)
        .groupBy("series_id", "obs_date")
        .agg(violations.alias("findings"))
        .select("series_id", inline("findings"))
        .where(col("bad_rows") > 0)
        .groupBy("series_id", "rule_name")
        .agg(
            F.sum("bad_rows").alias("bad_rows"),
            F.min("example_seq").alias("example_seq"),
        )
        .join(get_curve_series(catalog), "series_id")
        .select("economy_id", "maturity", "rule_name", "bad_rows", "example_seq")
    )


def get_curve_series(catalog: DataFrame) -> DataFrame:
    """Return the ``series_id``, ``economy_id`` and ``maturity`` of the catalog's curve series."""
    return catalog.where(col("kind") == CURVE).select(
        "series_id", "economy_id", col("series_name").alias("maturity")
    )
