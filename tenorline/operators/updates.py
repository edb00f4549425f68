"""Compute changes to the stored tables from fetched histories and the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    map_from_arrays,
    map_from_entries,
    map_zip_with,
    struct,
    when,
)

from tenorline.conventions import CURVE, INDICATOR
from tenorline.operators.coverage import union_stored_observations
from tenorline.operators.evaluation import repartition_by_size
from tenorline.operators.feed import get_current_values, get_curve_series
from tenorline.operators.joins import prefilter_if_broadcastable
from tenorline.operators.payloads import (
    SOUND_STATUSES,
    select_indicators,
    select_yields,
    explode_observations,
)

_SERIES_KEY = ["economy_id", "kind", "series_name"]


def refreshed_yields(histories: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the reloaded yields, falling back to stored rows for failed series.

    A valid history replaces its series' rows. A series that failed or was not fetched keeps its
    stored rows. Stored rows that belong to no configured series are dropped.
    """
    retained = stored.join(
        get_curve_series(_filter_failed_histories(histories)),
        ["economy_id", "maturity"],
        "left_semi",
    )
    return select_yields(explode_observations(histories)).unionByName(retained)


def refreshed_indicators(histories: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the reloaded indicators, using the same rules as ``refreshed_yields``."""
    failed = _filter_failed_histories(histories).where(col("kind") == INDICATOR)
    retained = stored.join(failed, ["economy_id", "series_name"], "left_semi")
    return select_indicators(explode_observations(histories)).unionByName(retained)


def _filter_failed_histories(histories: DataFrame) -> DataFrame:
    return histories.where(~col("status").isin(*SOUND_STATUSES))


def with_origin(
    yields: DataFrame, catalog: DataFrame, load_report: DataFrame
) -> DataFrame:
    """Add an ``origin`` column to refreshed yields: "fetched" if reloaded, otherwise "kept"."""
    origin = when(col("status").isin(*SOUND_STATUSES), "fetched").otherwise("kept")
    series = (
        get_curve_series(catalog)
        .join(load_report, "series_id")
        .withColumn("origin", origin)
    )
    # Without the hint, Spark may use a broadcast join and revert the yields to their scan grouping.
    join_keys = ["economy_id", "maturity"]
    joined = repartition_by_size(yields, *join_keys).join(
        series.hint("shuffle_hash"), join_keys
    )
    return joined.select(*yields.columns, "origin")


def find_missing_series(
    catalog: DataFrame, yields: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the catalog rows of series with no stored observations."""
    stored_series = (
        union_stored_observations(yields, indicators).select(*_SERIES_KEY).distinct()
    )
    return catalog.join(stored_series, _SERIES_KEY, "left_anti")


def compute_reload_differences(
    histories: DataFrame, yields: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Diff valid histories against stored values, returning additions, removals and revisions."""
    # Each history is already a single array, so collect each series' stored rows into a map and
    # compare within the row. Each response body is parsed once and only differences are emitted.
    # Dates and values are shuffled as two arrays: 12 bytes per point, versus 32 for a struct.
    stored = (
        union_stored_observations(yields, indicators)
        .where(isnotnull("obs_value"))
        .groupBy(*_SERIES_KEY)
        .agg(
            collect_list("obs_date").alias("old_dates"),
            collect_list("obs_value").alias("old_values"),
        )
    )
    fetched = histories.where(col("status").isin(*SOUND_STATUSES)).select(
        "series_id",
        *_SERIES_KEY,
        col("points.obs_date").alias("new_dates"),
        col("points.obs_value").alias("new_values"),
    )
    pairs_by_date = map_zip_with(
        map_from_entries(coalesce(arrays_zip("old_dates", "old_values"), array())),
        map_from_arrays("new_dates", "new_values"),
        lambda _, old, new: struct(old.alias("old_value"), new.alias("new_value")),
    )
    old = col("pair.old_value")
    new = col("pair.new_value")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("revised")
    )
    return (
        fetched.join(stored.hint("merge"), _SERIES_KEY, "left")
        .select("series_id", explode(pairs_by_date).alias("obs_date", "pair"))
        .where(~old.eqNullSafe(new))
        .select("series_id", "obs_date", change_type.alias("difference"), "pair.*")
    )


def build_reload_changes(
    differences: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build yield and indicator upserts from the output of ``compute_reload_differences``."""
    changes = differences.withColumnRenamed("new_value", "obs_value").join(
        catalog, "series_id"
    )
    return (
        select_yields(changes).withColumn("deleted", isnull("yield_pct")),
        select_indicators(changes).withColumn("deleted", isnull("obs_value")),
    )


def get_yields_to_append(
    feed: DataFrame, catalog: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the feed's current yields dated after their series' last stored date."""
    last_dates = stored.groupBy("economy_id", "maturity").agg(
        F.max("obs_date").alias("last_date")
    )
    return (
        select_yields(get_current_values(feed, catalog, CURVE))
        .where(isnotnull("yield_pct"))
        .join(last_dates, ["economy_id", "maturity"], "left")
        .where(isnull("last_date") | (col("obs_date") > col("last_date")))
        .select(*stored.columns)
    )


def build_yield_changes(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the upsert for the feed's new, revised and withdrawn yields. Supports streaming."""
    current_yields = select_yields(get_current_values(feed, catalog, CURVE))
    return current_yields.withColumn("deleted", isnull("yield_pct"))


def build_indicator_changes(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the upsert for the feed's new, revised and withdrawn indicator values.

    Most feed rows belong to curve series and are filtered out in the scan stage.
    """
    feed = prefilter_if_broadcastable(
        feed, catalog.where(col("kind") == INDICATOR).select("series_id")
    )
    return get_current_values(feed, catalog, INDICATOR).withColumn(
        "deleted", isnull("obs_value")
    )


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each indicator row of ``after`` as inserted, updated or unchanged since ``before``."""
    keys = ["economy_id", "series_name", "obs_date"]
    old = before.select(*keys, col("obs_value").alias("old_value"))
    action = (
        when(isnull("old_value"), "inserted")
        .when(col("old_value") != col("obs_value"), "updated")
        .otherwise("unchanged")
    )
    return after.join(old, keys, "left").select(
        *keys, "obs_value", action.alias("merge_action")
    )


def compute_change_totals(
    before: DataFrame, after: DataFrame, label_col: str
) -> DataFrame:
    """Summarize ``after`` and count its changes since ``before``, per ``label_col`` and economy.

    Both inputs come from ``union_labelled_tables`` and must have one row per key, as exports do.
    The comparison needs one shuffle and no sort.
    """
    old, new = col("old_value"), col("obs_value")
    old_rows = before.withColumnRenamed("obs_value", "old_value")
    return (
        repartition_by_size(
            old_rows.unionByName(after, allowMissingColumns=True),
            label_col,
            "economy_id",
        )
        .groupBy(label_col, "economy_id", "obs_date", "series_name")
        .agg(F.max(old).alias("old_value"), F.max(new).alias("obs_value"))
        .groupBy(label_col, "economy_id")
        .agg(
            count(new).alias("row_count"),
            F.max(when(new.isNotNull(), col("obs_date"))).alias("last_date"),
            F.sum(new).cast("decimal(20,2)").alias("value_sum"),
            count_if(old.isNull()).alias("added_rows"),
            count_if(old != new).alias("revised_rows"),
            count_if(new.isNull()).alias("removed_rows"),
        )
    )
