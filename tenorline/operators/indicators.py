"""Economic indicator analytics, including comparisons with yields and spreads."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    day,
    explode,
    flatten,
    get,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    month,
    sequence,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from tenorline.conventions import (
    HISTORY_START,
    INDICATOR,
    INFLATION,
    POLICY_RATE,
    UNEMPLOYMENT,
)
from tenorline.functions.aggregates import collect_sorted_records
from tenorline.functions.dates import month_number
from tenorline.functions.numbers import parse_decimal, percent_change
from tenorline.operators.selection import filter_date_range
from tenorline.operators.spreads import get_first_spread_per_month


def collect_histories(indicators: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collect each configured indicator's dates and values into two arrays, sorted by date.

    Both arrays are empty if the indicator has no observations.
    """
    series_keys = ["economy_id", "series_name"]
    histories = indicators.groupBy(*series_keys).agg(
        collect_sorted_records("obs_date", "obs_value").alias("rows")
    )
    rows = coalesce("rows", array())
    return (
        catalog.where(col("kind") == INDICATOR)
        .join(histories.hint("merge"), series_keys, "left")
        .select(
            *series_keys,
            rows["obs_date"].cast("array<string>").alias("date_texts"),
            rows["obs_value"].cast("array<double>").alias("obs_values"),
        )
    )


def compute_year_over_year(
    price_levels: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Return each index level from ``start`` onward with its year-over-year percent change.

    The base level is looked up by date rather than row offset, so missing months do not shift it.
    """
    group_keys = ["economy_id", "basket", "obs_date"]
    level = parse_decimal(col("value_text"), "decimal(18,6)")
    levels = price_levels.groupBy(*group_keys).agg(F.max(level).alias("index_level"))
    # The sort key allots 31 days to every month, so a one-year offset is always 372.
    day_window = Window.partitionBy("economy_id", "basket").orderBy(
        month_number("obs_date") * 31 + day("obs_date")
    )
    same_day_base, previous_day_base = (
        F.max("index_level").over(day_window.rangeBetween(-offset, -offset))
        for offset in (372, 373)
    )
    is_leap_day = (month("obs_date") == 2) & (day("obs_date") == 29)
    with_base = levels.withColumn(
        "base", when(is_leap_day, previous_day_base).otherwise(same_day_base)
    )
    yoy_change = percent_change(col("index_level"), col("base"))
    return filter_date_range(with_base, start).select(
        *group_keys, "index_level", yoy_change.alias("yoy_pct")
    )


def reconcile_inflation(price_levels: DataFrame, indicators: DataFrame) -> DataFrame:
    """Reconcile each basket's computed year-over-year change with the stored inflation rate.

    The provider computes inflation itself. A basket that matches within 0.01 percentage points
    validates the stored values and identifies the index they are based on.
    """
    stored_inflation = indicators.where(col("series_name") == INFLATION)
    abs_diff = F.abs(col("yoy_pct") - col("obs_value"))
    return (
        compute_year_over_year(price_levels)
        .join(stored_inflation, ["economy_id", "obs_date"])
        .groupBy("economy_id", "basket")
        .agg(
            count(abs_diff).alias("compared"),
            count_if(abs_diff <= Decimal("0.01")).alias("agreeing"),
            F.max(abs_diff).alias("largest_gap"),
        )
        .where(col("compared") > 0)
    )


def compute_sahm_signal(
    indicators: DataFrame, threshold: Decimal = Decimal("0.50")
) -> DataFrame:
    """Apply the Sahm rule: compare three-month mean unemployment with its prior 12-month low.

    ``rise`` is the difference in percentage points. A month is included if it and the previous
    two have readings, and at least one of the previous 12 months also has a three-month mean.
    """
    month_window = Window.partitionBy("economy_id").orderBy(month_number("month_start"))
    three_month_window = month_window.rangeBetween(-2, 0)
    prior_year_window = month_window.rangeBetween(-12, -1)
    # Use three-month sums instead of means to keep the comparison exact.
    rolling_sum = when(
        count("*").over(three_month_window) == 3,
        F.sum("reading").over(three_month_window),
    )
    return (
        indicators.where(col("series_name") == UNEMPLOYMENT)
        .repartition("economy_id")
        .groupBy("economy_id", trunc("obs_date", "month").alias("month_start"))
        .agg(min_by("obs_value", "obs_date").alias("reading"))
        .withColumn("total", rolling_sum)
        .withColumn("excess", col("total") - F.min("total").over(prior_year_window))
        .where(isnotnull("excess"))
        .select(
            "economy_id",
            "month_start",
            (col("total").cast("double") / 3).alias("three_month_mean"),
            (col("excess").cast("double") / 3).alias("rise"),
            (col("excess") >= 3 * threshold).alias("signal"),
        )
    )


def trend_panel(
    indicators: DataFrame,
    spreads: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return each month's first policy rate, inflation, unemployment and spread in a date range."""
    indicator_names = (POLICY_RATE, INFLATION, UNEMPLOYMENT)
    earliest_values = [
        min_by("obs_value", when(col("series_name") == name, col("obs_date"))).alias(
            name
        )
        for name in indicator_names
    ]
    return (
        filter_date_range(indicators, start, end)
        .where(col("series_name").isin(*indicator_names))
        .groupBy("economy_id", trunc("obs_date", "month").alias("month_start"))
        .agg(*earliest_values)
        .join(
            get_first_spread_per_month(filter_date_range(spreads, start, end)),
            ["economy_id", "month_start"],
            "full",
        )
    )


def compute_real_yields(
    yields: DataFrame, indicators: DataFrame, max_age_days: int = 92
) -> DataFrame:
    """Compute each yield's excess over inflation and over the policy rate, as of its date."""
    enriched = yields.withColumn("month_no", month_number("obs_date"))
    for name in (INFLATION, POLICY_RATE):
        reading = col(name)
        join_condition = (
            (col("economy_id") == reading["economy_id"])
            & (col("month_no") == reading["month_no"])
            & col("obs_date").between(reading["obs_date"], reading["current_until"])
        )
        enriched = enriched.join(
            _explode_by_valid_month(indicators, name, max_age_days),
            join_condition,
            "left",
        )
    return enriched.select(
        "economy_id",
        "obs_date",
        "maturity",
        "yield_pct",
        col(INFLATION)["obs_date"].alias("cpi_date"),
        (col("yield_pct") - col(INFLATION)["obs_value"]).alias("real_yield"),
        (col("yield_pct") - col(POLICY_RATE)["obs_value"]).alias("over_policy"),
    )


def _explode_by_valid_month(
    indicators: DataFrame, series_name: str, max_age_days: int
) -> DataFrame:
    """Explode an indicator's observations into one struct per month of their validity interval."""
    date_window = Window.partitionBy("economy_id").orderBy("obs_date")
    next_obs_date = lead("obs_date").over(date_window)
    valid_until = least(date_sub(next_obs_date, 1), date_add("obs_date", max_age_days))
    valid_months = sequence(month_number("obs_date"), month_number("current_until"))
    return (
        indicators.where(col("series_name") == series_name)
        .select(
            "economy_id", "obs_date", "obs_value", valid_until.alias("current_until")
        )
        .withColumn("month_no", explode(valid_months))
        .select(struct("*").alias(series_name))
    )


def compute_lagged_correlations(
    spreads: DataFrame,
    indicators: DataFrame,
    max_lag_months: int = 24,
    min_pairs: int = 12,
) -> DataFrame:
    """Correlate monthly spreads with each indicator 0 to ``max_lag_months`` months later.

    Each economy's spreads are collected into one array indexed by month. Indicator readings look
    up their lagged spreads in that array, which avoids shuffling a row per lag.
    """
    monthly_spreads = get_first_spread_per_month(spreads).withColumn(
        "month_no", month_number("month_start")
    )
    next_month_no = lead("month_no").over(
        Window.partitionBy("economy_id").orderBy("month_no")
    )
    padding = array_repeat(
        lit(None), coalesce(next_month_no - col("month_no") - 1, lit(0))
    )
    spread_arrays = (
        monthly_spreads.withColumn(
            "slots", concat(array(col("spread").cast("double")), padding)
        )
        .groupBy("economy_id")
        .agg(
            F.min("month_no").alias("first_month_no"),
            flatten(collect_sorted_records("month_no", "slots")["slots"]).alias(
                "timeline"
            ),
        )
    )
    readings = indicators.groupBy(
        "economy_id", "series_name", month_number("obs_date").alias("month_no")
    ).agg(min_by("obs_value", "obs_date").cast("double").alias("reading"))
    spread_index = col("month_no") - col("lag_months") - col("first_month_no")
    stddev_product = stddev_pop("spread") * stddev_pop("reading")
    correlation = try_divide(covar_pop("spread", "reading"), stddev_product)
    both_vary = (F.min("spread") < F.max("spread")) & (
        F.min("reading") < F.max("reading")
    )
    return (
        readings.join(spread_arrays.hint("merge"), "economy_id")
        .withColumn("lag_months", explode(sequence(lit(0), lit(max_lag_months))))
        .withColumn("spread", get("timeline", spread_index))
        .where(isnotnull("spread"))
        .groupBy("economy_id", "series_name", "lag_months")
        .agg(
            count("*").alias("pairs"),
            when(both_vary, correlation).alias("correlation"),
        )
        .where(col("pairs") >= min_pairs)
    )
