"""Coverage summaries and control totals for the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    max_by,
    when,
)

from tenorline.conventions import CURVE, INDICATOR, INDICATOR_TYPE, SPREAD_NAME
from tenorline.functions.aggregates import curve_spread, date_span, count_distinct_days
from tenorline.functions.dates import day_block
from tenorline.functions.documents import make_struct
from tenorline.functions.labels import format_heading


def union_stored_observations(yields: DataFrame, indicators: DataFrame) -> DataFrame:
    """Union yields and indicators in long format, using the catalog's kinds and series names."""
    return union_labelled_tables("kind", {CURVE: yields, INDICATOR: indicators})


def union_labelled_tables(
    label_column: str, tables: dict[str, DataFrame], value_type: str = INDICATOR_TYPE
) -> DataFrame:
    """Union yield, spread and indicator tables in long format, labelled in ``label_column``."""

    def to_long_format(name: str, df: DataFrame) -> DataFrame:
        if "yield_pct" in df.columns:
            series_name = col("maturity")
            value = col("yield_pct")
        elif "spread_10y_2y" in df.columns:
            series_name = lit(SPREAD_NAME)
            value = col("spread_10y_2y")
        else:
            series_name = col("series_name")
            value = col("obs_value")
        return df.select(
            lit(name).alias(label_column),
            "economy_id",
            "obs_date",
            series_name.alias("series_name"),
            value.cast(value_type).alias("obs_value"),
        )

    return reduce(
        DataFrame.union, (to_long_format(name, df) for name, df in tables.items())
    )


def compute_series_coverage(
    catalog: DataFrame, yields: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the stored row count and date range for each configured series."""
    series_keys = ["economy_id", "kind", "series_name"]
    stats = (
        union_stored_observations(yields, indicators)
        .groupBy(*series_keys)
        .agg(*date_span())
    )
    return (
        catalog.join(stats, series_keys, "left")
        .fillna(0, ["row_count"])
        .select("series_id", *series_keys, "row_count", "first_date", "last_date")
    )


def compute_control_totals(
    catalog: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Compute control totals per table and configured economy for load reconciliation."""
    count_columns = ["row_count", "distinct_dates", "negative_rows"]
    totals = (
        union_labelled_tables("table_name", tables)
        .groupBy("economy_id", "table_name", day_block("obs_date"))
        .agg(
            *date_span(),
            count_distinct_days().alias("distinct_dates"),
            count_if(col("obs_value") < 0).alias("negative_rows"),
            F.sum("obs_value").alias("value_sum"),
        )
        .groupBy("economy_id", "table_name")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("value_sum").cast("decimal(20,2)").alias("value_sum"),
        )
    )
    economies = catalog.select("economy_id").distinct()
    return (
        economies.withColumn("table_name", explode(lit(list(tables))))
        .join(totals, ["economy_id", "table_name"], "left")
        .fillna(0, count_columns)
    )


def compute_curve_coverage(yields: DataFrame) -> DataFrame:
    """Return counts and date ranges per economy as ``yields`` and ``inversions`` structs."""

    def build_stats(dates: Column, row_count: Column, latest_spread: Column) -> Column:
        return make_struct(
            row_count=row_count,
            distinct_dates=count(dates),
            first_date=F.min(dates),
            last_date=F.max(dates),
            latest_spread=latest_spread,
        )

    inversion_date = when(col("spread") < 0, col("obs_date"))
    return (
        yields.groupBy("economy_id", "obs_date")
        .agg(count("*").alias("quoted"), curve_spread().alias("spread"))
        .groupBy("economy_id")
        .agg(
            build_stats(col("obs_date"), F.sum("quoted"), lit(None)).alias("yields"),
            build_stats(
                inversion_date, count(inversion_date), max_by("spread", inversion_date)
            ).alias("inversions"),
        )
    )


def build_summary_report(
    catalog: DataFrame, yields: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Report coverage of yields, inversion days and each indicator per configured economy."""
    sections = [
        make_struct(section=lit(n), facts=col(n)) for n in ("yields", "inversions")
    ]
    curve_summary = (
        catalog.select("economy_id")
        .distinct()
        .join(compute_curve_coverage(yields), "economy_id", "left")
        .select("economy_id", inline(array(*sections)))
        .select("economy_id", "section", col("section").alias("subject"), "facts.*")
    )
    series_keys = ["economy_id", "series_name"]
    indicator_summary = (
        catalog.where(col("kind") == INDICATOR)
        .join(indicators.groupBy(*series_keys).agg(*date_span()), series_keys, "left")
        .withColumnsRenamed({"kind": "section", "series_name": "subject"})
        .withColumn("distinct_dates", col("row_count"))
    )
    return (
        curve_summary.unionByName(indicator_summary, allowMissingColumns=True)
        .fillna(0, ["row_count", "distinct_dates"])
        .select(
            "economy_id",
            "section",
            "subject",
            format_heading(col("subject")).alias("heading"),
            "row_count",
            "distinct_dates",
            "first_date",
            "last_date",
            "latest_spread",
        )
    )


def compute_summary_totals(summary: DataFrame) -> DataFrame:
    """Aggregate ``build_summary_report`` output across economies into one row per section."""
    return (
        summary.groupBy("section")
        .agg(
            expr(
                "count(DISTINCT economy_id) FILTER (WHERE row_count > 0) AS economies"
            ),
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .orderBy(desc("section"))
    )
