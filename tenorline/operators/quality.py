"""Data quality checks for gaps and outliers in the stored yields."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    dense_rank,
    lag,
    lead,
    sort_array,
)

from tenorline.operators.evaluation import repartition_by_size


def gaps(yields: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between consecutive quotes of each maturity."""
    economy_window = Window.partitionBy("economy_id")
    day_window = economy_window.orderBy("day_no")
    series_window = Window.partitionBy("economy_id", "maturity").orderBy("day_no")
    day_no = dense_rank().over(economy_window.orderBy("obs_date")).cast("bigint")
    return (
        repartition_by_size(yields, "economy_id")
        .withColumn("day_no", day_no)
        .withColumns(
            {
                "day_before": F.max("obs_date").over(day_window.rangeBetween(-1, -1)),
                "day_after": F.max("obs_date").over(day_window.rangeBetween(1, 1)),
            }
        )
        .select(
            "economy_id",
            "maturity",
            lag("day_after").over(series_window).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_no") - lag("day_no").over(series_window) - 1).alias(
                "missing_days"
            ),
            lag("yield_pct").over(series_window).alias("yield_before"),
            col("yield_pct").alias("yield_after"),
        )
        .where(col("missing_days") > 0)
    )


def detect_spikes(
    yields: DataFrame, min_deviation: Decimal = Decimal("0.50"), max_span_days: int = 31
) -> DataFrame:
    """Find yields at least ``min_deviation`` away from their centred five-row rolling median.

    Windows spanning more than ``max_span_days`` are skipped as too sparse to be reliable.
    """
    series_window = Window.partitionBy("economy_id", "maturity").orderBy("obs_date")
    window_values = array(
        *(lag("yield_pct", offset).over(series_window) for offset in range(-2, 3))
    )
    span_days = datediff(
        lead("obs_date", 2).over(series_window), lag("obs_date", 2).over(series_window)
    )
    return (
        yields.withColumns(
            {"local_median": sort_array(window_values)[2], "span": span_days}
        )
        .withColumn("deviation", col("yield_pct") - col("local_median"))
        .where((col("span") <= max_span_days) & (F.abs("deviation") >= min_deviation))
        .select(
            "economy_id",
            "maturity",
            "obs_date",
            "yield_pct",
            "local_median",
            "deviation",
        )
    )
