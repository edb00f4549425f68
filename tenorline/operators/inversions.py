"""Yield curve inversion analysis: inverted days, periods and related economic outcomes.

A spread is inverted if it is strictly below zero. Runs count consecutive observations, not
calendar days, so weekends and gaps in the data never end a run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    year,
)

from tenorline.conventions import (
    INFLATION,
    POLICY_RATE,
    SPREAD_TYPE,
    STANDARD_TENORS,
    UNEMPLOYMENT,
    Tenor,
)
from tenorline.functions.numbers import as_percent, to_basis_points
from tenorline.operators.curves import get_curves_with_maturities, yield_column
from tenorline.operators.joins import join_as_of
from tenorline.operators.spreads import get_first_spread_per_month

# Maximum number of days after an inversion for a downturn to count as signalled by it.
SIGNAL_DAYS = 730


def _is_inverted() -> Column:
    return col("spread") < 0


def _label_inverted_runs(spreads: DataFrame) -> DataFrame:
    """Return inverted spreads with a ``run_id``, the running count of non-inverted spreads."""
    date_window = Window.partitionBy("economy_id").orderBy("obs_date")
    return spreads.withColumns(
        {
            "run_id": count_if(~_is_inverted()).over(date_window),
            "is_newest": lead("obs_date").over(date_window).isNull(),
        }
    ).where(_is_inverted())


def inverted_days(spreads: DataFrame) -> DataFrame:
    """Return every inverted spread, with its 1-based position in its run as ``streak``."""
    run_window = Window.partitionBy("economy_id", "run_id").orderBy("obs_date")
    streak = row_number().over(run_window).cast("bigint").alias("streak")
    return _label_inverted_runs(spreads).select(
        "economy_id", "obs_date", "spread", streak
    )


def get_latest_inversions(spreads: DataFrame) -> DataFrame:
    """Return the latest inverted spread and inverted day count per economy with an inversion."""
    return (
        spreads.where(_is_inverted())
        .groupBy("economy_id")
        .agg(
            F.max("obs_date").alias("obs_date"),
            max_by("spread", "obs_date").alias("spread"),
            count("*").alias("inverted_days"),
        )
    )


def find_inversion_periods(spreads: DataFrame, min_days: int = 1) -> DataFrame:
    """Return the dates, length and trough of each run of at least ``min_days`` inverted spreads."""
    trough = F.min(struct("spread", "obs_date"))
    return (
        _label_inverted_runs(spreads)
        .groupBy("economy_id", "run_id")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.max("obs_date").alias("end_date"),
            count("*").alias("inverted_days"),
            trough["spread"].alias("trough"),
            trough["obs_date"].alias("trough_date"),
            bool_or("is_newest").alias("ongoing"),
        )
        .where(col("inverted_days") >= min_days)
        .drop("run_id")
    )


def get_current_state(spreads: DataFrame) -> DataFrame:
    """Return each economy's latest spread, its inversion state and the date that state began."""
    economy_window = Window.partitionBy("economy_id")
    obs_date = col("obs_date")
    latest_spread = max_by("spread", "obs_date")
    last_inverted = col("last_inverted_date")
    last_non_inverted = col("last_upright_date")
    previous_state_end = when(_is_inverted(), last_non_inverted).otherwise(
        last_inverted
    )
    return (
        spreads.withColumns(
            {
                "last_inverted_date": F.max(when(_is_inverted(), obs_date)).over(
                    economy_window
                ),
                "last_upright_date": F.max(when(~_is_inverted(), obs_date)).over(
                    economy_window
                ),
            }
        )
        .where(previous_state_end.isNull() | (obs_date > previous_state_end))
        .groupBy("economy_id")
        .agg(
            F.max(obs_date).alias("obs_date"),
            latest_spread.alias("spread"),
            (latest_spread < 0).alias("inverted"),
            F.min(obs_date).alias("since_date"),
            count("*").alias("run_rows"),
            F.max(last_inverted).alias("last_inverted_date"),
        )
    )


def detect_state_changes(spreads: DataFrame) -> DataFrame:
    """Emit an "inverted" or "recovered" alert at each state change. Curves start non-inverted."""
    date_window = Window.partitionBy("economy_id").orderBy("obs_date")
    alert = when(_is_inverted(), "inverted").otherwise("recovered")
    return (
        spreads.withColumn(
            "was_inverted", lag(_is_inverted(), 1, False).over(date_window)
        )
        .where(_is_inverted() != col("was_inverted"))
        .select("economy_id", "obs_date", alert.alias("alert"), "spread")
    )


def update_state_changes(
    alerts: DataFrame, spreads: DataFrame, changed_dates: DataFrame
) -> DataFrame:
    """Incrementally update the output of ``detect_state_changes`` for ``changed_dates``.

    Only ``spreads`` from each economy's earliest changed date onward are needed. Earlier alerts
    remain valid and provide the starting state.
    """
    earliest_changes = changed_dates.groupBy("economy_id").agg(
        F.min("obs_date").alias("since")
    )
    is_affected = (col("obs_date") >= col("since")).eqNullSafe(True)
    unaffected_alerts = (
        alerts.join(earliest_changes, "economy_id", "left")
        .where(~is_affected)
        .drop("alert")
    )
    return detect_state_changes(
        unaffected_alerts.unionByName(
            spreads.join(earliest_changes, "economy_id").where(is_affected)
        )
    )


def enrich_periods_with_indicators(
    spreads: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Enrich each period with indicators as of its start and the subsequent unemployment peak."""
    indicator_names = (POLICY_RATE, INFLATION, UNEMPLOYMENT)
    readings = indicators.where(col("series_name").isin(*indicator_names)).select(
        "economy_id",
        "obs_date",
        *(
            when(col("series_name") == name, col("obs_value")).alias(name)
            for name in indicator_names
        ),
    )
    periods = find_inversion_periods(spreads).select(
        "economy_id", "start_date", "end_date", "trough"
    )
    enriched = join_as_of(periods, readings, ["economy_id"], "start_date", "obs_date")

    # Include the year in the join key to avoid joining each period to its economy's full history.
    horizon_end = date_add("end_date", SIGNAL_DAYS)
    years = explode(sequence(year("start_date"), year(horizon_end)))
    unemployment = indicators.where(col("series_name") == UNEMPLOYMENT).select(
        "economy_id", year("obs_date").alias("year"), "obs_date", "obs_value"
    )
    in_horizon = (col("obs_date") > col("start_date")) & (
        col("obs_date") <= horizon_end
    )
    peak = F.min(when(in_horizon, struct(-col("obs_value"), "obs_date", "obs_value")))
    return (
        enriched.withColumn("year", years)
        .join(unemployment, ["economy_id", "year"], "left")
        .groupBy(*enriched.columns)
        .agg(
            peak["obs_value"].alias("peak_unemployment"),
            peak["obs_date"].alias("peak_date"),
        )
    )


def compute_lead_times(spreads: DataFrame, recessions: DataFrame) -> DataFrame:
    """Find each inversion period's next recession and whether it began within ``SIGNAL_DAYS``."""
    start_window = Window.partitionBy("economy_id").orderBy("start_date")
    recession_ranges = (
        recessions.groupBy("economy_id", "start_date")
        .agg(F.max(coalesce("end_date", lit(date.max))).alias("end_date"))
        .select(
            "economy_id",
            "start_date",
            F.max("end_date").over(start_window).alias("lasts_until"),
        )
    )
    recession_starts = recession_ranges.drop("lasts_until").withColumn(
        "next_recession", col("start_date")
    )
    periods = find_inversion_periods(spreads).select(
        "economy_id", col("start_date").alias("inversion_start"), "inverted_days"
    )
    join_args = (["economy_id"], "inversion_start", "start_date")
    joined = join_as_of(
        join_as_of(periods, recession_ranges, *join_args),
        recession_starts,
        *join_args,
        look_ahead=True,
    )
    lead_days = datediff("next_recession", "inversion_start")
    outcome = (
        when(col("inversion_start") <= col("lasts_until"), "in_recession")
        .when(lead_days <= SIGNAL_DAYS, "followed")
        .otherwise("not_followed")
    )
    return joined.select(
        *periods.columns,
        "next_recession",
        lead_days.alias("lead_days"),
        outcome.alias("verdict"),
    )


def find_recession_warnings(spreads: DataFrame, recessions: DataFrame) -> DataFrame:
    """Check whether the economy's curve was inverted in the two years before each recession.

    ``compute_lead_times`` measures the signal's false positives; this measures false negatives.
    """
    recession_start = col("recession_start")
    lookback_start = date_sub(recession_start, SIGNAL_DAYS)
    lookback_spread = when(
        datediff(recession_start, "obs_date").between(1, SIGNAL_DAYS), col("spread")
    )
    first_warning = F.min(when(lookback_spread < 0, col("obs_date")))
    outcome = when(F.min(lookback_spread) < 0, "warned").when(
        count(lookback_spread) > 0, "missed"
    )
    return (
        recessions.select("economy_id", col("start_date").alias("recession_start"))
        .distinct()
        .withColumn(
            "year", explode(sequence(year(lookback_start), year(recession_start)))
        )
        .join(
            spreads.withColumn("year", year("obs_date")), ["economy_id", "year"], "left"
        )
        .groupBy("economy_id", recession_start)
        .agg(
            count_if(lookback_spread < 0).alias("inverted_days"),
            first_warning.alias("first_warning"),
            datediff(recession_start, first_warning).alias("warning_days"),
            outcome.otherwise("unobserved").alias("verdict"),
        )
    )


def compute_inversion_breadth(spreads: DataFrame) -> DataFrame:
    """Compute the number of inverted economies and the median and minimum spread per month."""
    # Pre-aggregate by spread so that each month has only one row per distinct value.
    histogram = (
        get_first_spread_per_month(spreads)
        .groupBy("month_start", "spread")
        .agg(count("*").alias("n"), F.min("economy_id").alias("economy_id"))
    )
    median_bp = percentile(to_basis_points(col("spread")), 0.5, col("n")).cast(
        "decimal(8,1)"
    )
    return histogram.groupBy("month_start").agg(
        F.sum("n").alias("economies"),
        F.sum(when(_is_inverted(), col("n")).otherwise(0)).alias("inverted_economies"),
        (median_bp / 100).cast("decimal(8,3)").alias("median_spread"),
        F.min("spread").alias("lowest_spread"),
        min_by("economy_id", "spread").alias("lowest_economy_id"),
    )


def summarize_tenor_pairs(
    yields: DataFrame, tenors: Sequence[Tenor] = STANDARD_TENORS
) -> DataFrame:
    """Compute inverted days and min/max spreads per economy, year and standard maturity pair.

    Each curve is pivoted once, then each of its points is compared with the pivoted columns.
    Pairs are exploded into rows only after aggregating by year.
    """
    maturities = [tenor.maturity for tenor in tenors]
    yields_by_year = yields.withColumns(
        {"obs_year": year("obs_date"), "yield_pct": to_basis_points(col("yield_pct"))}
    ).repartition("economy_id", "obs_year")
    short_yields = array(*map(yield_column, maturities[:-1]))

    def build_spread_stats(long_maturity: str) -> Column:
        spread = f"`{yield_column(long_maturity)}` - short_yield"
        return expr(
            f"struct(count({spread}) AS quoted_days, count_if({spread} < 0) AS inverted_days,"
            f" min({spread}) AS lowest, max({spread}) AS highest)"
        )

    return (
        get_curves_with_maturities(yields_by_year, maturities, at_least=2)
        .select("*", posexplode(short_yields).alias("short_rank", "short_yield"))
        .where(isnotnull("short_yield"))
        .groupBy("economy_id", "obs_year", "short_rank")
        .agg(array(*map(build_spread_stats, maturities)).alias("pairs"))
        .select("*", posexplode("pairs").alias("long_rank", "pair"))
        .where((col("long_rank") > col("short_rank")) & (col("pair.quoted_days") > 0))
        .select(
            "economy_id",
            "obs_year",
            get(lit(maturities), "short_rank").alias("short_maturity"),
            get(lit(maturities), "long_rank").alias("long_maturity"),
            "pair.quoted_days",
            "pair.inverted_days",
            as_percent(col("pair.lowest"), SPREAD_TYPE).alias("lowest_spread"),
            as_percent(col("pair.highest"), SPREAD_TYPE).alias("highest_spread"),
        )
    )
