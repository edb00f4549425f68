"""Queries for the 10Y-2Y spread and yield curve inversions."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators import inversions, moves, spreads
from tenorline.operators.spreads import compute_term_spreads
from tenorline.queries import shared_sql as sql
from tenorline.sources.inputs import Inputs


def spread_history(spark: SparkSession, source: str) -> DataFrame:
    """Return all spreads as export records, numbered in date order within each economy."""
    return spreads.build_export_records(
        compute_term_spreads(Inputs(spark, source).yields)
    )


SPREAD_HISTORY_SQL = f"""
WITH {sql.SPREADS_CTE}
SELECT economy_id, row_number() OVER (PARTITION BY economy_id ORDER BY obs_date) AS list_no,
       obs_date::VARCHAR AS date_text, spread::DOUBLE AS spread
FROM spreads
"""


def tiered_spread_sample(spark: SparkSession, source: str) -> DataFrame:
    """Downsample spreads for charts: weekly for the last five years, monthly before that."""
    return spreads.downsample_by_age(compute_term_spreads(Inputs(spark, source).yields))


TIERED_SPREAD_SAMPLE_SQL = f"""
WITH {sql.SPREADS_CTE},
tiered AS (
    SELECT *, obs_date > max(obs_date) OVER (PARTITION BY economy_id) - INTERVAL 5 YEAR AS recent
    FROM spreads)
SELECT economy_id, if(recent, 'weekly', 'monthly') AS tier,
       date_trunc(if(recent, 'week', 'month'), obs_date)::DATE AS bucket_start, obs_date, spread
FROM tiered QUALIFY obs_date = min(obs_date) OVER (PARTITION BY economy_id, tier, bucket_start)
"""


def simplify_spread_chart(spark: SparkSession, source: str) -> DataFrame:
    """Simplify each economy's spread series to a polyline within 0.05 of every observation."""
    return spreads.simplify(compute_term_spreads(Inputs(spark, source).yields))


def spread_percentile_history(spark: SparkSession, source: str) -> DataFrame:
    """Compute each spread's percentile over an expanding window of its economy's history."""
    return spreads.compute_expanding_percentiles(
        compute_term_spreads(Inputs(spark, source).yields)
    )


SPREAD_PERCENTILE_HISTORY_SQL = f"""
WITH {sql.SPREADS_CTE}
SELECT s.economy_id, s.obs_date, s.spread, count(*) AS history_rows,
       100 * count(*) FILTER (h.spread <= s.spread) / count(*) AS percentile_pct
FROM spreads s JOIN spreads h ON h.economy_id = s.economy_id AND h.obs_date <= s.obs_date
GROUP BY ALL
"""


def curve_move_types(spark: SparkSession, source: str) -> DataFrame:
    """Classify each monthly curve move as a bull or bear steepening or flattening."""
    return moves.classify_monthly_curve_moves(Inputs(spark, source).yields)


CURVE_MOVE_TYPES_SQL = """
WITH closes AS (
    SELECT economy_id, date_trunc('month', obs_date)::DATE AS month_start,
           s.yield_pct AS short_leg, l.yield_pct AS long_leg
    FROM stored_yields l JOIN stored_yields s USING (economy_id, obs_date)
    WHERE l.maturity = '10Y' AND s.maturity = '2Y'
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY economy_id, month_start))
SELECT c.economy_id, c.month_start, (c.short_leg - p.short_leg)::DECIMAL(7,2) AS short_change,
       (c.long_leg - p.long_leg)::DECIMAL(7,2) AS long_change,
       ['bull', 'neutral', 'bear'][2 + sign(long_change + short_change)] AS direction,
       ['flattening', 'parallel', 'steepening'][2 + sign(long_change - short_change)] AS shape
FROM closes c JOIN closes p
  ON p.economy_id = c.economy_id AND p.month_start = c.month_start - INTERVAL 1 MONTH
"""


def inversion_days(spark: SparkSession, source: str) -> DataFrame:
    """Return every day on which a curve was inverted, with the running streak length."""
    return inversions.inverted_days(compute_term_spreads(Inputs(spark, source).yields))


INVERSION_DAYS_SQL = f"""
WITH {sql.RUNS_CTE}
SELECT economy_id, obs_date, spread,
       row_number() OVER (PARTITION BY economy_id, run ORDER BY obs_date) AS streak
FROM runs WHERE inverted
"""


def latest_inversion(spark: SparkSession, source: str) -> DataFrame:
    """Return each economy's latest inverted day and its total count of inverted days."""
    return inversions.get_latest_inversions(
        compute_term_spreads(Inputs(spark, source).yields)
    )


LATEST_INVERSION_SQL = f"""
WITH {sql.SPREADS_CTE}
SELECT *, count(*) OVER (PARTITION BY economy_id) AS inverted_days FROM spreads WHERE spread < 0
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY economy_id)
"""


def inversion_warnings(spark: SparkSession, source: str) -> DataFrame:
    """Return each economy's current inversion state and the date that state began."""
    return inversions.get_current_state(
        compute_term_spreads(Inputs(spark, source).yields)
    )


INVERSION_WARNINGS_SQL = f"""
WITH {sql.RUNS_CTE}
SELECT economy_id, obs_date, spread, inverted, min(obs_date) OVER own_run AS since_date,
       count(*) OVER own_run AS run_rows,
       max(obs_date) FILTER (inverted) OVER (PARTITION BY economy_id) AS last_inverted_date
FROM runs WINDOW own_run AS (PARTITION BY economy_id, inverted, run)
QUALIFY obs_date = newest_date
"""


def inversion_periods(spark: SparkSession, source: str) -> DataFrame:
    """Every period of inversion, with its length and depth."""
    return inversions.find_inversion_periods(
        compute_term_spreads(Inputs(spark, source).yields)
    )


INVERSION_PERIODS_SQL = f"WITH {sql.PERIODS_CTE} SELECT * FROM periods"


def inversion_period_context(spark: SparkSession, source: str) -> DataFrame:
    """Enrich inversion periods with indicators as of their start and later peak unemployment."""
    inputs = Inputs(spark, source)
    return inversions.enrich_periods_with_indicators(
        compute_term_spreads(inputs.yields), inputs.indicators
    )


INVERSION_PERIOD_CONTEXT_SQL = f"""
WITH {sql.PERIODS_CTE},
paired AS (
    SELECT *, if(obs_date <= start_date, series_name, NULL) AS known,
           series_name = 'unemployment' AND obs_date > start_date
               AND obs_date <= end_date + 730 AS watched
    FROM periods LEFT JOIN stored_indicators USING (economy_id))
SELECT economy_id, start_date, end_date, trough,
       arg_max(obs_value, obs_date) FILTER (known = 'fed_funds') AS fed_funds,
       arg_max(obs_value, obs_date) FILTER (known = 'cpi_yoy') AS cpi_yoy,
       arg_max(obs_value, obs_date) FILTER (known = 'unemployment') AS unemployment,
       max(obs_value) FILTER (watched) AS peak_unemployment,
       first(obs_date ORDER BY obs_value DESC, obs_date) FILTER (watched) AS peak_date
FROM paired GROUP BY ALL
"""


def inversion_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Report whether a recession followed each inversion period, with the lead time."""
    inputs = Inputs(spark, source)
    return inversions.compute_lead_times(
        compute_term_spreads(inputs.yields), inputs.recessions
    )


INVERSION_LEAD_TIMES_SQL = f"""
WITH {sql.PERIODS_CTE}
SELECT economy_id, p.start_date AS inversion_start, inverted_days,
       min(r.start_date) FILTER (r.start_date > p.start_date) AS next_recession,
       (next_recession - p.start_date)::INTEGER AS lead_days,
       CASE WHEN bool_or(p.start_date BETWEEN r.start_date AND coalesce(r.end_date, p.start_date))
            THEN 'in_recession' WHEN lead_days <= 730 THEN 'followed' ELSE 'not_followed'
       END AS verdict
FROM periods p LEFT JOIN recessions r USING (economy_id)
GROUP BY economy_id, p.start_date, inverted_days
"""


def recession_warnings(spark: SparkSession, source: str) -> DataFrame:
    """Report whether an inversion preceded each recession, with the lead time."""
    inputs = Inputs(spark, source)
    return inversions.find_recession_warnings(
        compute_term_spreads(inputs.yields), inputs.recessions
    )


RECESSION_WARNINGS_SQL = f"""
WITH {sql.SPREADS_CTE}
SELECT r.economy_id, start_date AS recession_start, count(*) FILTER (spread < 0) AS inverted_days,
       min(obs_date) FILTER (spread < 0) AS first_warning,
       (start_date - first_warning)::INTEGER AS warning_days,
       CASE WHEN inverted_days > 0 THEN 'warned' WHEN count(spread) > 0 THEN 'missed'
            ELSE 'unobserved' END AS verdict
FROM (SELECT DISTINCT economy_id, start_date FROM recessions) r LEFT JOIN spreads s
  ON s.economy_id = r.economy_id AND obs_date BETWEEN start_date - 730 AND start_date - 1
GROUP BY r.economy_id, start_date
"""


def inversion_breadth(spark: SparkSession, source: str) -> DataFrame:
    """Count inverted economies per month and identify the one with the lowest spread."""
    return inversions.compute_inversion_breadth(
        compute_term_spreads(Inputs(spark, source).yields)
    )


INVERSION_BREADTH_SQL = f"""
WITH {sql.SPREADS_CTE},
readings AS (
    SELECT economy_id, date_trunc('month', obs_date)::DATE AS month_start,
           arg_min(spread, obs_date) AS spread
    FROM spreads GROUP BY ALL)
SELECT month_start, count(*) AS economies, count(*) FILTER (spread < 0) AS inverted_economies,
       (median((spread * 1000)::BIGINT)::BIGINT * 0.001)::DECIMAL(8,3) AS median_spread,
       min(spread) AS lowest_spread,
       first(economy_id ORDER BY spread, economy_id) AS lowest_economy_id
FROM readings GROUP BY month_start
"""


def tenor_pair_inversions(spark: SparkSession, source: str) -> DataFrame:
    """Compute yearly inverted days and min/max spreads for each pair of standard maturities."""
    inputs = Inputs(spark, source)
    return inversions.summarize_tenor_pairs(inputs.yields, inputs.tenors)


TENOR_PAIR_INVERSIONS_SQL = """
WITH ranked AS (SELECT * FROM stored_yields JOIN tenors USING (maturity))
SELECT economy_id, year(obs_date)::INTEGER AS obs_year, s.maturity AS short_maturity,
       l.maturity AS long_maturity, count(*) AS quoted_days,
       count(*) FILTER (l.yield_pct < s.yield_pct) AS inverted_days,
       min(l.yield_pct - s.yield_pct)::DECIMAL(7,2) AS lowest_spread,
       max(l.yield_pct - s.yield_pct)::DECIMAL(7,2) AS highest_spread
FROM ranked s JOIN ranked l USING (economy_id, obs_date)
WHERE s.tenor_rank < l.tenor_rank GROUP BY ALL
"""
