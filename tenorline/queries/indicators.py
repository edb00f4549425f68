"""Queries on economic indicators and their relationship to yields."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators import indicators
from tenorline.operators.ranges import compute_horizon_ranges
from tenorline.operators.spreads import compute_term_spreads
from tenorline.queries import shared_sql as sql
from tenorline.sources.inputs import Inputs
from tenorline.sources.tables import INDICATORS, YIELDS


def indicator_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each configured indicator's full history as date and value arrays, sorted by date."""
    inputs = Inputs(spark, source)
    return indicators.collect_histories(inputs.indicators, inputs.catalog)


INDICATOR_HISTORY_SQL = """
SELECT economy_id, series_name,
       coalesce(list(obs_date::VARCHAR ORDER BY obs_date) FILTER (obs_date IS NOT NULL), [])
           AS date_texts,
       coalesce(list(obs_value::DOUBLE ORDER BY obs_date) FILTER (obs_date IS NOT NULL), [])
           AS obs_values
FROM series_catalog LEFT JOIN stored_indicators USING (economy_id, series_name)
WHERE kind = 'indicator' GROUP BY economy_id, series_name
"""


def indicator_range_table(spark: SparkSession, source: str) -> DataFrame:
    """Return each indicator's low and high over its trailing 52 weeks and 2, 5, 10 and 50 years."""
    ranges = compute_horizon_ranges(
        Inputs(spark, source).indicators, ["economy_id", "series_name"]
    )
    return ranges.drop("latest_value", "percentile_pct")


INDICATOR_RANGE_TABLE_SQL = f"""
WITH {sql.build_horizon_cte("stored_indicators", "economy_id, series_name")}
SELECT economy_id, series_name, horizon, anchor_date, count(*) AS row_count,
       min(obs_value) AS low, max(obs_value) AS high,
       first(obs_date ORDER BY obs_value, obs_date DESC) AS low_date,
       first(obs_date ORDER BY obs_value DESC, obs_date DESC) AS high_date
FROM covered GROUP BY ALL
"""


def indicator_percentile_context(spark: SparkSession, source: str) -> DataFrame:
    """Return the percentile rank of each indicator's latest value over five lookback horizons."""
    ranges = compute_horizon_ranges(
        Inputs(spark, source).indicators, ["economy_id", "series_name"]
    )
    return ranges.drop("low", "high", "low_date", "high_date")


INDICATOR_PERCENTILE_CONTEXT_SQL = f"""
WITH {sql.build_horizon_cte("stored_indicators", "economy_id, series_name")}
SELECT economy_id, series_name, horizon, anchor_date, latest_value, count(*) AS row_count,
       100 * count(*) FILTER (obs_value <= latest_value) / count(*) AS percentile_pct
FROM covered GROUP BY ALL
"""


def year_over_year(spark: SparkSession, source: str) -> DataFrame:
    """Return price index levels with their year-over-year percent change."""
    return indicators.compute_year_over_year(Inputs(spark, source).price_levels)


YEAR_OVER_YEAR_SQL = f"""
WITH levels AS (
    SELECT DISTINCT economy_id, basket, obs_date,
           {sql.number("value_text", "DECIMAL(18,6)")} AS index_level,
           (index_level::DECIMAL(30,6) * 1000000)::HUGEINT AS millionths
    FROM price_levels),
paired AS (
    SELECT l.*, (l.millionths - b.millionths) * 10000000 AS change, nullif(b.millionths, 0) AS base
    FROM levels l LEFT JOIN levels b
      ON b.economy_id = l.economy_id AND b.basket = l.basket
     AND b.obs_date = (l.obs_date - INTERVAL 12 MONTH)::DATE)
SELECT economy_id, basket, obs_date, index_level,
       ((sign(change) * sign(base) * ((2 * abs(change) + abs(base)) // (2 * abs(base))))
            ::DECIMAL(30,0) * 0.00001)::DECIMAL(28,5) AS yoy_pct
FROM paired WHERE obs_date >= DATE '1960-01-01'
"""


def inflation_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the provider's inflation rates with those derived from each basket's levels."""
    inputs = Inputs(spark, source)
    return indicators.reconcile_inflation(inputs.price_levels, inputs.indicators)


INFLATION_RECONCILIATION_SQL = f"""
SELECT economy_id, basket, count(*) AS compared,
       count(*) FILTER (abs(yoy_pct - obs_value) <= 0.01) AS agreeing,
       max(abs(yoy_pct - obs_value))::DECIMAL(29,5) AS largest_gap
FROM ({YEAR_OVER_YEAR_SQL}) JOIN stored_indicators USING (economy_id, obs_date)
WHERE series_name = 'cpi_yoy' AND yoy_pct IS NOT NULL GROUP BY economy_id, basket
"""


def unemployment_signal(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly Sahm rule recession signal from the unemployment rate."""
    return indicators.compute_sahm_signal(Inputs(spark, source).indicators)


UNEMPLOYMENT_SIGNAL_SQL = """
WITH readings AS (
    SELECT economy_id, date_trunc('month', obs_date)::DATE AS month_start,
           arg_min(obs_value, obs_date) AS reading
    FROM stored_indicators WHERE series_name = 'unemployment' GROUP BY ALL),
totals AS (
    SELECT economy_id, m.month_start, sum(p.reading) AS total
    FROM readings m JOIN readings p USING (economy_id)
    WHERE date_diff('month', p.month_start, m.month_start) BETWEEN 0 AND 2
    GROUP BY ALL HAVING count(*) = 3)
SELECT economy_id, m.month_start, m.total::DOUBLE / 3 AS three_month_mean,
       (m.total - min(p.total))::DOUBLE / 3 AS rise, m.total - min(p.total) >= 1.5 AS signal
FROM totals m JOIN totals p USING (economy_id)
WHERE date_diff('month', p.month_start, m.month_start) BETWEEN 1 AND 12
GROUP BY economy_id, m.month_start, m.total
"""


def trend_panel(
    spark: SparkSession,
    source: str,
    start: date = date(1990, 1, 1),
    end: date = date(2025, 6, 30),
) -> DataFrame:
    """Build a monthly panel of policy rate, inflation, unemployment and spread for a date range."""
    inputs = Inputs(spark, source)
    spreads = compute_term_spreads(inputs.read(YIELDS, start, end))
    return indicators.trend_panel(inputs.read(INDICATORS, start, end), spreads)


TREND_PANEL_SQL = f"""
WITH {sql.SPREADS_CTE},
series AS (
    SELECT economy_id, obs_date, series_name, obs_value FROM stored_indicators
    WHERE series_name IN ('fed_funds', 'cpi_yoy', 'unemployment')
    UNION ALL SELECT economy_id, obs_date, 'spread', spread FROM spreads)
SELECT economy_id, date_trunc('month', obs_date)::DATE AS month_start,
       arg_min(obs_value, obs_date) FILTER (series_name = 'fed_funds') AS fed_funds,
       arg_min(obs_value, obs_date) FILTER (series_name = 'cpi_yoy') AS cpi_yoy,
       arg_min(obs_value, obs_date) FILTER (series_name = 'unemployment') AS unemployment,
       (arg_min(obs_value, obs_date) FILTER (series_name = 'spread'))::DECIMAL(7,2) AS spread
FROM series WHERE obs_date BETWEEN DATE '1990-01-01' AND DATE '2025-06-30' GROUP BY ALL
"""


def real_yields(spark: SparkSession, source: str) -> DataFrame:
    """Compute real yields and spreads over the policy rate, using indicators as of each date."""
    inputs = Inputs(spark, source)
    return indicators.compute_real_yields(inputs.yields, inputs.indicators)


REAL_YIELDS_SQL = """
SELECT y.economy_id, y.obs_date, maturity, yield_pct,
       max(i.obs_date) FILTER (series_name = 'cpi_yoy') AS cpi_date,
       (yield_pct - arg_max(obs_value, i.obs_date) FILTER (series_name = 'cpi_yoy'))
           ::DECIMAL(11,2) AS real_yield,
       (yield_pct - arg_max(obs_value, i.obs_date) FILTER (series_name = 'fed_funds'))
           ::DECIMAL(11,2) AS over_policy
FROM stored_yields y LEFT JOIN stored_indicators i
  ON i.economy_id = y.economy_id AND i.obs_date BETWEEN y.obs_date - 92 AND y.obs_date
GROUP BY y.economy_id, y.obs_date, maturity, yield_pct
"""


def spread_indicator_lead_lag(spark: SparkSession, source: str) -> DataFrame:
    """Correlate the term spread with each indicator, with the spread leading by up to two years."""
    inputs = Inputs(spark, source)
    return indicators.compute_lagged_correlations(
        compute_term_spreads(inputs.yields), inputs.indicators
    )
