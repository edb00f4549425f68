"""Queries for monthly, daily and event-based yield curves."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.conventions import STANDARD_TENORS
from tenorline.operators import curves, events
from tenorline.queries import shared_sql as sql
from tenorline.sources.inputs import Inputs


def monthly_curves(spark: SparkSession, source: str) -> DataFrame:
    """Return each economy's curve and spread on the first trading day of every month."""
    inputs = Inputs(spark, source)
    return curves.monthly_curves(inputs.yields, inputs.tenors)


MONTHLY_CURVES_SQL = f"""
WITH {sql.SPREADS_CTE}, {sql.MONTHLY_POINTS_CTE}, {sql.build_curves_cte("monthly_points")}
SELECT curves.*, spread::DOUBLE AS spread FROM curves LEFT JOIN spreads USING (economy_id, obs_date)
"""


def first_day_of_month(spark: SparkSession, source: str) -> DataFrame:
    """Return the first and last trading day (a day with a quote) per economy and month."""
    return curves.get_trading_month_bounds(Inputs(spark, source).yields)


FIRST_DAY_OF_MONTH_SQL = """
SELECT economy_id, date_trunc('month', obs_date)::DATE AS month_start, min(obs_date) AS first_day,
       max(obs_date) AS last_day, count(DISTINCT obs_date)::INTEGER AS trading_days
FROM stored_yields GROUP BY ALL
"""


def daily_curves(spark: SparkSession, source: str) -> DataFrame:
    """Return each daily curve with its spread and sorted maturities, including nonstandard ones."""
    inputs = Inputs(spark, source)
    return curves.collect_curves(inputs.yields, inputs.tenors)


DAILY_CURVES_SQL = f"""
WITH {sql.SPREADS_CTE}, {sql.build_curves_cte("stored_yields")}
SELECT * FROM curves LEFT JOIN spreads USING (economy_id, obs_date)
"""


def daily_curves_wide(spark: SparkSession, source: str) -> DataFrame:
    """Pivot each daily curve into one row with a column per standard maturity."""
    maturities = [tenor.maturity for tenor in STANDARD_TENORS]
    return curves.pivot_curves(Inputs(spark, source).yields, maturities)


DAILY_CURVES_WIDE_SQL = """
SELECT * FROM (SELECT * FROM stored_yields PIVOT (max(yield_pct) FOR maturity IN (
    '1M' AS y_1m, '3M' AS y_3m, '6M' AS y_6m, '1Y' AS y_1y, '2Y' AS y_2y, '3Y' AS y_3y,
    '5Y' AS y_5y, '7Y' AS y_7y, '10Y' AS y_10y, '20Y' AS y_20y, '30Y' AS y_30y)))
JOIN (SELECT economy_id, obs_date, count(*) AS quoted FROM stored_yields GROUP BY ALL)
USING (economy_id, obs_date)
"""


def curve_history_frames(spark: SparkSession, source: str) -> DataFrame:
    """Return numbered monthly curves with frame-over-frame and year-over-year yield changes."""
    return curves.build_history_frames(Inputs(spark, source).yields)


CURVE_HISTORY_FRAMES_SQL = f"""
WITH {sql.MONTHLY_POINTS_CTE},
frames AS (
    SELECT *, dense_rank() OVER (PARTITION BY economy_id ORDER BY obs_date) AS frame_no
    FROM monthly_points)
SELECT f.economy_id, f.frame_no, f.maturity, f.obs_date, f.yield_pct,
       (f.yield_pct - p.yield_pct)::DECIMAL(7,2) AS frame_change,
       (f.yield_pct - y.yield_pct)::DECIMAL(7,2) AS year_change
FROM frames f
LEFT JOIN frames p
  ON p.economy_id = f.economy_id AND p.maturity = f.maturity AND p.frame_no = f.frame_no - 1
LEFT JOIN frames y
  ON y.economy_id = f.economy_id AND y.maturity = f.maturity
 AND year(y.obs_date) = year(f.obs_date) - 1 AND month(y.obs_date) = month(f.obs_date)
"""


def fill_curve_tenors(spark: SparkSession, source: str) -> DataFrame:
    """Return daily curves with missing standard maturities interpolated between quoted ones."""
    inputs = Inputs(spark, source)
    return curves.interpolate_tenors(inputs.yields, inputs.tenors)


FILL_CURVE_TENORS_SQL = """
WITH quoted AS (
    SELECT economy_id, obs_date, tenor_months AS from_months, (yield_pct * 10000)::BIGINT AS y0,
           lead(from_months) OVER curve AS to_months, lead(y0) OVER curve AS y1
    FROM stored_yields JOIN tenors USING (maturity)
    WINDOW curve AS (PARTITION BY economy_id, obs_date ORDER BY tenor_months)),
filled AS (
    SELECT *, tenor_months > from_months AS interpolated, to_months - from_months AS width,
           y0 * (to_months - tenor_months) + y1 * (tenor_months - from_months) AS blend
    FROM quoted JOIN tenors
      ON tenor_months >= from_months AND tenor_months < coalesce(to_months, from_months + 1))
SELECT economy_id, obs_date, maturity,
       (if(interpolated, sign(blend) * ((2 * abs(blend) + width) // (2 * width)), y0) * 0.0001)
           ::DECIMAL(8,4) AS yield_value,
       interpolated
FROM filled
"""


def curve_on_date(spark: SparkSession, source: str) -> DataFrame:
    """Return the curve and spread on the exact date of each event."""
    inputs = Inputs(spark, source)
    return events.curves_on(inputs.events, inputs.yields, inputs.tenors)


CURVE_ON_DATE_SQL = f"""
WITH {sql.SPREADS_CTE}
SELECT event_id, maturity,
       row_number() OVER (
           PARTITION BY event_id ORDER BY tenor_rank NULLS LAST, maturity) AS point_no,
       yield_pct, spread
FROM (SELECT event_id, economy_id, event_date AS obs_date FROM economy_events)
JOIN stored_yields USING (economy_id, obs_date)
LEFT JOIN spreads USING (economy_id, obs_date) LEFT JOIN tenors USING (maturity)
"""


def curve_as_of_event(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest curve on or before each event date (an as-of join)."""
    inputs = Inputs(spark, source)
    return events.curves_as_of(inputs.events, inputs.yields, inputs.tenors)


CURVE_AS_OF_EVENT_SQL = f"""
WITH {sql.SPREADS_CTE}, {sql.build_curves_cte("stored_yields")},
matched AS (
    SELECT *, (SELECT max(obs_date) FROM curves c
               WHERE c.economy_id = e.economy_id AND obs_date <= event_date) AS obs_date
    FROM economy_events e)
SELECT event_id, obs_date AS curve_date, (event_date - obs_date)::INTEGER AS age_days,
       maturities, yield_values, spread
FROM matched LEFT JOIN curves USING (economy_id, obs_date)
LEFT JOIN spreads USING (economy_id, obs_date)
"""


def notable_date_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compare each economy's monthly curve as of each notable date with its latest curve."""
    return events.compare_notable_curves(Inputs(spark, source).yields)


NOTABLE_DATE_CURVES_SQL = f"""
WITH {sql.MONTHLY_POINTS_CTE}, {sql.NOTABLE_DATES_CTE},
latest AS (
    SELECT economy_id, maturity, yield_pct AS latest_yield FROM stored_yields
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY economy_id))
SELECT economy_id, event_name, maturity, event_date, obs_date AS curve_date, yield_pct,
       latest_yield, (latest_yield - yield_pct)::DECIMAL(7,2) AS change_since
FROM monthly_points JOIN notable ON obs_date <= event_date
LEFT JOIN latest USING (economy_id, maturity)
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY economy_id, event_name)
"""


def event_curve_shift(spark: SparkSession, source: str) -> DataFrame:
    """Return the yield change per maturity over the 30 days after each event."""
    inputs = Inputs(spark, source)
    return events.curve_shifts(inputs.events, inputs.yields)


EVENT_CURVE_SHIFT_SQL = """
SELECT event_id, maturity,
       arg_max(yield_pct, obs_date) FILTER (obs_date < event_date) AS yield_before,
       arg_max(yield_pct, obs_date) FILTER (obs_date >= event_date) AS yield_after,
       (yield_after - yield_before)::DECIMAL(7,2) AS shift,
       count(*) FILTER (obs_date >= event_date) AS after_rows,
       min(yield_pct) FILTER (obs_date >= event_date) AS after_low,
       max(yield_pct) FILTER (obs_date >= event_date) AS after_high
FROM economy_events JOIN stored_yields USING (economy_id)
WHERE abs(obs_date - event_date) <= 30
GROUP BY event_id, maturity HAVING shift IS NOT NULL
"""
