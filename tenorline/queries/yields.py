"""Queries for individual yield series: ranges, averages, moves and cross-economy percentiles."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators import distributions, moves, ranges
from tenorline.plans.summaries import summarize_yields
from tenorline.queries import shared_sql as sql
from tenorline.sources.inputs import Inputs
from tenorline.sources.scratch import materialize, create_scratch_folder


def yield_range_context(spark: SparkSession, source: str) -> DataFrame:
    """Compute the low, high and latest percentile per horizon for each maturity and the spread."""
    series_df = ranges.union_yields_and_spreads(Inputs(spark, source).yields)
    ranges_df = ranges.compute_horizon_ranges(
        series_df, ["economy_id", "kind", "series_name"]
    )
    return ranges_df.drop("low_date", "high_date")


YIELD_RANGE_CONTEXT_SQL = f"""
WITH {sql.SPREADS_CTE},
series AS (
    SELECT economy_id, 'spread' AS kind, '10Y-2Y' AS series_name, obs_date, spread AS obs_value
    FROM spreads
    UNION ALL SELECT economy_id, 'yield', maturity, obs_date, yield_pct FROM stored_yields),
{sql.build_horizon_cte("series", "economy_id, kind, series_name")}
SELECT economy_id, kind, series_name, horizon, anchor_date, latest_value, count(*) AS row_count,
       min(obs_value) AS low, max(obs_value) AS high,
       100 * count(*) FILTER (obs_value <= latest_value) / count(*) AS percentile_pct
FROM covered GROUP BY ALL
"""


def rolling_52w_range(spark: SparkSession, source: str) -> DataFrame:
    """Compute each yield's trailing 52-week low and high per day and flag new extremes."""
    return ranges.rolling_range(Inputs(spark, source).yields)


ROLLING_52W_RANGE_SQL = """
SELECT economy_id, maturity, obs_date, yield_pct, count(*) OVER whole AS row_count,
       min(yield_pct) OVER whole AS low, max(yield_pct) OVER whole AS high,
       CASE WHEN yield_pct > max(yield_pct) OVER earlier THEN 'high'
            WHEN yield_pct < min(yield_pct) OVER earlier THEN 'low' END AS new_extreme
FROM stored_yields
WINDOW series AS (PARTITION BY economy_id, maturity ORDER BY obs_date),
       whole AS (series RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND CURRENT ROW),
       earlier AS (series RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def period_averages(spark: SparkSession, source: str) -> DataFrame:
    """Resample daily yields to months, quarters and years."""
    return ranges.period_averages(Inputs(spark, source).yields)


PERIOD_AVERAGES_SQL = """
SELECT economy_id, maturity, grain, date_trunc(grain, obs_date)::DATE AS period_start,
       count(*) AS row_count, sum(yield_pct)::DOUBLE / count(*) AS mean_yield,
       arg_min(yield_pct, obs_date) AS first_yield, arg_max(yield_pct, obs_date) AS last_yield,
       min(yield_pct) AS low, max(yield_pct) AS high
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM stored_yields) GROUP BY ALL
"""


def largest_yield_moves(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten largest daily moves per maturity and year across all economies."""
    return moves.find_largest_moves(Inputs(spark, source).yields)


LARGEST_YIELD_MOVES_SQL = """
WITH moves AS (
    SELECT *, lag(obs_date) OVER series AS previous_date,
           (yield_pct - lag(yield_pct) OVER series)::DECIMAL(7,2) AS move
    FROM stored_yields WINDOW series AS (PARTITION BY economy_id, maturity ORDER BY obs_date))
SELECT maturity, year(obs_date)::INTEGER AS obs_year,
       (row_number() OVER (PARTITION BY maturity, obs_year
                           ORDER BY abs(move) DESC, obs_date, economy_id))::INTEGER AS move_rank,
       economy_id, obs_date, previous_date, move
FROM moves WHERE obs_date - previous_date <= 4 QUALIFY move_rank <= 10
"""


def smoothed_yield_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Compute each yield's exponentially weighted (EWMA) volatility at every move."""
    return moves.compute_ewma_volatility(Inputs(spark, source).yields)


def approx_yield_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate yearly percentile bands for each maturity's yield across all economies."""
    summaries_df = distributions.build_yearly_summaries(Inputs(spark, source).yields)
    return distributions.compute_quantile_bands(summaries_df)


APPROX_YIELD_QUANTILES_SQL = """
WITH ranked AS (
    SELECT maturity, year(obs_date)::INTEGER AS obs_year, yield_pct,
           count(*) OVER (PARTITION BY maturity, obs_year) AS row_count,
           row_number() OVER (PARTITION BY maturity, obs_year ORDER BY yield_pct) AS place
    FROM stored_yields)
SELECT maturity, obs_year, pct, row_count, yield_pct AS quantile_yield
FROM (SELECT *, unnest([5, 25, 50, 75, 95]) AS pct FROM ranked)
WHERE place = (pct * row_count + 99) // 100
"""


def approx_percentile_from_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Write yearly summaries and use them to estimate latest yields' cross-economy percentiles."""
    summaries_df = summarize_yields(
        spark, source, create_scratch_folder(spark, "summaries")
    )
    latest_df = distributions.get_latest_yields(Inputs(spark, source).yields)
    return distributions.compute_pooled_percentiles(
        materialize(latest_df, "latest-yields"), summaries_df
    )


EXACT_POOLED_PERCENTILES_SQL = """
SELECT l.economy_id, maturity, horizon_years, latest_yield, count(*) AS pool_rows,
       100 * avg((yield_pct <= latest_yield)::INTEGER) AS percentile_pct
FROM (SELECT economy_id, maturity, arg_max(yield_pct, obs_date) AS latest_yield,
             year(max(obs_date)) AS last_year, unnest([2, 5, 10, 50]) AS horizon_years
      FROM stored_yields GROUP BY economy_id, maturity) l
JOIN stored_yields USING (maturity)
WHERE last_year - year(obs_date) BETWEEN 0 AND horizon_years - 1 GROUP BY ALL
"""
