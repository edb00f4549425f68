"""Batch queries over the observation feed: current state, revision history and table updates."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators import distributions, feed, latest, revisions, updates
from tenorline.operators.constraints import ConstraintViolation
from tenorline.plans import incremental
from tenorline.queries import shared_sql as sql
from tenorline.sources.inputs import Inputs
from tenorline.sources.scratch import create_scratch_folder
from tenorline.sources.tables import INDICATORS
from tenorline.sources.warehouse import Warehouse


def _get_latest_observations(inputs: Inputs) -> DataFrame:
    return latest.join_catalog_with_latest(
        inputs.catalog, feed.get_latest_per_series(inputs.feed)
    )


def latest_per_series(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest observation for each configured series, even if its value is null."""
    return _get_latest_observations(Inputs(spark, source)).select(
        "series_id", "economy_id", "series_name", "obs_date", "obs_value", "fetched_at"
    )


LATEST_PER_SERIES_SQL = f"""
WITH {sql.LATEST_PER_SERIES_CTE}
SELECT series_id, economy_id, series_name, obs_date, obs_value, fetched_at
FROM series_catalog LEFT JOIN newest USING (series_id)
"""


def latest_curve(spark: SparkSession, source: str) -> DataFrame:
    """Return each economy's latest value and date per configured maturity, plus the spread."""
    inputs = Inputs(spark, source)
    return latest.get_latest_curves(_get_latest_observations(inputs), inputs.tenors)


LATEST_CURVE_SQL = f"""
WITH {sql.LATEST_PER_SERIES_CTE},
curves AS (
    SELECT economy_id, list(maturity ORDER BY tenor_rank NULLS LAST, maturity) AS maturities,
           list(obs_value ORDER BY tenor_rank NULLS LAST, maturity) AS yield_values,
           list(obs_date::VARCHAR ORDER BY tenor_rank NULLS LAST, maturity) AS date_texts,
           count(*) FILTER (obs_value <> 0) AS populated_tenors,
           max(value_text) FILTER (maturity = '10Y') AS long_text,
           max(value_text) FILTER (maturity = '2Y') AS short_text
    FROM (SELECT *, series_name AS maturity FROM series_catalog WHERE kind = 'curve')
    LEFT JOIN newest USING (series_id) LEFT JOIN tenors USING (maturity) GROUP BY economy_id)
SELECT * EXCLUDE (long_text, short_text),
       {sql.quoted_spread_sql("long_text", "short_text")} AS spread_10y_2y
FROM curves
"""


def latest_indicators(spark: SparkSession, source: str) -> DataFrame:
    """Return each economy's latest unemployment, inflation and policy rate, with their dates."""
    return latest.get_latest_indicators(_get_latest_observations(Inputs(spark, source)))


LATEST_INDICATORS_SQL = f"""
WITH {sql.LATEST_PER_SERIES_CTE}
SELECT economy_id,
       max(obs_value) FILTER (series_name = 'unemployment') AS unemployment,
       max(obs_date) FILTER (series_name = 'unemployment') AS unemployment_date,
       max(obs_value) FILTER (series_name = 'cpi_yoy') AS cpi_yoy,
       max(obs_date) FILTER (series_name = 'cpi_yoy') AS cpi_yoy_date,
       max(obs_value) FILTER (series_name = 'fed_funds') AS fed_funds,
       max(obs_date) FILTER (series_name = 'fed_funds') AS fed_funds_date
FROM series_catalog LEFT JOIN newest USING (series_id) WHERE kind = 'indicator' GROUP BY economy_id
"""


def oldest_rows_per_series(spark: SparkSession, source: str) -> DataFrame:
    """Return the oldest 100,000 raw rows per series, simulating the provider's row limit."""
    return feed.get_oldest_rows(Inputs(spark, source).feed)


OLDEST_ROWS_PER_SERIES_SQL = f"""
WITH {sql.FEED_CTE}
SELECT series_id,
       row_number() OVER (
           PARTITION BY series_id ORDER BY obs_date NULLS LAST, fetched_at, seq) AS row_no,
       seq, obs_date, value_text
FROM feed QUALIFY row_no <= 100000
"""


def compact_observation_feed(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the feed to the latest row per series and date, and return the result."""
    return incremental.compact_feed(
        spark, source, create_scratch_folder(spark, "compaction")
    )


COMPACT_OBSERVATION_FEED_SQL = f"""
WITH {sql.VALID_FEED_CTE}
SELECT series_id, obs_date, obs_value, fetched_at, seq, count(*) OVER observation AS sightings,
       min(fetched_at) OVER observation AS first_fetched_at
FROM valid_feed WINDOW observation AS (PARTITION BY series_id, obs_date)
QUALIFY row_number() OVER (observation ORDER BY fetched_at DESC, seq DESC) = 1
"""


def series_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Return the days since each series' last poll and the age of its latest non-null value."""
    inputs = Inputs(spark, source)
    return feed.compute_freshness(inputs.feed, inputs.catalog)


SERIES_FRESHNESS_SQL = f"""
WITH {sql.FEED_CTE}, today AS (SELECT max(fetched_at)::DATE FROM feed)
SELECT series_id, max(fetched_at) AS last_fetched_at,
       ((FROM today) - max(fetched_at)::DATE)::INTEGER AS silent_days,
       max(obs_date) FILTER (obs_value IS NOT NULL) AS newest_date,
       ((FROM today) - newest_date)::INTEGER AS age_days
FROM series_catalog LEFT JOIN ({COMPACT_OBSERVATION_FEED_SQL}) USING (series_id) GROUP BY series_id
"""


def revision_history(spark: SparkSession, source: str) -> DataFrame:
    """Return every version of each observation with its validity interval (SCD Type 2)."""
    inputs = Inputs(spark, source)
    return revisions.build_version_history(inputs.feed, inputs.catalog)


REVISION_HISTORY_SQL = f"""
WITH {sql.VALID_FEED_CTE},
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at, seq) AS place,
           place - row_number() OVER (
               PARTITION BY series_id, obs_date, obs_value ORDER BY fetched_at, seq) AS run
    FROM valid_feed)
SELECT series_id, obs_date, row_number() OVER versions AS version_no, obs_value,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER versions AS valid_to,
       count(*) AS sightings
FROM placed GROUP BY series_id, obs_date, obs_value, run
WINDOW versions AS (PARTITION BY series_id, obs_date ORDER BY min(place))
"""


def revision_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize revision counts, revision size and withdrawals of each series' initial values."""
    inputs = Inputs(spark, source)
    return revisions.summarize_revisions(inputs.feed, inputs.catalog)


REVISION_SUMMARY_SQL = f"""
WITH {sql.VALID_FEED_CTE},
observations AS (
    SELECT series_id,
           first(obs_value ORDER BY fetched_at, seq) FILTER (obs_value IS NOT NULL) AS initial,
           last(obs_value ORDER BY fetched_at, seq) AS final
    FROM valid_feed GROUP BY series_id, obs_date)
SELECT series_id, count(*) AS observations, count(*) FILTER (final > initial) AS revised_up,
       count(*) FILTER (final < initial) AS revised_down,
       count(*) FILTER (final IS NULL) AS withdrawn, max(abs(final - initial)) AS largest_revision
FROM observations WHERE initial IS NOT NULL GROUP BY series_id
"""


def point_in_time_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Return each series' latest known observation as of the end of every polling day."""
    inputs = Inputs(spark, source)
    return revisions.build_daily_snapshots(inputs.feed, inputs.catalog)


POINT_IN_TIME_SNAPSHOTS_SQL = f"""
WITH {sql.VALID_FEED_CTE}
SELECT series_id, known_on, obs_date, obs_value
FROM valid_feed JOIN (SELECT DISTINCT fetched_at::DATE AS known_on FROM feed)
  ON fetched_at::DATE <= known_on
QUALIFY row_number() OVER (
    PARTITION BY series_id, known_on ORDER BY obs_date DESC, fetched_at DESC, seq DESC) = 1
"""


def check_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Attempt a strict load of the feed's raw yields and return any constraint violations."""
    target = create_scratch_folder(spark, "strict-load")
    with suppress(ConstraintViolation):
        incremental.load_feed_strictly(spark, source, target)
    return Warehouse(spark, target).read(incremental.YIELD_VIOLATIONS)


CHECK_CONSTRAINTS_SQL = f"""
WITH candidates AS (
    SELECT economy_id, series_name AS maturity, seq, obs_date IS NULL AS null_key,
           NOT {sql.is_number("value_text")} AS null_value,
           NOT null_value AND {sql.number("value_text", "DECIMAL(6,2)")} IS NULL AS out_of_range,
           count(obs_date) OVER (PARTITION BY series_id, obs_date) > 1 AS duplicate_key
    FROM observation_feed JOIN series_catalog USING (series_id)
    WHERE kind = 'curve' AND value_text IS DISTINCT FROM '.')
SELECT economy_id, maturity, rule_name, count(*) AS bad_rows, min(seq) AS example_seq
FROM candidates
UNPIVOT (broken FOR rule_name IN (null_key, null_value, out_of_range, duplicate_key))
WHERE broken GROUP BY economy_id, maturity, rule_name
"""


def append_new_observations(spark: SparkSession, source: str) -> DataFrame:
    """Append and return the yields dated after each series' latest stored observation."""
    return incremental.append_yields(
        spark, source, create_scratch_folder(spark, "append")
    )


APPEND_NEW_OBSERVATIONS_SQL = f"""
WITH {sql.build_latest_values_cte("curve", "DECIMAL(6,2)")}
SELECT economy_id, obs_date, series_name AS maturity, obs_value AS yield_pct FROM winners w
WHERE obs_value IS NOT NULL AND NOT EXISTS (
    FROM stored_yields y
    WHERE y.economy_id = w.economy_id AND y.maturity = w.series_name AND y.obs_date >= w.obs_date)
"""


def merge_feed_into_indicators(spark: SparkSession, source: str) -> DataFrame:
    """Merge the feed into the indicators table; return the table with each row's merge action."""
    target = create_scratch_folder(spark, "merge")
    incremental.merge_indicators(spark, source, target)
    merged = Warehouse(spark, target).read(INDICATORS)
    return updates.classify_merge_actions(Inputs(spark, source).indicators, merged)


MERGE_FEED_INTO_INDICATORS_SQL = f"""
WITH {sql.build_latest_values_cte("indicator", "DECIMAL(10,2)")}
SELECT economy_id, series_name, obs_date, coalesce(w.obs_value, s.obs_value) AS obs_value,
       CASE WHEN s.obs_value IS NULL THEN 'inserted' WHEN w.obs_value <> s.obs_value THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM stored_indicators s FULL JOIN winners w USING (economy_id, series_name, obs_date)
WHERE w.obs_date IS NULL OR w.obs_value IS NOT NULL
"""


def approx_feed_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct series and observation counts per day, per month and overall."""
    return distributions.estimate_feed_coverage(Inputs(spark, source).feed)


EXACT_FEED_COVERAGE_SQL = """
SELECT period_name, count(*) AS row_count, count(DISTINCT series_id) AS distinct_series,
       count(DISTINCT (series_id, obs_date)) FILTER (obs_date IS NOT NULL) AS distinct_observations
FROM (SELECT *, unnest([day, day[:7], 'all']) AS period_name
      FROM (SELECT *, make_timestamp(epoch_us(fetched_at))::DATE::VARCHAR AS day
            FROM observation_feed))
GROUP BY period_name
"""
