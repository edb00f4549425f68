"""Queries that run each streaming job to completion over an archived log, in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenorline.conventions import SPREAD_TYPE
from tenorline.operators.coverage import union_labelled_tables
from tenorline.queries import shared_sql as sql
from tenorline.session import default_settings
from tenorline.sources.inputs import Inputs
from tenorline.sources.scratch import create_scratch_folder
from tenorline.sources.streams import replay
from tenorline.sources.tables import (
    OBSERVATION_FEED,
    POLL_RESPONSES,
    SPREADS,
    YIELDS,
    Table,
)
from tenorline.sources.warehouse import Warehouse
from tenorline.streaming import alerts, history, polls, quarantine, snapshots
from tenorline.streaming.runner import DRAIN


def _replay_stream(
    spark: SparkSession, source: str, log: Table, job: Callable[..., StreamingQuery]
) -> str:
    """Replay ``log`` through ``job`` and return the job's output location."""
    inputs = Inputs(spark, source)
    target = create_scratch_folder(spark, "stream")
    # Each shuffle partition has its own state store, so the default of 200 is rarely appropriate.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    with default_settings(spark, shuffle_settings):
        job(replay(inputs, log), inputs, target, DRAIN).awaitTermination()
    return target


def stream_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Update the snapshot documents from the feed and return their final entries."""
    target = _replay_stream(
        spark, source, OBSERVATION_FEED, snapshots.maintain_snapshots
    )
    return snapshots.read_current(Inputs(spark, source).catalog, target)


STREAM_SNAPSHOT_SQL = f"""
WITH {sql.LATEST_PER_SERIES_CTE},
labelled AS (
    SELECT *, max(value_text) FILTER (series_name = '10Y') OVER economy AS long_text,
           max(value_text) FILTER (series_name = '2Y') OVER economy AS short_text
    FROM series_catalog LEFT JOIN newest USING (series_id)
    WINDOW economy AS (PARTITION BY economy_id))
SELECT economy_id, series_name, kind, obs_date, obs_value,
       {sql.quoted_spread_sql("long_text", "short_text")} AS spread_10y_2y, last_updated
FROM labelled LEFT JOIN (
    SELECT economy_id, max(fetched_at) AS last_updated
    FROM valid_feed JOIN series_catalog USING (series_id) GROUP BY economy_id) USING (economy_id)
"""


def stream_history_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the feed into the yields and spreads tables and return their union."""
    target = _replay_stream(spark, source, OBSERVATION_FEED, history.maintain_history)
    published = Warehouse(spark, target).current()
    tables = {table.name: published.read(table) for table in (YIELDS, SPREADS)}
    return union_labelled_tables("table_name", tables, SPREAD_TYPE)


STREAM_HISTORY_UPSERT_SQL = f"""
WITH {sql.build_latest_values_cte("curve", "DECIMAL(6,2)")},
changes AS (
    SELECT economy_id, obs_date, series_name AS maturity, obs_value AS yield_pct FROM winners),
yields AS (
    SELECT * FROM changes WHERE yield_pct IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM stored_yields ANTI JOIN changes USING (economy_id, obs_date, maturity)),
{sql.build_spreads_cte("yields")}
SELECT 'yields' AS table_name, economy_id, obs_date, maturity AS series_name,
       yield_pct::DECIMAL(7,2) AS obs_value
FROM yields
UNION ALL SELECT 'spreads', economy_id, obs_date, '10Y-2Y', spread FROM spreads
"""


def stream_feed_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Ingest each feed message once and return all with their validation status and destination."""
    target = _replay_stream(spark, source, OBSERVATION_FEED, quarantine.land_feed)
    landed_df = quarantine.read_landed(spark, target)
    return landed_df.select(
        "seq", "series_id", "obs_date", "obs_value", "verdict", "destination"
    )


STREAM_FEED_QUARANTINE_SQL = f"""
WITH {sql.FEED_CTE},
verdicts AS (
    SELECT *, CASE WHEN kind IS NULL THEN 'unknown_series' WHEN obs_date IS NULL THEN 'no_date'
                   WHEN value_text = '.' THEN 'missing'
                   WHEN {sql.is_number("value_text")} THEN 'ok' ELSE 'bad_value' END AS verdict
    FROM feed LEFT JOIN series_catalog USING (series_id))
SELECT seq, series_id, obs_date, if(verdict = 'ok', {sql.number("value_text")}, NULL) AS obs_value,
       verdict, if(verdict IN ('ok', 'missing'), 'accepted', 'quarantine') AS destination
FROM verdicts
"""


def stream_inversion_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Update curve inversion and recovery alerts from the feed and return the final alerts."""
    target = _replay_stream(
        spark, source, OBSERVATION_FEED, alerts.maintain_inversion_alerts
    )
    return Warehouse(spark, target).read(alerts.INVERSION_ALERTS)


STREAM_INVERSION_ALERTS_SQL = f"""
WITH {sql.build_latest_values_cte("curve", "DECIMAL(6,2)")},
yields AS (
    SELECT economy_id, obs_date, series_name AS maturity, obs_value AS yield_pct
    FROM winners WHERE obs_value IS NOT NULL),
{sql.build_spreads_cte("yields")}
SELECT economy_id, obs_date, if(spread < 0, 'inverted', 'recovered') AS alert, spread FROM spreads
QUALIFY (spread < 0) <> lag(spread < 0, 1, false) OVER (PARTITION BY economy_id ORDER BY obs_date)
"""


def stream_range_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Detect yields outside their stored 52-week range and return the final range breaks."""
    target = _replay_stream(
        spark, source, OBSERVATION_FEED, alerts.maintain_range_breaks
    )
    return Warehouse(spark, target).read(alerts.RANGE_BREAKS)


STREAM_RANGE_BREAKS_SQL = f"""
WITH {sql.build_latest_values_cte("curve", "DECIMAL(6,2)")},
ranges AS (
    SELECT economy_id, maturity AS series_name, max(obs_date) AS last_date,
           min(yield_pct) AS low, max(yield_pct) AS high
    FROM (SELECT * FROM stored_yields
          QUALIFY max(obs_date) OVER (PARTITION BY economy_id, maturity) - obs_date < 364)
    GROUP BY economy_id, maturity)
SELECT economy_id, series_name AS maturity, obs_date, obs_value AS yield_pct,
       if(obs_value > high, 'high', 'low') AS side, low, high
FROM winners JOIN ranges USING (economy_id, series_name)
WHERE obs_date > last_date AND obs_value NOT BETWEEN low AND high
"""


def stream_live_spread(spark: SparkSession, source: str) -> DataFrame:
    """Emit each poll run's spread once responses for both legs arrive and return all spreads."""
    target = _replay_stream(spark, source, POLL_RESPONSES, polls.emit_live_spreads)
    return Warehouse(spark, target).read(polls.LIVE_SPREADS)


STREAM_LIVE_SPREAD_SQL = f"""
WITH {sql.PARSED_RESPONSES_CTE}
SELECT economy_id, run_at, {sql.number("l.value_text")} AS long_yield,
       {sql.number("s.value_text")} AS short_yield,
       {sql.quoted_spread_sql("l.value_text", "s.value_text")} AS spread_10y_2y,
       coalesce(l.date_text = s.date_text, false) AS same_date
FROM answers l JOIN answers s USING (economy_id, run_at, kind, good)
WHERE good AND kind = 'curve' AND l.series_name = '10Y' AND s.series_name = '2Y'
"""


def stream_poll_health(spark: SparkSession, source: str) -> DataFrame:
    """Track failures and latency per economy in sliding one-hour windows and return all windows."""
    target = _replay_stream(spark, source, POLL_RESPONSES, polls.maintain_poll_health)
    return Warehouse(spark, target).read(polls.POLL_HEALTH)


STREAM_POLL_HEALTH_SQL = f"""
WITH {sql.RESPONSES_CTE}
SELECT economy_id, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start,
       count(*) AS responses, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       max(epoch_us(fetched_at) - epoch_us(run_at)) AS max_delay_us
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM responses) GROUP BY ALL
"""


def stream_outage_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize failed requests into outages as they arrive and return the final outages."""
    target = _replay_stream(spark, source, POLL_RESPONSES, polls.maintain_outages)
    return Warehouse(spark, target).read(polls.OUTAGES)


STREAM_OUTAGE_SESSIONS_SQL = f"""
WITH {sql.RESPONSES_CTE},
failures AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY economy_id ORDER BY fetched_at)
                           + INTERVAL 90 MINUTE AS opens
    FROM responses WHERE http_status IS DISTINCT FROM 200)
SELECT economy_id, min(fetched_at) AS first_failure_at, max(fetched_at) AS last_failure_at,
       count(*) AS failures, count(DISTINCT run_at) AS failed_runs
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY economy_id ORDER BY fetched_at) AS outage
      FROM failures)
GROUP BY economy_id, outage
"""
