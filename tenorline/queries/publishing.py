"""Publish snapshots, history documents, Parquet archives and named tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators.coverage import union_labelled_tables
from tenorline.operators.history_documents import (
    extract_monthly_curves,
    flatten_history_documents,
)
from tenorline.operators.polls import run_log
from tenorline.operators.snapshot_documents import flatten_snapshot_documents
from tenorline.operators.updates import compute_change_totals
from tenorline.operators.yearly_report import build_yearly_report
from tenorline.plans import exports, snapshot
from tenorline.plans.named_tables import publish_tables
from tenorline.plans.rebuild import rebuild
from tenorline.queries import shared_sql as sql
from tenorline.queries.feed import MERGE_FEED_INTO_INDICATORS_SQL
from tenorline.queries.streams import STREAM_HISTORY_UPSERT_SQL
from tenorline.sources.inputs import Inputs
from tenorline.sources.scratch import create_scratch_folder


def snapshot_run_log(spark: SparkSession, source: str) -> DataFrame:
    """Return each snapshot run's publish outcome, populated tenor count and spread."""
    inputs = Inputs(spark, source)
    return run_log(inputs.responses, inputs.catalog)


SNAPSHOT_RUN_LOG_SQL = f"""
WITH {sql.PARSED_RESPONSES_CTE},
runs AS (
    SELECT economy_id, run_at, count(*) FILTER (NOT good) AS bad_responses,
           count(*) FILTER (good IS NULL) AS absent_series,
           count(*) FILTER (kind = 'indicator') AS indicator_series,
           count(*) FILTER (kind = 'curve' AND {sql.number("value_text")} <> 0) AS populated,
           max(value_text) FILTER (series_name = '10Y') AS long_text,
           max(value_text) FILTER (series_name = '2Y') AS short_text,
           bad_responses + absent_series = 0 AS complete
    FROM (SELECT DISTINCT economy_id, run_at FROM answers) JOIN series_catalog USING (economy_id)
    LEFT JOIN answers USING (economy_id, run_at, kind, series_name) GROUP BY economy_id, run_at)
SELECT economy_id, run_at, if(complete, 'published', 'aborted') AS outcome, bad_responses,
       absent_series, indicator_series, if(complete, populated, NULL) AS populated_tenors,
       if(complete, {sql.quoted_spread_sql("long_text", "short_text")}, NULL) AS spread_10y_2y
FROM runs
"""


def publish_latest_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Publish each economy's snapshot document, then read the documents back as flattened rows."""
    target = create_scratch_folder(spark, "snapshots")
    snapshot.publish_snapshots(spark, source, target)
    return flatten_snapshot_documents(snapshot.read_snapshots(spark, target))


PUBLISH_LATEST_SNAPSHOT_SQL = f"""
WITH {sql.PARSED_RESPONSES_CTE},
newest_run AS (
    SELECT * FROM ({SNAPSHOT_RUN_LOG_SQL}) WHERE outcome = 'published'
    QUALIFY run_at = max(run_at) OVER (PARTITION BY economy_id))
SELECT economy_id, series_name, kind, {sql.number("value_text")} AS obs_value,
       if(kind = 'indicator', date_text, NULL) AS date_text, spread_10y_2y, run_at AS last_updated
FROM answers JOIN newest_run USING (economy_id, run_at)
"""


def export_history_document(spark: SparkSession, source: str) -> DataFrame:
    """Export each economy's history document, then read the documents back as flattened rows."""
    target = create_scratch_folder(spark, "histories")
    exports.export_histories(spark, source, target)
    return flatten_history_documents(exports.read_history_documents(spark, target))


EXPORT_HISTORY_DOCUMENT_SQL = f"""
WITH {sql.SPREADS_CTE}, {sql.MONTHLY_POINTS_CTE}, {sql.NOTABLE_DATES_CTE},
entries AS (
    SELECT economy_id, 'yield_curves_monthly' AS section, maturity AS entry_name, obs_date,
           dense_rank() OVER (PARTITION BY economy_id ORDER BY obs_date) AS list_no,
           yield_pct AS obs_value, spread
    FROM monthly_points LEFT JOIN spreads USING (economy_id, obs_date)
    UNION ALL
    SELECT economy_id, 'spreads_all', '10Y-2Y', obs_date,
           row_number() OVER (PARTITION BY economy_id ORDER BY obs_date), NULL, spread
    FROM spreads
    UNION ALL
    SELECT economy_id, 'economic_indicators', series_name, obs_date,
           row_number() OVER (PARTITION BY economy_id, series_name ORDER BY obs_date),
           obs_value, NULL
    FROM stored_indicators WHERE series_name IN ('unemployment', 'cpi_yoy', 'fed_funds')
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT economy_id) FROM series_catalog)), 'notable_dates',
           event_name, event_date, NULL, NULL, NULL
    FROM notable)
SELECT economy_id, section, entry_name, obs_date::VARCHAR AS date_text, list_no,
       obs_value::DOUBLE AS obs_value, spread::DOUBLE AS spread
FROM entries SEMI JOIN series_catalog USING (economy_id)
"""


def backfill_then_export(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild history documents from raw histories in one job and return their monthly curves."""
    target = create_scratch_folder(spark, "rebuild")
    rebuild(spark, source, target)
    return extract_monthly_curves(exports.read_history_documents(spark, target))


BACKFILL_THEN_EXPORT_SQL = f"""
WITH {sql.LOADED_CTE}, {sql.build_spreads_cte("loaded_yields")}, {sql.build_monthly_points_cte("loaded_yields")},
{sql.build_curves_cte("monthly_points")}
SELECT curves.*, spread::DOUBLE AS spread FROM curves LEFT JOIN spreads USING (economy_id, obs_date)
"""


def export_parquet_archive(spark: SparkSession, source: str) -> DataFrame:
    """Export yields, spreads and indicators to Parquet, then read back all exported rows."""
    target = create_scratch_folder(spark, "archive")
    exports.export_archive(spark, source, target)
    return _read_exported_rows(spark, target)


EXPORT_PARQUET_ARCHIVE_SQL = f"""
WITH {sql.SPREADS_CTE}, {sql.STORED_ROWS_CTE}
SELECT if(kind = 'curve', 'yields_history', 'economic_history') AS export_name,
       economy_id, obs_date, series_name, obs_value
FROM stored_rows
UNION ALL SELECT 'spreads_history', economy_id, obs_date, '10Y-2Y', spread FROM spreads
"""


def update_and_republish_archive(spark: SparkSession, source: str) -> DataFrame:
    """Export the tables, merge the feed, re-export and return change totals per economy."""
    target = create_scratch_folder(spark, "archive")
    exports.export_archive(spark, source, target)
    previous_path = exports.update_archive(spark, source, target)
    return compute_change_totals(
        _read_exported_rows(spark, previous_path),
        _read_exported_rows(spark, target),
        "export_name",
    )


UPDATE_AND_REPUBLISH_ARCHIVE_SQL = f"""
WITH second AS (
    SELECT table_name || '_history' AS export_name, economy_id, obs_date, series_name, obs_value
    FROM ({STREAM_HISTORY_UPSERT_SQL})
    UNION ALL
    SELECT 'economic_history', economy_id, obs_date, series_name, obs_value
    FROM ({MERGE_FEED_INTO_INDICATORS_SQL}))
SELECT export_name, economy_id, count(second.obs_value) AS row_count,
       max(second.obs_date) AS last_date, sum(second.obs_value)::DECIMAL(20,2) AS value_sum,
       count(*) FILTER (earlier.obs_value IS NULL) AS added_rows,
       count(*) FILTER (earlier.obs_value <> second.obs_value) AS revised_rows,
       count(*) FILTER (second.obs_value IS NULL) AS removed_rows
FROM ({EXPORT_PARQUET_ARCHIVE_SQL}) AS earlier
FULL JOIN second USING (export_name, economy_id, obs_date, series_name)
GROUP BY export_name, economy_id
"""


def sql_over_named_tables(
    spark: SparkSession,
    source: str,
    start: date = date(2007, 12, 1),
    end: date = date(2025, 6, 30),
) -> DataFrame:
    """Publish yields, spreads and indicators as named tables and return a yearly report."""
    publish_tables(spark, source, create_scratch_folder(spark, "tables"))
    return build_yearly_report(
        *map(spark.table, ("yields", "spreads", "indicators")), start, end
    )


SQL_OVER_NAMED_TABLES_SQL = f"""
WITH {sql.SPREADS_CTE}, {sql.STORED_ROWS_CTE},
dated AS (
    FROM stored_rows UNION ALL BY NAME
    SELECT economy_id, 'spread' AS kind, obs_date, TRY_CAST(spread AS DECIMAL(6,2)) AS spread
    FROM spreads)
SELECT economy_id, year(obs_date)::INT AS obs_year,
       count(*) FILTER (kind = 'curve') AS yield_rows,
       count(*) FILTER (kind = 'spread') AS spread_rows,
       count(*) FILTER (kind = 'indicator') AS indicator_rows,
       count(DISTINCT obs_date) FILTER (kind = 'curve') AS trading_days,
       count(*) FILTER (spread < 0) AS inverted_days, min(spread) AS lowest_spread,
       max(obs_value) FILTER (kind = 'indicator' AND series_name = 'unemployment')
           AS peak_unemployment
FROM dated WHERE obs_date BETWEEN DATE '2007-12-01' AND DATE '2025-06-30' GROUP BY ALL
"""


def _read_exported_rows(spark: SparkSession, archive_path: str) -> DataFrame:
    return union_labelled_tables(
        "export_name", exports.read_archive(spark, archive_path)
    )
