"""Load the provider's full histories into the yields, spreads and indicators tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators import coverage, payloads, updates
from tenorline.operators.evaluation import ensure_min_parallelism
from tenorline.plans import backfill, exports, fetch
from tenorline.queries import shared_sql as sql
from tenorline.sources.inputs import Inputs
from tenorline.sources.scratch import materialize, create_scratch_folder
from tenorline.sources.tables import CORE_TABLES, INDICATORS, SPREADS, YIELDS
from tenorline.sources.warehouse import Warehouse

REFRESH_FROM = date(2025, 1, 1)


def ingest_status(spark: SparkSession, source: str) -> DataFrame:
    """Return each series' load status, reporting the first validation failure if there is one."""
    inputs = Inputs(spark, source)
    histories = payloads.validate_histories(
        ensure_min_parallelism(inputs.payloads), inputs.catalog
    )
    with inputs.reading_bodies():
        return materialize(payloads.load_report(histories), "statuses")


INGEST_STATUS_SQL = f"""
WITH {sql.LOADED_CTE}
SELECT series_id, status, count(obs_date) AS loaded_rows,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM statuses LEFT JOIN loaded USING (series_id) GROUP BY series_id, status
"""


def scan_landed_payloads(spark: SparkSession, source: str) -> DataFrame:
    """Write each successful response to a landing file, then read the files as raw observations."""
    target = create_scratch_folder(spark, "landing")
    fetch.land_payloads(spark, source, target)
    return fetch.scan_landed(spark, f"{target}/landed", target)


SCAN_LANDED_PAYLOADS_SQL = f"""
WITH {sql.ELEMENTS_CTE}
SELECT *, {sql.number("value_text")} AS obs_value FROM elements
"""


def backfill_history(spark: SparkSession, source: str) -> DataFrame:
    """Run the full backfill and return control totals for its three Parquet exports."""
    target = create_scratch_folder(spark, "backfill")
    backfill.backfill(spark, source, target)
    table_names = (YIELDS.name, SPREADS.name, INDICATORS.name)
    exported_tables = dict(
        zip(table_names, exports.read_archive(spark, target).values())
    )
    return coverage.compute_control_totals(
        Inputs(spark, source).catalog, exported_tables
    )


BACKFILL_HISTORY_SQL = f"""
WITH {sql.LOADED_CTE}, {sql.build_spreads_cte("loaded_yields")} {sql.build_control_totals_query("loaded")}
"""


def backfill_yields(spark: SparkSession, source: str) -> DataFrame:
    """Reload the yields table in full, skipping series that fail, and return it."""
    target = create_scratch_folder(spark, "backfill")
    backfill.backfill_yields(spark, source, target)
    return Warehouse(spark, target).read(YIELDS)


BACKFILL_YIELDS_SQL = f"WITH {sql.LOADED_CTE} SELECT * FROM loaded_yields"


def backfill_indicators(spark: SparkSession, source: str) -> DataFrame:
    """Reload the indicators table in full, skipping series that fail, and return it."""
    target = create_scratch_folder(spark, "backfill")
    backfill.backfill_indicators(spark, source, target)
    indicators = Warehouse(spark, target).read(INDICATORS)
    return indicators.select(
        "series_id", "obs_date", "economy_id", "series_name", "obs_value"
    )


BACKFILL_INDICATORS_SQL = f"""
WITH {sql.LOADED_CTE}
SELECT series_id, obs_date, economy_id, series_name, obs_value FROM loaded WHERE kind = 'indicator'
"""


def materialize_spreads(spark: SparkSession, source: str) -> DataFrame:
    """Write and return the spreads table, cast to the yield decimal type with null on overflow."""
    target = create_scratch_folder(spark, "spreads")
    backfill.materialize_spreads(spark, source, target)
    return Warehouse(spark, target).read(backfill.NARROW_SPREADS)


MATERIALIZE_SPREADS_SQL = f"""
WITH {sql.SPREADS_CTE}
SELECT economy_id, obs_date, TRY_CAST(spread AS DECIMAL(6,2)) AS spread_10y_2y FROM spreads
"""


def refresh_keeping_failed_series(spark: SparkSession, source: str) -> DataFrame:
    """Reload yields, retaining existing rows for failed series, and label each row's origin."""
    target = create_scratch_folder(spark, "refresh")
    backfill.refresh_yields(spark, source, target)
    published = Warehouse(spark, target).current()
    return updates.with_origin(
        published.read(YIELDS),
        Inputs(spark, source).catalog,
        published.read(backfill.LOAD_REPORT),
    )


REFRESH_KEEPING_FAILED_SERIES_SQL = f"""
WITH {sql.LOADED_CTE}
SELECT *, 'fetched' AS origin FROM loaded_yields
UNION ALL
SELECT y.economy_id, obs_date, maturity, yield_pct, 'kept'
FROM stored_yields y JOIN statuses s ON s.economy_id = y.economy_id AND series_name = maturity
WHERE kind = 'curve' AND status NOT IN ('loaded', 'empty')
"""


def refresh_indicators(spark: SparkSession, source: str) -> DataFrame:
    """Reload and return the indicators table, retaining existing rows for failed series."""
    target = create_scratch_folder(spark, "refresh")
    backfill.refresh_indicators(spark, source, target)
    return Warehouse(spark, target).read(INDICATORS)


REFRESH_INDICATORS_SQL = f"""
WITH {sql.LOADED_CTE},
failed AS (FROM statuses WHERE kind = 'indicator' AND status NOT IN ('loaded', 'empty'))
SELECT economy_id, obs_date, series_id, series_name, obs_value FROM loaded WHERE kind = 'indicator'
UNION ALL BY NAME
SELECT * FROM stored_indicators SEMI JOIN failed USING (economy_id, series_name)
"""


def refresh_recent_history(spark: SparkSession, source: str) -> DataFrame:
    """Reload observations from 2025 onward and return all rows of the three core tables."""
    target = create_scratch_folder(spark, "refresh")
    backfill.refresh_recent(spark, source, target, REFRESH_FROM)
    published = Warehouse(spark, target).current()
    tables = {table.name: published.read(table) for table in CORE_TABLES}
    return coverage.union_labelled_tables("table_name", tables)


REFRESH_RECENT_HISTORY_SQL = f"""
WITH {sql.LOADED_CTE}, {sql.STORED_ROWS_CTE},
sound AS (FROM statuses WHERE status IN ('loaded', 'empty')),
refreshed AS (
    SELECT economy_id, kind, series_name, obs_date, obs_value
    FROM loaded WHERE obs_date >= DATE '{REFRESH_FROM}'
    UNION ALL
    SELECT economy_id, kind, series_name, obs_date, obs_value
    FROM stored_rows LEFT JOIN sound USING (economy_id, kind, series_name)
    WHERE obs_date < DATE '{REFRESH_FROM}' OR status IS NULL),
refreshed_yields AS (
    SELECT economy_id, obs_date, series_name AS maturity, obs_value AS yield_pct
    FROM refreshed WHERE kind = 'curve'),
{sql.build_spreads_cte("refreshed_yields")}
SELECT if(kind = 'curve', 'yields', 'indicators') AS table_name, economy_id, obs_date, series_name,
       obs_value
FROM refreshed
UNION ALL SELECT 'spreads', economy_id, obs_date, '10Y-2Y', spread FROM spreads
"""


def backfill_missing_series(spark: SparkSession, source: str) -> DataFrame:
    """Backfill only the series with no stored rows and return the inserted rows."""
    target = create_scratch_folder(spark, "backfill")
    inserted = coverage.union_stored_observations(
        *backfill.backfill_missing(spark, source, target)
    )
    return inserted.select("economy_id", "series_name", "obs_date", "kind", "obs_value")


BACKFILL_MISSING_SERIES_SQL = f"""
WITH {sql.LOADED_CTE}, {sql.STORED_ROWS_CTE}
SELECT economy_id, series_name, obs_date, kind, obs_value
FROM loaded ANTI JOIN stored_rows USING (economy_id, kind, series_name)
"""


def reload_differences(spark: SparkSession, source: str) -> DataFrame:
    """Return the values a full reload would insert, delete or update, without modifying tables."""
    inputs = Inputs(spark, source)
    histories = payloads.validate_histories(
        ensure_min_parallelism(inputs.payloads), inputs.catalog
    )
    differences = updates.compute_reload_differences(
        histories, inputs.yields, inputs.indicators
    )
    with inputs.reading_bodies():
        return materialize(differences, "differences")


RELOAD_DIFFERENCES_SQL = f"""
WITH {sql.LOADED_CTE}, {sql.STORED_ROWS_CTE},
previous AS (
    SELECT series_id, obs_date, obs_value AS old_value
    FROM stored_rows JOIN statuses USING (economy_id, kind, series_name)
    WHERE status IN ('loaded', 'empty'))
SELECT series_id, obs_date,
       CASE WHEN old_value IS NULL THEN 'added' WHEN obs_value IS NULL THEN 'removed'
            ELSE 'revised' END AS difference,
       old_value, obs_value AS new_value
FROM previous FULL JOIN loaded USING (series_id, obs_date)
WHERE old_value IS DISTINCT FROM obs_value
"""
