"""Coverage reports and data quality checks for the stored tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators import coverage, quality, selection
from tenorline.operators.poll_health import is_failed_request
from tenorline.operators.spreads import build_spreads_table
from tenorline.plans.lookups import look_up_series
from tenorline.queries import shared_sql as sql
from tenorline.sources.inputs import Inputs
from tenorline.sources.scratch import create_scratch_folder
from tenorline.sources.tables import INDICATORS, YIELDS


def summary_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each economy's yield and indicator coverage, inverted days and latest inversion."""
    inputs = Inputs(spark, source)
    return coverage.build_summary_report(
        inputs.catalog, inputs.yields, inputs.indicators
    )


SUMMARY_REPORT_SQL = f"""
WITH {sql.SPREADS_CTE},
lines AS (
    SELECT DISTINCT economy_id, unnest(['yields', 'inversions']) AS section,
           unnest(['yields', 'inversions']) AS subject
    FROM series_catalog
    UNION ALL SELECT economy_id, kind, series_name FROM series_catalog WHERE kind = 'indicator'),
described AS (
    SELECT economy_id, 'inversions' AS section, 'inversions' AS subject, obs_date, spread
    FROM spreads WHERE spread < 0
    UNION ALL SELECT economy_id, 'yields', 'yields', obs_date, NULL FROM stored_yields
    UNION ALL SELECT economy_id, 'indicator', series_name, obs_date, NULL FROM stored_indicators)
SELECT economy_id, section, subject,
       array_to_string([upper(word[1]) || lower(word[2:])
                        FOR word IN string_split(replace(subject, '_', ' '), ' ')], ' ') AS heading,
       count(obs_date) AS row_count, count(DISTINCT obs_date) AS distinct_dates,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       arg_max(spread, obs_date) AS latest_spread
FROM lines LEFT JOIN described USING (economy_id, section, subject)
GROUP BY economy_id, section, subject
"""


def series_observations(
    spark: SparkSession,
    source: str,
    names: Sequence[str] = (),
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return stored yields and indicators in long format, with the provider's series IDs."""
    inputs = Inputs(spark, source)
    yields, indicators = (
        inputs.read(table, start, end) for table in (YIELDS, INDICATORS)
    )
    return selection.select_series(inputs.catalog, yields, indicators, names)


SERIES_OBSERVATIONS_SQL = f"""
WITH {sql.STORED_ROWS_CTE}
SELECT series_id, stored_rows.*
FROM stored_rows JOIN series_catalog USING (economy_id, kind, series_name)
"""


def select_series_by_id(spark: SparkSession, source: str) -> DataFrame:
    """Look up stored histories by ID for series with at least one failed poll."""
    failed_polls = Inputs(spark, source).responses.where(is_failed_request())
    return look_up_series(
        spark, source, create_scratch_folder(spark, "lookup"), failed_polls
    )


SELECT_SERIES_BY_ID_SQL = """
SELECT * FROM (
    SELECT series_id, 'indicator' AS kind, economy_id, series_name, obs_date, obs_value
    FROM stored_indicators
    UNION ALL
    SELECT series_id, kind, economy_id, series_name, obs_date, yield_pct
    FROM stored_yields JOIN series_catalog USING (economy_id)
    WHERE kind = 'curve' AND maturity = series_name)
WHERE series_id IN (SELECT series_id FROM poll_responses WHERE http_status IS DISTINCT FROM 200)
"""


def table_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-economy control totals of the stored tables, to reconcile against a backfill."""
    inputs = Inputs(spark, source)
    yields = inputs.yields
    tables = {
        "yields": yields,
        "spreads": build_spreads_table(yields),
        "indicators": inputs.indicators,
    }
    return coverage.compute_control_totals(inputs.catalog, tables)


TABLE_COVERAGE_SQL = f"WITH {sql.STORED_ROWS_CTE}, {sql.SPREADS_CTE} {sql.build_control_totals_query('stored_rows')}"


def series_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, first date and last date of each configured series."""
    inputs = Inputs(spark, source)
    return coverage.compute_series_coverage(
        inputs.catalog, inputs.yields, inputs.indicators
    )


SERIES_COVERAGE_SQL = f"""
WITH {sql.STORED_ROWS_CTE}
SELECT series_id, economy_id, kind, series_name, count(obs_date) AS row_count,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM series_catalog LEFT JOIN stored_rows USING (economy_id, kind, series_name) GROUP BY ALL
"""


def series_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find date ranges where a maturity is missing but others on the same curve are quoted."""
    return quality.gaps(Inputs(spark, source).yields)


SERIES_GAPS_SQL = """
WITH neighbours AS (
    SELECT *, lead(obs_date) OVER series AS next_date, lead(yield_pct) OVER series AS yield_after
    FROM stored_yields WINDOW series AS (PARTITION BY economy_id, maturity ORDER BY obs_date))
SELECT n.economy_id, maturity, min(d.obs_date) AS gap_start, max(d.obs_date) AS gap_end,
       count(*) AS missing_days, yield_pct AS yield_before, yield_after
FROM neighbours n JOIN (SELECT DISTINCT economy_id, obs_date FROM stored_yields) d
  ON d.economy_id = n.economy_id AND d.obs_date > n.obs_date AND d.obs_date < next_date
GROUP BY n.economy_id, maturity, n.obs_date, yield_pct, yield_after
"""


def yield_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Find likely input errors: yields at least 0.5 percentage points from their rolling median."""
    return quality.detect_spikes(Inputs(spark, source).yields)


YIELD_SPIKES_SQL = """
SELECT economy_id, maturity, obs_date, yield_pct,
       quantile_disc(yield_pct, 0.5) OVER five AS local_median,
       (yield_pct - local_median)::DECIMAL(7,2) AS deviation
FROM stored_yields
WINDOW five AS (
    PARTITION BY economy_id, maturity ORDER BY obs_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
QUALIFY count(*) OVER five = 5 AND max(obs_date) OVER five - min(obs_date) OVER five <= 31
    AND abs(deviation) >= 0.50
"""
