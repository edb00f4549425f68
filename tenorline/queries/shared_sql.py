"""Shared SQL expressions and CTEs for the DuckDB reference queries."""

from tenorline.conventions import NOTABLE_DATES


def is_number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_finite = f"isfinite(TRY_CAST({expr} AS DOUBLE))"
    return f"coalesce(regexp_full_match({expr}, '{pattern}') AND {is_finite}, false)"


def number(expr: str, sql_type: str = "DOUBLE") -> str:
    return f"CASE WHEN {is_number(expr)} THEN TRY_CAST(trim({expr}) AS {sql_type}) END"


def quoted_spread_sql(long_expr: str, short_expr: str) -> str:
    exact_spread = f"{number(long_expr, 'DECIMAL(36,18)')} - {number(short_expr, 'DECIMAL(36,18)')}"
    both_quoted = f"{number(long_expr)} <> 0 AND {number(short_expr)} <> 0"
    return f"CASE WHEN {both_quoted} THEN round({exact_spread}, 2)::DOUBLE END"


def is_well_formed(body: str) -> str:
    return f"""CASE WHEN json_valid({body}) THEN json_type({body}) = 'OBJECT'
        AND coalesce(json_type({body}, '$.observations'), 'ARRAY') = 'ARRAY' ELSE false END"""


def build_spreads_cte(yields_table: str) -> str:
    return f"""spreads AS (
    SELECT economy_id, obs_date, (l.yield_pct - s.yield_pct)::DECIMAL(7,2) AS spread
    FROM {yields_table} l JOIN {yields_table} s USING (economy_id, obs_date)
    WHERE l.maturity = '10Y' AND s.maturity = '2Y')"""


def build_monthly_points_cte(yields_table: str) -> str:
    return f"""monthly_points AS (
    SELECT * FROM {yields_table} SEMI JOIN (
        SELECT economy_id, min(obs_date) AS obs_date FROM {yields_table}
        GROUP BY economy_id, year(obs_date), month(obs_date)) USING (economy_id, obs_date))"""


def build_curves_cte(points_table: str) -> str:
    return f"""curves AS (
    SELECT economy_id, obs_date,
           list(maturity ORDER BY tenor_rank NULLS LAST, maturity) AS maturities,
           list(yield_pct::DOUBLE ORDER BY tenor_rank NULLS LAST, maturity) AS yield_values
    FROM {points_table} LEFT JOIN tenors USING (maturity) GROUP BY economy_id, obs_date)"""


def build_latest_values_cte(kind: str, sql_type: str) -> str:
    return f"""winners AS (
    SELECT economy_id, series_name, obs_date, {number("value_text", sql_type)} AS obs_value
    FROM observation_feed JOIN series_catalog USING (series_id)
    WHERE kind = '{kind}' AND obs_date IS NOT NULL AND (value_text = '.' OR obs_value IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, seq DESC) = 1)"""


def build_horizon_cte(series_table: str, keys: str) -> str:
    return f"""covered AS (
    SELECT * FROM {series_table} JOIN (
        SELECT {keys}, max(obs_date) AS anchor_date, arg_max(obs_value, obs_date) AS latest_value,
               unnest(['52W', '2Y', '5Y', '10Y', '50Y']) AS horizon,
               unnest([to_days(364), to_years(2), to_years(5), to_years(10), to_years(50)]) AS span
        FROM {series_table} GROUP BY {keys}) USING ({keys})
    WHERE obs_date > anchor_date - span)"""


def build_control_totals_query(observations_table: str) -> str:
    return f"""
SELECT economy_id, table_name, count(obs_date) AS row_count,
       count(DISTINCT obs_date) AS distinct_dates,
       count(*) FILTER (obs_value < 0) AS negative_rows, min(obs_date) AS first_date,
       max(obs_date) AS last_date, sum(obs_value)::DECIMAL(20,2) AS value_sum
FROM (SELECT DISTINCT economy_id, unnest(['yields', 'spreads', 'indicators']) AS table_name
      FROM series_catalog)
LEFT JOIN (
    SELECT economy_id, if(kind = 'curve', 'yields', 'indicators') AS table_name, obs_date, obs_value
    FROM {observations_table}
    UNION ALL SELECT economy_id, 'spreads', obs_date, spread FROM spreads
) USING (economy_id, table_name) GROUP BY economy_id, table_name"""


def build_attempts_cte(request_filter: str) -> str:
    return f"""turns AS (
    SELECT r.*, row_number() OVER (PARTITION BY r.series_id ORDER BY recording_id) AS turn
    FROM provider_recordings r JOIN series_catalog c
      ON r.series_id = c.series_id AND r.units IS NOT DISTINCT FROM nullif(c.units, '')
    WHERE {request_filter})"""


def response_summary_sql(status: str, body: str) -> str:
    return f"""{status} AS http_status,
       CASE WHEN {status} IS NULL THEN 'no_answer' WHEN {status} = 200 THEN 'answered'
            WHEN {status} BETWEEN 400 AND 499 THEN 'refused' ELSE 'failed' END AS outcome,
       strlen({body}) AS body_bytes, sha256({body}) AS body_sha256"""


def build_response_summary_query(request_filter: str) -> str:
    return f"""
WITH {build_attempts_cte(request_filter)},
responses AS (
    SELECT series_id, turn, if(wait_ms >= 30000, NULL, http_status) AS status,
           if(wait_ms >= 30000, NULL, body) AS text,
           coalesce(status NOT IN (429, 500, 502, 503, 504), false) AS is_final
    FROM turns WHERE turn <= 3),
answers AS (
    SELECT * FROM responses WINDOW request AS (PARTITION BY series_id)
    QUALIFY turn = coalesce(min(turn) FILTER (is_final) OVER request, max(turn) OVER request))
SELECT series_id, coalesce(turn, 0)::INT AS attempts, {response_summary_sql("status", "text")}
FROM series_catalog LEFT JOIN answers USING (series_id)"""


SPREADS_CTE = build_spreads_cte("stored_yields")
MONTHLY_POINTS_CTE = build_monthly_points_cte("stored_yields")

NOTABLE_DATES_CTE = "notable(event_name, event_date) AS (VALUES {})".format(
    ", ".join(
        f"('{name}', DATE '{event_date}')" for name, event_date in NOTABLE_DATES.items()
    )
)

RUNS_CTE = f"""{SPREADS_CTE},
runs AS (
    SELECT *, spread < 0 AS inverted, max(obs_date) OVER (PARTITION BY economy_id) AS newest_date,
           row_number() OVER (PARTITION BY economy_id ORDER BY obs_date)
           - row_number() OVER (PARTITION BY economy_id, spread < 0 ORDER BY obs_date) AS run
    FROM spreads)"""

PERIODS_CTE = f"""{RUNS_CTE},
periods AS (
    SELECT economy_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
           count(*) AS inverted_days, min(spread) AS trough,
           first(obs_date ORDER BY spread, obs_date) AS trough_date,
           max(obs_date) = max(newest_date) AS ongoing
    FROM runs WHERE inverted GROUP BY economy_id, run)"""

STORED_ROWS_CTE = """stored_rows AS (
    SELECT economy_id, 'curve' AS kind, maturity AS series_name, obs_date,
           yield_pct::DECIMAL(10,2) AS obs_value
    FROM stored_yields
    UNION ALL
    SELECT economy_id, 'indicator', series_name, obs_date, obs_value FROM stored_indicators)"""

FEED_CTE = """feed AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
    FROM observation_feed)"""

VALID_FEED_CTE = f"""{FEED_CTE},
valid_feed AS (
    SELECT *, {number("value_text")} AS obs_value
    FROM feed SEMI JOIN series_catalog USING (series_id)
    WHERE obs_date IS NOT NULL AND (value_text = '.' OR {is_number("value_text")}))"""

LATEST_PER_SERIES_CTE = f"""{VALID_FEED_CTE},
newest AS (
    SELECT * FROM valid_feed QUALIFY row_number() OVER (
        PARTITION BY series_id ORDER BY obs_date DESC, fetched_at DESC, seq DESC) = 1)"""

RESPONSES_CTE = """responses AS (
    SELECT DISTINCT series_id, economy_id, kind, series_name, http_status, body,
           make_timestamp(epoch_us(run_at)) AS run_at,
           make_timestamp(epoch_us(fetched_at)) AS fetched_at
    FROM poll_responses JOIN series_catalog USING (series_id))"""

PARSED_RESPONSES_CTE = f"""{RESPONSES_CTE},
answers AS (
    SELECT *, json_extract_string(document, '$.observations[0].date') AS date_text,
           json_extract_string(document, '$.observations[0].value') AS value_text,
           coalesce(document IS NOT NULL AND (
               coalesce(json_array_length(document, '$.observations'), 0) = 0
               OR date_text IS NOT NULL AND (value_text = '.' OR {is_number("value_text")})
           ), false) AS good
    FROM (SELECT *, CASE WHEN http_status = 200 AND {is_well_formed("body")} THEN body END
                    AS document
          FROM responses))"""

ELEMENTS_CTE = f"""elements AS (
    SELECT series_id, element_no, json_extract_string(element, '$.date') AS date_text,
           json_extract_string(element, '$.value') AS value_text
    FROM (SELECT series_id, unnest(listed) AS element, generate_subscripts(listed, 1) AS element_no
          FROM (SELECT series_id, json_extract(CASE WHEN {is_well_formed("body")} THEN body END,
                                               '$.observations[*]') AS listed
                FROM history_payloads WHERE http_status = 200)))"""

LOADED_CTE = f"""{ELEMENTS_CTE},
points AS (
    SELECT series_id, economy_id, kind, series_name, {is_number("value_text")} AS is_numeric,
           CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(date_text AS DATE) END AS obs_date,
           (CASE kind WHEN 'curve' THEN {number("value_text", "DECIMAL(6,2)")}
                 ELSE {number("value_text", "DECIMAL(10,2)")} END)::DECIMAL(10,2) AS obs_value
    FROM elements JOIN series_catalog USING (series_id) WHERE value_text IS DISTINCT FROM '.'),
statuses AS (
    SELECT series_id, economy_id, kind, series_name,
           CASE WHEN kind IS NULL THEN 'uncatalogued'
                WHEN fetched_at IS NULL THEN 'not_fetched'
                WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN NOT {is_well_formed("body")} THEN 'malformed'
                ELSE coalesce(finding, 'empty') END AS status
    FROM series_catalog FULL JOIN history_payloads USING (series_id) LEFT JOIN (
        SELECT series_id,
               CASE WHEN count(obs_date) < count(*) THEN 'bad_date'
                    WHEN NOT bool_and(is_numeric) THEN 'bad_value'
                    WHEN count(DISTINCT obs_date) < count(*) THEN 'repeated_date'
                    WHEN count(obs_value) < count(*) THEN 'out_of_range'
                    WHEN max(obs_date) >= DATE '1960-01-01' THEN 'loaded' END AS finding
        FROM points GROUP BY series_id) USING (series_id)),
loaded AS (
    SELECT * FROM points
    WHERE obs_date >= DATE '1960-01-01'
      AND series_id IN (SELECT series_id FROM statuses WHERE status = 'loaded')),
loaded_yields AS (
    SELECT economy_id, obs_date, series_name AS maturity, obs_value::DECIMAL(6,2) AS yield_pct
    FROM loaded WHERE kind = 'curve')"""
