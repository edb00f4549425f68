"""Validate the provider's full-history responses and extract their observations."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    exists,
    greatest,
    inline,
    isnotnull,
    isnull,
    octet_length,
    posexplode,
    sha2,
    transform,
    when,
)

from tenorline.conventions import (
    CURVE,
    HISTORY_START,
    INDICATOR,
    INDICATOR_TYPE,
    MISSING_VALUE,
    TRANSIENT_STATUSES,
    YIELD_TYPE,
)
from tenorline.functions.bodies import observations
from tenorline.functions.dates import ISO_DATE, parse_date
from tenorline.functions.documents import make_struct
from tenorline.functions.numbers import PLAIN_DIGITS, parse_decimal, parse_double
from tenorline.functions.plain_histories import plain_points
from tenorline.operators.evaluation import with_pushdown_barrier

# Statuses of a valid response. A series with any other status loads no rows.
SOUND_STATUSES = ("loaded", "empty")


def validate_histories(
    payloads: DataFrame, catalog: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Return one row per series in either table, with its catalog entry, ``status`` and ``points``.

    Validation is all-or-nothing per series: one invalid element rejects that series only.
    ``points`` holds the rounded ``(obs_date, obs_value)`` records from ``start`` onward and is
    empty unless the status is "loaded"; ``row_count``, ``first_date`` and ``last_date`` summarize
    it. Each body is parsed once, in the scan stage, so only the typed result is shuffled for the
    catalog join.
    """
    elements = F.filter(
        observations(col("body")), lambda e: ~e["value"].eqNullSafe(MISSING_VALUE)
    )
    is_http_ok = col("http_status") == 200
    values = col("parsed.obs_value")
    parsed_responses = with_pushdown_barrier(
        payloads.withColumn("plain", plain_points(when(is_http_ok, col("body"))))
        .withColumn("elements", when(is_http_ok & isnull("plain"), elements))
        .withColumn("parsed", coalesce("plain", _parse_points(col("elements")))),
        fault=_failure_reason(),
        largest=greatest(array_max(values), -array_min(values)),
        recent=F.filter("parsed", lambda point: point["obs_date"] >= start),
    ).select("series_id", "fetched_at", "fault", "largest", "recent")

    overflows_yield_type = (
        isnotnull("largest") & col("largest").try_cast(YIELD_TYPE).isNull()
    )
    status = (
        when(isnull("kind"), "uncatalogued")
        .when(isnull("fetched_at"), "not_fetched")
        .when(isnotnull("fault"), col("fault"))
        .when((col("kind") == CURVE) & overflows_yield_type, "out_of_range")
        .when(F.size("recent") == 0, "empty")
        .otherwise("loaded")
    )
    points = when(col("status") == "loaded", col("recent")).otherwise(array())
    summary_cols = {
        "row_count": F.size("points").cast("bigint"),
        "first_date": array_min("points.obs_date"),
        "last_date": array_max("points.obs_date"),
    }
    # Force a sort-merge join: compressed responses look small enough to broadcast, but are not.
    return (
        catalog.join(parsed_responses.hint("merge"), "series_id", "full")
        .withColumn("status", status)
        .select(
            "series_id",
            "economy_id",
            "kind",
            "series_name",
            "status",
            points.alias("points"),
        )
        .withColumns(summary_cols)
    )


def _parse_points(elements: Column) -> Column:
    """Parse elements into typed ``(obs_date, obs_value)`` structs. Invalid fields become null."""

    def all_match(field: str, pattern: str) -> Column:
        return array_join(elements[field], ",").rlike(rf"\A(?:{pattern}(?:,|\z))*+\z")

    # Fast path: nearly every history is well-formed and can be validated and cast as one array.
    # A string that passes the regex only because it contains a comma still fails the cast.
    is_well_formed = all_match("date", ISO_DATE) & all_match("value", PLAIN_DIGITS)
    bulk_cast = elements.try_cast(
        f"array<struct<obs_date: date, obs_value: {INDICATOR_TYPE}>>"
    )
    parsed_per_element = transform(
        elements,
        lambda e: make_struct(
            obs_date=parse_date(e["date"]),
            obs_value=parse_decimal(e["value"], INDICATOR_TYPE),
        ),
    )
    return when(is_well_formed, bulk_cast).otherwise(parsed_per_element)


def _failure_reason() -> Column:
    """Return the first reason a response cannot be loaded into any table, or null if valid."""
    dates = col("parsed.obs_date")
    has_null_value = exists("parsed.obs_value", isnull)
    has_non_numeric = exists("elements", lambda e: parse_double(e["value"]).isNull())
    return (
        when(~col("http_status").eqNullSafe(200), "http_error")
        .when(isnull("plain") & isnull("elements"), "malformed")
        .when(exists(dates, isnull), "bad_date")
        .when(has_null_value & has_non_numeric, "bad_value")
        .when(F.size(array_distinct(dates)) < F.size(dates), "repeated_date")
        .when(has_null_value, "out_of_range")
    )


def load_report(histories: DataFrame) -> DataFrame:
    """Return each validated series' status, loaded row count and date range."""
    loaded_rows = col("row_count").alias("loaded_rows")
    return histories.select(
        "series_id", "status", loaded_rows, "first_date", "last_date"
    )


def explode_observations(histories: DataFrame) -> DataFrame:
    """Explode validated histories into one row per observation, keeping the catalog columns."""
    return histories.select(
        "series_id", "economy_id", "kind", "series_name", inline("points")
    )


def select_yields(observation_rows: DataFrame) -> DataFrame:
    """Select curve observations and project them to the yields table schema."""
    return observation_rows.where(col("kind") == CURVE).select(
        "economy_id",
        "obs_date",
        col("series_name").alias("maturity"),
        col("obs_value").cast(YIELD_TYPE).alias("yield_pct"),
    )


def select_indicators(observation_rows: DataFrame) -> DataFrame:
    """Select indicator observations and project them to the indicators table schema."""
    return observation_rows.where(col("kind") == INDICATOR).select(
        "economy_id", "obs_date", "series_id", "series_name", "obs_value"
    )


def find_retryable_series(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the catalog rows whose requests may succeed on retry.

    These have no response, a transient failure, or a truncated or malformed body. Non-transient
    errors are not retried, nor are well-formed bodies, even if their values are invalid.
    """
    status = col("http_status")
    is_well_formed = observations(col("body")).isNotNull()
    is_final = when(status == 200, is_well_formed).otherwise(
        ~status.isin(*TRANSIENT_STATUSES)
    )
    return catalog.join(
        payloads.where(is_final).select("series_id"), "series_id", "left_anti"
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with the request outcome, body size and SHA-256 digest."""
    status = col("http_status")
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status == 200, "answered")
        .when(status.between(400, 499), "refused")
        .otherwise("failed")
    )
    size = octet_length("body").cast("bigint")
    digest = sha2("body", 256)
    summaries = responses.withColumns(
        {"outcome": outcome, "body_bytes": size, "body_sha256": digest}
    )
    return summaries.drop("body")


def raw_observations(bodies: DataFrame) -> DataFrame:
    """Explode each well-formed ``body`` into its raw elements, including missing values."""
    elements = bodies.select("series_id", posexplode(observations(col("body"))))
    return elements.select(
        "series_id",
        (col("pos") + 1).cast("bigint").alias("element_no"),
        col("col.date").alias("date_text"),
        col("col.value").alias("value_text"),
        parse_double(col("col.value")).alias("obs_value"),
    )


def find_malformed_bodies(bodies: DataFrame) -> DataFrame:
    """Return the ``series_id`` and size of each ``body`` that cannot be parsed."""
    return bodies.where(observations(col("body")).isNull()).select(
        "series_id", octet_length("body").cast("bigint").alias("body_bytes")
    )
