"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tenorline.conventions import INDICATOR_NAMES, STANDARD_TENORS
from tenorline.sources.json_files import file_path

_TEXT = pa.string()
_ID = pa.int64()
_INT = pa.int32()
_DAY = pa.date32()
_TIMESTAMP = pa.timestamp("us", "UTC")

SCHEMAS = {
    "tenors": dict(maturity=_TEXT, tenor_rank=_INT, tenor_months=_INT),
    "series_catalog": dict(
        series_id=_TEXT, economy_id=_ID, kind=_TEXT, series_name=_TEXT, units=_TEXT
    ),
    "provider_recordings": dict(
        recording_id=_ID,
        series_id=_TEXT,
        units=_TEXT,
        observation_start=_DAY,
        sort_order=_TEXT,
        row_limit=_INT,
        wait_ms=_INT,
        http_status=_INT,
        body=_TEXT,
    ),
    "history_payloads": dict(
        series_id=_TEXT, fetched_at=_TIMESTAMP, http_status=_INT, body=_TEXT
    ),
    "poll_responses": dict(
        series_id=_TEXT,
        run_at=_TIMESTAMP,
        fetched_at=_TIMESTAMP,
        http_status=_INT,
        body=_TEXT,
    ),
    "observation_feed": dict(
        seq=_ID, series_id=_TEXT, obs_date=_DAY, value_text=_TEXT, fetched_at=_TIMESTAMP
    ),
    "stored_yields": dict(
        economy_id=_ID, obs_date=_DAY, maturity=_TEXT, yield_pct=pa.decimal128(6, 2)
    ),
    "stored_indicators": dict(
        economy_id=_ID,
        obs_date=_DAY,
        series_id=_TEXT,
        series_name=_TEXT,
        obs_value=pa.decimal128(10, 2),
    ),
    "price_levels": dict(economy_id=_ID, basket=_TEXT, obs_date=_DAY, value_text=_TEXT),
    "economy_events": dict(
        event_id=_ID, economy_id=_ID, event_name=_TEXT, event_date=_DAY
    ),
    "recessions": dict(economy_id=_ID, start_date=_DAY, end_date=_DAY),
}


def at_minute(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after the start of the test polling day."""
    return datetime(2025, 12, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_body(*observations: tuple) -> str:
    """Build a provider JSON response body from ``(date, value)`` pairs."""
    return json.dumps(
        {"observations": [{"date": d, "value": v} for d, v in observations]}
    )


def make_series(economy_id: int, *names: str) -> list[tuple]:
    """Build series catalog rows with IDs of the form ``<economy>-<name>``."""
    return [
        (
            f"{economy_id}-{n}",
            economy_id,
            "indicator" if n in INDICATOR_NAMES else "curve",
            n,
            None,
        )
        for n in names
    ]


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table.

    Dates may be given as ISO strings, and decimals as strings or numbers.
    """
    schema = pa.schema(SCHEMAS[name])

    def coerce(value, field: pa.Field):
        if pa.types.is_decimal(field.type) and value is not None:
            return Decimal(str(value)).quantize(Decimal("0.01"))
        return (
            date.fromisoformat(value)
            if field.type == _DAY and isinstance(value, str)
            else value
        )

    records = [
        {f.name: coerce(v, f) for f, v in zip(schema, row, strict=True)} for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_inputs(directory: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet files and return the directory path.

    Omitted tables are empty, except ``tenors``, which defaults to the standard tenors.
    """
    directory.mkdir(parents=True, exist_ok=True)
    default_tenors = [
        (t.maturity, rank, t.months) for rank, t in enumerate(STANDARD_TENORS, 1)
    ]
    tables.setdefault("tenors", default_tenors)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def document_path(target: str | Path, directory: str, name: object) -> Path:
    """Return the path of the JSON file for an economy or series."""
    return Path(target, directory, file_path(str(name)))


def run_sql(source: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_pandas(table: DataFrame | pa.Table, *sort_columns: str) -> pd.DataFrame:
    """Convert a table to pandas, casting decimals to floats and optionally sorting the rows."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    decimal_columns = [
        field.name for field in table.schema if pa.types.is_decimal(field.type)
    ]
    pdf = table.to_pandas().astype(dict.fromkeys(decimal_columns, float))
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def row_counts(table: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each distinct row, with timestamps normalized to UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    values = [
        [tuple(v) if isinstance(v, list) else v for v in c.to_pylist()] for c in columns
    ]
    return Counter(zip(*values))


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted tuples, with dates and decimals as strings for comparison with literals."""
    collected = row_counts(rows.select(*columns) if columns else rows).elements()
    normalized = [
        tuple(str(v) if isinstance(v, date | Decimal) else v for v in row)
        for row in collected
    ]
    return sorted(
        normalized, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_counts = row_counts(actual)
    expected_counts = row_counts(expected)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


@contextmanager
def run_ahead(
    request, param_name: str, func: Callable
) -> Iterator[dict[object, Future]]:
    """Run ``func`` concurrently for each value of ``param_name`` in a module's selected tests.

    Small Spark jobs spend most of their time waiting, so overlapping them speeds up the suite
    considerably.
    """
    tests = [item for item in request.session.items if _uses_fixture(item, request)]
    values = dict.fromkeys(test.callspec.params[param_name] for test in tests)
    pool = ThreadPoolExecutor(6)
    try:
        yield {value: pool.submit(func, value) for value in values}
    finally:
        pool.shutdown(cancel_futures=True)


def _uses_fixture(item, request) -> bool:
    return item.module is request.module and request.fixturename in item.fixturenames
