"""Tests that core tables are registered in the Spark catalog with their latest data and layout."""

import re
import shutil
import subprocess
import sys
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tenorline.operators.constraints import ConstraintViolation
from tenorline.operators.selection import filter_date_range
from tenorline.plans import incremental
from tenorline.plans.named_tables import name_tables, publish_tables
from tenorline.queries.publishing import SQL_OVER_NAMED_TABLES_SQL
from tenorline.sources import layout
from tenorline.sources.inputs import Inputs
from tenorline.sources.streams import replay
from tenorline.sources.tables import CORE_TABLES, INDICATORS, OBSERVATION_FEED, YIELDS
from tenorline.sources.warehouse import Warehouse
from tenorline.streaming.history import maintain_history
from tenorline.streaming.runner import DRAIN
from tests.support import at_minute, collect_sorted, make_series, write_inputs

OLD = "1969-12-31"
MON = "2025-11-24"
TUE = "2025-12-02"

TABLES = dict(
    series_catalog=make_series(1, "2Y", "10Y", "fed_funds"),
    stored_yields=[(1, OLD, "2Y", 5), (1, MON, "2Y", 1), (1, MON, "10Y", 3)],
    stored_indicators=[(1, MON, "1-fed_funds", "fed_funds", 5)],
    observation_feed=[
        (1, "1-2Y", OLD, ".", at_minute(0)),
        (2, "1-10Y", MON, "4", at_minute(0)),
        (3, "1-10Y", TUE, "9000", at_minute(0)),
        (4, "1-2Y", TUE, "-9000", at_minute(0)),
    ],
)
UPDATED_YIELDS = [(MON, "1.00"), (MON, "4.00"), (TUE, "-9000.00"), (TUE, "9000.00")]


def create_database(spark, base_dir: Path) -> str:
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{base_dir / name}'")
    return name


@pytest.fixture
def database(spark, tmp_path):
    return create_database(spark, tmp_path)


@pytest.fixture
def values(spark, database):
    """Return a function that queries a table by name for its dates and values."""
    columns = {
        "yields": "yield_pct",
        "spreads": "spread_10y_2y",
        "indicators": "obs_value",
    }
    return lambda name: collect_sorted(
        spark.sql(f"SELECT obs_date, {columns[name]} FROM {database}.{name}")
    )


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("small"), **TABLES)


def corrupt_years_outside(target: str, first_year: int, last_year: int) -> None:
    """Corrupt Parquet files outside the inclusive year range so that reading them fails."""
    for file in Path(target).glob("*/*/part=*/*.parquet"):
        if not first_year <= int(file.parent.name.split("_")[1]) <= last_year:
            file.write_bytes(b"spoiled on purpose")


def test_missing_tables_are_created_empty_with_expected_schema(spark, target, database):
    name_tables(spark, target, database)
    table_dfs = [spark.table(f"{database}.{table.name}") for table in CORE_TABLES]
    assert [", ".join(map(" ".join, df.dtypes)) for df in table_dfs] == [
        f"{YIELDS.columns}, obs_year int",
        "economy_id bigint, obs_date date, spread_10y_2y decimal(6,2), obs_year int",
        f"{INDICATORS.columns}, obs_year int",
    ]
    assert [df.count() for df in table_dfs] == [0, 0, 0]
    with pytest.raises(AnalysisException):
        spark.sql(
            f"INSERT INTO {database}.spreads VALUES (1, DATE '2020-01-02', 1, 2020)"
        )


def test_registered_tables_reflect_updates_and_reloads(
    spark, small, target, database, values
):
    publish_tables(spark, small, target, database)
    release_number = Warehouse(spark, target).current().number
    assert name_tables(spark, target) == database and values("indicators") == [
        (MON, "5.00")
    ]
    assert Warehouse(spark, target).current().number == release_number

    incremental.apply_feed(spark, small, target)
    assert (values("yields"), values("spreads")) == (
        UPDATED_YIELDS,
        [(MON, "3.00"), (TUE, None)],
    )
    publish_tables(spark, small, target)
    assert values("yields") == [(OLD, "5.00"), (MON, "1.00"), (MON, "3.00")]
    assert values("spreads") == [(MON, "2.00")]


def test_registered_tables_reflect_streaming_updates(
    spark, small, target, database, values
):
    inputs = Inputs(spark, small)
    publish_tables(spark, small, target, database)
    maintain_history(
        replay(inputs, OBSERVATION_FEED), inputs, target, DRAIN
    ).awaitTermination()
    assert values("yields") == UPDATED_YIELDS


def test_rejected_load_preserves_registered_tables(
    spark, small, target, database, values, tmp_path
):
    publish_tables(spark, small, target, database)
    invalid_source = write_inputs(
        tmp_path / "bad", stored_indicators=TABLES["stored_indicators"] * 2
    )
    with pytest.raises(ConstraintViolation):
        publish_tables(spark, invalid_source, target)
    assert (len(values("yields")), values("indicators")) == (3, [(MON, "5.00")])


def test_reload_with_more_buckets_keeps_all_rows(
    spark, small, target, database, values, tmp_path
):
    publish_tables(spark, small, target, database)
    yield_rows = [(economy, MON, "2Y", 1) for economy in range(600)]
    publish_tables(
        spark, write_inputs(tmp_path / "many", stored_yields=yield_rows), target
    )
    assert Warehouse(spark, target).current().stored(YIELDS).layout.buckets == 8
    assert (len(values("yields")), len(spark.catalog.listTables(database))) == (600, 6)


def test_table_names_resolve_to_last_registered_warehouse(
    spark, small, tmp_path, database, values
):
    first_target = str(tmp_path / "first")
    second_target = str(tmp_path / "second")
    publish_tables(spark, small, first_target, database)
    name_tables(spark, second_target, database)
    incremental.apply_feed(spark, small, first_target)
    assert (values("yields"), Inputs(spark, first_target).yields.count()) == ([], 4)
    name_tables(spark, first_target)
    assert values("yields") == UPDATED_YIELDS


def test_registration_does_not_overwrite_unrelated_view(spark, target, database):
    spark.sql(f"CREATE VIEW {database}.yields AS SELECT 'wheat' AS crop")
    with pytest.raises(ValueError):
        name_tables(spark, target, database)
    assert collect_sorted(spark.table(f"{database}.yields")) == [("wheat",)]


def test_new_session_registers_tables_without_writing(
    spark, small, target, database, tmp_path
):
    publish_tables(spark, small, target, database)
    files = set(Path(target).rglob("*"))
    statement = (
        "SELECT * FROM spreads JOIN indicators USING (economy_id, obs_date, obs_year)"
    )
    script = f"import sys; sys.path[:0] = {sys.path!r}; from tenorline.cli import main; main()"
    command = [
        sys.executable,
        "-c",
        script,
        "--local",
        "1",
        "sql",
        statement,
        "--source",
        target,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, check=True
    )
    assert f"|1|{MON}|2025|2.00|1-fed_funds|fed_funds|5.00|" in result.stdout.replace(
        " ", ""
    )
    assert set(Path(target).rglob("*")) == files
