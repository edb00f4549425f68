"""Tests that write volume scales with the size of an update, regardless of table size."""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    input_file_name,
    isnull,
    lit,
    sequence,
)

from tenorline.operators.spreads import build_spreads_table
from tenorline.plans.incremental import derive_spreads, upsert_curves
from tenorline.plans.named_tables import reorganize_tables
from tenorline.sources import layout
from tenorline.sources.layout import Layout
from tenorline.sources.tables import SPREADS, YIELDS
from tenorline.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, collect_sorted

LAST_DAY = date(2025, 9, 28)
ECONOMIES_PER_BUCKET = 4

# Hash skew can roughly double the economies in a bucket, and each has two maturities per day.
ROWS_PER_BUCKET_DAY = 2 * ECONOMIES_PER_BUCKET * 2


@pytest.fixture(scope="module", autouse=True)
def narrow_buckets():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layout, "ECONOMIES_PER_BUCKET", ECONOMIES_PER_BUCKET)
        yield


def make_daily_yields(spark, num_economies: int, start_date: date) -> DataFrame:
    return (
        spark.range(num_economies)
        .select(col("id").alias("economy_id"), lit(1).alias("yield_pct"))
        .withColumn("obs_date", explode(sequence(lit(start_date), lit(LAST_DAY))))
        .withColumn("maturity", explode(lit(["2Y", "10Y"])))
    )


class Store:
    """Test warehouse of yields and spreads that reports how many rows each update writes."""

    def __init__(self, folder: Path, yields: DataFrame):
        self.folder = folder
        self.warehouse = Warehouse(yields.sparkSession, str(folder))
        with self.warehouse.publish() as draft:
            draft.replace(YIELDS, yields)
            derive_spreads(draft)

    def update(self, *rows: tuple) -> tuple[int, ...]:
        """Upsert yields (nulls are deletes) and return counts of yield and spread rows written."""
        changes_df = make_df(self.warehouse.spark, "stored_yields", rows)
        old_files = set(self.folder.rglob("*.parquet"))
        with self.warehouse.publish() as draft:
            upsert_curves(draft, changes_df.withColumn("deleted", isnull("yield_pct")))
        table_files = (
            set(self.folder.glob(f"{t.name}/**/*.parquet")) for t in (YIELDS, SPREADS)
        )
        return tuple(
            sum(pq.read_metadata(f).num_rows for f in files - old_files)
            for files in table_files
        )

    def weeks(self) -> set[tuple[int, int]]:
        return {
            (year, week)
            for _, year, week in self.warehouse.current().partitions(YIELDS)
        }

    def assert_consistent(self) -> None:
        release = self.warehouse.current()
        assert_same_rows(
            release.read(SPREADS), build_spreads_table(release.read(YIELDS))
        )
        for table in map(release.stored, (YIELDS, SPREADS)):
            partition_dir = concat(
                lit("="), concat_ws("_", *table.partition_values()), lit("/")
            )
            assert (
                release.read(table)
                .where(~input_file_name().contains(partition_dir))
                .isEmpty()
            )


@pytest.fixture(scope="module", params=[6, 48], ids="{} economies".format)
def store(request, spark, tmp_path_factory):
    yields = make_daily_yields(spark, request.param, date(2019, 1, 1))
    return Store(tmp_path_factory.mktemp("store"), yields)


def test_noop_upserts_and_deletes_write_nothing(store):
    release_number = store.warehouse.current().number
    unchanged = [
        (economy, day, "10Y", 1)
        for economy in range(6)
        for day in ("2019-05-03", LAST_DAY)
    ]
    assert store.update(
        *unchanged, (1, LAST_DAY, "5Y", None), (1, "1990-01-02", "2Y", None)
    ) == (0, 0)
    assert store.warehouse.current().number == release_number


def test_new_day_rewrites_at_most_one_weekly_partition(store):
    day = LAST_DAY + timedelta(1)
    yields_written, spreads_written = store.update(
        (1, day, "10Y", 3), (1, day, "2Y", 1)
    )
    assert 0 < spreads_written < yields_written <= 7 * ROWS_PER_BUCKET_DAY


def test_each_historical_revision_rewrites_at_most_one_yearly_partition(store):
    revisions = [(0, "2019-12-31", "2Y", 2), (3, "2021-06-01", "2Y", None)]
    revisions += [(5, "2024-01-01", "10Y", 7)]
    yields_written, spreads_written = store.update(*revisions)
    assert (
        0
        < spreads_written
        < yields_written
        <= len(revisions) * 366 * ROWS_PER_BUCKET_DAY
    )
    store.assert_consistent()


def test_updating_non_spread_maturity_does_not_rewrite_spreads(store):
    yields_written, spreads_written = store.update((2, "2020-02-29", "30Y", 4))
    assert yields_written and not spreads_written


def test_old_weekly_partitions_are_compacted_into_yearly_partitions(spark, tmp_path):
    store = Store(tmp_path, make_daily_yields(spark, 2, date(2025, 8, 1)))
    rng = random.Random(2)
    expected = {row[:3]: row[3] for row in collect_sorted(store.warehouse.read(YIELDS))}
    for step in range(1, 5):
        days = [LAST_DAY + timedelta(rng.randint(-90, 110 * step)) for _ in range(25)]
        days += [LAST_DAY + timedelta(110 * step), date.max]
        keys = [
            (rng.randrange(2), str(day), maturity)
            for day in days
            for maturity in ("2Y", "10Y")
        ]
        changes = {key: rng.choice([None, "1.00", "2.50", "-3.00"]) for key in keys}
        store.update(*((*key, value) for key, value in changes.items()))
        expected = {key: value for key, value in (expected | changes).items() if value}
    assert {
        row[:3]: row[3] for row in collect_sorted(store.warehouse.read(YIELDS))
    } == expected
    assert [week for year, week in store.weeks() if year == 2025] == [0]
    store.assert_consistent()


def test_reorganize_adds_buckets_for_new_economies_and_preserves_rows(spark, tmp_path):
    store = Store(tmp_path, make_daily_yields(spark, 2, date(2024, 12, 1)))
    store.update(
        *(
            (economy, LAST_DAY, maturity, 2)
            for economy in range(14)
            for maturity in ("2Y", "10Y")
        )
    )
    original_df = store.warehouse.read(YIELDS)
    releases = []
    for _ in range(2):
        reorganize_tables(spark, str(tmp_path))
        releases.append(store.warehouse.current().number)
    assert store.warehouse.current().stored(
        SPREADS
    ).layout.buckets == 4 and releases == [3, 3]
    assert_same_rows(store.warehouse.read(YIELDS), original_df)
    store.assert_consistent()


def test_future_date_does_not_advance_weekly_partition_cutoff(spark):
    df = make_df(
        spark, "stored_yields", [(1, day, "2Y", 1) for day in (LAST_DAY, date.max)]
    )
    assert Layout.fitting(df) == Layout(1, "2025-08-27")
    assert Layout(1, "2025-08-27").aged([(0, 2025, 40), (0, 20_000, 1)]) == Layout(
        1, "2025-08-27"
    )


def test_date_range_read_prunes_yearly_and_weekly_partitions(spark, target):
    warehouse = Warehouse(spark, target)
    yields_df = warehouse.replace(
        YIELDS, make_daily_yields(spark, 1, date(2023, 12, 1))
    )
    file_by_date = dict(yields_df.select("obs_date", input_file_name()).collect())
    weekly_from = date.fromisoformat(
        warehouse.current().stored(YIELDS).layout.weekly_from
    )
    day_before_cutoff = weekly_from - timedelta(days=1)
    for start, end in [
        (LAST_DAY, None),
        (weekly_from, None),
        (day_before_cutoff, weekly_from),
        (None, day_before_cutoff),
        (date(2023, 12, 31), date(2024, 1, 1)),
        (date(2026, 1, 1), None),
    ]:
        days = [
            day
            for day in file_by_date
            if (start or date.min) <= day <= (end or date.max)
        ]
        range_df = warehouse.read(YIELDS, start, end)
        assert range_df.count() == 2 * len(days)
        assert set(range_df.inputFiles()) == {file_by_date[day] for day in days}
