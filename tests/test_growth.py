"""Test that task count, not task size, scales with table size, without writing excess files."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, split

from tenorline.operators import evaluation, quality, ranges, spreads, updates
from tenorline.operators.constraints import ConstraintViolation
from tenorline.operators.coverage import union_labelled_tables
from tenorline.plans import backfill
from tenorline.plans.named_tables import publish_tables
from tenorline.plans.rebuild import rebuild
from tenorline.session import default_settings
from tenorline.sources import changes, layout
from tenorline.sources.layout import Layout
from tenorline.sources.scratch import materialize
from tenorline.sources.tables import YIELDS, Table
from tenorline.sources.warehouse import Warehouse
from tests.support import (
    make_body,
    make_df,
    at_minute,
    collect_sorted,
    make_series,
    write_inputs,
)


def make_yearly_yields(spark, num_economies: int) -> DataFrame:
    """Build a DataFrame with one yield per economy per year for four years."""
    return spark.range(num_economies).select(
        col("id").alias("economy_id"),
        explode(lit([date(year, 1, 15) for year in range(2020, 2024)])).alias(
            "obs_date"
        ),
        lit("2Y").alias("maturity"),
        lit(1).cast("decimal(6,2)").alias("yield_pct"),
    )


def test_bucket_count_for_many_economies_is_limited_by_row_count(spark):
    yields = make_yearly_yields(spark, 20_000)
    assert [Layout.fitting(yields).buckets, Layout.fitting(yields, 5000).buckets] == [
        16,
        64,
    ]


@pytest.fixture
def tasks_of(spark, monkeypatch):
    """Return a function that counts an operator's output partitions for two input sizes.

    The inputs have enough yield rows for 6 and 12 tasks, respectively.
    """
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 40)
    inputs = [
        materialize(make_yearly_yields(spark, economies), "yields")
        for economies in (60, 120)
    ]
    return lambda operator: [
        operator(yields).rdd.getNumPartitions() for yields in inputs
    ]


def test_gaps_task_count_scales_with_row_count(tasks_of):
    assert tasks_of(quality.gaps) == [6, 12]


def test_with_origin_task_count_scales_with_row_count(spark, tasks_of):
    catalog = make_df(spark, "series_catalog", make_series(1, "2Y"))
    report = catalog.select("series_id", lit("loaded").alias("status"))
    assert tasks_of(lambda yields: updates.with_origin(yields, catalog, report)) == [
        6,
        12,
    ]


def test_change_totals_use_one_shuffle_and_no_sort(spark, capsys):
    rows = union_labelled_tables("name", {"yields": make_yearly_yields(spark, 1)})
    year = F.year("obs_date")
    after = rows.where(year > 2020).withColumn(
        "obs_value", col("obs_value") * (year - 2020)
    )
    totals = updates.compute_change_totals(rows.where(year < 2023), after, "name")
    totals.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Sort" not in plan
    assert collect_sorted(totals) == [("yields", 0, 3, "2023-01-15", "6.00", 1, 1, 1)]


def test_partition_discovery_task_count_is_capped(spark, target):
    table = Table("ids", "id bigint", partition_by=("id",))
    warehouse = Warehouse(spark, target)
    warehouse.replace(table, spark.range(260))
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", target)
    try:
        rows = warehouse.read(table)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows.count() == 260
    [job_id] = tracker.getJobIdsForGroup(target)
    assert [
        tracker.getStageInfo(n).numTasks for n in tracker.getJobInfo(job_id).stageIds
    ] == [32]


def writers(rows: DataFrame) -> set[str]:
    """Return the partition IDs of the tasks that wrote the DataFrame's input files."""
    return {Path(file).name.split("-")[1] for file in rows.inputFiles()}


def test_adjacent_years_and_buckets_are_written_by_different_tasks(spark, target):
    with Warehouse(spark, target).publish() as draft:
        draft.replace(YIELDS, make_yearly_yields(spark, 20), Layout(buckets=2))
    assert len(writers(draft.read(YIELDS))) == 8


def test_changes_are_applied_and_validated_without_a_join(spark, target, monkeypatch):
    warehouse = Warehouse(spark, target)
    stored = warehouse.replace(YIELDS, make_yearly_yields(spark, 1))
    monkeypatch.setattr(type(stored), "join", None)

    def publish_changes(*values: tuple) -> None:
        rows = make_df(
            spark, "stored_yields", [(0, day, "2Y", value) for day, value in values]
        )
        with warehouse.publish() as draft:
            changes.apply_changes(
                draft, YIELDS, rows.withColumn("deleted", isnull("yield_pct"))
            )

    publish_changes(
        ("2020-01-15", None), ("2021-01-15", 2), ("2022-01-14", 3), ("2022-01-16", None)
    )
    with pytest.raises(ConstraintViolation):
        publish_changes(("2021-01-15", 4), ("2021-01-15", 5))
    assert collect_sorted(warehouse.read(YIELDS), "obs_date", "yield_pct") == [
        ("2021-01-15", "2.00"),
        ("2022-01-14", "3.00"),
        ("2022-01-15", "1.00"),
        ("2023-01-15", "1.00"),
    ]


@pytest.mark.parametrize(("economies", "tasks"), [(30, 6), (60, 12)])
def test_large_change_set_shuffles_each_side_once_and_scales_task_count(
    spark, target, monkeypatch, capsys, economies, tasks
):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(changes, "ROWS_PER_TASK", 40, raising=False)
    yields = make_yearly_yields(spark, economies)
    deletes = materialize(yields.withColumn("deleted", lit(True)), "changes")
    no_broadcast = default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    with no_broadcast, Warehouse(spark, target).publish() as draft:
        draft.replace(YIELDS, yields)
        monkeypatch.setattr(draft, "stage", lambda rows: rows)
        effective = changes.filter_effective_changes(draft, YIELDS, deletes)
        effective.explain()
        assert (effective.rdd.getNumPartitions(), effective.count()) == (
            tasks,
            4 * economies,
        )
    assert capsys.readouterr().out.count("Exchange") == 2


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_filters_no_ops_from_large_and_small_change_sets(
    spark, target, monkeypatch, rows_per_task
):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(changes, "ROWS_PER_TASK", rows_per_task, raising=False)
    table = Table("notes", "id bigint, note string", key=("id",))
    stored = [(None, "a"), (1, "a"), (2, None), (3, "a"), (4, "a"), (4, "b"), (5, None)]
    no_ops = [(None, None, False), (None, "a", True), (1, "a", False), (2, None, False)]
    no_ops += [(7, None, True)]
    effective = [(None, "a", False), (3, None, True), (4, "b", False), (5, "a", False)]
    effective += [(6, None, False)] * 2
    with Warehouse(spark, target).publish() as draft:
        draft.replace(table, spark.createDataFrame(stored, table.columns))
        rows = spark.createDataFrame(
            no_ops + effective, f"{table.columns}, deleted boolean"
        )
        assert (
            collect_sorted(changes.filter_effective_changes(draft, table, rows))
            == effective
        )
        assert (
            collect_sorted(
                changes.filter_effective_changes(draft, table, rows.limit(0))
            )
            == []
        )


def test_rolling_range_task_count_scales_with_row_count(tasks_of):
    assert tasks_of(ranges.rolling_range) == [6, 12]


def test_period_averages_task_count_scales_with_row_count(tasks_of):
    assert tasks_of(ranges.period_averages) == [6, 12]


@pytest.fixture
def histories(tmp_path):
    """Write synthetic provider responses for six economies, with five yields each."""
    body = make_body(*((f"2020-01-0{day}", "1") for day in range(1, 6)))
    return write_inputs(
        tmp_path / "histories",
        series_catalog=[
            row for economy in range(6) for row in make_series(economy, "2Y")
        ],
        history_payloads=[
            (f"{economy}-2Y", at_minute(0), 200, body) for economy in range(6)
        ],
    )


def test_backfill_derives_bucket_count_from_observation_count(
    spark, histories, target, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_BUCKET", 8)
    backfill.backfill(spark, histories, target)
    assert Warehouse(spark, target).current().stored(YIELDS).layout.buckets == 4


def test_rebuild_groups_small_economies_into_shared_buckets(
    spark, histories, target, monkeypatch
):
    monkeypatch.setattr(layout, "ECONOMIES_PER_BUCKET", 1)
    monkeypatch.setattr(layout, "CHEAP_BUCKETS", 2)
    rebuild(spark, histories, target)
    yields = Warehouse(spark, target).read(YIELDS)
    assert (yields.count(), len(yields.inputFiles())) == (30, 2)


def test_named_table_year_partitions_are_written_by_multiple_tasks(
    spark, tmp_path, target
):
    yields = [(1, f"{year}-06-01", "2Y", 1) for year in range(2015, 2024)]
    spark.sql(f"CREATE DATABASE yearly_writers LOCATION '{tmp_path / 'database'}'")
    source = write_inputs(tmp_path / "source", stored_yields=yields)
    publish_tables(spark, source, target, "yearly_writers")
    assert spark.table("yearly_writers.yields").count() == 9
    assert len(writers(Warehouse(spark, target).read(YIELDS))) == 4


def make_skewed_yields(spark, num_economies: int) -> DataFrame:
    """Build a DataFrame with twelve yields per economy, nine of them in the same year."""
    dates = [date(1950, 1, 2), date(2021, 1, 4), date(2023, 6, 1)]
    dates += [date(2022, month, 3) for month in range(1, 10)]
    base_yields = make_yearly_yields(spark, num_economies).where(
        F.year("obs_date") == 2020
    )
    return base_yields.withColumn("obs_date", explode(lit(dates)))


@pytest.mark.parametrize("economies", [300, 900])
def test_skewed_year_is_split_into_bounded_write_tasks(
    spark, target, monkeypatch, economies
):
    monkeypatch.setattr(layout, "CHEAP_BUCKETS", 1)
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 900, raising=False)
    yields = make_skewed_yields(spark, economies)
    stored = Warehouse(spark, target).replace(YIELDS, yields)
    partition_id = split("_metadata.file_name", "-")[1]
    assert (
        max(count for _, count in stored.groupBy(partition_id).count().collect()) < 1300
    )
    assert sorted(stored.collect()) == sorted(yields.collect())


def test_matching_keys_stay_colocated_when_year_is_split_across_tasks(
    spark, target, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 50)
    warehouse = Warehouse(spark, target)
    yields = make_skewed_yields(spark, 20)
    may_yields = yields.where(F.month("obs_date") == 5)
    with pytest.raises(ConstraintViolation, match="20 repeated keys"):
        warehouse.replace(YIELDS, yields.union(may_yields))
    warehouse.replace(YIELDS, yields)
    with warehouse.publish() as draft:
        changes.apply_changes(
            draft, YIELDS, may_yields.withColumn("deleted", lit(True))
        )
    assert sorted(warehouse.read(YIELDS).collect()) == sorted(
        yields.subtract(may_yields).collect()
    )


def test_spreads_task_count_scales_with_row_count(tasks_of):
    assert tasks_of(
        lambda yields: spreads.build_spreads_table(yields, yields.count())
    ) == [6, 12]


def test_large_backfill_records_row_counts_by_year(
    spark, histories, target, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 5)
    backfill.backfill_yields(spark, histories, target)
    release = Warehouse(spark, target).current()
    counts = enumerate(release.stored(YIELDS).layout.rows_by_year, 1960)
    assert {year: count for year, count in counts if count} == {2020: 30}
    assert release.read(YIELDS).count() == 30
