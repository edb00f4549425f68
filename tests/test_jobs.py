"""Batch jobs under reruns, stops and bad input."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenorline.cli import main
from tenorline.operators.constraints import ConstraintViolation
from tenorline.plans import backfill, exports, incremental, lookups, rebuild, snapshot
from tenorline.sources.tables import INDICATORS, SPREADS, YIELDS
from tenorline.sources.warehouse import Release, Warehouse
from tests.support import (
    make_body,
    document_path,
    at_minute,
    collect_sorted,
    run_ahead,
    make_series,
    write_inputs,
)

MON = "2025-11-24"
TUE = "2025-11-25"
WED = "2025-11-26"

TABLES = dict(
    series_catalog=make_series(1, "2Y", "5Y", "10Y", "30Y", "cpi_yoy", "fed_funds"),
    history_payloads=[
        ("1-2Y", at_minute(0), 200, make_body((MON, "1"), (TUE, "1.5"))),
        ("1-5Y", at_minute(0), 503, None),
        ("1-10Y", at_minute(0), 200, make_body((MON, "3"))),
        ("1-30Y", at_minute(0), 200, '{"observations": ['),
        ("1-cpi_yoy", at_minute(0), 200, make_body((MON, "2.345"))),
    ],
    stored_yields=[(1, MON, "5Y", 2), (1, MON, "10Y", 4), (1, TUE, "10Y", 4)],
    stored_indicators=[(1, day, "1-fed_funds", "fed_funds", 5) for day in (MON, TUE)],
    observation_feed=[
        (1, "1-2Y", TUE, "1.25", at_minute(0)),
        (2, "1-10Y", TUE, "9", at_minute(0)),
        (3, "1-10Y", WED, "5", at_minute(0)),
        (4, "1-fed_funds", MON, ".", at_minute(0)),
        (5, "1-fed_funds", TUE, "5.25", at_minute(0)),
    ],
)


class Stop(Exception):
    """Stands for a job being killed."""


def stop(*_):
    raise Stop


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("small"), **TABLES)


def read_core_tables(spark, target) -> dict[str, list]:
    """The values of each core table that is published, in key order."""
    published = Warehouse(spark, target).current()
    tables = filter(published.holds, (YIELDS, SPREADS, INDICATORS))
    return {
        t.name: [float(row[-1]) for row in collect_sorted(published.read(t))]
        for t in tables
    }


EXPECTED_OUTPUTS = {
    backfill.backfill: dict(yields=[3, 1, 1.5], spreads=[2], indicators=[2.35]),
    backfill.backfill_yields: dict(yields=[3, 1, 1.5], spreads=[2]),
    backfill.backfill_indicators: dict(indicators=[2.35]),
    backfill.refresh_yields: dict(yields=[3, 1, 2, 1.5], spreads=[2]),
    backfill.refresh_indicators: dict(indicators=[2.35, 5, 5]),
    backfill.backfill_missing: dict(
        yields=[4, 1, 2, 4, 1.5], spreads=[3, 2.5], indicators=[2.35, 5, 5]
    ),
    incremental.append_yields: dict(yields=[4, 2, 4, 1.25, 5], spreads=[2.75]),
    incremental.merge_indicators: dict(indicators=[5.25]),
    exports.update_archive: dict(
        yields=[4, 2, 9, 1.25, 5], spreads=[7.75], indicators=[5.25]
    ),
    incremental.load_feed_strictly: dict(yields=[4, 2, 9, 1.25, 5], spreads=[7.75]),
}


@pytest.fixture(scope="module")
def two_runs(request, spark, small, tmp_path_factory):
    targets = tmp_path_factory.mktemp("reruns")

    def run(job) -> dict[str, list]:
        target = str(targets / job.__name__)
        job(spark, small, target)
        return read_core_tables(spark, target)

    with run_ahead(request, "job", lambda job: [run(job), run(job)]) as started:
        yield started


@pytest.mark.parametrize("job", EXPECTED_OUTPUTS)
def test_a_rerun_leaves_the_same_tables(two_runs, job):
    assert two_runs[job].result() == [EXPECTED_OUTPUTS[job]] * 2


def test_appended_yields_complete_spreads_in_an_existing_table(spark, small, target):
    Warehouse(spark, target).create(SPREADS)
    incremental.append_yields(spark, small, target)
    assert (
        read_core_tables(spark, target) == EXPECTED_OUTPUTS[incremental.append_yields]
    )


def test_failed_series_are_reported(spark, small, target, caplog):
    backfill.backfill_yields(spark, small, target)
    report = (
        Warehouse(spark, target).read(backfill.LOAD_REPORT).where("status <> 'loaded'")
    )
    assert collect_sorted(report, "series_id", "status") == [
        ("1-30Y", "malformed"),
        ("1-5Y", "http_error"),
    ]
    assert "{'http_error': 1, 'malformed': 1}" in caplog.text


def test_a_stopped_refresh_leaves_the_previous_tables(
    spark, small, target, monkeypatch
):
    incremental.append_yields(spark, small, target)
    monkeypatch.setattr(backfill, "derive_spreads", stop)
    with pytest.raises(Stop):
        backfill.refresh_yields(spark, small, target)
    assert (
        read_core_tables(spark, target) == EXPECTED_OUTPUTS[incremental.append_yields]
    )


def test_missing_series_load_once_after_a_stop(spark, small, target, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(backfill, "update_spreads", stop)
        backfill.backfill_missing(spark, small, target)
    backfill.backfill_missing(spark, small, target)
    assert (
        read_core_tables(spark, target) == EXPECTED_OUTPUTS[backfill.backfill_missing]
    )


def test_rebuild_resumes_after_its_last_finished_stage(
    spark, small, target, tmp_path, monkeypatch
):
    document = document_path(target, "history", 1)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(rebuild, "derive_spreads", stop)
        rebuild.rebuild(spark, small, target)
    assert not document.exists()
    assert rebuild.rebuild(spark, small, target) == ["spreads", "export"]
    assert json.loads(document.read_text())["spreads_all"] == [
        {"date": MON, "spread": 2.0}
    ]
    assert rebuild.rebuild(spark, small, target) == []

    answers = [*TABLES["history_payloads"]]
    answers[2] = ("1-10Y", at_minute(0), 200, make_body((MON, "7")))
    corrected = write_inputs(tmp_path / "new", **TABLES | {"history_payloads": answers})
    assert len(rebuild.rebuild(spark, corrected, target)) == 3
    assert json.loads(document.read_text())["spreads_all"] == [
        {"date": MON, "spread": 6.0}
    ]


def test_a_spread_too_wide_for_a_yield_is_null_in_the_table(spark, target, tmp_path):
    quotes = [
        (1, MON, "10Y", 9000),
        (1, MON, "2Y", -9000),
        (1, TUE, "10Y", 3),
        (1, TUE, "2Y", 1),
    ]
    source = write_inputs(tmp_path / "wide", stored_yields=quotes)
    assert [backfill.materialize_spreads(spark, source, target) for _ in range(2)] == [
        2,
        2,
    ]
    published = Warehouse(spark, target).current()
    stored = spark.read.parquet(*published.folders(backfill.NARROW_SPREADS))
    assert stored.dtypes[-1] == ("spread_10y_2y", "decimal(6,2)")
    assert collect_sorted(stored) == [(1, MON, None), (1, TUE, "2.00")]


def test_a_reload_forgets_the_failures_of_removed_series(
    spark, small, target, tmp_path
):
    backfill.backfill_indicators(spark, small, target)
    fewer = write_inputs(
        tmp_path / "fewer", **TABLES | {"series_catalog": make_series(1, "cpi_yoy")}
    )
    backfill.backfill_indicators(spark, fewer, target)
    report = Warehouse(spark, target).read(backfill.LOAD_REPORT)
    assert collect_sorted(report, "series_id", "status") == [("1-cpi_yoy", "loaded")]


def test_a_refused_feed_changes_no_table(spark, small, target, tmp_path):
    incremental.append_yields(spark, small, target)
    repeated = TABLES | {"observation_feed": TABLES["observation_feed"][:2] * 2}
    with pytest.raises(ConstraintViolation):
        incremental.load_feed_strictly(
            spark, write_inputs(tmp_path / "bad", **repeated), target
        )
    assert (
        read_core_tables(spark, target) == EXPECTED_OUTPUTS[incremental.append_yields]
    )


def test_any_reader_finds_only_the_last_archive_at_its_fixed_paths(
    spark, small, empty, target
):
    def row_counts() -> list[int]:
        return [
            len(pq.read_table(f"{target}/{table.name}.parquet"))
            for table in exports.ARCHIVE
        ]

    backfill.backfill(spark, small, target)
    assert row_counts() == [3, 1, 1]
    exports.export_archive(spark, small, target)
    assert row_counts() == [3, 0, 2]
    exports.export_archive(spark, empty, target)
    assert row_counts() == [0, 0, 0]
    assert spark.read.parquet(f"{target}/yields_history.parquet").dtypes[1::2] == [
        ("obs_date", "date"),
        ("yield_pct", "decimal(6,2)"),
    ]


def test_an_archive_with_a_repeated_key_replaces_nothing(
    spark, small, target, tmp_path
):
    exports.export_archive(spark, small, target)
    broken = write_inputs(
        tmp_path / "bad", stored_indicators=TABLES["stored_indicators"] * 2
    )
    with pytest.raises(ConstraintViolation):
        exports.export_archive(spark, broken, target)
    assert [rows.count() for rows in exports.read_archive(spark, target).values()] == [
        3,
        0,
        2,
    ]


def test_checked_tables_are_exported_without_a_second_audit(
    spark, small, target, monkeypatch
):
    monkeypatch.setattr(exports, "require_keys_and_values", stop)
    backfill.backfill(spark, small, target)
    exports.export_archive(spark, target, f"{target}/copy")
    monkeypatch.setattr(Release, "read", stop)
    published = Warehouse(spark, target).current()
    assert list(map(published.row_count, (YIELDS, SPREADS, INDICATORS))) == [3, 1, 1]


def test_an_export_that_lacks_rows_of_its_table_replaces_nothing(
    spark, small, target, tmp_path
):
    backfill.backfill(spark, small, target)
    [lost] = Path(target, "yields").rglob("*.parquet")
    lost.rename(tmp_path / "lost")
    with pytest.raises(ConstraintViolation, match="yields: exported 0 of 3 rows"):
        exports.archive_release(Warehouse(spark, target).current(), target)
    assert [rows.count() for rows in exports.read_archive(spark, target).values()] == [
        3,
        1,
        1,
    ]


def test_an_economy_that_leaves_the_catalog_loses_its_history_document(
    spark, target, tmp_path
):
    for number, catalog in enumerate(
        [make_series(1, "2Y") + make_series(2, "2Y"), make_series(2, "2Y")]
    ):
        source = write_inputs(tmp_path / str(number), series_catalog=catalog)
        exports.export_histories(spark, source, target)
    assert collect_sorted(
        exports.read_history_documents(spark, target), "economy_id"
    ) == [("2",)]
    assert not document_path(target, "history", 1).exists()


def test_ids_select_their_rows_and_the_others_are_reported(spark, small, target):
    listed = ["1-10Y", "1-10Y", "1-fed_funds", "1-2Y", "1-10y", "5Y"]
    ids = spark.createDataFrame([(name,) for name in listed], "series_id string")
    found = lookups.look_up_series(spark, small, target, ids)
    assert collect_sorted(
        found.where(found.obs_date == MON), "series_id", "kind", "obs_value"
    ) == [
        ("1-10Y", "curve", "4.00"),
        ("1-fed_funds", "indicator", "5.00"),
    ]
    unmatched = Warehouse(spark, target).read(lookups.UNMATCHED_IDS)
    assert collect_sorted(unmatched) == [("1-10y",), ("1-2Y",), ("5Y",)]


def test_failed_and_outdated_runs_leave_a_snapshot_untouched(spark, target, tmp_path):
    def publish(at: int, *values: str) -> list[float]:
        source = write_inputs(
            tmp_path / str(at),
            series_catalog=make_series(1, "2Y") + make_series(2, "2Y"),
            poll_responses=[
                (
                    f"{economy}-2Y",
                    at_minute(at),
                    at_minute(at),
                    200,
                    make_body((MON, value)),
                )
                for economy, value in enumerate(values, 1)
            ],
        )
        snapshot.publish_snapshots(spark, source, target)
        files = [document_path(target, "snapshots", economy) for economy in (1, 2)]
        return [json.loads(file.read_text())["yield_curve"]["2Y"] for file in files]

    assert publish(15, "1", "2") == [1, 2]
    assert publish(45, "N/A", "3") == [1, 3]
    assert publish(30, "4", "5") == [4, 3]
    aborted = (
        Warehouse(spark, target)
        .read(snapshot.SNAPSHOT_RUNS)
        .where("outcome = 'aborted'")
    )
    assert collect_sorted(aborted, "economy_id", "run_at") == [
        (1, "2025-12-01 00:45:00")
    ]


def test_the_backfill_command_prints_the_summary(spark, small, target, capsys):
    main(["backfill", "--source", small, "--target", target], spark)
    totals, _, location = capsys.readouterr().out.partition("By economy: ")
    assert f"yields|1|3|{MON}|{TUE}" in totals.replace(" ", "")
    assert ("Fed Funds",) in collect_sorted(
        spark.read.parquet(location.strip()), "heading"
    )


def test_queries_are_listed_with_their_purpose(capsys):
    main(["queries"])
    assert "inversion_periods: Every period of inversion" in capsys.readouterr().out


def test_commands_chain_through_one_location(spark, small, target, capsys):
    main(["append-yields", "--source", small, "--target", target], spark)
    main(["unused", "--target", target], spark)
    main(["query", "spread_history", "--source", target], spark)
    assert "2025-11-25|2.75" in capsys.readouterr().out
    main(["query", "monthly_curves", "--source", target, "--target", target], spark)
    published = spark.read.parquet(capsys.readouterr().out.strip())
    assert collect_sorted(published) == [(1, MON, ("5Y", "10Y"), (2.0, 4.0), None)]
