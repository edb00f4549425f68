"""Tests for streaming jobs with late-arriving data, revisions, restarts and replayed batches.

Each ``deliver`` call adds one file and reruns the job until all available input is processed, so
every step also restarts from the checkpoint.
"""

import itertools
import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tenorline.cli import main
from tenorline.sources.folders import Folder
from tenorline.sources.inputs import Inputs
from tenorline.sources.streams import replay
from tenorline.sources.tables import OBSERVATION_FEED, SPREADS, YIELDS
from tenorline.sources.warehouse import Release, Warehouse
from tenorline.streaming import alerts, polls, quarantine, snapshots
from tests.support import (
    arrow_table,
    make_body,
    document_path,
    at_minute,
    collect_sorted,
    make_series,
    write_inputs,
)

MON = "2025-11-24"
TUE = "2025-11-25"
WED = "2025-11-26"
STORED = ((1, MON, "2Y", 2), (1, MON, "10Y", 3), (1, "2025-01-02", "10Y", 4))


class StreamingJob:
    """Test harness that runs a streaming job via the CLI with its own input and target folders."""

    def __init__(
        self,
        spark,
        base_dir: Path,
        name: str,
        input_table="observation_feed",
        stored=STORED,
    ):
        self.spark = spark
        self.name = name
        self.log = input_table
        self.arrivals = base_dir / "arrivals"
        self.target = base_dir / "target"
        self.arrivals.mkdir()
        self.source = write_inputs(
            base_dir / "source",
            series_catalog=make_series(1, "2Y", "10Y", "cpi_yoy")
            + make_series(2, "2Y"),
            stored_yields=stored,
        )

    def deliver(self, *rows: tuple, file_time: int | None = None) -> None:
        file = self.arrivals / f"{len(list(self.arrivals.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.log, rows), file)
        if file_time:
            os.utime(file, (file_time, file_time))
        self.drain()

    def drain(self) -> None:
        paths = {
            "source": self.source,
            "target": self.target,
            "arrivals": self.arrivals,
        }
        options = [f"--{name}={path}" for name, path in paths.items()]
        main(["stream", self.name, "--drain", *options], self.spark)

    def table(self, table, *columns: str) -> list[tuple]:
        return collect_sorted(
            Warehouse(self.spark, str(self.target)).read(table), *columns
        )


def failure(at: int) -> tuple:
    return "1-2Y", at_minute(at), at_minute(at), 500, None


def test_snapshots_use_latest_date_and_rewrite_only_affected_economies(spark, tmp_path):
    job = StreamingJob(spark, tmp_path, "snapshots")
    first_path, second_path = (
        document_path(job.target, "snapshots", economy) for economy in (1, 2)
    )
    job.deliver(
        (1, "1-10Y", TUE, "4", at_minute(0)), (2, "2-2Y", TUE, "1", at_minute(0))
    )
    original_mtime = second_path.stat().st_mtime_ns
    job.deliver(
        (3, "1-10Y", MON, "9", at_minute(5)), (4, "1-2Y", MON, "1.5", at_minute(1))
    )
    assert json.loads(first_path.read_text()) == {
        "last_updated": "2025-12-01T00:05:00.000000+00:00",
        "yield_curve": {"2Y": 1.5, "10Y": 4.0},
        "spread_10y_2y": 2.5,
        "economic": {"cpi_yoy": {"value": None, "date": None}},
    }
    assert second_path.stat().st_mtime_ns == original_mtime


def test_query_keeps_running_after_first_batch_by_default(spark, sample, target):
    feed = replay(Inputs(spark, sample), OBSERVATION_FEED)
    query = snapshots.maintain_snapshots(feed, Inputs(spark, sample), target)
    try:
        while not query.recentProgress:
            query.awaitTermination(1)
        assert not query.awaitTermination(1)
        [first_batch] = query.recentProgress
    finally:
        query.stop()
    assert 0 < first_batch.numInputRows < Inputs(spark, sample).feed.count() / 2
    assert document_path(target, "snapshots", 1).exists()


def test_stale_row_does_not_restore_withdrawn_observation(spark, tmp_path):
    job = StreamingJob(spark, tmp_path, "history")
    job.deliver((1, "1-10Y", MON, "3.505", at_minute(1)))
    assert job.table(SPREADS) == [(1, MON, "1.51")]
    job.deliver((2, "1-10Y", MON, ".", at_minute(9)), file_time=10**9)
    job.deliver((3, "1-10Y", MON, "7", at_minute(5)))
    assert job.table(YIELDS, "obs_date", "maturity") == [
        ("2025-01-02", "10Y"),
        (MON, "2Y"),
    ]
    assert job.table(SPREADS) == []


@pytest.fixture
def folders_read(monkeypatch):
    """Record every scanned partition as a ``(table, partition)`` pair."""
    scanned = set()

    def record_scan(release, table, locations, original_scan=Release._scan):
        scanned.update(
            (table.name, location.rpartition("=")[2]) for location in locations
        )
        return original_scan(release, table, locations)

    monkeypatch.setattr(Release, "_scan", record_scan)
    return scanned


def test_revision_reads_and_rewrites_only_affected_partition(
    spark, tmp_path, folders_read
):
    stored = itertools.product((1, 5000), ("1999-05-03", MON), ("2Y", "10Y"), [2])
    job = StreamingJob(spark, tmp_path, "history", stored=list(stored))
    job.deliver((1, "1-10Y", TUE, "3", at_minute(0)))
    existing_files = set(job.target.rglob("*.parquet"))
    folders_read.clear()
    job.deliver((2, "1-10Y", "1999-05-03", "2.5", at_minute(1)))

    new_files = set(job.target.rglob("*.parquet")) - existing_files
    assert folders_read == {("yields", "0_1999_0")}
    folders_written = {(file.parts[-4], file.parts[-2]) for file in new_files}
    assert folders_written == {
        ("yields", "part=0_1999_0"),
        ("spreads", "part=0_1999_0"),
    }
    assert [row[2] for row in job.table(SPREADS)] == ["0.50", "0.00", "0.00", "0.00"]


def test_inversion_state_carries_over_without_scanning_earlier_years(
    spark, tmp_path, folders_read
):
    def make_legs(seq: int, day: str, yield_10y: str) -> list[tuple]:
        return [
            (seq, "1-2Y", day, "2", at_minute(seq)),
            (seq + 1, "1-10Y", day, yield_10y, at_minute(seq)),
        ]

    job = StreamingJob(spark, tmp_path, "inversion-alerts")
    job.deliver(*make_legs(0, "2023-05-02", "1"))
    folders_read.clear()
    job.deliver(*make_legs(2, MON, "1"), *make_legs(4, TUE, "3"))
    assert ("feed_spreads", "0_2023") not in folders_read
    alert_rows = job.table(alerts.INVERSION_ALERTS, "obs_date", "alert")
    assert alert_rows == [("2023-05-02", "inverted"), (TUE, "recovered")]


def test_outage_extends_across_midnight_without_scanning_older_days(
    spark, tmp_path, folders_read
):
    job = StreamingJob(spark, tmp_path, "outages", "poll_responses")
    job.deliver(*map(failure, (-9000, -100, -20)))
    folders_read.clear()
    job.deliver(failure(60))
    assert len({day for table, day in folders_read if table == "failed_requests"}) == 2
    assert job.table(polls.OUTAGES, "failures") == [(1,), (3,)]


def test_quarantine_deduplicates_late_rows_and_preserves_invalid_text(spark, tmp_path):
    job = StreamingJob(spark, tmp_path, "quarantine")
    rows = [(1, "1-2Y", MON, "1", at_minute(0)), (2, "1-2Y", MON, "N/A", at_minute(0))]
    job.deliver(*rows)
    job.deliver(*rows, (3, "1-2y", MON, "1", at_minute(99_999)))
    landed_df = quarantine.read_landed(spark, str(job.target))
    assert collect_sorted(landed_df, "seq", "value_text", "verdict", "destination") == [
        (1, "1", "ok", "accepted"),
        (2, "N/A", "bad_value", "quarantine"),
        (3, "1", "unknown_series", "quarantine"),
    ]


def test_revision_updates_inversion_alert_date(spark, tmp_path):
    job = StreamingJob(spark, tmp_path, "inversion-alerts")
    quotes = [("1-2Y", day, "2") for day in (MON, TUE, WED)]
    quotes += [("1-10Y", MON, "1"), ("1-10Y", TUE, "1"), ("1-10Y", WED, "2")]
    job.deliver(*((seq, *quote, at_minute(0)) for seq, quote in enumerate(quotes)))
    table_args = (alerts.INVERSION_ALERTS, "obs_date", "alert")
    assert job.table(*table_args) == [(MON, "inverted"), (WED, "recovered")]
    job.deliver(
        (7, "1-10Y", MON, "3", at_minute(1)), (8, "1-2Y", WED, ".", at_minute(1))
    )
    assert job.table(*table_args) == [(TUE, "inverted")]


def test_range_break_is_deleted_on_revision_or_withdrawal(spark, tmp_path):
    job = StreamingJob(spark, tmp_path, "range-breaks")
    quotes = [
        ("1-10Y", MON, "9"),
        ("1-10Y", TUE, "4.005"),
        ("1-10Y", WED, "2"),
        ("2-2Y", WED, "9"),
    ]
    job.deliver(*((seq, *quote, at_minute(0)) for seq, quote in enumerate(quotes)))
    assert job.table(alerts.RANGE_BREAKS, "obs_date", "side") == [
        (TUE, "high"),
        (WED, "low"),
    ]
    job.deliver(
        (5, "1-10Y", TUE, "4", at_minute(1)), (6, "1-10Y", WED, ".", at_minute(1))
    )
    assert job.table(alerts.RANGE_BREAKS) == []


@pytest.mark.parametrize("published", [False, True], ids=["before", "after"])
def test_spread_is_appended_exactly_once_when_job_crashes_around_commit(
    spark, tmp_path, monkeypatch, published
):
    def make_response(series_id: str, minute: int, value: str) -> tuple:
        return (
            series_id,
            at_minute(minute),
            at_minute(minute),
            200,
            make_body((MON, value)),
        )

    def simulate_crash(folder, name, text, original_create_text=Folder.create_text):
        if published:
            original_create_text(folder, name, text)
        raise InterruptedError

    job = StreamingJob(spark, tmp_path, "live-spreads", "poll_responses")
    job.deliver(make_response("1-10Y", 0, "3"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_text", simulate_crash)
        job.deliver(make_response("1-2Y", 0, "1"), make_response("1-2Y", 15, "1"))
    job.deliver(make_response("1-2Y", 0, "1"), make_response("1-10Y", 15, "4"))
    assert job.table(polls.LIVE_SPREADS, "spread_10y_2y") == [(2.0,), (3.0,)]


def test_late_response_updates_poll_health_windows(spark, tmp_path):
    job = StreamingJob(spark, tmp_path, "poll-health", "poll_responses")
    early_response = ("1-2Y", at_minute(60), at_minute(60), 200, None)
    job.deliver(
        early_response, ("2-2Y", at_minute(90_000), at_minute(90_000), 200, None)
    )
    job.deliver(early_response, ("1-10Y", at_minute(60), at_minute(105), None, None))
    windows = [row[1:] for row in job.table(polls.POLL_HEALTH) if row[0] == 1]
    assert [row[1:3] for row in windows] == [(1, 0)] * 3 + [(2, 1)] + [(1, 1)] * 3
    assert windows[3] == ("2025-12-01 01:00:00", 2, 1, 1, 45 * 60 * 10**6)


def test_late_failure_merges_two_outages(spark, tmp_path):
    job = StreamingJob(spark, tmp_path, "outages", "poll_responses")
    job.deliver(failure(0), failure(180))
    assert job.table(polls.OUTAGES, "failures") == [(1,), (1,)]
    job.deliver(failure(90), failure(0))
    assert job.table(polls.OUTAGES) == [
        (1, "2025-12-01 00:00:00", "2025-12-01 03:00:00", 3, 3)
    ]
