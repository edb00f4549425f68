"""End-to-end tests of one small economy, from raw responses to hand-computed expected documents."""

import json

import pytest

from tenorline.plans.backfill import SUMMARY, backfill
from tenorline.plans.exports import export_histories
from tenorline.plans.snapshot import publish_snapshots
from tenorline.queries import spreads
from tenorline.sources.tables import SPREADS
from tenorline.sources.warehouse import Warehouse
from tests.support import (
    make_body,
    document_path,
    at_minute,
    collect_sorted,
    make_series,
    write_inputs,
)

# Synthetic quotes. A dash means that the provider sent no row.
QUOTES = """
date        10Y   2Y    1M    cpi_yoy  unemployment
1959-12-31  -     4.00  -     -        -
1962-01-02  4.06  -     -     -        -
2023-01-01  -     -     -     1.005    3.4
2023-01-02  .     .     -     -        -
2023-01-03  3.79  4.40  4.17  -        -
2023-01-04  3.69  4.36  -     -        -
2023-02-01  3.39  .     -     -        .
2023-02-02  3.40  4.09  -     -        -
2023-03-01  4.00  4.00  -     -        -
2023-03-02  4.08  4.10  -     -        -
2023-03-03  3.97  0.00  .     -        -
"""


@pytest.fixture(scope="module")
def answers(tmp_path_factory):
    (_, *days), *columns = zip(*map(str.split, QUOTES.strip().splitlines()))
    histories = {"30Y": [], "fed_funds": []} | {
        name: [point for point in zip(days, values) if point[1] != "-"]
        for name, *values in columns
    }
    return write_inputs(
        tmp_path_factory.mktemp("answers"),
        series_catalog=make_series(1, *histories),
        history_payloads=[
            (f"1-{n}", at_minute(0), 200, make_body(*h)) for n, h in histories.items()
        ],
        poll_responses=[
            (f"1-{n}", at_minute(15), at_minute(16), 200, make_body(*h[::-1]))
            for n, h in histories.items()
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, answers):
    backfill(spark, answers, answers)
    return answers


def test_spread_requires_both_legs_and_accepts_zero_yield(spark, loaded):
    assert collect_sorted(
        Warehouse(spark, loaded).read(SPREADS), "obs_date", "spread_10y_2y"
    ) == [
        ("2023-01-03", "-0.61"),
        ("2023-01-04", "-0.67"),
        ("2023-02-02", "-0.69"),
        ("2023-03-01", "0.00"),
        ("2023-03-02", "-0.02"),
        ("2023-03-03", "3.97"),
    ]


def test_summary(spark, loaded):
    summary_df = (
        Warehouse(spark, loaded).read(SUMMARY).drop("economy_id", "section", "subject")
    )
    assert collect_sorted(summary_df) == [
        ("Cpi Yoy", 1, 1, "2023-01-01", "2023-01-01", None),
        ("Fed Funds", 0, 0, None, None, None),
        ("Inversions", 4, 4, "2023-01-03", "2023-03-02", "-0.02"),
        ("Unemployment", 1, 1, "2023-01-01", "2023-01-01", None),
        ("Yields", 15, 8, "1962-01-02", "2023-03-03", None),
    ]


def test_inversion_period_spans_gaps_and_ends_at_zero_spread(spark, loaded):
    assert collect_sorted(
        spreads.inversion_periods(spark, loaded).drop("economy_id")
    ) == [
        ("2023-01-03", "2023-02-02", 3, "-0.69", "2023-02-02", False),
        ("2023-03-02", "2023-03-02", 1, "-0.02", "2023-03-02", False),
    ]


def test_history_document(spark, loaded, target):
    counts = export_histories(spark, loaded, target, exported_at=at_minute(1.5))
    document = json.loads(document_path(target, "history", 1).read_text())
    assert list(counts.values()) == [1, 4, 6, 2, 5]
    assert list(document) == ["exported_at", *list(counts)[1:]]
    assert document["exported_at"] == "2025-12-01T00:01:30.000000+00:00"
    assert document["yield_curves_monthly"] == [
        {"date": "1962-01-02", "curve": {"10Y": 4.06}, "spread": None},
        {
            "date": "2023-01-03",
            "curve": {"1M": 4.17, "2Y": 4.4, "10Y": 3.79},
            "spread": -0.61,
        },
        {"date": "2023-02-01", "curve": {"10Y": 3.39}, "spread": None},
        {"date": "2023-03-01", "curve": {"2Y": 4.0, "10Y": 4.0}, "spread": 0.0},
    ]
    assert list(document["yield_curves_monthly"][1]["curve"]) == ["1M", "2Y", "10Y"]
    assert document["spreads_all"][0] == {"date": "2023-01-03", "spread": -0.61}
    assert document["economic_indicators"] == {
        "unemployment": [{"date": "2023-01-01", "value": 3.4}],
        "cpi_yoy": [{"date": "2023-01-01", "value": 1.01}],
        "fed_funds": [],
    }
    assert document["notable_dates"]["2020_covid"] == "2020-03-23"


@pytest.mark.parametrize("zero_is_missing, spread", [(True, None), (False, 3.97)])
def test_snapshot_document(spark, answers, target, zero_is_missing, spread):
    publish_snapshots(spark, answers, target, zero_is_missing)
    expected = {
        "last_updated": "2025-12-01T00:15:00.000000+00:00",
        "yield_curve": {"1M": None, "2Y": 0.0, "10Y": 3.97, "30Y": None},
        "spread_10y_2y": spread,
        "economic": {
            "unemployment": {"value": None, "date": "2023-02-01"},
            "cpi_yoy": {"value": 1.005, "date": "2023-01-01"},
            "fed_funds": {"value": None, "date": None},
        },
    }
    published = document_path(target, "snapshots", 1).read_text()
    assert published == json.dumps(expected, separators=(",", ":"))
