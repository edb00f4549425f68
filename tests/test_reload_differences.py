"""Tests that fetched and stored histories are compared as aligned arrays of dates and values."""

import re

import pytest
from pyspark.errors import PySparkException

from tenorline.operators import payloads, updates
from tests.support import make_body, make_df, at_minute, collect_sorted, make_series


def get_reload_differences(spark, *stored_rows: tuple):
    # Synthetic provider responses.
    three_day_body = make_body(
        ("2025-01-01", "1"), ("2025-01-02", "2"), ("2025-01-03", "3")
    )
    bodies = {
        "1-2Y": three_day_body,
        "1-5Y": make_body(("2025-01-01", "5")),
        "1-10Y": make_body(),
        "1-30Y": None,
    }
    responses = [
        (series_id, at_minute(0), 200, body)
        for series_id, body in (bodies | {None: three_day_body}).items()
    ]
    histories_df = payloads.validate_histories(
        make_df(spark, "history_payloads", responses),
        make_df(
            spark, "series_catalog", make_series(1, "2Y", "5Y", "5Y", "10Y", "30Y")
        ),
    )
    yields_df = make_df(spark, "stored_yields", list(stored_rows))
    return updates.compute_reload_differences(
        histories_df, yields_df, make_df(spark, "stored_indicators", [])
    )


def test_histories_are_compared_without_shuffling_structs(spark, capsys):
    get_reload_differences(spark, (1, "2025-01-01", "2Y", 1)).explain("formatted")
    plan = capsys.readouterr().out
    shuffles = [
        node for node in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", node)
    ]
    assert shuffles and not any("points#" in node for node in shuffles)
    assert "collect_list(struct" not in plan


def test_dates_and_values_stay_aligned_with_nulls_and_missing_histories(spark):
    stored_rows = [
        (1, "2025-01-03", "2Y", 9),
        (1, "2025-01-01", "2Y", None),
        (1, "2025-01-04", "2Y", None),
        (1, "2025-01-02", "2Y", 2),
        (1, "2025-01-01", "10Y", 7),
        (1, None, "30Y", 7),
        (1, "2025-01-01", None, 7),
        (None, "2025-01-01", "2Y", 7),
    ]
    assert collect_sorted(get_reload_differences(spark, *stored_rows)) == [
        ("1-10Y", "2025-01-01", "removed", "7.00", None),
        ("1-2Y", "2025-01-01", "added", None, "1.00"),
        ("1-2Y", "2025-01-03", "revised", "9.00", "3.00"),
        *[("1-5Y", "2025-01-01", "added", None, "5.00")] * 2,
    ]


@pytest.mark.parametrize("day", [None, "2025-01-01"])
def test_rejects_stored_value_with_null_or_duplicate_date(spark, day):
    with pytest.raises(PySparkException, match="MAP_KEY"):
        get_reload_differences(
            spark, (1, "2025-01-01", "2Y", 1), (1, day, "2Y", 2)
        ).collect()
