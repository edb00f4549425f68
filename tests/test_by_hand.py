"""Test queries on small synthetic inputs against hand-computed results instead of reference SQL."""

from datetime import date

import pytest

from tenorline.operators import inversions
from tenorline.operators.spreads import compute_term_spreads
from tenorline.queries import feed, indicators, quality, yields
from tests.support import make_df, at_minute, collect_sorted, make_series, write_inputs

MON, TUE, WED, THU, FRI = (f"2025-11-{day}" for day in range(24, 29))


@pytest.fixture
def tables(tmp_path):
    return lambda **rows_by_table: write_inputs(tmp_path, **rows_by_table)


def test_min_days_filters_out_short_inversions(spark):
    long_yields = zip((MON, TUE, WED, THU, FRI), (1, 3, 1.5, 0.5, 1))
    rows = [
        (1, day, *leg)
        for day, value in long_yields
        for leg in (("10Y", value), ("2Y", 2))
    ]
    spreads = compute_term_spreads(make_df(spark, "stored_yields", rows))
    assert collect_sorted(inversions.find_inversion_periods(spreads, min_days=3)) == [
        (1, WED, FRI, 3, "-1.50", THU, True)
    ]
    assert [
        inversions.find_inversion_periods(spreads, days).count() for days in (1, 4)
    ] == [2, 0]


def test_filters_series_by_name_and_inclusive_date_range(spark, tables):
    source = tables(
        series_catalog=make_series(1, "2Y", "10Y", "cpi_yoy"),
        stored_yields=[
            (1, day, name, 1) for day in (MON, TUE, WED, THU) for name in ("2Y", "10Y")
        ],
        stored_indicators=[(1, day, "1-cpi_yoy", "cpi_yoy", 3) for day in (MON, WED)],
    )
    date_range = date.fromisoformat(TUE), date.fromisoformat(WED)
    actual = quality.series_observations(spark, source, ["2Y", "cpi_yoy"], *date_range)
    expected = [("1-2Y", TUE), ("1-2Y", WED), ("1-cpi_yoy", WED)]
    assert collect_sorted(actual, "series_id", "obs_date") == expected


def test_inflation_reconciles_with_its_source_basket(spark, tables):
    months = ("2024-01-01", "2024-02-01", "2025-01-01", "2025-02-01")
    levels = {
        "all": ("200", "300", "205", "310"),
        "food": ("100", "100", "102.5", "110"),
    }
    source = tables(
        price_levels=[
            (1, name, *row) for name in levels for row in zip(months, levels[name])
        ],
        stored_indicators=[
            (1, m, "x", "cpi_yoy", v) for m, v in zip(months[2:], (2.5, 3.33))
        ],
    )
    assert collect_sorted(indicators.inflation_reconciliation(spark, source)) == [
        (1, "all", 2, 2, "0.00333"),
        (1, "food", 2, 1, "6.67000"),
    ]


def test_inflation_is_forward_filled_for_up_to_92_days(spark, tables):
    source = tables(
        stored_yields=[
            (1, day, "10Y", 4) for day in ("2024-12-31", "2025-04-03", "2025-04-04")
        ],
        stored_indicators=[
            (1, "2025-01-01", "a", "cpi_yoy", 2.5),
            (1, "2025-04-01", "b", "fed_funds", 5),
            (1, "2025-04-04", "b", "fed_funds", 3),
        ],
    )
    actual = indicators.real_yields(spark, source)
    assert collect_sorted(actual, "obs_date", "real_yield", "over_policy") == [
        ("2024-12-31", None, None),
        ("2025-04-03", "1.50", "-1.00"),
        ("2025-04-04", None, "1.00"),
    ]


def test_rolling_range_excludes_yields_older_than_363_days(spark, tables):
    quotes = {"2023-01-01": 5, "2023-06-01": 1, "2023-12-30": 3, "2023-12-31": 4}
    source = tables(
        stored_yields=[(1, day, "2Y", value) for day, value in quotes.items()]
    )
    assert collect_sorted(
        yields.rolling_52w_range(spark, source).drop("economy_id", "maturity")
    ) == [
        ("2023-01-01", "5.00", 1, "5.00", "5.00", None),
        ("2023-06-01", "1.00", 2, "1.00", "5.00", "low"),
        ("2023-12-30", "3.00", 3, "1.00", "5.00", None),
        ("2023-12-31", "4.00", 3, "1.00", "4.00", "high"),
    ]


def test_gaps_count_only_trading_days_between_quotes(spark, tables):
    rows = [(1, day, "2Y", 1) for day in (MON, TUE, THU, FRI)] + [(2, WED, "2Y", 1)]
    rows += [(1, MON, "10Y", 3), (1, FRI, "10Y", 4), (1, THU, "30Y", 5)]
    actual = quality.series_gaps(spark, tables(stored_yields=rows))
    assert collect_sorted(actual) == [(1, "10Y", TUE, THU, 2, "3.00", "4.00")]


def test_snapshots_include_only_data_fetched_by_end_of_day(spark, tables):
    minutes_per_day = 24 * 60
    source = tables(
        series_catalog=make_series(1, "2Y"),
        observation_feed=[
            (1, "1-2Y", THU, "1", at_minute(minutes_per_day - 1)),
            (2, "unknown", THU, "9", at_minute(minutes_per_day)),
            (3, "1-2Y", THU, "2", at_minute(3 * minutes_per_day)),
            (4, "1-2Y", MON, "9", at_minute(4 * minutes_per_day)),
            (5, "1-2Y", FRI, ".", at_minute(5 * minutes_per_day)),
        ],
    )
    assert collect_sorted(
        feed.point_in_time_snapshots(spark, source).drop("series_id")
    ) == [
        ("2025-12-01", THU, 1.0),
        ("2025-12-02", THU, 1.0),
        ("2025-12-04", THU, 2.0),
        ("2025-12-05", THU, 2.0),
        ("2025-12-06", FRI, None),
    ]
