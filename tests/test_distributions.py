"""Test estimates from summaries and sketches against exact counts."""

from datetime import date

import pytest

from tenorline.operators import distributions
from tenorline.queries import feed, yields
from tests.support import make_df, run_sql

on_all_sources = pytest.mark.parametrize(
    "source", ["larger_sample", "awkward", "empty"], indirect=True
)


def exact_rows(source: str, statement: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(source, statement).to_pylist())


def test_summary_has_bounded_size_and_retains_heavy_hitter(spark):
    values = [n / 100 for n in range(4000)] + [12.34] * 2000
    rows = [
        (economy, date(2020, 1, 1), "10Y", value)
        for economy, value in enumerate(values)
    ]
    summary = distributions.build_yearly_summaries(
        make_df(spark, "stored_yields", rows)
    ).collect()
    cumulative_counts = {float(row.yield_pct): row.at_or_below for row in summary}
    assert len(summary) <= distributions.SUMMARY_STEPS
    assert cumulative_counts[12.34] == 1235 + 2000 and cumulative_counts[39.99] == 6000
