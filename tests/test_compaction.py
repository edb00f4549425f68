"""Test that feed compaction uses one shuffle and gives the same rows for hot and regular series."""

import re

import pytest

from tenorline.operators import feed
from tests.support import (
    assert_same_rows,
    make_df,
    at_minute,
    collect_sorted,
    make_series,
)

# Synthetic polls with duplicates, a reused sequence number, nulls and malformed values.
POLLS = [
    *[(3, "1-2Y", "2025-11-27", "1.5", at_minute(0))] * 3,
    (3, "1-2Y", "2025-11-27", "1.50", at_minute(0)),
    (1, "1-2Y", "2025-11-27", "2", at_minute(1)),
    (2, "1-2Y", "2025-11-27", ".", at_minute(1)),
    (4, "1-2Y", "2025-11-27", "junk", at_minute(2)),
    (5, "1-2Y", "2025-11-28", "1", at_minute(0)),
    (5, "1-2Y", "2025-11-28", "2", at_minute(1)),
    (None, "1-2Y", "2025-11-28", "3", at_minute(2)),
    (6, "1-10Y", "2025-11-28", "4", None),
    (7, "1-10Y", "2025-11-28", None, at_minute(0)),
    (8, "1-10Y", None, "4", at_minute(0)),
    (9, None, "2025-11-28", "4", at_minute(0)),
    (10, "unlisted", "2025-11-28", "4", at_minute(0)),
]


@pytest.fixture
def tables(spark):
    catalog = make_df(spark, "series_catalog", make_series(1, "2Y", "2Y", "10Y"))
    return make_df(spark, "observation_feed", POLLS), catalog


def test_hot_and_regular_series_compact_to_same_rows(tables):
    none_hot, one_hot, all_hot = (
        feed.compact(*tables, threshold) for threshold in (100, 5, 0)
    )
    assert collect_sorted(
        none_hot, "series_id", "obs_date", "obs_value", "seq", "sightings"
    ) == [
        ("1-10Y", "2025-11-28", None, None, 1),
        ("1-2Y", "2025-11-27", None, 2, 3),
        ("1-2Y", "2025-11-28", 2.0, 5, 3),
    ]
    assert_same_rows(none_hot, all_hot)
    assert_same_rows(one_hot, all_hot)


def test_empty_feed_returns_no_rows(tables):
    polls, catalog = tables
    assert feed.compact(polls.limit(0), catalog).isEmpty()


def test_regular_series_are_shuffled_once_after_excluding_hot_series(
    spark, tables, capsys
):
    feed.compact(*tables).explain()
    regular_plan = capsys.readouterr().out.partition("Window")[2].partition("Scan")[0]
    nodes = re.findall(
        r"Exchange hashpartitioning\(series_id#\d+, \d+\)|Exchange|Anti", regular_plan
    )
    assert len(nodes) == 2 and "series_id" in nodes[0] and nodes[1] == "Anti"
