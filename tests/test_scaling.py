"""Tests for physical plan scalability and code paths triggered only by large or skewed data."""

import re
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, least, lit

from tenorline.operators import events, feed, payloads, updates
from tenorline.operators.joins import prefilter_if_broadcastable
from tenorline.queries.feed import OLDEST_ROWS_PER_SERIES_SQL, REVISION_HISTORY_SQL
from tenorline.queries.quality import series_observations
from tenorline.queries.registry import all_queries
from tenorline.session import default_settings
from tenorline.sources.inputs import Inputs
from tenorline.sources.scratch import materialize
from tests.support import at_minute, make_series, write_inputs

QUERIES = all_queries()
ANALYTIC_TOPICS = ("curves", "spreads", "yields", "indicators", "quality")
ANALYTIC = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(ANALYTIC_TOPICS)
]


@pytest.fixture
def plan_of(spark, sample, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(
        query: str | Callable[[Inputs], DataFrame], mode: str = "simple"
    ) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
        with default_settings(spark, settings):
            is_query_name = isinstance(query, str)
            df = (
                QUERIES[query](spark, sample)
                if is_query_name
                else query(Inputs(spark, sample))
            )
            df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def one_hot_observation(tmp_path_factory):
    """Write a feed skewed to one series, date and timestamp, with long and short value runs."""
    values = ["1"] * 400 + ["2", "2.0", ".", "1"] * 50 + ["."] * 300
    rows = [
        (seq, "1-10Y", "2025-11-28", value, at_minute(0))
        for seq, value in enumerate(values)
    ]
    rows += rows[:1] * 200 + [(-1, "1-2Y", "2025-11-28", "1", at_minute(0))]
    source_dir = tmp_path_factory.mktemp("hot")
    return write_inputs(
        source_dir, series_catalog=make_series(1, "2Y", "10Y"), observation_feed=rows
    )


@pytest.mark.parametrize("name", ANALYTIC)
def test_analytic_queries_avoid_single_partition_broadcast_and_row_udfs(plan_of, name):
    slow_operators = "SinglePartition|Broadcast|CartesianProduct|BatchEvalPython"
    assert re.findall(slow_operators, plan_of(name)) == []


@pytest.mark.parametrize(
    "name",
    [
        "monthly_curves",
        "inversion_periods",
        "tiered_spread_sample",
        "tenor_pair_inversions",
        "rolling_52w_range",
        "indicator_range_table",
        "indicator_forecast",
        "series_gaps",
        "smoothed_yield_volatility",
    ],
)
def test_query_uses_one_scan_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("name", ["monthly_curves", "largest_yield_moves"])
def test_rank_filters_apply_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


def test_maturity_and_date_filters_are_pushed_down(plan_of):
    [scan] = re.findall(
        r"FileScan.*stored_yields.*PushedFilters: (.*)", plan_of("trend_panel")
    )
    assert (
        "In(maturity, [10Y,2Y])" in scan
        and "GreaterThanOrEqual(obs_date,1990-01-01)" in scan
    )


def test_name_and_date_filters_are_pushed_down_to_both_scans(plan_of, sample):
    filter_args = (["2Y", "cpi_yoy"], date(2001, 1, 1), date(2002, 1, 1))
    plan = plan_of(
        lambda inputs: series_observations(inputs.spark, sample, *filter_args)
    )
    scans = re.findall(r"FileScan.*stored_.*PushedFilters: (.*)", plan)
    predicates = (
        "[2Y,cpi_yoy]",
        "OrEqual(obs_date,2001-01-01)",
        "OrEqual(obs_date,2002-01-01)",
    )
    assert len(scans) == 2 and all(
        predicate in scan for scan in scans for predicate in predicates
    )


def assess_payloads(inputs: Inputs) -> DataFrame:
    return payloads.validate_histories(inputs.payloads, inputs.catalog)


BODY_READERS = {
    "statuses": lambda inputs: payloads.load_report(assess_payloads(inputs)),
    "differences": lambda i: updates.compute_reload_differences(
        assess_payloads(i), i.yields, i.indicators
    ),
}


@pytest.mark.parametrize("name", BODY_READERS)
def test_bodies_are_parsed_in_one_plan_node_and_never_shuffled(plan_of, name):
    nodes = plan_of(BODY_READERS[name], "formatted").split("\n\n")
    assert sum("from_json" in node for node in nodes) == 1
    shuffles = [node for node in nodes if re.match(r"\s*\(\d+\) Exchange", node)]
    assert shuffles and not any("body#" in node for node in shuffles)


@pytest.mark.parametrize("name", ["latest_per_series", "point_in_time_snapshots"])
def test_feed_is_scanned_once_and_aggregated_before_sorting(plan_of, name):
    [downstream_plan, _] = re.split(r"FileScan.*observation_feed", plan_of(name))
    first_stage = downstream_plan.rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


@pytest.mark.parametrize(
    "operator", [events.curves_on, events.curves_as_of, events.curve_shifts]
)
def test_hot_event_date_triggers_skew_join_optimization(
    spark, sample, operator, capsys
):
    day = date_add(lit(date(2025, 8, 3)), least(col("id").cast("int"), lit(30)))
    skewed_df = spark.range(5000).select(
        col("id").alias("event_id"), lit(1).alias("economy_id"), day.alias("event_date")
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1.5,
    }
    with default_settings(spark, skew_settings):
        result = operator(
            materialize(skewed_df, "events"), Inputs(spark, sample).yields
        )
        assert len(result.collect()) > 4900
        result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_prefilter_applies_only_when_keys_are_broadcastable(spark):
    df, keys_df = spark.range(9), spark.range(2)
    assert [
        prefilter_if_broadcastable(df, keys_df, limit).count() for limit in (1000, 0)
    ] == [2, 9]


def test_feed_values_are_parsed_in_one_plan_node(plan_of):
    plan = plan_of(
        lambda i: updates.get_yields_to_append(i.feed, i.catalog, i.yields), "formatted"
    )
    assert sum("RLIKE" in node for node in plan.split("\n\n")) == 1


def test_feed_is_filtered_to_indicator_series_before_parsing(plan_of):
    plan = plan_of(
        lambda inputs: updates.build_indicator_changes(inputs.feed, inputs.catalog)
    )
    assert re.search(
        r"Generate.*BroadcastHashJoin.*LeftSemi.*observation_feed", plan, re.DOTALL
    )
