"""Tests for shared utilities: minimizers, global ordering, key skew and connected components."""

import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tenorline.llm import sieve
from tenorline.llm.components import connected_components
from tenorline.llm.hashing import minimizers
from tenorline.llm.ordering import dense_ranks, with_prefix_sums
from tenorline.llm.skew import salted_join
from tenorline.llm.workspace import workspace


@pytest.fixture
def work(spark):
    with workspace(spark, "test") as ws:
        yield ws


def make_skewed_df(spark):
    return spark.range(3000).withColumn("key", expr("if(id % 3 = 0, id DIV 30, 50)"))


def test_minimizers_are_position_independent():
    data = np.tile(np.random.default_rng(0).integers(0, 2, 25_000, np.uint8), 3)
    result = minimizers(
        data, np.array([0, 25_000, 25_000, 50_000, 75_000]), gram=5, window=40
    )
    rows = [
        np.array(result[1:], object)[:, result.row == row].tolist() for row in (0, 2, 3)
    ]
    assert rows[0] == rows[1] == rows[2]
    assert (result.last_window - result.first_window + 1).sum() == 3 * (25_000 - 39)


@pytest.mark.usefixtures("many_partitions")
def test_prefix_sums_and_ranks_continue_across_partitions(spark, work):
    df = make_skewed_df(spark)
    prefix_sums = with_prefix_sums(work, df, ["key", "id"], before=col("id")).sort(
        "key", "id"
    )
    ids, keys, totals = zip(*prefix_sums.collect())
    assert list(totals) == list(accumulate(ids[:-1], initial=0))
    ranks, all_distinct = dense_ranks(work, df, ["key"], ["id"])
    assert (
        dict(ranks.collect()) == {i: key + 1 for i, key in zip(ids, keys)}
        and not all_distinct
    )


@pytest.mark.usefixtures("many_partitions")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = make_skewed_df(spark)
    key_counts = df.groupBy("key").count().where("key > 9").hint("merge")
    joined = salted_join(df, key_counts, "key", "id", how="left")
    assert sorted(joined.collect()) == sorted(
        df.join(key_counts, "key", "left").collect()
    )
    assert max(joined.rdd.glom().map(len).collect()) < 1100


@pytest.mark.parametrize(
    "most_bits, most_rows", [(sieve.MAX_SIEVE_BITS, 1000), (8, 8000)]
)
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_bits, most_rows
):
    monkeypatch.setattr(sieve, "MAX_SIEVE_BITS", most_bits)
    df = spark.range(-4000, 4000).selectExpr("id * 4096 AS id", "string(id) AS text")
    matching_df = df.where("text LIKE '%00'")
    candidates = sieve.make_key_prefilter(matching_df, "id")(df).collect()
    assert (
        set(matching_df.collect()) <= set(candidates) and len(candidates) <= most_rows
    )
    assert sieve.make_key_prefilter(df.limit(0), "id")(df).isEmpty()


def test_bloom_filter_broadcast_does_not_depend_on_this_package(spark):
    assert (
        type(sieve.broadcast_bloom_filter(spark.range(3), "id", 64).blocks.value)
        is np.ndarray
    )


def test_connected_components_labels_long_chains_with_min_id(spark, work):
    ids = random.Random(0).sample(range(1000), 60)
    chains = [ids[:20], sorted(ids[20:40]), ids[40:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [(-1, -1)]
    actual = connected_components(work, spark.createDataFrame(edges, "a long, b long"))
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node > min(chain)
    ]
    assert sorted(actual.collect()) == sorted(expected)


def test_workspace_cleanup_deletes_staged_tables_and_keeps_results(spark):
    with workspace(spark, "test") as ws:
        staged = ws.table(spark.range(5))
        result = ws.result(staged)
    assert not Path(staged.inputFiles()[0].removeprefix("file:")).exists()
    assert result.count() == 5
