"""Tests for source mixing: hand-computed source targets and sampling properties."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, get, lit, xxhash64

from tenorline.llm import mixing, queries
from tests.llm.support import table
from tests.support import to_pandas


def make_corpus(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())


def assert_near_targets(plan) -> None:
    for _, source in plan.groupby("source", dropna=False):
        [target], [size] = set(source.target), set(source.source_size)
        assert size == source["size"].sum()
        assert abs(source.taken.sum() - target) <= source["size"].max() / 2
        assert set(source.copies) <= {
            target // max(size, 1),
            -(-target // max(size, 1)),
        }


@pytest.mark.usefixtures("many_partitions")
def test_caps_targets_and_redistributes_excess(spark):
    counts = {"B": 10, "a": 40, "b": 200, "é": 0, None: 150}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, source, "one\ttwo  3\n4 f ive") for n, source in enumerate(sources)]
    rows += [(-1, "é", None), (-2, "é", " "), (None, "a", "no id"), rows[0]]
    plan = to_pandas(mixing.plan_mix(make_corpus(spark, rows), (5, 2, 1), share=1.5))
    # Of the 3,000-word budget, sources "B" and "a" are capped at 100 and 400. The null source
    # would get two thirds of the remainder, which also exceeds its cap.
    targets = dict(zip(plan.source, plan.target))
    assert targets == pytest.approx({"B": 100, "a": 400, "b": 1000, "é": 0, None: 1500})
    assert len(plan) == 402
    assert_near_targets(plan)


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = make_corpus(spark, [(n, "web", "word") for n in range(6000)])
    docs = docs.withColumn(
        "score", get(lit([1.0, 4.0]), (col("doc_id") % 3).cast("int"))
    )

    def sample_doc_ids(df, seed: int = 0) -> set[int]:
        plan = mixing.plan_mix(df, {"web": 1}, share=0.05, quality="score", seed=seed)
        return {row.doc_id for row in plan.where("copies = 1").collect()}

    sampled_ids = sample_doc_ids(docs)
    by_weight = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert (
        len(sampled_ids) == 300
        and by_weight[2] == 0
        and 2.8 < by_weight[1] / by_weight[0] < 5.2
    )
    assert (
        sample_doc_ids(docs.repartition(5))
        == sampled_ids
        != sample_doc_ids(docs, seed=1)
    )


@pytest.mark.usefixtures("many_partitions")
def test_selection_matches_cumulative_size_per_source_in_key_order(spark):
    rng = random.Random(4)
    rows = [
        (n, rng.choice(["a", "b", None]), "x " * rng.randrange(30)) for n in range(300)
    ]
    # Four in five documents have zero weight, so their sampling keys tie.
    docs = make_corpus(spark, rows).withColumn(
        "score", expr("if(doc_id % 5 = 1, doc_id, 0)")
    )
    hashes = dict(docs.select("doc_id", xxhash64(lit(9), "doc_id")).collect())
    plan = mixing.plan_mix(
        docs, (5, 2, 1), share=1.1, quality="score", seed=9
    ).collect()

    def compute_sampling_key(row) -> tuple[float, int]:
        uniform = ((hashes[row.doc_id] % 2**64 >> 12) + 0.5) / 2**52
        return (
            -math.log(uniform) / row.doc_id if row.doc_id % 5 == 1 else math.inf
        ), row.doc_id

    cumulative_sizes = Counter()
    for row in sorted(plan, key=compute_sampling_key):
        epochs, budget = divmod(row.target, row.source_size)
        assert row.copies == epochs + (
            cumulative_sizes[row.source] + row.size / 2 < budget
        )
        cumulative_sizes[row.source] += row.size


def test_mix_repeats_whole_rows_and_drops_unweighted_sources(spark):
    docs = make_corpus(spark, [(1, "a", "x " * 100_000), (2, "b", "x " * 100_000)])
    mixed_df = mixing.apply_mix(docs, mixing.plan_mix(docs, {"a": 1}))
    assert mixed_df.collect() == docs.where("doc_id = 1").collect() * 2


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=len)
def test_handles_corpus_without_words(spark, rows):
    plan = mixing.plan_mix(make_corpus(spark, rows), (5, 2, 1))
    assert [row[2:] for row in plan.collect()] == [(0, 0, 0.0, 0, 0)] * len(rows)


def test_query_allocates_150_percent_of_corpus_size(spark, sample):
    plan = to_pandas(queries.source_mix(spark, sample))
    assert_near_targets(plan)
    sources = plan.drop_duplicates("source").sort_values("source")
    assert sources.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    weights = ([5, 2, 1] * len(sources))[: len(sources)]
    scale = (sources.target / weights).max()
    capped_targets = [
        min(scale * weight, 2 * size)
        for weight, size in zip(weights, sources.source_size)
    ]
    assert list(sources.target) == pytest.approx(capped_targets)
