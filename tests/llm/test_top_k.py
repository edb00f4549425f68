"""Test no-random-access (NRA) top-k search against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tenorline.llm import queries, top_k
from tenorline.llm.sorted_lists import SortedLists
from tests.llm.support import run_sql, table
from tests.support import assert_same_rows


def make_quantized_vectors(spark, rows):
    embeddings = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return top_k.quantize(embeddings, scale=256)


@settings(deadline=None)
@given(
    st.integers(0, 60),
    st.integers(1, 6),
    st.sampled_from([1, 200, 10**9]),
    st.integers(1, 7),
)
def test_returns_top_k_with_ties_broken_by_lowest_index(count, dimensions, limit, k):
    rng = np.random.default_rng(count)
    query_vectors, vectors = (
        rng.integers(-limit, limit + 1, (n, dimensions)) for n in (4, count)
    )
    indices, scores, _ = SortedLists(vectors).best(query_vectors, k)
    for query, rows, row_scores in zip(query_vectors, indices, scores):
        assert (
            sorted(zip(-row_scores, rows))
            == sorted(zip(-vectors @ query, range(count)))[:k]
        )


def test_query_stops_early_when_top_k_rank_first_in_every_list():
    vectors = np.arange(800)[:, None] * [1, -1]
    _, _, depths = SortedLists(vectors).best(np.array([[2, -3], [1, 1]]), 5)
    assert list(depths) == [100, 800]


@settings(deadline=None)
@given(st.integers(1, 90), st.sampled_from([1, 200, 10**9]), st.integers(1, 7))
def test_returns_all_top_k_rows_above_score_threshold(count, limit, k):
    rng = np.random.default_rng(count)
    query_vectors, vectors = (
        rng.integers(-limit, limit + 1, (n, 4)) for n in (70, count)
    )
    thresholds = (query_vectors * vectors[rng.integers(count, size=70)]).sum(
        axis=1
    ) - rng.integers(2, size=70)
    indices, scores, _ = SortedLists(vectors).best(query_vectors, k, thresholds)
    for query, threshold, rows, row_scores in zip(
        query_vectors, thresholds, indices, scores
    ):
        exact_top_k = sorted(zip(-vectors @ query, range(count)))[:k]
        assert {pair for pair in exact_top_k if -pair[0] > threshold} <= set(
            zip(-row_scores, rows)
        )
        assert list(row_scores) == list(vectors[rows] @ query) and len(
            set(rows)
        ) == len(rows)


def test_thresholds_from_earlier_shards_reduce_scan_depth_on_dense_vectors():
    rng = np.random.default_rng(0)
    query_vectors, first_shard, second_shard = (
        rng.normal(0, 30, (n, 64)).astype(int) for n in (200, 8000, 2000)
    )
    thresholds = SortedLists(first_shard).best(query_vectors, 5)[1].min(axis=1)
    assert SortedLists(second_shard).best(query_vectors, 5, thresholds)[
        2
    ].mean() < 0.85 * len(second_shard)


def test_shuffles_candidates_once_without_shuffling_queries(spark, capsys):
    vectors = make_quantized_vectors(spark, [(n, [n / 9]) for n in range(40)])
    top_k.search(vectors, vectors, 3, block_rows=4).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Generate" not in plan


def test_multi_block_search_matches_brute_force_on_edge_case_vectors(spark):
    rng = np.random.default_rng(0)
    valid = {n: list(rng.normal(0, 0.01, 3)) for n in range(-20, 40)}
    valid |= dict.fromkeys(range(40, 70), [0.02, 0.02, -0.02])
    valid |= {70: [], 71: [0.03], 72: [1e6] * 3}
    invalid = [None, [None, 1.0], [float("nan")], [float("-inf")], [float("inf")]]
    rows = [*valid.items(), (0, valid[0]), (None, [1.0]), *enumerate(invalid, 100)]
    vectors = make_quantized_vectors(spark, rows)

    def score(a: int, b: int) -> int:
        return sum(
            int(256 * x // 1) * int(256 * y // 1) for x, y in zip(valid[a], valid[b])
        )

    assert sorted(top_k.search(vectors, vectors, k=5, block_rows=16).collect()) == [
        (query_id, rank, candidate_id, score(query_id, candidate_id))
        for query_id in sorted(valid)
        for ranked in [
            sorted(valid.keys() - {query_id}, key=lambda n: (-score(query_id, n), n))
        ]
        for rank, candidate_id in enumerate(ranked[:5], 1)
    ]


def test_supports_large_magnitude_queries_and_candidates(spark):
    # Scoring vectors 3 and 4 against themselves or each other overflows int64, but those scores
    # are not returned.
    vectors = make_quantized_vectors(
        spark, [(1, [1.0]), (2, [-1.0]), (3, [2.0**40]), (4, [-(2.0**40)])]
    )
    for block_rows in (1, 2048):
        actual = top_k.search(vectors, vectors, 1, block_rows=block_rows).collect()
        assert sorted(actual) == [
            (q, 1, n, 2**56) for q, n in ((1, 3), (2, 4), (3, 1), (4, 2))
        ]


def test_int64_min_is_valid_as_component_and_score(spark):
    vectors = make_quantized_vectors(
        spark, [(1, [1 / 256]), (2, [-(2.0**55)]), (3, [0.0])]
    )
    actual = top_k.search(vectors.where("vec_id = 1"), vectors, 2).collect()
    assert sorted(actual) == [(1, 1, 3, 0), (1, 2, 2, -(2**63))]


@pytest.mark.parametrize(
    ("value", "part"),
    [(1e30, "component"), (1e308, "component"), (2.0**55, "component")]
    + [(1e12, "score"), (-1e12, "score")],
)
def test_raises_on_int64_overflow(spark, value, part):
    with pytest.raises(PySparkException, match=f"{part} of .* does not fit 64 bits"):
        vectors = make_quantized_vectors(spark, [(1, [1e12]), (2, [value])])
        top_k.search(vectors, vectors, 1).collect()


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = make_quantized_vectors(spark, [(1, [1.0]), (2, [-1.0])])
    empty_df = make_quantized_vectors(spark, [])
    assert sorted(top_k.search(vectors, vectors, 5).collect()) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert (
        top_k.search(vectors, empty_df, 5).collect()
        == top_k.search(empty_df, vectors, 5).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, "embeddings", queries.NEAREST_EMBEDDINGS_SQL)
    assert_same_rows(queries.nearest_embeddings(spark, sample), expected)
