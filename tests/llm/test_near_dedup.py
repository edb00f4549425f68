"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tenorline.llm import minhash, near_dedup, prefix_filter, queries, tiling
from tenorline.llm.minhash import SimilarityConfig
from tenorline.llm.workspace import workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_sample_texts,
    table,
    make_dirty_documents,
)

COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force(texts: dict, width: int) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[i : i + width] for i in range(max(len(words) - width, 0) + 1)
        } - {()}
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                key: low if label == high else label for key, label in component.items()
            }
    return {
        key: (len(shingles[key]), component[key], component[key] == key)
        for key in texts
    }


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("width", [2, 5])
def test_connected_components_match_brute_force(spark, width):
    rng = random.Random(width)
    words = [f"w{n}" for n in range(400)]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    at_threshold = [" ".join(words[: count + width - 1]) for count in (8, 10, 13)]
    cluster = [
        apply_random_edits(rng, random_text("crowd", 150), n % 14) for n in range(130)
    ]
    long_text = random_text("long", 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "X",
        "É",
        "é",
        "a b",
        "A\nB",
        "b a",
        long_text,
        apply_random_edits(rng, long_text, 9),
    ]
    texts += chain + at_threshold + cluster + [random_text("copy", 30)] * 90
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = near_dedup.find_near_duplicates(
        make_dirty_documents(spark, texts), SimilarityConfig(width), 16
    )
    assert collect_by_id(result_df, *COLUMNS) == brute_force(texts, width)


def test_finds_pairs_when_all_bucket_representatives_are_dissimilar(spark):
    # With one hash per band, these small sets usually share an LSH bucket with others.
    rng = random.Random(7)
    texts = {n: " ".join(rng.sample("abcdefghijklmnop", 9)) for n in range(120)}
    config = SimilarityConfig(shingle_words=1, band_rows=1)
    result_df = near_dedup.find_near_duplicates(
        make_documents(spark, texts), config, block_seats=8
    )
    expected = brute_force(texts, 1)
    assert collect_by_id(result_df, *COLUMNS) == expected and 20 < sum(
        not row[2] for row in expected.values()
    )


def run_second_pass(spark, texts: dict, monkeypatch) -> tuple[dict, int]:
    """Return the near-duplicate results and the row count of the second-pass tiles."""
    row_counts = []

    def record_tile_rows(*args):
        row_counts.append((tiles := tiling.remaining_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(near_dedup, "remaining_tiles", record_tile_rows)
    result_df = near_dedup.find_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(2)
    )
    return collect_by_id(result_df, *COLUMNS), row_counts[0]


def test_second_pass_tiles_only_near_duplicates_despite_shared_boilerplate(
    spark, monkeypatch
):
    # The boilerplate gives every pair a Jaccard similarity of 0.74. Every twentieth document
    # also repeats the body of the previous one, making it a near-duplicate.
    boilerplate = random_text("boilerplate", 170)
    duplicate_ids = range(19, 4000, 20)
    texts = {
        n: f"{boilerplate} {random_text(n - (n in duplicate_ids), 29)} end{n}"
        for n in range(4000)
    }
    actual, n_tile_rows = run_second_pass(spark, texts, monkeypatch)
    assert {n: row[1] for n, row in actual.items()} == {
        n: n - (n in duplicate_ids) for n in texts
    }
    assert n_tile_rows < len(texts)


def test_prefix_filter_preserves_all_similar_pairs(spark):
    rng = random.Random(3)
    common = [f"c{n}" for n in range(14)]
    rare = [f"r{n}" for n in range(40)]
    shingles = {
        n: {
            *rng.sample(common, rng.randint(11, 14)),
            *rng.sample(rare, rng.randrange(6)),
        }
        for n in range(200)
    }
    shingles |= {
        n: {*common, *(f"own{n}-{word}" for word in range(9))} for n in range(200, 210)
    }
    budgets = [0, 20, 10**6]
    rows = [
        (n, n // 2, 1, rng.choice(budgets), " ".join(shingles[n]).encode())
        for n in shingles
    ]
    int_columns = dict.fromkeys(("doc_id", "component", "seats", "budget"), pa.int64())
    with workspace(spark, "test") as work:
        candidates_df = table(spark, rows, **int_columns, text=pa.binary())
        filtered = prefix_filter.apply_prefix_filter(
            work, candidates_df, SimilarityConfig(shingle_words=1)
        )
        emitted_pairs = {tuple(sorted(row[:2])) for row in filtered.pairs.collect()}
        passive_by_id = dict(filtered.stay.collect())
    similar_pairs = {
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if a // 2 != b // 2
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    }
    assert (
        similar_pairs & emitted_pairs
        and similar_pairs - emitted_pairs
        and len(passive_by_id) < len(shingles)
    )
    assert all(
        passive_by_id[a] + passive_by_id[b] < 2
        for a, b in similar_pairs - emitted_pairs
    )


def test_pruning_meets_recall_target_at_threshold_and_drops_dissimilar_pairs():
    config = SimilarityConfig(shingle_words=1, miss_probability=0.01)
    n_pairs = 1000

    def measure_retention_rate(n_shared: int) -> float:
        sizes = itertools.product(range(n_pairs), (50, n_shared))
        texts = [
            " ".join(f"{pair}-{word}" for word in range(size)) for pair, size in sizes
        ]
        signatures, _ = minhash.compute_sketches(
            minhash.build_shingle_sets(pa.array(texts), 1), config
        )
        agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
        jaccard = n_shared / 50
        assert agreement.mean() == pytest.approx(jaccard, abs=0.01)
        assert agreement.var() < 1.2 * jaccard * (1 - jaccard) / signatures.shape[1]
        left = np.arange(0, 2 * n_pairs, 2)
        left, _ = minhash.prune_candidate_pairs(
            signatures, left, left + 1, config.least_matches()
        )
        return len(left) / n_pairs

    assert measure_retention_rate(40) >= 0.99 and measure_retention_rate(20) == 0


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    docs = make_dirty_documents(
        spark, {5: random_text(1, 99), 3: random_text(1, 98), 4: None}
    )
    deduplicated_df = near_dedup.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        collect_by_id(deduplicated_df)
    ) == {3, 4}


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicates(make_documents(spark, {})).collect() == []


def test_query_matches_brute_force(spark, sample):
    result_df = queries.near_duplicates(spark, sample)
    assert collect_by_id(result_df, *COLUMNS) == brute_force(
        read_sample_texts(sample), 2
    )


@pytest.mark.parametrize(
    "word_hashes", [[3, 5, 7], [3, 3, 3]], ids=["distinct", "colliding"]
)
def test_shingle_encoding_is_exact_despite_hash_collisions(word_hashes):
    columns = list(np.random.default_rng(1).integers(0, 3, (5, 900)))
    codes, hashes = minhash._encode_shingles(columns, np.array(word_hashes, np.uint64))
    shingles = list(zip(*columns))
    assert (
        len(set(zip(codes, shingles)))
        == len(set(shingles))
        == len(set(codes))
        == len(hashes)
    )
