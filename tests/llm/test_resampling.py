"""Tests for importance resampling against a brute-force reference. All texts are synthetic."""

import math
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenorline.llm import queries
from tenorline.llm.resampling import NgramFeatures, select_sampled_documents, resample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    hash_draws,
    normalized_words,
    random_text,
    run_sql,
    table,
    make_dirty_documents,
)
from tests.support import assert_same_rows


def make_target(spark, texts: list):
    return table(spark, [(text,) for text in texts], text=pa.string())


def hash_ngrams(text: str | None, features: NgramFeatures) -> list[int]:
    words = normalized_words(text)
    return [
        crc32(" ".join(words[start : start + length]).encode()) % features.buckets
        for length in range(1, features.max_words + 1)
        for start in range(len(words) - length + 1)
    ]


def brute_force(
    texts, target, percent=25, min_words=20, seed=7, features=NgramFeatures()
) -> dict:
    buckets_by_id = {
        doc_id: hash_ngrams(text, features) for doc_id, text in texts.items()
    }
    corpus_counts = Counter(
        bucket for buckets in buckets_by_id.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_ngrams(text, features)
    )
    corpus_total = corpus_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1) * corpus_total / ((n + 1) * target_total)
            )
        )
        for bucket, n in corpus_counts.items()
    }
    rows = {}
    for doc_id, buckets in buckets_by_id.items():
        weight = sum(map(log_ratios.get, buckets)) // (len(buckets) or 1)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_draws(doc_id, seed)[0] + 0.5) / 2**32))
        )
        rows[doc_id] = len(buckets), weight, weight + gumbel_noise
    eligible = [
        doc_id
        for doc_id, text in texts.items()
        if len(normalized_words(text)) >= min_words
    ]
    eligible.sort(key=lambda doc_id: (-rows[doc_id][2], doc_id))
    ranks = {
        doc_id: n
        for n, doc_id in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return {doc_id: (*row, ranks.get(doc_id)) for doc_id, row in rows.items()}


def collect_resampled(*args, **kwargs) -> dict[int, tuple]:
    return collect_by_id(
        resample(*args, **kwargs), "n_features", "weight", "score", "rank"
    )


@given(
    st.lists(st.text("aZ9 _é\0\n\U0001f600", max_size=12), max_size=6),
    st.integers(1, 4),
)
def test_ngrams_do_not_cross_document_boundaries(texts, max_words):
    features = NgramFeatures(max_words, buckets=100_003)
    buckets, offsets, n_words = features.hash(pa.array(texts, pa.string()))
    actual = [buckets[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [hash_ngrams(text, features) for text in texts]
    assert n_words.tolist() == [len(normalized_words(text)) for text in texts]


def test_edge_case_documents_match_brute_force(spark):
    lengths = [*range(15, 60), 100_000]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(n % 7, n).title() for n in lengths)], -5
        )
    )
    target = [random_text(3, 40), random_text(3, 40), *EDGE_CASE_TEXTS]
    actual = collect_resampled(
        make_dirty_documents(spark, texts), make_target(spark, target)
    )
    assert actual == brute_force(texts, target)
    assert max(rank or 0 for *_, rank in actual.values()) == 41 // 4


def test_breaks_score_ties_by_lowest_id_across_partitions(spark, many_partitions):
    texts = dict.fromkeys(range(3000), "more than three words")
    options = dict(percent=90, min_words=4, seed=11, features=NgramFeatures(3, 70_000))
    expected = brute_force(texts, ["three words"], **options)
    assert len({score for _, _, score, _ in expected.values()}) < 2500
    target = make_target(spark, ["three words"])
    assert (
        collect_resampled(make_documents(spark, texts), target, **options) == expected
    )


def test_sampling_prefers_documents_similar_to_target(spark):
    vocabulary = {kind: random_text(kind, 40) for kind in ("wanted", "other")}
    texts = {
        doc_id: vocabulary["other" if doc_id % 4 else "wanted"] for doc_id in range(400)
    }
    docs = make_documents(spark, texts)
    sampled_df = select_sampled_documents(
        docs, resample(docs, make_target(spark, [vocabulary["wanted"]] * 200))
    )
    sampled_ids = collect_by_id(sampled_df)
    assert sampled_df.columns == docs.columns and len(sampled_ids) == 100
    assert sum(doc_id % 4 == 0 for doc_id in sampled_ids) > 90


def test_handles_empty_corpus_or_target(spark):
    texts = {doc_id: random_text(doc_id, 30) for doc_id in range(8)}
    assert (
        collect_resampled(make_documents(spark, {}), make_target(spark, ["a b"])) == {}
    )
    assert collect_resampled(
        make_documents(spark, texts), make_target(spark, [])
    ) == brute_force(texts, [])


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        NgramFeatures(max_words=0)
    with pytest.raises(ValueError):
        resample(make_documents(spark, {}), make_target(spark, []), percent=101)


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, "documents benchmark", queries.IMPORTANCE_SAMPLE_SQL)
    assert_same_rows(queries.importance_sample(spark, sample), expected)
