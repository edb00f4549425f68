"""Tests for the conditional random field (CRF) and the quality classifier.

The CRF is checked against exhaustive enumeration, and the classifier against held-out labels.
"""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import expr

from tenorline.llm import crf, quality, queries
from tenorline.llm.corpus import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    table,
)
from tests.support import to_pandas


def labelling_probabilities(
    model: crf.LinearChainCRF, features: np.ndarray
) -> dict[tuple, float]:
    """Return the probability of every possible label sequence for a single chain."""
    weights = {
        labels: np.exp(
            features @ model.weights @ labels
            + model.transitions[transition_indices].sum()
        )
        for labels in itertools.product((0, 1), repeat=len(features))
        for transition_indices in [(list(labels[:-1]), list(labels[1:]))]
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


def make_labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def model(spark, larger_sample):
    return queries.train_quality_model(spark, larger_sample)


def test_marginals_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 7, 9])
    crf_model = crf.LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    expected = [
        sum(
            prob * np.array(labels)
            for labels, prob in labelling_probabilities(crf_model, chain).items()
        )
        for chain in np.split(features, offsets[1:-1])
    ]
    assert_allclose(
        crf.marginals(crf_model, features, offsets), np.concatenate(expected)
    )


def test_fit_maximizes_penalized_log_likelihood():
    rng = np.random.default_rng(1)
    offsets = np.arange(0, 61, 4)
    features = rng.normal(size=(60, 2))
    labels = (features[:, 0] + rng.normal(size=60) > 0).astype(int)

    def objective(parameters: np.ndarray) -> float:
        crf_model = crf.LinearChainCRF(parameters[:2], parameters[2:].reshape(2, 2))
        chains = zip(features.reshape(15, 4, 2), labels.reshape(15, 4))
        log_likelihood = sum(
            np.log(labelling_probabilities(crf_model, x)[tuple(y)]) for x, y in chains
        )
        return log_likelihood - parameters @ parameters / 2

    fitted_params = np.append(*crf.fit(features, labels, offsets, penalty=1))
    perturbations = 0.03 * np.vstack([np.eye(6), -np.eye(6)])
    assert objective(fitted_params) > max(
        objective(fitted_params + delta) for delta in perturbations
    )


def test_predicts_held_out_labels(spark, larger_sample):
    scored_df = queries.quality_scores(spark, larger_sample)
    predictions = to_pandas(
        scored_df.join(read_table(spark, larger_sample, "labels"), "doc_id")
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.15 < predictions.held_out.mean() < 0.35
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95


def test_held_out_labels_do_not_leak_into_training(
    spark, larger_sample, model, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{larger_sample}/documents.parquet")
    flipped = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels = read_table(spark, larger_sample, "labels").withColumn("quality", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert_allclose(
        queries.train_quality_model(spark, str(tmp_path)).weights, model.weights
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    # The low-quality lines are synthetic, deliberately corrupted prose.
    clean_lines = [random_text(n, 30).capitalize() + "." for n in range(6)]
    corrupted_lines = [random_text(-n, 60).replace(" ", "### ") for n in range(1, 5)]
    [row] = quality.score_documents(
        make_documents(spark, {1: "\n".join(clean_lines + corrupted_lines)}), model
    ).collect()
    assert min(row.line_scores[:4]) > 0.9 and max(row.line_scores[7:]) < 0.1
    lengths = [len(line) + 1 for line in clean_lines + corrupted_lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_edge_case_scores_are_valid_and_independent_of_batching(spark, model):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "line.\n" * 20_000,
                random_text(1, 200_000),
                random_text(2, 50),
            ]
        )
    )
    docs = make_documents(spark, texts)
    coalesced, repartitioned = (
        collect_by_id(quality.score_documents(df, model), "score")
        for df in (docs.coalesce(1), docs.repartition(6))
    )
    assert coalesced[0] == coalesced[1] and all(
        0 <= score <= 1 for (score,) in coalesced.values()
    )
    assert_allclose(
        [coalesced[key] for key in texts],
        [repartitioned[key] for key in texts],
        atol=1e-9,
    )


def test_drops_low_quality_rows_and_preserves_columns(spark, model):
    clean_text = random_text(1, 80).capitalize() + "."
    docs = make_documents(
        spark, {1: clean_text, 2: "spam " * 99}, (1, clean_text), (None, clean_text)
    )
    assert (
        quality.drop_low_quality(docs, model).collect()
        == docs.where(docs.text == clean_text).collect()
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 1), (9, 1), (2, 1)]], ids=len
)
def test_scores_are_neutral_without_usable_labels(spark, labels):
    docs = make_documents(spark, {1: "a", 2: "too\nmany\nlines"})
    fitted_model = quality.fit_quality_model(
        docs, make_labels(spark, labels), max_lines=2
    )
    assert collect_by_id(quality.score_documents(docs, fitted_model), "score") == {
        1: (0.5,),
        2: (0.5,),
    }
    assert (
        quality.score_documents(make_documents(spark, {}), fitted_model).collect() == []
    )
