"""Document quality scoring with a conditional random field that labels each line good or bad.

A document's score is the mean probability that its lines are good, weighted by line length. The
score depends only on the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, regexp_count, xxhash64

from tenorline.llm import crf, ragged
from tenorline.llm.corpus import text_bytes, texts_by_id
from tenorline.llm.line_features import (
    NUM_FEATURES,
    extract_line_features,
    add_neighbour_features,
)
from tenorline.llm.workspace import workspace

THRESHOLD = 0.7

_TRAINING_CHAIN_LINES = 32


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_lines: int = 100_000,
    penalty: float = 1.0,
) -> crf.LinearChainCRF:
    """Train a CRF on ``labels``, which assigns documents a ``quality`` of 1 (good) or 0 (bad).

    The model is fitted on whole documents sampled by id hash, up to ``max_documents`` documents and
    ``max_lines`` total lines. Other label values, including null, are ignored, and conflicting
    labels resolve to 0. With no labels, every score is 0.5.

    Lines inherit their document's label. Sampled documents are concatenated before being split into
    chains, so the model also sees good-to-bad transitions and can label part of a document.
    """
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("long").alias("quality"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    with workspace(docs.sparkSession, "quality") as work:
        sample = work.table(
            texts_by_id(docs)
            .join(broadcast(sampled_labels), "doc_id")
            .withColumn(
                "lines", regexp_count(col("text").cast("string"), lit("\n")) + 1
            )
        ).where(col("lines") <= max_lines)
        line_counts = sample.select("draw", "lines").toArrow().sort_by("draw")
        selected_keys = line_counts.filter(
            _greedy_fit_mask(line_counts["lines"].to_pylist(), max_lines)
        ).select(["draw"])
        training_data = (
            sample.join(
                broadcast(docs.sparkSession.createDataFrame(selected_keys)), "draw"
            )
            .mapInArrow(
                _extract_features, "draw long, quality long, features array<float>"
            )
            .toArrow()
            .sort_by("draw")
        )
    features, offsets = ragged.from_lists(training_data["features"].combine_chunks())
    line_labels = np.repeat(
        training_data["quality"].to_numpy(), np.diff(offsets) // NUM_FEATURES
    )
    chain_offsets = np.append(
        np.arange(0, len(line_labels), _TRAINING_CHAIN_LINES), len(line_labels)
    )
    return crf.fit(
        features.reshape(-1, NUM_FEATURES), line_labels, chain_offsets, penalty
    )


def score_documents(docs: DataFrame, model: crf.LinearChainCRF) -> DataFrame:
    """Return ``doc_id, score`` and ``line_scores``, the probability that each line is good.

    Rows are scored independently, including duplicates and rows with a null id. Null or empty text
    is treated as a single empty line. Texts are never truncated. Empty input returns no rows, and
    other columns are ignored. No shuffle is required.
    """
    return docs.select(
        "doc_id", _make_scoring_udf(model)(text_bytes()).alias("v")
    ).select("doc_id", "v.*")


def drop_low_quality(
    docs: DataFrame, model: crf.LinearChainCRF, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns."""
    return docs.where(_make_scoring_udf(model)(text_bytes())["score"] >= threshold)


def _make_scoring_udf(model: crf.LinearChainCRF):
    def score_batch(texts: pa.Array) -> pa.Array:
        lines = extract_line_features(texts)
        line_scores = crf.marginals(model, add_neighbour_features(lines), lines.offsets)
        weighted_sums, total_bytes = np.add.reduceat(
            [line_scores * lines.lengths, lines.lengths], lines.offsets[:-1], axis=1
        )
        fields = [
            pa.array(weighted_sums / total_bytes),
            ragged.to_lists(line_scores, lines.offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "line_scores"])

    @arrow_udf("score double, line_scores array<double>")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = ragged.split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([score_batch(batch["text"]) for batch in batches])

    return score_texts


def _extract_features(batches: ragged.Batches) -> ragged.Batches:
    for batch in ragged.split_batches(batches):
        lines = extract_line_features(batch["text"])
        features = ragged.to_lists(
            add_neighbour_features(lines).ravel(), lines.offsets * NUM_FEATURES
        )
        yield batch.select(["draw", "quality"]).append_column("features", features)


def _greedy_fit_mask(sizes: list[int], capacity: int) -> np.ndarray:
    """Return a mask that greedily selects, in order, each size that fits the remaining capacity."""
    mask = np.zeros(len(sizes), bool)
    for index, size in enumerate(sizes):
        if size <= capacity:
            mask[index], capacity = True, capacity - size
    return mask
