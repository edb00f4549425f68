"""Sample the documents most similar to a target corpus using importance resampling.

Both corpora are modelled as bags of hashed word n-grams. A document's weight is the mean log ratio
of the two models over its n-grams. Adding Gumbel noise and taking the top scores gives a weighted
sample without replacement. See Xie et al., "Data Selection for Language Models via Importance
Resampling".

Texts are read once and never shuffled. Logarithms are stored as fixed-point integers (thousandths),
so sums are order-independent and the sample is deterministic.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, floor, isnotnull, ln, when

from tenorline.llm import ragged, words
from tenorline.llm.corpus import (
    select_documents_by_id,
    seeded_random_ints,
    text_bytes,
    texts_by_id,
)
from tenorline.llm.ordering import with_prefix_sums
from tenorline.llm.workspace import workspace

SCALE = 1000

# Normalized text is space-delimited. Splitting on words keeps the separators, preserving offsets.
_WORD = re.compile(rb"([^ ]+)")


class HashedNgrams(NamedTuple):
    """A batch's n-gram hash ``buckets``, with per-text ``offsets`` and word counts."""

    buckets: np.ndarray
    offsets: np.ndarray
    n_words: np.ndarray


@dataclass(frozen=True)
class NgramFeatures:
    """Feature hasher that buckets space-joined n-grams of 1 to ``max_words`` words by CRC-32.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased.
    """

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.max_words < 1 or not 1 <= self.buckets <= 1 << 22:
            raise ValueError(
                "There must be a word or more to a run, and 1 to 2^22 buckets"
            )

    @property
    def bucket_type(self) -> str:
        return "<u2" if self.buckets <= 1 << 16 else "<u4"

    def hash(self, texts: pa.Array) -> HashedNgrams:
        """Tokenize ``texts`` in one pass and hash their n-grams, excluding any that span two texts."""
        joined, text_offsets = words.normalize_and_concat(texts)
        parts = _WORD.split(joined)
        tokens = parts[1::2]
        starts = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))[:-1:2]
        token_rows = np.searchsorted(text_offsets, starts, side="right") - 1

        buckets, row_chunks = [], []
        for shift, checksums in enumerate(self._checksums(tokens)):
            in_same_text = token_rows[: len(checksums)] == token_rows[shift:]
            buckets.append(np.array(checksums, np.uint32)[in_same_text] % self.buckets)
            row_chunks.append(token_rows[shift:][in_same_text])
        ngram_rows = np.concatenate(row_chunks)
        return HashedNgrams(
            np.concatenate(buckets).astype(self.bucket_type)[
                np.argsort(ngram_rows, kind="stable")
            ],
            ragged.lengths_to_offsets(np.bincount(ngram_rows, minlength=len(texts))),
            np.bincount(token_rows, minlength=len(texts)),
        )

    def _checksums(self, tokens: list[bytes]) -> Iterator[list[int]]:
        """Yield the CRC-32s of all unigrams, then bigrams and so on, computed incrementally."""
        checksums = list(map(crc32, tokens))
        yield checksums
        for shift in range(1, self.max_words):
            checksums = list(
                map(crc32, tokens[shift:], map(crc32, repeat(b" "), checksums))
            )
            yield checksums


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    features: NgramFeatures = NgramFeatures(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Samples the top-scoring ``percent`` (rounded down) of documents with at least ``min_words``
    words, breaking ties by smallest ID. Sampled documents are ranked from 1, and all others have a
    null rank. Every document contributes to the corpus model, whether sampled or not.

    Null and empty texts have no features and a weight of 0. Every row of ``target`` is counted,
    including duplicates; an empty target gives a uniform distribution. Documents with a null ID are
    dropped, and duplicate IDs keep the maximum text. Texts are never truncated. Empty input returns
    no rows. Other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    with workspace(docs.sparkSession, "resampling") as work:
        hashed = work.table(hash_texts(texts_by_id(docs), features))
        target_counts = bucket_counts(
            hash_texts(target.select(text_bytes()), features), features
        )
        bucket_weights = log_ratios(target_counts, bucket_counts(hashed, features))
        score = col("weight") + _gumbel_noise(seed)
        scored = work.table(
            compute_importance_weights(hashed, bucket_weights, features).withColumn(
                "score", score
            )
        )

        is_eligible = col("n_words") >= min_words
        sample_size = percent * scored.where(is_eligible).count() // 100
        ranked = with_prefix_sums(
            work, scored, [desc("score"), "doc_id"], ahead=is_eligible
        )
        rank = when(is_eligible & (col("ahead") < sample_size), col("ahead") + 1)
        return work.result(ranked.withColumn("rank", rank).drop("ahead"))


def select_sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the documents sampled by ``resample``, with all their columns."""
    return select_documents_by_id(docs, sample.where(isnotnull("rank")))


def hash_texts(texts: DataFrame, features: NgramFeatures) -> DataFrame:
    """Replace the binary ``text`` column with ``n_words`` and its packed feature ``buckets``."""

    def hash_batches(batches: ragged.Batches) -> ragged.Batches:
        for batch in ragged.split_batches(batches, 1 << 18):
            buckets, offsets, n_words = features.hash(batch["text"])
            passthrough = batch.drop_columns("text")
            new_columns = {
                "n_words": n_words,
                "buckets": ragged.to_binary(buckets, offsets),
            }
            yield pa.record_batch(
                dict(zip(passthrough.schema.names, passthrough.columns)) | new_columns
            )

    new_columns = expr("CAST(NULL AS long) AS n_words"), expr(
        "CAST(NULL AS binary) AS buckets"
    )
    return texts.mapInArrow(
        hash_batches, texts.drop("text").select("*", *new_columns).schema
    )


def bucket_counts(hashed: DataFrame, features: NgramFeatures) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits one partial histogram."""

    def count_partition(batches: ragged.Batches) -> ragged.Batches:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_buckets(batch, features)[0], minlength=features.buckets
            )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    histograms = hashed.select("buckets").mapInArrow(
        count_partition, "bucket long, count long"
    )
    buckets, sums = histograms.groupBy("bucket").sum("count").toArrow().columns
    totals = np.zeros(features.buckets, np.int64)
    totals[buckets.to_numpy()] = sums.to_numpy()
    return totals


def log_ratios(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Return each bucket's scaled target-to-corpus log probability ratio, with add-one smoothing."""
    target, corpus = target + 1.0, corpus + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def compute_importance_weights(
    hashed: DataFrame, bucket_weights: np.ndarray, features: NgramFeatures
) -> DataFrame:
    """Compute each document's ``n_features`` and mean feature ``weight`` (floored, or 0 if none)."""

    def average_weights(batches: ragged.Batches) -> ragged.Batches:
        for batch in batches:
            buckets, offsets = _unpack_buckets(batch, features)
            sums = np.diff(ragged.lengths_to_offsets(bucket_weights[buckets])[offsets])
            counts = np.diff(offsets)
            new_columns = {
                "n_features": counts,
                "weight": sums // np.maximum(counts, 1),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "n_words")} | new_columns
            )

    return hashed.mapInArrow(
        average_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def _unpack_buckets(
    batch: pa.RecordBatch, features: NgramFeatures
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = ragged.from_binary(batch["buckets"])
    buckets = data.view(features.bucket_type)
    return buckets, offsets // buckets.itemsize


def _gumbel_noise(seed: int) -> Column:
    [random_int] = seeded_random_ints(seed, 1)
    return floor(-SCALE * ln(-ln((random_int + 0.5) / 2**32)))
