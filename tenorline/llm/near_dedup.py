"""Near-duplicate detection using MinHash LSH and sequential Bayesian candidate verification.

Documents whose signatures match in a band share a bucket. Candidate pairs from a bucket are pruned
by their similarity posterior, and the remaining pairs are verified on their full shingle sets.
Two passes avoid quadratic cost on large clusters of near-duplicates:

1. Compare every document with the leader (smallest id) of each of its buckets.
2. Where a leader's followers still span several components, compare the cross-component pairs.
   If there are many, e.g. due to shared boilerplate, apply a lossless prefix filter first.

Bucket size is never capped. A pair is skipped only if it is already connected or cannot be similar.
"""

import hashlib
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    pandas_udf,
    when,
    xxhash64,
)

from tenorline.llm import minhash, ragged
from tenorline.llm.components import connected_components
from tenorline.llm.corpus import select_documents_by_id, texts_by_id
from tenorline.llm.minhash import SimilarityConfig
from tenorline.llm.sieve import (
    SIEVE_BITS_PER_KEY,
    broadcast_bloom_filter,
    make_key_prefilter,
)
from tenorline.llm.skew import salted_join
from tenorline.llm.tiling import build_leader_tiles, remaining_tiles
from tenorline.llm.verification import find_verified_edges
from tenorline.llm.workspace import Workspace, workspace

# ``seats`` is a document's weight when buckets are split into blocks. Texts of at least this size
# count as multiple documents.
_BYTES_PER_SEAT = 16 << 10


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_seats: int = 128,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` per document.

    Text is split into words on ASCII whitespace, with A-Z lowercased. ``component_id`` is the
    smallest id in the connected component, and that document is kept. Null, empty or blank texts
    have no shingles and no edges. Ids are deduplicated as in ``corpus.deduplicate_by_key``. Buckets
    are split into blocks of about ``block_seats`` documents, which does not affect the result.
    Texts are never truncated. Empty input returns no rows, and other columns are ignored.
    """
    with workspace(docs.sparkSession, "near-copies") as work:
        texts = texts_by_id(docs)
        sketches = work.table(
            texts.mapInArrow(
                partial(_sketch_texts, similarity=similarity),
                "doc_id long, n_shingles long, seats long, digest binary, "
                "signature binary, buckets array<long>",
            )
        )
        # Deduplicate identical texts first, using the smallest id as the representative.
        originals = work.table(
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        )
        followers = work.step(_pair_with_bucket_leaders, sketches, originals)
        candidates = work.step(_select_candidates, followers, sketches, texts)

        tiles = build_leader_tiles(work, followers, block_seats)
        components = connected_components(
            work, find_verified_edges(work, tiles, candidates, similarity)
        )
        tiles = remaining_tiles(
            work, followers, components, candidates, similarity, block_seats
        )
        edges = find_verified_edges(work, tiles, candidates, similarity)
        components = connected_components(work, components.union(edges))

        digest_components = originals.join(components, "doc_id", "left").select(
            "digest", "copies", coalesce("component_id", "doc_id").alias("component_id")
        )
        component_id = coalesce("component_id", "doc_id")
        return work.result(
            salted_join(
                sketches, digest_components, "digest", "doc_id", "copies", "left"
            ).select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, preserving all columns."""
    return select_documents_by_id(
        docs, find_near_duplicates(docs, similarity).where("kept")
    )


def _sketch_texts(
    batches: ragged.Batches, similarity: SimilarityConfig
) -> ragged.Batches:
    for batch in ragged.split_batches(batches, 1 << 19):
        shingle_sets = minhash.build_shingle_sets(
            batch["text"], similarity.shingle_words
        )
        signatures, buckets = minhash.compute_sketches(shingle_sets, similarity)
        texts, row_offsets = batch["text"].to_pylist(), np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(shingle_sets.offsets),
                "seats": [1 + len(text) // _BYTES_PER_SEAT for text in texts],
                "digest": [hashlib.sha256(text).digest() for text in texts],
                "signature": ragged.to_binary(
                    signatures.ravel(), row_offsets * signatures.shape[1]
                ),
                "buckets": ragged.to_lists(
                    buckets.ravel(), row_offsets * buckets.shape[1]
                ),
            }
        )


def _pair_with_bucket_leaders(
    work: Workspace, sketches: DataFrame, originals: DataFrame
) -> DataFrame:
    """Pair each document in ``originals`` with its distinct bucket leaders, excluding itself.

    Near-duplicates collide in most bands, so there are far fewer pairs than bucket memberships.
    ``bands`` lists the bands in which the leader also has other followers.
    """
    # Materialize first, or one task would apply both Bloom filters and need two Python workers.
    # Executors reuse workers, and each one retains memory from later jobs, such as a tokenizer.
    sketches = work.step(_filter_to_originals, sketches, originals)
    buckets = work.table(
        sketches.select("doc_id", explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("members"))
        .where("members > 1")
    )
    # Most documents are in singleton buckets. Filter those rows out to avoid shuffling them again.
    bloom_filter = broadcast_bloom_filter(
        buckets, "bucket", SIEVE_BITS_PER_KEY * buckets.count()
    )

    def explode_shared_buckets(batches: ragged.Batches) -> ragged.Batches:
        for batch in batches:
            keys, offsets = ragged.from_lists(batch["buckets"])
            match_indices = np.flatnonzero(bloom_filter.lets_through(keys))
            row_indices = ragged.row_indices_at(offsets, match_indices)
            doc_columns = {
                name: batch[name].take(row_indices) for name in ("doc_id", "seats")
            }
            band = (match_indices - offsets[row_indices]).astype(np.int32)
            yield pa.record_batch(
                doc_columns | {"band": band, "bucket": keys[match_indices]}
            )

    memberships = sketches.mapInArrow(
        explode_shared_buckets, "doc_id long, seats long, band int, bucket long"
    )
    return (
        salted_join(memberships, buckets, "bucket", "doc_id", "members")
        .where("doc_id != leader")
        .groupBy("leader", "doc_id", "seats")
        .agg(collect_list(when(col("members") > 2, col("band"))).alias("bands"))
    )


def _select_candidates(
    work: Workspace, followers: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``doc_id, signature, buckets, text`` for every leader and follower.

    Most documents are neither, so their texts are filtered out at read time, before the shuffle.
    """
    ids = followers.select(explode(array("leader", "doc_id")).alias("doc_id"))
    candidate_ids = work.table(ids.distinct())
    prefilter = make_key_prefilter(candidate_ids, "doc_id")
    return (
        prefilter(sketches.select("doc_id", "signature", "buckets"))
        .join(candidate_ids, "doc_id")
        .join(prefilter(texts).hint("merge"), "doc_id")
    )


def _filter_to_originals(
    work: Workspace, sketches: DataFrame, originals: DataFrame
) -> DataFrame:
    """Return ``doc_id, seats, buckets`` for ``originals``. Only possible duplicates need a join."""
    digest_hash = xxhash64("digest")
    columns = ["doc_id", "seats", "buckets"]
    duplicate_hashes = originals.where("copies > 1").select(digest_hash.alias("hash"))
    bloom_filter = broadcast_bloom_filter(
        duplicate_hashes, "hash", SIEVE_BITS_PER_KEY * duplicate_hashes.count()
    )

    @pandas_udf("boolean")
    def may_have_duplicates(hashes: pd.Series) -> pd.Series:
        return pd.Series(bloom_filter.lets_through(hashes.to_numpy()))

    sketches = sketches.where("n_shingles > 0")
    possible_duplicates = work.table(
        sketches.where(may_have_duplicates(digest_hash)).select(columns)
    )
    unique_docs = sketches.where(~may_have_duplicates(digest_hash)).select(columns)
    return unique_docs.union(possible_duplicates.join(originals, "doc_id", "left_semi"))
