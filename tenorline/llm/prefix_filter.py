"""Lossless candidate pruning for large groups of documents that share boilerplate.

Implements the prefix, length and position filters of Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection" (2008). All sets use one global order, rarest shingles first.
The overlap of two sets is bounded by the shorter suffix starting at their first shared shingle, so
that shingle must appear early in both, and even earlier in the smaller set. Boilerplate sorts last.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tenorline.llm import minhash, ragged
from tenorline.llm.minhash import SimilarityConfig
from tenorline.llm.skew import MIN_SLICE_ROWS, salted_join
from tenorline.llm.workspace import Workspace


class PrefixFilterResult(NamedTuple):
    """Candidate pairs, plus the documents that still need pairwise comparison.

    Every similar cross-component pair is in ``pairs`` or has both of its documents in ``stay``.
    ``pairs`` has columns ``leader, doc_id, seats``. ``stay`` has columns ``doc_id, passive``. Two
    passive documents never need to be compared with each other.
    """

    pairs: DataFrame
    stay: DataFrame


def apply_prefix_filter(
    work: Workspace, crowd: DataFrame, similarity: SimilarityConfig
) -> PrefixFilterResult:
    """Prune candidate pairs in ``crowd``, which has ``doc_id, component, seats, budget, text``.

    A document's pairs with larger candidates are enumerated if that takes at most ``budget`` rows.
    Otherwise it is returned in ``stay``, with its potential matches added as passive documents.
    """
    postings = work.step(_build_postings, crowd, similarity)
    costs = (
        postings.where("indexed")
        .groupBy("doc_id", "budget")
        .agg(F.sum("others").alias("cost"))
    )
    over_budget_ids = work.table(costs.where("cost > budget").select("doc_id"))

    def can_meet_threshold(max_overlap: Column) -> Column:
        scaled_min_overlap = similarity.percent * (col("size") + col("smaller_size"))
        return (100 + similarity.percent) * max_overlap >= scaled_min_overlap

    n_salts = ceil(col("others") / MIN_SLICE_ROWS)
    index_postings = postings.where("indexed").join(
        over_budget_ids, "doc_id", "left_anti"
    )
    index_postings = index_postings.select(
        "shingle",
        explode(sequence(lit(0), n_salts - 1)).alias("slice"),
        col("doc_id").alias("leader"),
        *(col(name).alias(f"smaller_{name}") for name in ("component", "size", "rest")),
    )
    pairs = (
        postings.withColumn("slice", pmod(xxhash64("doc_id"), n_salts))
        .join(index_postings, ["shingle", "slice"])
        .where("smaller_size < size OR (smaller_size = size AND leader < doc_id)")
        .where("smaller_component != component")
        .where(can_meet_threshold(least("rest", "smaller_rest")))
        .select("leader", "doc_id", "seats")
        .distinct()
    )

    over_budget_postings = postings.where("indexed").join(
        over_budget_ids, "doc_id", "left_semi"
    )
    over_budget_shingles = work.table(
        over_budget_postings.groupBy("shingle").agg(
            F.min("size").alias("smaller_size"), F.max("others").alias("holders")
        )
    )
    passive_docs = (
        salted_join(postings, over_budget_shingles, "shingle", "doc_id", "holders")
        .where(can_meet_threshold(col("rest")))
        .select("doc_id", lit(True).alias("passive"))
    )
    flagged_docs = passive_docs.union(over_budget_ids.withColumn("passive", lit(False)))
    remaining_docs = flagged_docs.groupBy("doc_id").agg(
        bool_and("passive").alias("passive")
    )
    return PrefixFilterResult(work.table(pairs), remaining_docs)


def _build_postings(
    work: Workspace, crowd: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build postings for the shingles that could be a document's first overlap with a similar one.

    ``rest`` is the length of the suffix starting at the shingle, and ``others`` counts the
    shingle's other postings. ``indexed`` marks the shorter prefix used to match documents of equal
    or larger size. Shingles unique to one component sort first and need no postings.
    """
    shingle_sets = work.table(
        crowd.select("doc_id", "component", "seats", "budget", "text").mapInArrow(
            partial(_hash_shingles, shingle_words=similarity.shingle_words),
            "doc_id long, component long, seats long, budget long, size long, shingles array<long>",
        )
    )
    doc_shingles = shingle_sets.select(
        "doc_id", "component", "size", explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component") != F.max("component")).alias("contested")
    doc_frequencies = doc_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), spans_components
    )
    shared_shingles = work.table(doc_frequencies.where("contested").drop("contested"))

    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    percent = similarity.percent
    prefix_postings = work.table(
        salted_join(
            doc_shingles.drop("component"),
            shared_shingles,
            "shingle",
            "doc_id",
            "holders",
        )
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .where(f"100 * rest >= {percent} * size")
        .withColumn("indexed", expr(f"{100 + percent} * rest >= {2 * percent} * size"))
        .join(shingle_sets.drop("size", "shingles"), "doc_id")
        .drop("holders")
    )
    posting_stats = prefix_postings.groupBy("shingle").agg(
        (count("*") - 1).alias("others"),
        bool_or("indexed").alias("sought"),
        spans_components,
    )
    candidate_shingles = work.table(
        posting_stats.where("sought AND contested").select("shingle", "others")
    )
    return salted_join(
        prefix_postings, candidate_shingles, "shingle", "doc_id", "others"
    )


def _hash_shingles(batches: ragged.Batches, shingle_words: int) -> ragged.Batches:
    for batch in ragged.split_batches(batches, 1 << 19):
        shingle_sets = minhash.build_shingle_sets(batch["text"], shingle_words)
        hashes = ragged.to_lists(
            shingle_sets.hashes[shingle_sets.codes].view(np.int64), shingle_sets.offsets
        )
        batch_with_size = batch.drop_columns("text").append_column(
            "size", pa.array(np.diff(shingle_sets.offsets))
        )
        yield batch_with_size.append_column("shingles", hashes)
