"""Mix sources to target weights using weighted sampling without replacement.

Following Efraimidis and Spirakis (2006), each document is assigned an exponentially distributed
sampling key scaled by its quality. Each source is repeated for as many full epochs as fit in its
target, and the remainder is filled with documents in key order.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tenorline.llm import ragged, words
from tenorline.llm.corpus import select_documents_by_id, deduplicate_by_key, text_bytes
from tenorline.llm.ordering import with_prefix_sums
from tenorline.llm.skew import salted_join
from tenorline.llm.workspace import Workspace, workspace

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 2.0,
    quality: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Sizes are word counts, and null texts have size 0. ``weights`` is either a mapping from source
    to weight (0 for omitted sources) or a sequence cycled over the sources in code point order,
    nulls last. The total budget, ``share`` times the corpus size, is allocated to sources by
    weight. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight.

    ``quality`` names a column of document weights. Documents with a null or non-positive weight are
    sampled last. The default weight is the fraction of non-whitespace bytes that are letters.
    Documents are never split, so a source deviates from its target by at most half a document.
    Random values depend only on ``seed`` and ``doc_id``, and ties are broken by ID. Long texts are
    counted without truncation. IDs are deduplicated with ``corpus.deduplicate_by_key``. Empty input
    produces an empty result. Other columns are ignored.

    Returns ``doc_id, source, size, source_size, target, copies, taken``.
    """
    with workspace(docs_df.sparkSession, "mix") as ws:
        keyed_df = ws.table(_assign_sampling_keys(docs_df, quality, seed))
        sources_df = ws.table(
            _compute_source_targets(ws, keyed_df, weights, share, max_epochs)
        )
        sort_cols = [asc_nulls_last("origin.source"), "key", "doc_id"]
        cumulative_df = with_prefix_sums(
            ws, keyed_df, sort_cols, size_before=col("size")
        )

        full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
        remaining_budget = col("target") - full_epochs * col("source_size")
        doc_midpoint = col("size_before") - col("sources_before") + col("size") / 2
        copies = full_epochs + (doc_midpoint < remaining_budget).cast("long")
        return ws.result(
            salted_join(
                cumulative_df, sources_df, "origin", "doc_id", "documents"
            ).select(
                "doc_id",
                "origin.source",
                "size",
                "source_size",
                "target",
                copies.alias("copies"),
                (copies * col("size")).alias("taken"),
            )
        )


def apply_mix(docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Repeat each document as many times as ``plan_df`` specifies, preserving all columns."""
    repeated_ids = explode(array_repeat("doc_id", col("copies").cast("int")))
    return select_documents_by_id(docs_df, plan_df.select(repeated_ids.alias("doc_id")))


def _assign_sampling_keys(
    docs_df: DataFrame, quality: str | None, seed: int
) -> DataFrame:
    """Return ``doc_id, origin, size, key``. ``origin`` wraps the source for null-safe joins."""
    input_weight = col(quality).cast("double") if quality else lit(0.0)
    doc_stats_df = (
        deduplicate_by_key(
            docs_df.select("doc_id", "source", "text", input_weight.alias("given"))
        )
        .select(
            col("doc_id").cast("long"),
            col("source").cast("string"),
            "given",
            text_bytes(),
        )
        .mapInArrow(
            _measure_documents,
            "doc_id long, source string, given double, size long, letters double",
        )
    )
    weight = nanvl("given" if quality else "letters", lit(0.0))
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    key = when(weight > 0, -log(uniform) / weight).otherwise(float("inf"))
    return doc_stats_df.select(
        "doc_id", struct("source").alias("origin"), "size", key.alias("key")
    )


def _measure_documents(batches: ragged.Batches) -> ragged.Batches:
    for batch in ragged.split_batches(batches):
        data, offsets = ragged.from_binary(batch["text"])
        is_space = words.is_space(data)
        word_counts = words.count_true_per_row(
            words.mark_word_starts(is_space, offsets), offsets
        )
        is_letter = words.is_between(data | 0x20, "a", "z") | (data >= 0x80)
        non_space_counts = np.maximum(words.count_true_per_row(~is_space, offsets), 1)
        letter_ratios = words.count_true_per_row(is_letter, offsets) / non_space_counts
        stats_batch = batch.drop_columns("text").append_column(
            "size", pa.array(word_counts)
        )
        yield stats_batch.append_column("letters", pa.array(letter_ratios))


def _compute_source_targets(
    ws: Workspace,
    keyed_df: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's ``target`` word count.

    Sources can have high cardinality (e.g. web hosts), so they are not collected to the driver.
    """
    source_sizes_df = keyed_df.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources_df = with_prefix_sums(
        ws,
        source_sizes_df,
        [asc_nulls_last("origin.source")],
        place=lit(1),
        sources_before=col("source_size"),
    ).withColumns(
        {
            "weight": _source_weight(weights),
            "cap": col("source_size") * float(max_epochs),
        }
    )

    # Capping sources raises the words per unit of weight, which may cap more. It never decreases.
    words_per_weight = 0.0
    while True:
        is_capped = col("cap") <= words_per_weight * col("weight")
        total_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight * (1 + 1e-12):
            return sources_df.withColumn(
                "target", least("cap", words_per_weight * col("weight"))
            )
        words_per_weight = next_words_per_weight


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        weight_array = lit([float(weight) for weight in weights])
        return get(weight_array, (col("place") % len(weights)).cast("int"))
    weight_expr = when(lit(False), 0.0)
    for source, weight in weights.items():
        weight_expr = weight_expr.when(
            col("origin.source").eqNullSafe(source), float(weight)
        )
    return weight_expr.otherwise(0.0)
