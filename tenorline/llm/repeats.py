"""Exact substring deduplication using a suffix array.

A window is a substring of ``min_bytes`` bytes within a document. Sorting one suffix per byte would
shuffle hundreds of times the corpus size, so the suffix array is built over phrases instead:

1. Skip text in which every window has a globally unique minimizer, since it cannot repeat. Split
   the remaining candidate stretches into phrases at finer minimizers, which equal windows share.
2. Map each phrase to a symbol based on its bytes, and sort the symbol suffixes with ``suffix_array``.
3. Compute each suffix's longest common prefix (LCP) with its neighbours. A common prefix of at
   least ``min_bytes`` is removed, and a window whose complete phrases extend past the LCP is unique.
4. Resolve the remaining windows, which lie at match boundaries and end inside a phrase. They are
   compared in full using 128-bit digests, so the result is byte-exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    inline,
    posexplode,
)

from tenorline.llm import ragged
from tenorline.llm.corpus import texts_by_id
from tenorline.llm.match_edges import resolve_match_boundaries
from tenorline.llm.ordering import scan_ranges
from tenorline.llm.phrases import (
    DEPTH,
    minimizer_window_bytes,
    name_phrases,
    parse_stretches,
)
from tenorline.llm.suffix_array import (
    count_suffixes,
    collect_by_position,
    rank_suffixes,
)
from tenorline.llm.words import count_true_per_row
from tenorline.llm.workspace import Workspace, workspace

_SPANS = "array<struct<start long, end long>>"
_SUFFIXES_PER_RANGE = 250_000


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are treated as UTF-8, and nulls as empty. All occurrences are removed, including those
    that overlap or are in the same document. Texts are searched in full regardless of length. IDs
    are deduplicated as in ``corpus.deduplicate_by_key``. Empty input returns no rows, and other
    columns are ignored.

    Returns ``doc_id, n_bytes``, the merged removed ranges as ``spans`` of ``start, end`` (0-based,
    end exclusive), and the ``kept`` bytes, which may contain partial multi-byte characters.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    with workspace(docs.sparkSession, "repeats") as work:
        texts = texts_by_id(docs)
        stretches = work.step(parse_stretches, texts, min_bytes)
        strings = work.step(name_phrases, stretches)
        ranks = work.step(rank_suffixes, strings, DEPTH)
        ranked = strings.join(stretches, "string").join(ranks, "string")
        lcp_lengths = _compare_neighbours(work, ranked, sum(count_suffixes(strings)))
        classified = work.table(
            stretches.drop("text", "extents", "periodic")
            .join(lcp_lengths, "string")
            .mapInArrow(
                partial(_classify_windows, min_bytes=min_bytes),
                f"string long, repeated {_SPANS}, "
                "runs array<struct<first long, last long, core long, open boolean>>",
            )
        )
        spans = work.result(
            classified.select("string", inline("repeated"))
            .unionByName(stretches.select("string", inline("periodic")))
            .unionByName(
                resolve_match_boundaries(work, classified, stretches, min_bytes)
            )
            .join(stretches, "string")
            .selectExpr(
                "doc_id", "struct(offset + start AS start, offset + end AS end) AS span"
            )
            .groupBy("doc_id")
            .agg(collect_list("span").alias("spans"))
        )
    return (
        texts.join(spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .mapInArrow(
            _remove_spans, f"doc_id long, n_bytes long, spans {_SPANS}, kept binary"
        )
    )


def _compare_neighbours(
    work: Workspace, strings: DataFrame, n_suffixes: int
) -> DataFrame:
    """Compute ``shared`` per string: each suffix's maximum LCP with a sorted neighbour, in phrases.

    Ranks are bounded by ``n_suffixes``, so they can be range-partitioned evenly without sampling.
    """

    def compare_partition(batches: ragged.Batches):
        endpoints = []
        for batch in batches:
            yield _adjacent_matches(pa.concat_batches([*endpoints[1:], batch]))
            endpoints = [endpoints[0] if endpoints else batch[:1], batch[-1:]]
        return [row for endpoint in endpoints for row in endpoint.to_pylist()]

    n_partitions = max(
        work.spark.sparkContext.defaultParallelism, n_suffixes // _SUFFIXES_PER_RANGE
    )
    position = col("position")
    prefix = F.slice("symbols", position + 1, get("extents", position).cast("int"))
    suffixes = (
        strings.select("*", posexplode("ranks").alias("position", "rank"))
        .select("rank", "string", "position", prefix.alias("prefix"))
        .repartitionById(
            n_partitions, expr(f"int(rank DIV {n_suffixes // n_partitions + 1})")
        )
        .sortWithinPartitions("rank", "string", "position")
        .drop("rank")
    )
    matches, endpoints = scan_ranges(
        work, suffixes, compare_partition, "string long, position long, shared long"
    )
    # The first and last suffix of a partition have their other neighbour in an adjacent partition.
    if boundary_rows := [row for rows in endpoints for row in rows or ()]:
        boundary_matches = pa.table(
            _adjacent_matches(pa.RecordBatch.from_pylist(boundary_rows))
        )
        matches = matches.select(boundary_matches.column_names).union(
            work.spark.createDataFrame(boundary_matches)
        )
    return collect_by_position(matches, col("shared"), "shared", np.maximum)


def _adjacent_matches(suffixes: pa.RecordBatch) -> pa.RecordBatch:
    symbols, offsets = ragged.from_lists(suffixes["prefix"])
    lengths = np.diff(offsets)
    lcp_with_next = np.zeros(len(suffixes), np.int64)
    matching = np.arange(len(suffixes) - 1)
    for depth in range(DEPTH):
        matching = matching[
            np.minimum(lengths[matching], lengths[matching + 1]) > depth
        ]
        is_equal = (
            symbols[offsets[matching] + depth] == symbols[offsets[matching + 1] + depth]
        )
        matching = matching[is_equal]
        lcp_with_next[matching] += 1
    lcp_lengths = np.maximum(lcp_with_next, np.roll(lcp_with_next, 1))
    columns = [suffixes["string"], suffixes["position"].cast(pa.int64()), lcp_lengths]
    return pa.record_batch(columns, names=["string", "position", "shared"]).filter(
        lcp_lengths > 0
    )


def _classify_windows(batches: ragged.Batches, min_bytes: int) -> ragged.Batches:
    """Yield each string's confirmed ``repeated`` spans and its ``runs`` of candidate windows.

    A run groups windows that select the same first phrase. It is ``open`` if its windows are not
    fully covered by the confirmed spans.
    """
    for batch in batches:
        starts, string_offsets = ragged.from_lists(batch["starts"])
        last_windows = ragged.from_lists(batch["last_windows"])[0]
        row_ids = ragged.row_indices(string_offsets)
        lengths = batch["length"].to_numpy()[row_ids]

        lcp_values, lcp_offsets = ragged.from_lists(batch["shared"])
        lcp_lengths = np.zeros(len(starts), np.int64)
        lcp_lengths[ragged.concat_ranges(string_offsets[:-1], np.diff(lcp_offsets))] = (
            lcp_values
        )
        mismatch_idx = np.arange(len(starts)) + lcp_lengths
        reaches_end = mismatch_idx == string_offsets[row_ids + 1]
        match_ends = np.where(
            reaches_end, lengths, starts.take(mismatch_idx, mode="clip")
        )
        is_repeat = match_ends - starts >= min_bytes
        repeated = ragged.merge_intervals(
            row_ids[is_repeat], starts[is_repeat], match_ends[is_repeat]
        )

        # A repeated window must match on every phrase before the one selected by its last minimizer.
        max_starts = (
            last_windows.take(mismatch_idx, mode="clip")
            + minimizer_window_bytes(min_bytes)
            - min_bytes
        )
        max_starts = np.where(reaches_end | (lcp_lengths == DEPTH), lengths, max_starts)
        first = np.where(last_windows < 0, 0, np.roll(last_windows, 1) + 1)
        last = np.minimum.reduce([last_windows, max_starts, lengths - min_bytes])
        runs = {
            "first": first,
            "last": last,
            "core": ragged.from_lists(batch["cores"])[0],
            "open": ~ragged.contained_mask(row_ids, first, last + min_bytes, repeated),
        }
        is_candidate = first <= last
        yield pa.record_batch(
            {
                "string": batch["string"],
                "repeated": _span_lists(len(batch), *repeated),
                "runs": ragged.to_struct_lists(
                    len(batch),
                    row_ids[is_candidate],
                    {name: runs[name][is_candidate] for name in runs},
                ),
            }
        )


def _remove_spans(batches: ragged.Batches) -> ragged.Batches:
    for batch in ragged.split_batches(batches):
        data, offsets = ragged.from_binary(batch["text"])
        bounds = (field.to_numpy() for field in batch["spans"].flatten().flatten())
        spans = ragged.merge_intervals(
            ragged.row_indices(ragged.list_offsets(batch["spans"])), *bounds
        )
        keep_mask = ~ragged.coverage_mask(offsets, *spans)
        kept_offsets = ragged.lengths_to_offsets(count_true_per_row(keep_mask, offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": _span_lists(len(batch), *spans),
                "kept": ragged.to_binary(data[keep_mask], kept_offsets),
            }
        )


def _span_lists(
    rows: int, row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return ragged.to_struct_lists(rows, row_ids, {"start": starts, "end": ends})
