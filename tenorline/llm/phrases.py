"""Split potentially repeated text segments into phrases, the coarse alphabet for ``repeats``."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from tenorline.llm import ragged
from tenorline.llm.hashing import minimizers
from tenorline.llm.ordering import dense_ranks
from tenorline.llm.skew import salted_join
from tenorline.llm.suffix_array import collect_by_position
from tenorline.llm.workspace import Workspace

# Suffix sort depth, in phrases. A window spans about seven phrases unless its text is periodic.
DEPTH = 27


def parse_stretches(work: Workspace, texts: DataFrame, min_bytes: int) -> DataFrame:
    """Extract text segments that may contain a repeated window and split them into phrases.

    The ``string`` column is the segment id. Each phrase has a start offset, the start of the last
    window that selected it, an ``extent`` (the number of phrases from it needed to cover
    ``min_bytes``) and a ``core`` (a hash of bytes shared by all windows that selected it). A
    possibly empty leading phrase precedes the selected ones. Long periodic runs are trimmed to
    their ends, and their spans are recorded in ``periodic``.
    """

    def extract_minimizers(batches: ragged.Batches) -> ragged.Batches:
        for batch in ragged.split_batches(batches):
            selected = minimizers(
                *ragged.from_binary(batch["text"]), min_bytes // 2, min_bytes
            )
            columns = [
                batch["doc_id"].take(selected.row),
                selected.position,
                selected.hash.view(np.int64),
            ]
            yield pa.record_batch(columns, names=["doc_id", "position", "gram"])

    ngrams = work.table(
        texts.mapInArrow(extract_minimizers, "doc_id long, position long, gram long")
    )
    repeated_ngrams = work.table(ngrams.groupBy("gram").count().where("count > 1"))
    candidates = (
        salted_join(ngrams, repeated_ngrams, "gram", "doc_id", "count")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("position").alias("positions"))
    )
    segments = texts.join(candidates, "doc_id").mapInArrow(
        partial(_extract_segments, min_bytes=min_bytes),
        "doc_id long, offset long, length long, text binary, starts array<long>, "
        "last_windows array<long>, extents array<long>, cores array<long>, "
        "periodic array<struct<start long, end long>>",
    )
    return segments.withColumn("string", monotonically_increasing_id())


def minimizer_window_bytes(min_bytes: int) -> int:
    """Return the minimizer window size in bytes. Each window selects one phrase boundary."""
    return min_bytes // 3


def _extract_segments(batches: ragged.Batches, min_bytes: int) -> ragged.Batches:
    phrase_window = minimizer_window_bytes(min_bytes)
    for batch in ragged.split_batches(batches):
        texts, text_offsets = ragged.from_binary(batch["text"])
        positions, position_offsets = ragged.from_lists(batch["positions"])
        candidates = np.sort(
            positions + text_offsets[ragged.row_indices(position_offsets)]
        )
        candidates, periodic_spans = _prune_periodic_candidates(
            texts, text_offsets, candidates, min_bytes
        )
        doc_indices = ragged.row_indices_at(text_offsets, candidates)
        positions = candidates - text_offsets[doc_indices]
        span_starts = np.maximum(positions + min_bytes // 2 - min_bytes, 0)
        span_ends = np.minimum(
            positions + min_bytes, np.diff(text_offsets)[doc_indices]
        )
        doc_indices, offset, end = ragged.merge_intervals(
            doc_indices, span_starts, span_ends
        )
        data = texts[ragged.coverage_mask(text_offsets, doc_indices, offset, end)]
        offsets = ragged.lengths_to_offsets(end - offset)
        source_offsets = text_offsets[doc_indices] + offset
        segment_indices = ragged.row_indices_at(source_offsets, periodic_spans[0])
        periodic_spans = dict(
            zip(("start", "end"), periodic_spans - source_offsets[segment_indices])
        )

        selected = minimizers(data, offsets, 1 + min_bytes // 32, phrase_window)
        row_offsets = np.searchsorted(selected.row, np.arange(len(offsets)))
        starts, list_offsets = np.insert(
            selected.position, row_offsets[:-1], 0
        ), row_offsets + np.arange(len(row_offsets))
        abs_starts = starts + offsets[ragged.row_indices(list_offsets)]
        extents = np.minimum(
            np.searchsorted(abs_starts, abs_starts + min_bytes)
            - np.arange(len(abs_starts)),
            DEPTH,
        )
        view, core_bytes = memoryview(data), min_bytes - phrase_window
        core_hashes = [
            xxh3_64_intdigest(view[start : start + core_bytes])
            for start in abs_starts.tolist()
        ]
        phrase_columns = {
            "starts": starts,
            "last_windows": np.insert(selected.last_window, row_offsets[:-1], -1),
            "extents": extents,
            "cores": np.array(core_hashes, np.uint64).view(np.int64),
        }
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "offset": offset,
                "length": end - offset,
                "text": ragged.to_binary(data, offsets),
                **{
                    name: ragged.to_lists(values, list_offsets)
                    for name, values in phrase_columns.items()
                },
                "periodic": ragged.to_struct_lists(
                    len(doc_indices), segment_indices, periodic_spans
                ),
            }
        )


def _prune_periodic_candidates(
    texts: np.ndarray, offsets: np.ndarray, candidates: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop candidates inside long periodic runs. Return the rest and the runs' starts and ends.

    A periodic run would produce a phrase per period, even though it only repeats the windows of
    its first period. Runs are detected by their evenly spaced minimizers.
    """
    gaps = np.diff(candidates)
    doc_indices = ragged.row_indices_at(offsets, candidates)
    gaps[(np.diff(doc_indices) > 0) | (gaps > min_bytes // 2)] = 0
    bounds = np.append(np.flatnonzero(ragged.run_start_mask(gaps)), len(gaps))
    is_long_run = (gaps[bounds[:-1]] > 0) & (
        np.diff(candidates[bounds]) > 2 * min_bytes
    )
    keep_mask = np.ones(len(candidates), bool)
    spans = []
    for first, last in zip(bounds[:-1][is_long_run], bounds[1:][is_long_run]):
        start = candidates[first]
        end = candidates[last]
        period = gaps[first]
        if np.array_equal(texts[start : end - period], texts[start + period : end]):
            keep_mask[first + 2 : last] = (
                candidates[first + 2 : last] >= end - min_bytes
            )
            spans.append((start, end))
    return candidates[keep_mask], np.array(spans, np.int64).reshape(-1, 2).T


def name_phrases(work: Workspace, segments: DataFrame) -> DataFrame:
    """Encode each segment as ``symbols``, the global dense ranks of its phrases."""

    def explode_phrases(batches: ragged.Batches) -> ragged.Batches:
        for batch in batches:
            data, offsets = ragged.from_binary(batch["text"])
            starts, list_offsets = ragged.from_lists(batch["starts"])
            row_indices = ragged.row_indices(list_offsets)
            yield pa.record_batch(
                {
                    "string": batch["string"].take(row_indices),
                    "position": (
                        np.arange(len(row_indices)) - list_offsets[row_indices]
                    ).astype(np.int32),
                    "phrase": ragged.to_binary(
                        data, np.append(starts + offsets[row_indices], len(data))
                    ),
                }
            )

    phrases = segments.select("string", "text", "starts").mapInArrow(
        explode_phrases, "string long, position int, phrase binary"
    )
    phrase_ranks, _ = dense_ranks(work, phrases, ["phrase"], ["string", "position"])
    return collect_by_position(phrase_ranks, col("rank"), "symbols")
