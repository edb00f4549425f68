"""Exact duplicate check used by ``repeats`` for match boundary windows, which end mid-phrase."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tenorline.llm import ragged
from tenorline.llm.skew import salted_join
from tenorline.llm.workspace import Workspace

# Number of consecutive windows in a run that are tracked in a single bitmask.
_BITS = 62

# A window's digest and position. ``bit`` is set to -1 once the window is a known duplicate.
_WINDOW = np.dtype(
    [
        ("high", "<i8"),
        ("low", "<i8"),
        ("string", "<i8"),
        ("base", "<u4"),
        ("bit", "<i4"),
    ]
)
_WINDOWS_PER_SHARD = 1 << 20

# Identical windows share a core, so windows are partitioned by core if it has at most this many
# runs. Windows with a more frequent core are partitioned by digest.
_FEW_RUNS = 256


def resolve_match_boundaries(
    ws: Workspace, classified_df: DataFrame, segments_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Return ``string, start, end`` of duplicate windows in open runs and runs with their cores."""
    runs_df = classified_df.select("string", inline("runs"))
    candidate_cores_df = ws.table(
        runs_df.groupBy("core")
        .agg(count("*").alias("count"), bool_or("open").alias("wanted"))
        .where("wanted AND count > 1")
    )
    partition_key = (
        when(col("count") <= _FEW_RUNS, col("core")).otherwise(0).alias("route")
    )
    candidate_runs_df = ws.table(
        salted_join(runs_df, candidate_cores_df, "core", "string", "count")
        .groupBy("string")
        .agg(collect_list(struct("first", "last", partition_key)).alias("runs"))
    )
    [num_windows] = (
        candidate_runs_df.select(inline("runs"))
        .selectExpr("sum(last - first + 1)")
        .first()
    )
    parallelism = ws.spark.sparkContext.defaultParallelism
    shards = max(parallelism, math.ceil((num_windows or 0) / _WINDOWS_PER_SHARD))
    texts_df = segments_df.select("string", "text")
    unique_windows_df = _find_unique_windows(
        candidate_runs_df.join(texts_df, "string"), min_bytes, shards
    )
    full_mask_sql = f"shiftleft(1L, int(least(last - base + 1, {_BITS}))) - 1"
    return (
        candidate_runs_df.select("string", inline("runs"))
        .withColumn("base", explode(sequence("first", "last", lit(_BITS))))
        .join(unique_windows_df, ["string", "base"], "left")
        .withColumn("repeated", expr(full_mask_sql) - zeroifnull("unique"))
        .where("repeated > 0")
        .selectExpr(
            "string",
            "base + bit_count((repeated & -repeated) - 1) AS start",
            f"base + length(bin(repeated)) - 1 + {min_bytes} AS end",
        )
    )


def _find_unique_windows(
    candidate_runs_df: DataFrame, min_bytes: int, shards: int
) -> DataFrame:
    """Return each ``string``'s non-repeated windows as ``unique`` bitmasks starting at ``base``."""

    def extract_run_texts(batches: ragged.Batches) -> ragged.Batches:
        for batch in ragged.split_batches(batches):
            data, offsets = ragged.from_binary(batch["text"])
            row_indices = ragged.row_indices(ragged.list_offsets(batch["runs"]))
            first, last, partition_keys = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            starts = offsets[row_indices] + first
            lengths = last - first + min_bytes
            for chunk in ragged.slices_by_size(lengths, 1 << 20):
                run_bytes = data[ragged.concat_ranges(starts[chunk], lengths[chunk])]
                texts = ragged.to_binary(
                    run_bytes, ragged.lengths_to_offsets(lengths[chunk])
                )
                columns = [
                    texts,
                    batch["string"].take(row_indices[chunk]),
                    first[chunk],
                    partition_keys[chunk],
                ]
                yield pa.record_batch(
                    columns, names=["text", "string", "first", "route"]
                )

    # These aggregates give a text's position when it occurs exactly once.
    position_aggs = [F.min(name).alias(name) for name in ("string", "first")]
    digest_batches = partial(_digest_windows, min_bytes=min_bytes, shards=shards)
    return (
        candidate_runs_df.mapInArrow(
            extract_run_texts, "text binary, string long, first long, route long"
        )
        .groupBy("text", "route")
        .agg(count("*").alias("copies"), *position_aggs)
        .mapInArrow(digest_batches, "shard int, windows binary")
        .repartitionById(shards, "shard")
        .mapInArrow(_unique_in_shard, "string long, base long, unique long")
        .groupBy("string", "base")
        .agg(bit_or("unique").alias("unique"))
    )


def _digest_windows(
    batches: ragged.Batches, min_bytes: int, shards: int
) -> ragged.Batches:
    """Hash and deduplicate the windows in each batch of runs, packing them one row per shard."""
    for batch in ragged.split_batches(batches):
        data, offsets = ragged.from_binary(batch["text"])
        text, counts = data.tobytes(), np.diff(offsets) - min_bytes + 1
        starts = ragged.concat_ranges(offsets[:-1], counts).tolist()
        digests = b"".join(
            [xxh3_128_digest(text[start : start + min_bytes]) for start in starts]
        )
        string_ids, first, partition_keys, copies = (
            np.repeat(batch[name].to_numpy(), counts)
            for name in ("string", "first", "route", "copies")
        )
        mask_indices, bit_indices = np.divmod(
            ragged.concat_ranges(np.zeros_like(counts), counts), _BITS
        )
        windows = np.empty(len(starts), _WINDOW)
        windows["high"], windows["low"] = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        windows["string"], windows["base"] = string_ids, first + mask_indices * _BITS
        windows["bit"] = np.where(copies > 1, -1, bit_indices)

        distinct_indices = np.flatnonzero(_mark_repeats(windows))
        shard_ids = (
            np.where(partition_keys != 0, partition_keys, windows["high"]) % shards
        ).astype(np.int32)
        distinct_indices = distinct_indices[
            np.argsort(shard_ids[distinct_indices], kind="stable")
        ]
        shard_starts = np.flatnonzero(
            ragged.run_start_mask(shard_ids[distinct_indices])
        )
        packed = ragged.to_binary(
            windows.take(distinct_indices),
            np.append(shard_starts, len(distinct_indices)),
        )
        yield pa.record_batch(
            {"shard": shard_ids[distinct_indices[shard_starts]], "windows": packed}
        )


def _unique_in_shard(batches: ragged.Batches) -> ragged.Batches:
    packed = [ragged.from_binary(batch["windows"])[0] for batch in batches]
    if not packed:
        return
    windows = np.concatenate(packed).view(_WINDOW)
    _mark_repeats(windows)
    is_unique = windows["bit"] >= 0
    string_ids, base_offsets, bit_indices = (
        windows[name][is_unique].astype(np.int64) for name in _WINDOW.names[2:]
    )
    group_starts = np.flatnonzero(
        ragged.run_start_mask(string_ids) | ragged.run_start_mask(base_offsets)
    )
    bitmasks = np.bitwise_or.reduceat(1 << bit_indices, group_starts)
    yield pa.record_batch(
        {
            "string": string_ids[group_starts],
            "base": base_offsets[group_starts],
            "unique": bitmasks,
        }
    )


def _mark_repeats(windows: np.ndarray) -> np.ndarray:
    """Set ``bit`` to -1 in windows that share a digest. Return a mask selecting one per digest."""
    order = np.argsort(windows["high"])
    is_group_start = ragged.run_start_mask(windows["high"][order])
    if (ragged.run_start_mask(windows["low"][order]) & ~is_group_start).any():
        order = np.lexsort([windows["low"], windows["high"]])
        is_group_start |= ragged.run_start_mask(windows["low"][order])
    windows["bit"][order[~(is_group_start & np.roll(is_group_start, -1))]] = -1
    distinct_mask = np.zeros(len(windows), bool)
    distinct_mask[order[is_group_start]] = True
    return distinct_mask
