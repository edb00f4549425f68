"""Exact top-k inner product search using no-random-access (NRA) aggregation over sorted lists.

Candidates are shuffled once. Each task splits its partition into shards and sorts each shard once.
Queries are never shuffled: they are written to storage, and every task streams them in blocks.
Each query's running top k is carried across shards, so the scan of a later shard stops as soon as
none of its rows can improve the result. Spark then merges the per-partition results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    format_string,
    raise_error,
    row_number,
    size,
    transform,
    when,
)

from tenorline.llm import ragged
from tenorline.llm.corpus import deduplicate_by_key
from tenorline.llm.sorted_lists import SortedLists
from tenorline.sources.folders import Folder
from tenorline.sources.scratch import create_scratch_folder

# Target number of candidate vector components per task, which take 64 MB.
_COMPONENTS_PER_TASK = 1 << 23
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)`` and return ``vec_id, vector``.

    Null vectors and vectors with a null or non-finite component are dropped. A component that
    overflows int64 raises an error. Ids are deduplicated as in ``corpus.deduplicate_by_key``.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).otherwise(
            _raise_overflow_error("A component of %s", "vec_id")
        )

    deduplicated = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return deduplicated.where(is_finite).select(
        col("vec_id").cast("long"),
        transform("embedding", quantize_component).alias("vector"),
    )


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 2048,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top candidates per query.

    Both inputs must be in the format returned by ``quantize``. Ties are broken by ascending
    ``vec_id``, and shorter vectors are zero-padded. ``exclude_self`` skips the candidate with the
    query's own id. ``block_rows`` sets the shard and block size and does not affect the results.
    Scores are exact at any magnitude, but returning one that overflows int64 raises an error.
    The result is empty if either input is empty. Extra columns are ignored.
    """
    spark = candidates.sparkSession
    query_folder = Folder(spark, f"{create_scratch_folder(spark, 'top-k')}/queries")
    queries.select("vec_id", "vector").write.option(
        "parquet.block.size", 8 << 20
    ).parquet(query_folder.uri)

    num_candidates, num_components = candidates.agg(
        count("*"), F.sum(size("vector") + 1)
    ).first()
    min_partitions = min(
        math.ceil(num_candidates / block_rows), spark.sparkContext.defaultParallelism
    )
    num_partitions = max(
        math.ceil((num_components or 1) / _COMPONENTS_PER_TASK), min_partitions
    )
    local_top_k = (
        candidates.select("vec_id", "vector")
        .repartition(num_partitions, "vec_id")
        .mapInArrow(
            partial(
                _search_partition,
                queries=query_folder.arrow_uri,
                k=k + exclude_self,
                rows=block_rows,
            ),
            "query_id long, vec_id long, score long, excess byte",
        )
    )
    if exclude_self:
        local_top_k = local_top_k.where("query_id != vec_id")
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), desc("excess"), "vec_id"
    )
    ranked = local_top_k.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    overflow = _raise_overflow_error("The score of %s and %s", "query_id", "vec_id")
    score = when(col("excess") == 0, col("score")).otherwise(overflow)
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _search_partition(
    batches: ragged.Batches, queries: str, k: int, rows: int
) -> ragged.Batches:
    """Yield the partition's top ``k`` candidates per query in the Parquet folder ``queries``."""
    if not (partition := [batch for batch in batches if len(batch)]):
        return
    partition = pa.concat_batches(partition).sort_by("vec_id")
    ids = partition["vec_id"].to_numpy()
    width = np.diff(ragged.list_offsets(partition["vector"])).max(initial=1)
    shards = {
        start: SortedLists(
            _to_padded_matrix(partition["vector"][start : start + rows], width)
        )
        for start in range(0, len(ids), rows)
    }
    del partition

    query_dataset = ds.dataset(queries, format="parquet")
    blocks = query_dataset.to_batches(
        batch_size=rows, batch_readahead=1, fragment_readahead=1
    )
    for block in filter(len, blocks):
        top_rows, scores = _top_k_across_shards(
            _to_padded_matrix(block["vector"], width), shards, k
        )
        clipped = np.clip(scores.ravel(), _INT64_INFO.min, _INT64_INFO.max)
        yield pa.record_batch(
            {
                "query_id": np.repeat(block["vec_id"].to_numpy(), top_rows.shape[1]),
                "vec_id": ids[top_rows.ravel()],
                "score": clipped.astype(np.int64),
                "excess": np.sign(scores.ravel() - clipped).astype(np.int8),
            }
        )


def _top_k_across_shards(
    queries: np.ndarray, shards: dict[int, SortedLists], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` row indices and scores. ``shards`` is keyed by row offset."""
    rows = scores = np.zeros((len(queries), 0), np.int64)
    for start, shard in shards.items():
        thresholds = scores[:, -1] if 0 < k == scores.shape[1] else None
        shard_rows, shard_scores, _ = shard.best(queries, k, thresholds)
        rows, scores = np.hstack([rows, start + shard_rows]), np.hstack(
            [scores, shard_scores]
        )
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        rows, scores = (
            np.take_along_axis(array, top_indices, axis=1) for array in (rows, scores)
        )
    return rows, scores


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack the vectors into a matrix, truncating or zero-padding each to ``width``."""
    values, offsets = ragged.from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _raise_overflow_error(subject: str, *id_columns: str) -> Column:
    return raise_error(format_string(f"{subject} does not fit 64 bits", *id_columns))
