"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and every distinct chunk gets an identifier that
is verified against its bytes. Texts are compared by signature (the ``recipe`` column): the ordered
list of chunk identifiers, about 1% of the text's size. Chunks are shuffled once; full texts are
never shuffled.
"""

import hashlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tenorline.llm import ragged, words
from tenorline.llm.corpus import select_documents_by_id, texts_by_id
from tenorline.llm.hashing import octet_hashes
from tenorline.llm.skew import salted_join
from tenorline.llm.workspace import Workspace, workspace


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 1024,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every document. Each group keeps
    the document with the most code points, breaking ties by smallest id. The digest is computed
    on the text without whitespace and is not used for grouping. Null, empty and blank texts form
    one group. Texts are never truncated. Ids are deduplicated as in ``corpus.deduplicate_by_key``.
    Empty input returns no rows, and other columns are ignored.

    The result is unaffected by ``chunk_bytes``, the target chunk size, or by hash collisions in
    ``fingerprint``.
    """
    with workspace(docs.sparkSession, "copies") as work:
        chunked = work.table(
            texts_by_id(docs)
            .mapInArrow(
                partial(_chunk_texts, chunk_bytes=chunk_bytes),
                "doc_id long, n_chars long, text_sha256 string, chunks array<binary>",
            )
            .withColumn(
                "fingerprints", transform("chunks", lambda chunk: fingerprint(chunk))
            )
        )
        signatures = _with_chunk_signatures(work, chunked)
        # Prefer the longest text, breaking ties by smallest id.
        priority = struct("n_chars", bitwise_not("doc_id"))
        duplicate_groups = work.table(
            signatures.groupBy("recipe")
            .agg(
                max_by("doc_id", priority).alias("keep_id"),
                count("*").alias("group_size"),
            )
            .where("group_size > 1")
        )
        keep_id = coalesce("keep_id", "doc_id")
        return work.result(
            salted_join(
                signatures, duplicate_groups, "recipe", "doc_id", "group_size", "left"
            ).select(
                "doc_id",
                keep_id.alias("keep_id"),
                coalesce("group_size", lit(1)).alias("group_size"),
                (keep_id == col("doc_id")).alias("kept"),
                "text_sha256",
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all columns."""
    return select_documents_by_id(docs, find_exact_duplicates(docs).where("kept"))


def chunk_starts(data: np.ndarray, offsets: np.ndarray, chunk_bytes: int) -> np.ndarray:
    """Return the chunk start offsets for the texts in ``data``.

    A chunk ends after eight bytes whose hash is below a threshold, unless the previous candidate
    boundary is too close. Text with no boundary is split at eight times the target chunk size.
    """
    ends = np.flatnonzero(octet_hashes(data) < (2**64 - 1) // chunk_bytes) + 8
    text_start = offsets[ragged.row_indices_at(offsets, ends)]
    within_text = ends - 8 >= text_start
    ends = ends[within_text]
    text_start = text_start[within_text]
    has_min_gap = (
        ends - np.maximum(text_start, np.append(0, ends)[:-1]) >= chunk_bytes // 8
    )
    boundaries = ragged.sorted_distinct(np.concatenate([offsets, ends[has_min_gap]]))
    max_bytes = 8 * chunk_bytes
    n_chunks = -(-np.diff(boundaries) // max_bytes)
    return (
        np.repeat(boundaries[:-1], n_chunks)
        + ragged.concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_bytes
    )


def _chunk_texts(batches: ragged.Batches, chunk_bytes: int) -> ragged.Batches:
    for batch in ragged.split_batches(batches):
        raw, raw_offsets = ragged.from_binary(batch["text"])
        non_space = ~words.is_space(raw)
        data, offsets = raw[non_space], ragged.lengths_to_offsets(
            words.count_true_per_row(non_space, raw_offsets)
        )
        starts = chunk_starts(data, offsets, chunk_bytes)
        chunks = ragged.to_binary(data, np.append(starts, len(data)))
        digests = [
            hashlib.sha256(text).hexdigest() for text in np.split(data, offsets[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_chars": words.count_true_per_row(raw & 0xC0 != 0x80, raw_offsets),
                "text_sha256": digests,
                "chunks": ragged.to_lists(chunks, np.searchsorted(starts, offsets)),
            }
        )


def _with_chunk_signatures(work: Workspace, chunked: DataFrame) -> DataFrame:
    """Replace the chunks with a signature column, ``recipe``, that uniquely identifies them.

    A chunk is identified by its fingerprint and, on a hash collision, its rank among the colliding
    chunks. A signature lists the fingerprints in order, plus any collision ranks by position.
    """
    chunks = chunked.select(
        "doc_id", posexplode(arrays_zip("fingerprints", "chunks"))
    ).select(
        "doc_id",
        col("pos").alias("position"),
        col("col.fingerprints").alias("fingerprint"),
        col("col.chunks").alias("chunk"),
    )
    distinct_chunks = chunks.select("fingerprint", "chunk").distinct()
    collisions = work.table(
        distinct_chunks.groupBy("fingerprint").count().where("count > 1")
    )
    docs = chunked.drop("chunks")
    if collisions.isEmpty():
        return docs.withColumnRenamed("fingerprints", "recipe")

    colliding_chunks = work.table(
        salted_join(chunks, collisions, "fingerprint", "doc_id", how="left_semi")
    )
    rank = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    ranked_chunks = (
        colliding_chunks.select("fingerprint", "chunk")
        .distinct()
        .select("chunk", rank.alias("n"))
    )
    ranks_by_doc = (
        salted_join(colliding_chunks, ranked_chunks, "chunk", "doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("position", "n"))).alias("numbers"))
    )
    return work.table(
        docs.join(ranks_by_doc, "doc_id", "left")
        .withColumn("recipe", struct("fingerprints", "numbers"))
        .drop("fingerprints", "numbers")
    )
