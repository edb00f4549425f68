"""Pack documents into training sequences using best-fit decreasing.

Only documents longer than the context window are split, as in Ding et al., "Fewer Truncations
Improve Language Modeling" (2024). The corpus is packed globally, regardless of its partitioning.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from tenorline.llm import ragged, tokens
from tenorline.llm.best_fit import Placement, best_fit_decreasing
from tenorline.llm.corpus import text_bytes
from tenorline.llm.ordering import with_prefix_sums
from tenorline.llm.workspace import workspace

WINDOW = 2048


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    special_as_text: bool = False,
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and assign sequences with ``place_pieces``."""
    return place_pieces(
        tokenize_and_split(docs, tokenizer_path, end_id, window, special_as_text),
        window,
    )


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the tokens into full windows and a remainder.

    Returns ``doc_id, start, length, doc_tokens, ids, ids_crc32``. ``ids`` holds little-endian
    uint16 values if the vocabulary fits, otherwise uint32. The checksum always uses the uint32
    encoding. A null or empty text produces only ``end_id``. Duplicate rows and rows with a null
    ``doc_id`` are included, since a data mix repeats documents intentionally. Texts are never
    truncated, empty input returns no pieces, and other columns are ignored. For
    ``special_as_text``, see ``tokens.Encoder``.
    """
    encoder = tokens.broadcast_encoder(
        docs.sparkSession, tokenizer_path, special_as_text
    )

    def tokenize_batches(batches: ragged.Batches) -> ragged.Batches:
        for batch in ragged.split_batches(batches, tokens.BATCH_BYTES):
            ids, offsets = encoder().encode(batch["text"], end_id)
            fits_uint16 = max(encoder().vocabulary_size - 1, end_id) < 1 << 16
            doc_tokens = np.diff(offsets)
            piece_counts = -(-doc_tokens // window)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            start = (
                ragged.concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
            )
            piece_offsets = np.append(offsets[doc_indices] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": ragged.to_binary(
                        ids.astype("<u2") if fits_uint16 else ids, piece_offsets
                    ),
                    "ids_crc32": [
                        zlib.crc32(piece)
                        for piece in np.split(ids, piece_offsets[1:-1])
                    ],
                }
            )

    return docs.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary, ids_crc32 long",
    )


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add each piece's ``sequence_id`` (contiguous from 0) and its ``offset`` in that sequence.

    Spark builds a length histogram and numbers the pieces, longest first. A packing plan computed
    from the histogram (at most ``window`` entries) then maps each number to its position. Pieces of
    equal length are assigned round-robin, which separates copies of a document where possible.
    """
    spark = pieces.sparkSession
    with workspace(spark, "packing") as work:
        pieces = work.result(
            pieces.withColumn("piece_id", monotonically_increasing_id())
        )
        histogram = dict(pieces.groupBy("length").count().take(window + 1))
        if not all(1 <= length <= window for length in histogram):
            raise ValueError(f"Pieces must have from 1 to {window} tokens")
        plan = np.array(list(best_fit_decreasing(histogram, window)), np.int64)
        columns = plan.reshape(-1, len(Placement._fields)).T
        placements = spark.createDataFrame(
            pa.table(list(columns), names=Placement._fields)
        )

        numbered_pieces = with_prefix_sums(
            work,
            pieces.select("length", "doc_id", "start", "piece_id"),
            [desc("length"), "doc_id", "start", "piece_id"],
            number=lit(1),
        )
        assignments = work.result(
            numbered_pieces.join(broadcast(placements), "length")
            .withColumn("turn", col("number") - col("first_piece"))
            .where("turn >= 0 AND turn < pieces")
            .selectExpr(
                "piece_id",
                "first_window + turn % windows AS sequence_id",
                "filled + (turn DIV windows) * length AS offset",
            )
        )
    return pieces.join(assignments, "piece_id").drop("piece_id")


def ids_checksum() -> Column:
    """Return the CRC-32 of a piece's ``ids`` as uint32, inferring their width from ``length``."""

    @arrow_udf("long")
    def checksum(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        pieces = (
            np.frombuffer(piece, f"<u{len(piece) // length}")
            for piece, length in zip(ids.to_pylist(), lengths.to_pylist())
        )
        return pa.array(
            [zlib.crc32(piece.astype("<u4")) for piece in pieces], pa.int64()
        )

    return checksum("ids", "length")


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return ``sequence_id, n_tokens, ids`` per sequence, plus its pieces' ``doc_ids, offsets``.

    ``ids`` keeps the pieces' encoding and is padded to ``window`` unless ``n_tokens`` is a power
    of two.
    """
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.max(octet_length("ids") / col("length")).cast("int").alias("width"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    pad_bytes = substring(lit(pad_id.to_bytes(4, "little")), 1, col("width"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(token_ids, padded_length.cast("int") * col("width"), pad_bytes).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
