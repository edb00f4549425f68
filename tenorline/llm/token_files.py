"""Read and write token ids as binary shard files encoded with Simple-8b.

A dataset is a folder with ``shards/*.s8b``, whose names sort in ``doc_id`` order, and a Parquet
``manifest`` that lists each shard with the offset of its first token. The manifest is committed
last, so its presence marks the dataset as complete. A shard consists of little-endian 64-bit words:

    header: magic number, document count, block count
    document ids
    each document's offset into the shard's token ids, then the total token count
    each block's offset into the code words, then the total code word count
    code words
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenorline.llm import ragged, simple8b, tokens
from tenorline.llm.corpus import texts_by_id
from tenorline.llm.ordering import with_prefix_sums
from tenorline.llm.simple8b import BLOCK_IDS
from tenorline.llm.workspace import get_shuffle_partitions, workspace
from tenorline.sources.folders import Folder

MAGIC = int.from_bytes(b"S8BTOK01", "little")
SHARD_IDS = 8 << 20

_IDS_PER_BATCH = 512 * BLOCK_IDS


class Shard(NamedTuple):
    """The sections of a shard file."""

    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    block_offsets: np.ndarray
    words: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_ids: int = SHARD_IDS,
    special_as_text: bool = False,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them in ``doc_id`` order.

    A null or empty text produces only ``end_id``, and long texts are never truncated. Documents are
    deduplicated by id as in ``corpus.deduplicate_by_key``. Empty input produces an empty dataset,
    and extra columns are ignored. For ``special_as_text``, see ``tokens.Encoder``.

    A shard holds whole documents and is closed once it reaches ``shard_ids`` tokens. It is written
    to a temporary file, then moved to a deterministic name that task retries reuse. ``path`` must
    not already contain a dataset, and must be accessible to executors through pyarrow.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        raise FileExistsError(folder.child("manifest"))
    shard_folder = Folder(spark, folder.child("shards"))
    shard_folder.make()
    uri = shard_folder.arrow_uri
    get_encoder = tokens.broadcast_encoder(spark, tokenizer_path, special_as_text)

    def write_partition(batches: ragged.Batches) -> ragged.Batches:
        file_system, root = FileSystem.from_uri(uri)
        token_batches = (
            (
                batch["doc_id"].to_numpy().copy(),
                *get_encoder().encode(batch["text"], end_id),
            )
            for batch in ragged.split_batches(
                batches, min(shard_ids, tokens.BATCH_BYTES)
            )
        )
        for shard_index, shard in enumerate(_build_shards(token_batches, shard_ids)):
            file_name = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}.s8b"
            temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                header = np.array(
                    [MAGIC, len(shard.doc_ids), len(shard.block_offsets) - 1]
                )
                for section in (header, *shard):
                    stream.write(
                        section.astype(section.dtype.newbyteorder("<"), copy=False)
                    )
            file_system.move(temp_path, f"{root}/{file_name}")
            yield pa.record_batch(
                {"file": [file_name], "n_tokens": shard.doc_offsets[-1:]}
            )

    with workspace(spark, "token-files") as work:
        sorted_docs = texts_by_id(docs).orderBy("doc_id")
        files = work.table(
            sorted_docs.mapInArrow(write_partition, "file string, n_tokens long")
        )
        manifest = with_prefix_sums(work, files, ["file"], start=col("n_tokens"))
        manifest.write.parquet(folder.child("manifest"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for every document in a dataset.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers, including the end-of-document id.
    """
    folder = Folder(spark, path)
    uri = Folder(spark, folder.child("shards")).arrow_uri
    manifest = spark.read.parquet(folder.child("manifest"))

    def read_partition(batches: ragged.Batches) -> ragged.Batches:
        file_system, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                shard = parse_shard(file.read_buffer())
            for doc_slice in ragged.slices_by_size(
                np.diff(shard.doc_offsets), _IDS_PER_BATCH
            ):
                offsets = shard.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                token_ids = decode_id_range(shard, offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ragged.to_binary(token_ids, offsets - offsets[0]),
                    }
                )

    num_partitions = min(manifest.count(), get_shuffle_partitions(spark))
    return manifest.repartition(max(num_partitions, 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def parse_shard(content: bytes | pa.Buffer) -> Shard:
    """Parse a shard file into zero-copy views of its sections."""
    fields = np.frombuffer(content, "<i8")
    if len(fields) < 3 or fields[0] != MAGIC:
        raise ValueError("Not a token shard")
    num_docs, num_blocks = fields[1:3]
    *index, words = np.split(
        fields[3:], np.cumsum([num_docs, num_docs + 1, num_blocks + 1])
    )
    if index[-1][num_blocks:].tolist() != [len(words)]:
        raise ValueError("The token shard is cut off")
    return Shard(*index, words.view("<u8"))


def decode_id_range(shard: Shard, start: int, stop: int) -> np.ndarray:
    """Return the shard's token ids in ``[start, stop)``, decoding only the overlapping blocks."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    words = shard.words[
        shard.block_offsets[start_block] : shard.block_offsets[stop_block]
    ]
    return simple8b.decode(words, "<u4")[start % BLOCK_IDS :][: stop - start]


def _build_shards(token_batches: Iterable[tuple], shard_ids: int) -> Iterator[Shard]:
    """Stream ``(doc_ids, ids, offsets)`` batches into shards, deferring only a partial block."""
    token_batches = iter(token_batches)
    while True:
        doc_ids = []
        lengths = []
        encoded = []
        remainder = np.empty(0, np.uint32)
        num_tokens = 0
        for batch_doc_ids, ids, offsets in token_batches:
            doc_ids.append(batch_doc_ids)
            lengths.append(np.diff(offsets))
            num_tokens += len(ids)
            ids = np.concatenate([remainder, ids])
            full_blocks, remainder = np.split(ids, [len(ids) - len(ids) % BLOCK_IDS])
            encoded.append(simple8b.encode(full_blocks))
            if num_tokens >= shard_ids:
                break
        if not doc_ids:
            return
        words, block_offsets = zip(*encoded, simple8b.encode(remainder))
        yield Shard(
            np.concatenate(doc_ids),
            ragged.lengths_to_offsets(np.concatenate(lengths)),
            ragged.lengths_to_offsets(
                np.concatenate([np.diff(offsets) for offsets in block_offsets])
            ),
            np.concatenate(words),
        )
