"""A Bloom filter over one side's join keys, used to drop most unmatched rows before the shuffle."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tenorline.llm import ragged

# Gives a false positive rate of about 1 in 16.
SIEVE_BITS_PER_KEY = 16

# 32 MB cap. Beyond this capacity, additional keys only raise the false positive rate.
MAX_SIEVE_BITS = 1 << 28


class BloomFilter(NamedTuple):
    """A single-hash Bloom filter backed by a broadcast bit array.

    Only the plain array is broadcast, because this package's classes could not be unpickled from
    a broadcast variable.
    """

    blocks: Broadcast
    size: int

    def lets_through(self, hashes: np.ndarray) -> np.ndarray:
        """Return a membership mask for ``hashes``, with possible false positives but no false negatives."""
        bit_idx = hashes.view(np.int64) % self.size
        return (self.blocks.value[bit_idx >> 6] >> (bit_idx & 63) & 1) == 1


def broadcast_bloom_filter(rows: DataFrame, hash_col: str, size: int) -> BloomFilter:
    """Build and broadcast a ``BloomFilter`` of ``size`` bits, capped at ``MAX_SIEVE_BITS``.

    At most one row per 64 bits is collected to the driver.
    """
    size = max(1, min(size, MAX_SIEVE_BITS))
    bits = rows.select(pmod(hash_col, lit(size)).alias("bit"))
    block_agg = expr("bit_or(shiftleft(1L, int(bit % 64)))")
    block_idx, block_values = (
        bits.groupBy(expr("int(bit DIV 64)")).agg(block_agg).toArrow().columns
    )
    blocks = np.zeros(size // 64 + 1, np.int64)
    blocks[block_idx.to_numpy()] = block_values.to_numpy()
    return BloomFilter(rows.sparkSession.sparkContext.broadcast(blocks), size)


def make_key_prefilter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a filter keeping rows whose ``key`` is in the materialized ``keys``, plus false positives."""
    key_hash = xxhash64(key).alias("_hash")
    bloom_filter = broadcast_bloom_filter(
        keys.select(key_hash), "_hash", SIEVE_BITS_PER_KEY * keys.count()
    )

    def filter_batches(batches: ragged.Batches) -> ragged.Batches:
        for batch in batches:
            yield batch.remove_column(0).filter(
                bloom_filter.lets_through(batch[0].to_numpy())
            )

    return lambda rows: rows.select(key_hash, "*").mapInArrow(
        filter_batches, rows.schema
    )
