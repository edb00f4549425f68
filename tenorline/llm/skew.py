"""Salted joins for skewed join keys."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tenorline.llm.workspace import get_shuffle_partitions

MIN_SLICE_ROWS = 64


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    join_key: str,
    salt_by: str,
    count_col: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per ``join_key``, salting the hot keys.

    ``count_col`` names a column of ``groups`` with each key's row count; if omitted, counts are
    computed from ``rows``. With N shuffle partitions, only the 2N most frequent keys can exceed half
    the average partition size, so only their hashes are broadcast. Their rows are distributed
    across salt buckets by hashing ``salt_by``.
    """
    spark = rows.sparkSession
    counts = (
        groups.select(join_key, col(count_col).alias("count"))
        if count_col
        else rows.groupBy(join_key).count()
    )
    max_hot_keys = 2 * get_shuffle_partitions(spark)
    hot_keys = (
        counts.where(col("count") > MIN_SLICE_ROWS)
        .select(xxhash64(join_key), "count")
        .orderBy(desc("count"))
        .take(max_hot_keys)
    )
    if not hot_keys:
        return rows.join(groups, join_key, how)

    rows_per_salt = max(
        MIN_SLICE_ROWS, sum(count for _, count in hot_keys) / max_hot_keys
    )
    salt_counts = {
        key_hash: math.ceil(count / rows_per_salt)
        for key_hash, count in reversed(hot_keys)
    }
    hot_keys_df = spark.createDataFrame(
        pa.table({"_hash": list(salt_counts), "_slices": list(salt_counts.values())})
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_hash", xxhash64(join_key)).join(
            broadcast(hot_keys_df), "_hash", "left"
        )
        return joined.fillna({"_slices": 1}).drop("_hash")

    salted = with_salt_count(rows).withColumn(
        "_salt", pmod(xxhash64(salt_by), "_slices")
    )
    all_salts = explode(sequence(lit(0), col("_slices") - 1))
    replicated = with_salt_count(groups).withColumn("_salt", all_salts)
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [join_key, "_salt"], how)
        .drop("_salt")
    )
