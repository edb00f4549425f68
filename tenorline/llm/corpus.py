"""Helpers for reading, deduplicating and filtering document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, conv, lit, max_by, sha2, struct

from tenorline.sources.scratch import materialize


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def seeded_random_ints(seed: int, count: int) -> list[Column]:
    """Derive up to eight unsigned 32-bit integers from the SHA-256 of ``<seed>:<doc_id>``.

    The values are deterministic across task retries and reruns, and null when ``doc_id`` is null.
    """
    digest = sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return [
        conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(count)
    ]


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and binary ``text``, deduplicated with ``deduplicate_by_key``."""
    return deduplicate_by_key(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), text_bytes()
    )


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per ``key``, keeping the row with the maximum ``order_col``.

    Rows with a null key are dropped, since downstream results could not reference them. If there
    are no duplicates, only the keys are shuffled.
    """
    keyed_df = rows.where(col(key).isNotNull())
    duplicate_keys = keyed_df.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return keyed_df
    duplicate_keys = materialize(duplicate_keys, "repeated-ids")
    row_struct = struct("*")
    deduplicated_df = (
        _join_on_key(keyed_df, duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(
            max_by(row_struct, struct(order_col, row_struct.cast("string"))).alias(
                "row"
            )
        )
        .select("row.*")
    )
    return _join_on_key(keyed_df, duplicate_keys, key, "left_anti").union(
        deduplicated_df
    )


def select_documents_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each document, with all columns, once per occurrence of its ``doc_id`` in ``ids``.

    ``ids`` grows with the corpus, so a sort-merge join is used regardless of size.
    """
    rows = deduplicate_by_key(docs).select("doc_id", struct("*").alias("row"))
    return rows.join(ids.select("doc_id").hint("merge"), "doc_id").select("row.*")


def _join_on_key(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    return rows.join(ids, rows[key] == ids[key], how)
