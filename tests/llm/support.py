"""Test helpers for building small synthetic corpora."""

import hashlib
import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tenorline.llm.tokens import tokenizer_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "é\U0001f600\xa0\u2003 Ünï",
    "a\0b",
    "\n\n\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count key size score row kept recipe start length position rank _salt given".split()
CONFLICTING_COLUMNS += (
    "words n_words prints spans item_ids buckets weight ahead form cuts prefix".split()
)


def random_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeiourstnlm", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def normalized_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_draws(doc_id: int, seed: int = 7) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]


def table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, adding columns to test name collisions."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))
    return df.select("*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def make_documents(
    spark: SparkSession, texts: dict[int, str | None], *extra_rows: tuple
) -> DataFrame:
    return table(
        spark, [*texts.items(), *extra_rows], doc_id=pa.int64(), text=pa.string()
    )


def make_dirty_documents(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build documents plus rows that must be ignored: duplicates, a null text and a null ID."""
    longest = max(texts.items(), key=lambda item: len(item[1] or ""))
    return make_documents(
        spark, texts, longest, longest, (longest[0], None), (None, longest[1])
    )


def collect_by_id(rows: DataFrame, *columns: str) -> dict[int, tuple]:
    collected = rows.select("doc_id", *columns).collect()
    assert len({row.doc_id for row in collected}) == len(collected)
    return {row[0]: tuple(row[1:]) for row in collected}


def read_sample_texts(source: str) -> dict[int, str]:
    docs = pq.read_table(f"{source}/documents.parquet")
    return dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))


def run_sql(source: str, table_names: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in table_names.split():
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def reference_token_ids(
    tokenizer_name: str, texts: dict, eos_id: int = 1
) -> dict[int, list[int]]:
    """Encode each text directly with the tokenizer and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return {
        key: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for key, text in texts.items()
    }
