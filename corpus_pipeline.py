"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. All stages except the last preserve the input schema.

Every stage processes texts of any length without truncation, reads only the ``doc_id``, ``text``
and ``source`` columns regardless of other column names, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tenorline.llm import exact_dedup, mixing, near_dedup, packing, quality, queries
from tenorline.llm.corpus import read_table
from tenorline.llm.minhash import SimilarityConfig
from tenorline.llm.tokens import tokenizer_file
from tenorline.llm.workspace import workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled input documents and drop those scoring below 0.7.

    Null text is scored as an empty string. Rows are scored independently, so duplicate rows get the
    same result and rows with a null id may be kept.
    """
    return quality.drop_low_quality(docs, queries.train_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null, empty and blank texts are duplicates of each other. Rows with a null id are dropped, and
    rows with the same id are reduced to the one whose text sorts last.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% similarity on 5-word shingles and keep the smallest id per cluster.

    Null, empty and blank texts never match, so they are kept. Rows with a null id are dropped, and
    rows with the same id are reduced to the one whose text sorts last.
    """
    return near_dedup.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. A document sampled twice yields two rows.

    A null source is treated as a separate source. Null and empty texts add nothing to the word
    count. Rows with a null id are dropped, and rows with the same id are reduced to the one whose
    text sorts last.
    """
    return mixing.apply_mix(
        docs, mixing.plan_mix(docs, (5, 2, 1), share=1.5, max_epochs=2)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 2,048-token sequence.

    Null or empty text yields one chunk containing only the end token. Duplicate rows and rows with
    a null id are packed like any other.
    """
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), queries.END_ID)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with workspace(spark, "pipeline") as ws:
        for _, stage in filters:
            docs = ws.table(stage(spark, docs, sf_dir))
        return ws.result(last_stage(spark, docs, sf_dir))
