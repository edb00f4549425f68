"""Predefined queries that take ``(spark, source)`` and apply one operator to a whole table.

Queries that can be expressed in plain SQL are followed by an equivalent DuckDB statement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from tenorline.llm import (
    crf,
    decontamination,
    exact_dedup,
    infilling,
    mixing,
    near_dedup,
    packing,
    quality,
    repeats,
    resampling,
    token_files,
    top_k,
)
from tenorline.llm.corpus import read_table
from tenorline.llm.minhash import SimilarityConfig
from tenorline.llm.tokens import tokenizer_file
from tenorline.sources.scratch import create_scratch_folder

END_ID = 1


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_table(spark, source, "documents"))


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY bare ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       keep_id = doc_id AS kept,
       sha256(bare) AS text_sha256
FROM texts
"""


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and summarize each document's removed and kept text."""
    cleaned = repeats.remove_repeats(
        read_table(spark, source, "documents"), min_bytes=400
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, source, "documents")
    placed_pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return placed_pieces.withColumn("ids_crc32", packing.ids_checksum()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled per document for a 5:2:1 source mix sized at 150% of the corpus."""
    docs = read_table(spark, source, "documents")
    return mixing.plan_mix(docs, weights=(5, 2, 1), share=1.5, max_epochs=2).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents using 2-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, source, "documents")
    return near_dedup.find_near_duplicates(
        docs, SimilarityConfig(shingle_words=2, percent=80)
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% holdout set."""
    docs = read_table(spark, source, "documents")
    return quality.score_documents(docs, train_quality_model(spark, source)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def train_quality_model(spark: SparkSession, source: str) -> crf.LinearChainCRF:
    """Train the quality model on labelled documents, excluding the holdout set."""
    labels = read_table(spark, source, "labels").where(~_is_held_out())
    return quality.fit_quality_model(read_table(spark, source, "documents"), labels)


def token_file_contents(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents to token files, then read back each document's position and checksum."""
    docs = read_table(spark, source, "documents")
    output_path = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        docs, output_path, tokenizer_file("word_bpe_49k.json"), END_ID
    )
    return token_files.read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 5 other embeddings by quantized inner product for every 50th embedding."""
    vectors = top_k.quantize(read_table(spark, source, "embeddings"), scale=256)
    return top_k.search(vectors.where("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, items = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_DRAWS_SQL = "[('0x' || sha256('7:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)]"

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
item_windows AS (
    SELECT item_id, n, unnest([array_to_string(words[i : i + n - 1], ' ')
                               FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0),
text_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i : i + n - 1], ' ')
                   FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM item_windows)) AS n FROM texts)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
    FROM text_windows JOIN item_windows USING (phrase))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def importance_sample(spark: SparkSession, source: str) -> DataFrame:
    """Weight each document by similarity to the benchmark and rank those in the 25% sample."""
    docs, target = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    sample = resampling.resample(docs, target, percent=25, min_words=20, seed=7)
    return sample.select("doc_id", "n_features", "weight", "score", "rank")


IMPORTANCE_SAMPLE_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL SELECT NULL, text FROM benchmark)),
features AS (
    SELECT doc_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
           AS feature
    FROM texts),
-- CRC-32, a bit at a time: 3988292384 is its polynomial, and 4294967295 has all 32 bits set.
buckets AS (
    SELECT feature, xor(4294967295, list_reduce(
        list_prepend(4294967295, [get_bit(bits, (i - i % 8 + 7 - i % 8)::INT)::BIGINT
                                  FOR i IN range(bit_length(bits))]),
        lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * 3988292384))) % 10000 AS bucket
    FROM (SELECT DISTINCT feature, encode(feature)::BIT AS bits FROM features)),
counts AS (
    SELECT bucket, count(doc_id) AS s, count(*) - s AS t
    FROM features JOIN buckets USING (feature) GROUP BY bucket),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000)::DOUBLE
                                   / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE))) AS gain
    FROM counts),
weights AS (
    SELECT doc_id, count(*) AS n_features, floor(sum(gain) / count(*)) AS weight
    FROM features JOIN buckets USING (feature) JOIN gains USING (bucket) GROUP BY doc_id),
scores AS (
    SELECT doc_id, coalesce(n_features, 0) AS n_features, coalesce(weight, 0)::BIGINT AS mean,
           mean + floor(-1000 * ln(-ln((({_DRAWS_SQL})[1] + 0.5::DOUBLE) / 4294967296)))::BIGINT
               AS score,
           len(words) >= 20 AS eligible
    FROM texts LEFT JOIN weights USING (doc_id) WHERE doc_id IS NOT NULL)
SELECT doc_id, n_features, mean AS weight, score,
       if(eligible AND place <= 25 * count(*) FILTER (eligible) OVER () // 100, place, NULL) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id) AS place
      FROM scores)
"""


def infilling_examples(spark: SparkSession, source: str) -> DataFrame:
    """Build line-level fill-in-the-middle examples and hash the transformed and restored text."""
    docs = read_table(spark, source, "documents")
    return infilling.fill_in_middle(
        docs, "line", percent=100, spm_percent=50, seed=7
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        length("prefix").cast("long").alias("prefix_chars"),
        length("middle").cast("long").alias("middle_chars"),
        sha2("text", 256).alias("output_sha256"),
        sha2(infilling.restore(col("text"), col("form")), 256).alias("restored_sha256"),
    )


INFILLING_EXAMPLES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_DRAWS_SQL} AS h,
           regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS units, len(units) AS n
    FROM documents),
cuts AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
           greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM texts),
parts AS (
    SELECT *, coalesce(array_to_string(units[1 : a], ''), '') AS p,
           coalesce(array_to_string(units[a + 1 : b], ''), '') AS m,
           coalesce(array_to_string(units[b + 1 : n], ''), '') AS s
    FROM cuts)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(p)) AS prefix_chars,
       if(form = 'plain', NULL, length(m)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || p || '<S>' || s || '<M>' || m
                        WHEN 'spm' THEN '<S>' || s || '<P>' || p || '<M>' || m
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
