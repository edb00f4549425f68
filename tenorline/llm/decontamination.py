"""Detect benchmark contamination in documents using winnowing fingerprints.

Documents and benchmark items are fingerprinted and joined on the fingerprint. Each candidate match
is expanded to the full windows around it and verified word for word against the benchmark. Verified
windows are merged into spans, so there are no false negatives or false positives.

Only the words around a candidate match are shuffled. Candidates are joined to deduplicated
fingerprints and windows, so a phrase common to many documents and items does not cause a
many-to-many join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    decode,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    zeroifnull,
)

from tenorline.llm import ragged
from tenorline.llm.corpus import select_documents_by_id, text_bytes, texts_by_id
from tenorline.llm.sieve import MAX_SIEVE_BITS, broadcast_bloom_filter
from tenorline.llm.skew import salted_join
from tenorline.llm.winnowing import Fingerprints, WordBatch
from tenorline.llm.workspace import workspace

# A Bloom filter of benchmark fingerprints lets tasks drop most document fingerprints before the
# join. It is the only broadcast, at most 32 MB. A larger benchmark only adds false positives.
BLOOM_BITS_PER_FINGERPRINT = 1024

# The fingerprint, window length in words, first window's word offset, and text of its windows.
_FINGERPRINT_SCHEMA = (
    "struct<fingerprint: long, length: long, start: long, context: binary>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    max_sieve_bits: int = MAX_SIEVE_BITS,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, contaminated ``spans`` and ``item_ids`` for each ``doc_id``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    any ``window`` consecutive words of a benchmark ``text``; a shorter item is a single window. A
    document word is contaminated if it falls within an occurrence of a window, and ``n_hit`` counts
    these words. ``spans`` are their maximal runs, with zero-based ``start`` and exclusive ``end``.
    ``item_ids`` holds the sorted, distinct ids of matching items. ``gram`` affects only performance.

    Null and empty texts have no words and never match. Items with a null id still match but are not
    listed, and rows that share an item id count as one item. Documents with a null id are dropped,
    and duplicate ids keep the maximum text. Texts are never truncated. An empty ``docs`` returns no
    rows, and an empty ``benchmark`` leaves all documents clean. Other columns are ignored.
    """
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least one word")
    with workspace(docs.sparkSession, "decontamination") as work:
        item_fingerprints = work.table(_winnow_items(benchmark, window, gram))
        item_windows = work.table(
            _expand_to_windows(item_fingerprints)
            .groupBy("words")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        scanned_docs = work.table(
            _winnow_documents(docs, item_fingerprints, gram, max_sieve_bits)
        )
        doc_fingerprints = scanned_docs.select("doc_id", inline("prints"))
        item_hashes = work.table(item_fingerprints.select("fingerprint").distinct())
        candidates = work.table(
            salted_join(doc_fingerprints, item_hashes, "fingerprint", salt_by="doc_id")
        )
        matches = salted_join(
            _expand_to_windows(candidates), item_windows, "words", salt_by="doc_id"
        )

        findings = scanned_docs.select("doc_id", "n_words").join(
            _merge_spans(matches), "doc_id", "left"
        )
        return work.result(
            findings.select(
                "doc_id",
                "n_words",
                zeroifnull("n_hit").alias("n_hit"),
                coalesce("spans", array()).alias("spans"),
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )


def drop_contaminated(
    docs: DataFrame, findings: DataFrame, max_share: float = 0
) -> DataFrame:
    """Keep documents whose contaminated word fraction is at most ``max_share``, with all columns."""
    return select_documents_by_id(
        docs, findings.where(col("n_hit") <= max_share * col("n_words"))
    )


def extract_clean_segments(
    docs: DataFrame, findings: DataFrame, min_words: int = 50
) -> DataFrame:
    """Extract the clean ``text`` before, between and after each document's contaminated spans.

    Returns one row per segment of at least ``min_words``, with its ``doc_id``, ``start`` word offset
    and ``n_words``. Segments are not concatenated, since that could create a new matching window.
    Clean documents produce no rows. Ids, texts and other columns are handled as in
    ``find_contamination``.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least one")

    def extract_segments(batches: ragged.Batches) -> ragged.Batches:
        for batch in ragged.split_batches(batches):
            texts, spans = WordBatch(batch["text"]), batch["spans"]
            doc_starts = texts.offsets[ragged.row_indices(ragged.list_offsets(spans))]
            span_starts, span_ends = (
                doc_starts + field.to_numpy() for field in spans.flatten().flatten()
            )
            starts = np.sort(np.append(texts.offsets[:-1], span_ends))
            ends = np.sort(np.append(span_starts, texts.offsets[1:]))
            starts, ends = np.array([starts, ends])[:, ends - starts >= min_words]
            row = ragged.row_indices_at(texts.offsets, starts)
            byte_starts, byte_lengths = texts.locate(starts, ends)
            data = ragged.from_binary(batch["text"])[0][
                ragged.concat_ranges(byte_starts, byte_lengths)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": starts - texts.offsets[row],
                    "n_words": ends - starts,
                    "text": ragged.to_binary(
                        data, ragged.lengths_to_offsets(byte_lengths)
                    ),
                }
            )

    contaminated = texts_by_id(docs).join(
        findings.where("n_hit > 0").select("doc_id", "spans"), "doc_id"
    )
    segments = contaminated.mapInArrow(
        extract_segments, "doc_id long, start long, n_words long, text binary"
    )
    return segments.withColumn("text", col("text").cast("string"))


def compute_item_exposure(benchmark: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the matching document count ``n_docs`` and ``first_doc_id`` for each ``item_id``.

    Items with no matches are safe to use for evaluation. Rows with a null id are dropped, and rows
    that share an id count as one item.
    """
    exposure = (
        findings.select("doc_id", explode("item_ids").alias("item_id"))
        .groupBy("item_id")
        .agg(count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id"))
    )
    items = benchmark.select("item_id").dropna().distinct()
    return items.join(exposure, "item_id", "left").fillna({"n_docs": 0})


def _winnow_items(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per benchmark item and fingerprint."""
    items = benchmark.select("item_id", text_bytes())

    def winnow(batches: ragged.Batches) -> ragged.Batches:
        for batch in ragged.split_batches(batches):
            texts = WordBatch(batch["text"])
            lengths = np.minimum(np.diff(texts.offsets), window)
            for length in map(int, ragged.sorted_distinct(lengths[lengths > 0])):
                fingerprints = texts.winnow(length, gram)
                selected = fingerprints.where(
                    lengths[ragged.row_indices_at(texts.offsets, fingerprints.start)]
                    == length
                )
                fingerprint_lists = _build_fingerprint_lists(texts, {length: selected})
                yield pa.record_batch(
                    {"item_id": batch["item_id"], "prints": fingerprint_lists}
                )

    schema = items.select(
        "item_id", lit(None).cast(f"array<{_FINGERPRINT_SCHEMA}>").alias("prints")
    ).schema
    return items.mapInArrow(winnow, schema).select("item_id", inline("prints"))


def _winnow_documents(
    docs: DataFrame, item_fingerprints: DataFrame, gram: int, max_sieve_bits: int
) -> DataFrame:
    """Return each document's ``n_words`` and the fingerprints (``prints``) passing the Bloom filter.

    Documents are winnowed once per distinct window length in the benchmark.
    """
    counts_by_length = dict(item_fingerprints.groupBy("length").count().collect())
    num_bits = min(
        BLOOM_BITS_PER_FINGERPRINT * sum(counts_by_length.values()), max_sieve_bits
    )
    bloom_filter = broadcast_bloom_filter(item_fingerprints, "fingerprint", num_bits)

    def find_candidates(texts: WordBatch) -> Iterator[tuple[int, Fingerprints]]:
        for length in counts_by_length or [1]:
            fingerprints = texts.winnow(length, gram)
            yield length, fingerprints.where(
                bloom_filter.lets_through(fingerprints.hash)
            )

    def winnow(batches: ragged.Batches) -> ragged.Batches:
        for batch in ragged.split_batches(batches):
            texts = WordBatch(batch["text"])
            n_words = np.diff(texts.offsets)
            fingerprint_lists = _build_fingerprint_lists(
                texts, dict(find_candidates(texts))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "prints": fingerprint_lists,
                }
            )

    schema = f"doc_id long, n_words long, prints array<{_FINGERPRINT_SCHEMA}>"
    return texts_by_id(docs).mapInArrow(winnow, schema)


def _build_fingerprint_lists(
    texts: WordBatch, by_length: dict[int, Fingerprints]
) -> pa.Array:
    """Build a list of ``_FINGERPRINT_SCHEMA`` structs for each text."""
    hashes, starts, window_counts = map(np.concatenate, zip(*by_length.values()))
    lengths = np.repeat(
        list(by_length), [len(fingerprints.hash) for fingerprints in by_length.values()]
    )
    order = np.argsort(starts, kind="stable")
    starts, lengths = starts[order], lengths[order]
    row = ragged.row_indices_at(texts.offsets, starts)
    fields = {
        "fingerprint": hashes[order].view(np.int64),
        "length": lengths,
        "start": starts - texts.offsets[row],
        "context": texts.spell(starts, window_counts[order] + lengths - 1),
    }
    return ragged.to_struct_lists(len(texts.offsets) - 1, row, fields)


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with its ``start`` and ``words``."""
    # ISO-8859-1 maps each byte to one character, so invalid UTF-8 is also compared exactly.
    tokens = split(rtrim(decode("context", "ISO-8859-1")), " ")
    length = col("length").cast("int")
    windows = transform(
        sequence(lit(1), size("listed") - length + 1),
        lambda start: array_join(F.slice("listed", start, length), " "),
    )
    return (
        fingerprints.withColumn("listed", tokens)
        .select("*", posexplode(windows).alias("step", "words"))
        .withColumn("start", col("start") + col("step"))
        .drop("fingerprint", "context", "listed", "step")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans."""
    window_spec = Window.partitionBy("doc_id").orderBy("start", "length")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    item_ids = array_distinct(flatten(collect_set("item_ids")))
    return (
        matches.withColumn("end", col("start") + col("length"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "span_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            item_ids.alias("item_ids"),
        )
        .groupBy("doc_id")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            sort_array(item_ids).alias("item_ids"),
        )
    )
