"""End-to-end pipeline tests on the sample documents with injected synthetic cases."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from tenorline.llm.corpus import read_table
from tests.llm.support import reference_token_ids, read_sample_texts, table


def planted_texts(clean_text: str) -> dict[int, str | None]:
    """Return clean, exact-duplicate, near-duplicate, corrupted and null texts by document ID."""
    texts = [
        clean_text,
        f"{clean_text}  ",
        f"{clean_text} One more.",
        clean_text.replace(" ", "### "),
        None,
    ]
    return dict(enumerate(texts, -5))


def make_modified_source(output_dir, sample: str, transform) -> str:
    documents = transform(pq.read_table(f"{sample}/documents.parquet"))
    pq.write_table(documents, output_dir / "documents.parquet")
    (output_dir / "labels.parquet").symlink_to(f"{sample}/labels.parquet")
    return str(output_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, larger_sample, tmp_path, monkeypatch
):
    texts = read_sample_texts(larger_sample)
    labels = read_table(spark, larger_sample, "labels")
    clean_text = max(
        (texts[row.doc_id] for row in labels.where("quality = 1").collect()), key=len
    )
    cases = planted_texts(clean_text)

    def inject_cases(documents: pa.Table) -> pa.Table:
        rows = [
            dict(doc_id=key, text=text)
            for key, text in [*cases.items(), (None, clean_text)]
        ]
        combined = pa.concat_tables(
            [documents, pa.Table.from_pylist(rows * 2, documents.schema)]
        )
        return combined.append_column("score", combined["lang"])

    def capture_inputs(stage):
        def run(spark, docs, source):
            assert docs.dtypes == read_table(spark, source, "documents").dtypes
            inputs.append(docs.collect())
            return stage(spark, docs, source)

        return run

    inputs = []
    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(
        spark, make_modified_source(tmp_path, larger_sample, inject_cases)
    ).collect()

    raw, filtered, exact_deduped, near_deduped, mixed = (
        {row.doc_id for row in rows} for rows in inputs
    )
    assert raw > filtered > exact_deduped > near_deduped > mixed and len(
        near_deduped
    ) > 0.7 * len(raw)
    assert [ids & set(cases) for ids in (filtered, exact_deduped, near_deduped)] == [
        {-5, -4, -3},
        {-4, -3},
        {-4},
    ]

    token_ids = reference_token_ids(
        "byte_bpe_50k.json", {row.doc_id: row.text for row in inputs[-1]}
    )
    assert len(inputs[-1]) > len(mixed)
    assert Counter(
        (piece.doc_id, zlib.crc32(piece.ids)) for piece in pieces
    ) == Counter(
        (
            row.doc_id,
            zlib.crc32(np.array(token_ids[row.doc_id][start : start + 2048], "<u2")),
        )
        for row in inputs[-1]
        for start in range(0, len(token_ids[row.doc_id]), 2048)
    )


@pytest.mark.parametrize(
    "stage, rows_by_id",
    [
        ("quality", {3: 2, None: 1}),
        ("exact_dedup", {1: 1, 3: 1}),
        ("near_dedup", {1: 1, 2: 1, 3: 1}),
        ("mixing", {1: 1, 2: 1, 3: 1}),
        ("packing", {1: 1, 2: 1, 3: 2, None: 1}),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(
    spark, sample, stage, rows_by_id
):
    texts = read_sample_texts(sample)
    labels = read_table(spark, sample, "labels")
    clean_text = max(
        (texts[row.doc_id] for row in labels.where("quality = 1").collect()), key=len
    )
    rows = [
        (1, None, None),
        (2, None, ""),
        *[(3, None, clean_text)] * 2,
        (None, "web", clean_text),
    ]
    docs = table(spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string())
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, sample)
    if stage == "packing":
        result_df = result_df.where("start = 0")
    else:
        assert result_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == rows_by_id


def test_empty_input_returns_no_rows(spark, sample, tmp_path):
    source = make_modified_source(tmp_path, sample, lambda documents: documents[:0])
    assert corpus_pipeline.run(spark, source).collect() == []


def python_workers_per_task(plan: str) -> int:
    """Return the maximum number of Python operators chained without an exchange in a plan."""
    max_operators, ancestors = 0, [(-1, 0)]
    for indent, node in re.findall(r"^([ :+-]*)(?:\*\(\d+\) )?([A-Z]\w+)", plan, re.M):
        while ancestors[-1][0] >= len(indent):
            ancestors.pop()
        n_operators = 0 if "Exchange" in node else ancestors[-1][1]
        n_operators += bool(re.search("Python|Arrow|Pandas", node))
        ancestors.append((len(indent), n_operators))
        max_operators = max(max_operators, n_operators)
    return max_operators


def test_near_dedup_uses_at_most_one_python_worker_per_task(
    spark, sample, monkeypatch, capsys
):
    # Near-deduplication should leave only one Python worker per core for the tokenizer to reuse.
    rows = enumerate(["a made-up text of some seven words"] * 2)
    docs = table(spark, list(rows), doc_id=pa.int64(), text=pa.string())
    original_write = type(docs).write
    worker_counts = []

    def explain_and_write(df: DataFrame):
        df.explain()
        worker_counts.append(python_workers_per_task(capsys.readouterr().out))
        return original_write.fget(df)

    monkeypatch.setattr(type(docs), "write", property(explain_and_write))
    assert corpus_pipeline.drop_near_copies(spark, docs, sample).count() == 1
    assert max(worker_counts) == 1
