"""Tests for exact deduplication against a reference that groups by the full text."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import create_map, length

from tenorline.llm import exact_dedup, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    run_sql,
    make_dirty_documents,
)
from tests.support import assert_same_rows

A = random_text(1, 60)
B = random_text(2, 60)
LONG = random_text(3, 40_000)
VARIANTS = [A, A, f"{A}\n", A.replace(" ", ""), A.upper(), A + B, B + A, A + A, f"{A} "]
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *VARIANTS,
            LONG,
            f" {LONG}",
            f"{LONG}.",
            "x" * 30_000,
            *[B] * 200,
        ],
        -3,
    )
)


def reference_dedup(texts: dict) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return {
        doc_id: (
            keep_id,
            len(group),
            doc_id == keep_id,
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, group in groups.items()
        for keep_id in [min(group)[1]]
        for _, doc_id in group
    }


@pytest.mark.parametrize(
    "options",
    [{}, dict(chunk_bytes=16, fingerprint=length)],
    ids=["usual", "colliding"],
)
def test_duplicate_groups_match_reference(spark, options):
    actual = exact_dedup.find_exact_duplicates(
        make_dirty_documents(spark, TEXTS), **options
    )
    assert collect_by_id(actual, *actual.columns[1:]) == reference_dedup(TEXTS)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_dirty_documents(spark, {1: "a b", 2: "a  b", 3: "c"}).withColumn(
        "a.b", create_map()
    )
    deduped = exact_dedup.drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns and collect_by_id(deduped, "text") == {
        2: ("a  b",),
        3: ("c",),
    }


def test_insertion_changes_only_nearby_chunk_boundaries():
    def get_boundaries(text: str) -> set[int]:
        data = np.frombuffer(text.encode(), np.uint8)
        return set(
            len(data) - exact_dedup.chunk_starts(data, np.array([0, len(data)]), 256)
        )

    assert (
        len(get_boundaries(LONG)) > 500
        and len(get_boundaries(LONG) - get_boundaries(A + LONG)) <= 2
    )


def test_empty_input_returns_no_documents(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents(spark, {})).collect() == []


def test_query_matches_reference_sql(spark, sample):
    expected = run_sql(sample, "documents", queries.EXACT_COPIES_SQL)
    assert_same_rows(queries.exact_duplicates(spark, sample), expected)
