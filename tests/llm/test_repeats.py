"""Tests for suffix array ranking and repeated substring removal against brute force."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tenorline.llm import match_edges, queries
from tenorline.llm.repeats import remove_repeats
from tenorline.llm.suffix_array import rank_suffixes
from tenorline.llm.workspace import workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    read_sample_texts,
    make_dirty_documents,
)


def brute_force(texts: dict, length: int) -> dict[int, tuple]:
    """Return each document's size, removed spans and kept bytes by counting all sliding windows."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def get_windows(text: bytes) -> list[bytes]:
        return [text[start : start + length] for start in range(len(text) - length + 1)]

    counts = Counter(w for text in encoded.values() for w in get_windows(text))
    results = {}
    for doc_id, text in encoded.items():
        removal_mask = bytearray(len(text))
        for start, window in enumerate(get_windows(text)):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results[doc_id] = (
            len(text),
            spans,
            bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
        )
    return results


@pytest.mark.usefixtures("many_partitions")
def test_suffix_ranks_match_lexicographic_order(spark):
    rng = random.Random(2)
    strings = [rng.choices([1, 2], k=length) for length in range(26)] + [
        [1] * 26,
        [1, 2] * 9,
    ] * 2
    strings_df = spark.createDataFrame(
        enumerate(strings), "string long, symbols array<long>"
    )
    with workspace(spark, "test") as work:
        ranked = rank_suffixes(work, strings_df, depth=27).collect()
    actual = [
        (rank, row.string, offset)
        for row in ranked
        for offset, rank in enumerate(row.ranks)
    ]
    suffixes = sorted(
        (s[offset:], n, offset)
        for n, s in enumerate(strings)
        for offset in range(len(s))
    )
    assert sorted(actual) == [
        (rank, *suffix[1:]) for rank, suffix in enumerate(suffixes, 1)
    ]


def test_removes_repeats_of_at_least_400_bytes_at_exact_offsets(spark):
    shared = {size: random_text(size, 200)[:size] for size in (399, 400, 401, 900)}
    duplicates = enumerate([*shared.values()] * 2)
    texts = [
        f"{random_text(n, 90)}{n}{passage}{n}{random_text(-n, 9)}"
        for n, passage in duplicates
    ]
    split_text = random_text("split", 100)
    repeated_text = random_text("again", 80)
    texts += [
        split_text,
        split_text[:300],
        split_text[300:],
        f"{repeated_text}|{repeated_text}",
        shared[900][100:500],
    ]
    texts += [
        "ab" * 900 + "c" + "ab" * 900,
        "x" + "ba" * 200 + "x",
        "c" + "ab" * 200,
        "d" * 1100,
    ]
    texts += ["b" * 400, "c" * 401, "word " * 300, "é" + "ü" * 200, "ã" + "ü" * 200]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *texts, random_text("long", 30_000) + shared[900]])
    )
    result_df = remove_repeats(make_dirty_documents(spark, texts))
    assert collect_by_id(result_df, "n_bytes", "spans", "kept") == brute_force(
        texts, 400
    )


@pytest.mark.usefixtures("many_partitions")
def test_removes_overlapping_repeats_with_small_alphabet(spark):
    rng = random.Random(4)
    source = "".join(rng.choices("ab", k=3000))

    def make_fragment() -> str:
        start = rng.randrange(len(source))
        periodic = source[start : start + rng.randint(1, 7)] * rng.randrange(50)
        return rng.choice(
            [source[start : start + rng.randint(10, 70)]] * 4 + [periodic]
        )

    texts = {
        n: "".join(make_fragment() for _ in range(rng.randrange(6))) for n in range(150)
    }
    result_df = remove_repeats(make_documents(spark, texts), min_bytes=40)
    assert collect_by_id(result_df, "n_bytes", "spans", "kept") == brute_force(
        texts, 40
    )


@pytest.mark.parametrize(
    "texts", [{}, {1: None, 2: random_text(1, 200)}], ids=["empty", "unique"]
)
def test_input_without_repeats_is_unchanged(spark, texts):
    result_df = remove_repeats(make_documents(spark, texts))
    assert collect_by_id(result_df, "n_bytes", "spans", "kept") == brute_force(
        texts, 400
    )


def test_query_matches_brute_force(spark, sample):
    result_df = queries.repeated_passages(spark, sample)
    assert collect_by_id(result_df, *result_df.columns[1:]) == {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force(
            read_sample_texts(sample), 400
        ).items()
    }


def test_match_boundaries_are_exact_for_rare_and_common_passages_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(match_edges, "_FEW_RUNS", 3)
    monkeypatch.setattr(match_edges, "_WINDOWS_PER_SHARD", 100)
    passages = [random_text("rare", 200)[:430]] * 2 + [
        random_text("common", 200)[:450]
    ] * 6
    texts = {
        n: f"{random_text(n, 40)}{n % 3}{passage}{random_text(-n, 40)}"
        for n, passage in enumerate(passages)
    }
    result_df = remove_repeats(make_documents(spark, texts))
    assert collect_by_id(result_df, "n_bytes", "spans", "kept") == brute_force(
        texts, 400
    )
