"""Tests for detecting benchmark passages at any position, using synthetic items and documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenorline.llm import queries, ragged
from tenorline.llm.decontamination import (
    extract_clean_segments,
    drop_contaminated,
    find_contamination,
    compute_item_exposure,
)
from tenorline.llm.winnowing import MAX_RUN_WINDOWS, WordBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    normalized_words,
    random_text,
    run_sql,
    table,
    make_dirty_documents,
)
from tests.support import assert_same_rows

QUESTION = random_text("question", 30)
UPPERCASE_QUESTION = QUESTION.upper().replace(" ", ",\n")
STEM = "Which of the following statements is true of the"
SIMILAR_WORDS = ["abcdefgh1stuvwxyz", "abcdefgh2stuvwxyz"]

ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, f"{STEM} {random_text('two', 9)}"),
    (10, f"{STEM} {random_text('two', 9)} again"),
    (3, "Éclair, the CAT"),
    (4, SIMILAR_WORDS[0]),
    (5, "la " * 12),
    (None, "nobody wrote these seven words at all"),
    *enumerate(EDGE_CASE_TEXTS[:3], 6),
]

TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            f"{random_text(1, 50)} {UPPERCASE_QUESTION}. {random_text(2, 50)} {QUESTION}",
            " ".join(QUESTION.split()[3:12]),
            " ".join(QUESTION.split()[12:21]),
            " ".join(QUESTION.split()[20:] + QUESTION.split()[:10]),
            f"{STEM} {random_text('two', 1)} and {STEM} rest",
            "Éclair the cat, éclair the cat",
            *SIMILAR_WORDS,
            "la " * 500,
            "Nobody wrote these seven words at all!",
            f"{random_text(3, 200_000)} {QUESTION}",
        ],
        -3,
    )
)


def items(spark, rows: list[tuple]):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force(texts: dict, rows: list[tuple], window: int = 10) -> dict[int, tuple]:
    ngram_index = {}
    for item_id, text in rows:
        words = normalized_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    results = {}
    for doc_id, text in texts.items():
        words, hit_positions, item_ids = normalized_words(text), set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        starts = sorted(pos for pos in hit_positions if pos - 1 not in hit_positions)
        ends = sorted(pos + 1 for pos in hit_positions if pos + 1 not in hit_positions)
        results[doc_id] = (
            len(words),
            len(hit_positions),
            list(zip(starts, ends)),
            sorted(item_ids - {None}),
        )
    return results


def collect_contamination(*args, **kwargs) -> dict[int, tuple]:
    contamination = find_contamination(*args, **kwargs)
    return collect_by_id(contamination, "n_words", "n_hit", "spans", "item_ids")


@given(
    st.lists(st.text("abB é.\0", max_size=60), max_size=5),
    st.integers(1, 6),
    st.integers(1, 4),
)
def test_every_window_has_fingerprint_determined_only_by_its_words(
    texts, window, ngram_size
):
    batch = WordBatch(pa.array(texts, pa.string()))
    words = [word for text in texts for word in normalized_words(text)]
    fingerprints = batch.winnow(window, ngram_size)
    starts = ragged.concat_ranges(fingerprints.start, fingerprints.windows)
    assert starts.tolist() == [
        start
        for doc_start, doc_end in zip(batch.offsets, batch.offsets[1:])
        for start in range(doc_start, doc_end - window + 1)
    ]
    window_texts = batch.spell(starts, np.full_like(starts, window)).to_pylist()
    assert window_texts == [
        f"{' '.join(words[start : start + window])} ".encode() for start in starts
    ]
    assert len(
        set(zip(window_texts, np.repeat(fingerprints.hash, fingerprints.windows)))
    ) == len(set(window_texts))


def test_winnowing_bounds_fingerprint_density_and_run_length():
    assert (
        0.25
        < len(WordBatch(pa.array([random_text(0, 10_000)])).winnow(10, 5).hash) / 10_000
        < 0.33
    )
    assert (
        WordBatch(pa.array(["la " * 999])).winnow(10, 5).windows.max()
        == MAX_RUN_WINDOWS
    )


def test_edge_cases_match_brute_force(spark):
    expected = brute_force(TEXTS, ITEMS)
    assert (
        collect_contamination(make_dirty_documents(spark, TEXTS), items(spark, ITEMS))
        == expected
    )
    hit_counts = [expected[doc_id][1] for doc_id in range(4, 15)]
    assert hit_counts == [60, 0, 0, 20, 10, 3, 1, 0, 500, 7, 30]


def test_matches_brute_force_with_common_phrases_and_saturated_bloom_filter(
    spark, many_partitions
):
    rng = random.Random(3)

    def make_repetitive_text(max_words: int) -> str:
        return " ".join(rng.choices("aaabc", k=rng.randint(3, max_words)))

    texts = {doc_id: make_repetitive_text(40) for doc_id in range(300)}
    rows = [(item_id, make_repetitive_text(9)) for item_id in range(20)]
    options = dict(window=5, gram=2, max_sieve_bits=8)
    assert collect_contamination(
        make_documents(spark, texts), items(spark, rows), **options
    ) == brute_force(texts, rows, window=5)


def test_empty_tables(spark):
    assert collect_contamination(make_documents(spark, {}), items(spark, ITEMS)) == {}
    assert collect_contamination(
        make_documents(spark, {1: QUESTION}), items(spark, [])
    ) == {1: (30, 0, [], [])}


def test_drops_documents_by_contaminated_word_fraction(spark):
    texts = {
        1: None,
        2: random_text(1, 99),
        3: f"{random_text(2, 99)} {QUESTION}",
        4: QUESTION,
    }
    docs = make_documents(spark, texts)
    benchmark = table(spark, [("q-1", QUESTION)], item_id=pa.string(), text=pa.string())
    contamination = find_contamination(docs, benchmark)
    assert collect_by_id(contamination, "item_ids")[4] == (["q-1"],)
    assert drop_contaminated(docs, contamination).columns == docs.columns
    assert sorted(collect_by_id(drop_contaminated(docs, contamination))) == [1, 2]
    assert sorted(
        collect_by_id(drop_contaminated(docs, contamination, max_share=0.5))
    ) == [1, 2, 3]


@pytest.fixture(scope="module")
def odd_findings(spark):
    return find_contamination(make_documents(spark, TEXTS), items(spark, ITEMS))


@pytest.mark.parametrize("min_words", [1, 50, 10**6])
def test_clean_segments_preserve_original_text(spark, odd_findings, min_words):
    expected = []
    for doc_id, (n_words, _, spans, _) in brute_force(TEXTS, ITEMS).items():
        text = TEXTS[doc_id] or ""
        words = list(re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))
        char_starts = [0, *(w.end() for w in words)]
        char_ends = [*(w.start() for w in words), len(text)]
        bounds = [0, *sum(spans, ()), n_words] if spans else []
        for start, end in zip(bounds[::2], bounds[1::2]):
            if end - start >= min_words:
                expected.append(
                    (
                        doc_id,
                        start,
                        end - start,
                        text[char_starts[start] : char_ends[end]],
                    )
                )
    segments = extract_clean_segments(
        make_dirty_documents(spark, TEXTS), odd_findings, min_words
    )
    assert sorted(map(tuple, segments.collect())) == expected
    assert bool(expected) == (min_words <= 50)
    rechecked = brute_force(
        {index: segment[3] for index, segment in enumerate(expected)}, ITEMS
    )
    assert not any(n_hit for _, n_hit, _, _ in rechecked.values())


def test_exposure_reports_matching_documents_for_every_item(spark, odd_findings):
    contamination = brute_force(TEXTS, ITEMS)
    expected = []
    for item_id in sorted({item_id for item_id, _ in ITEMS} - {None}):
        doc_ids = [
            doc_id
            for doc_id, (*_, item_ids) in contamination.items()
            if item_id in item_ids
        ]
        expected.append((item_id, len(doc_ids), min(doc_ids, default=None)))
    exposure = compute_item_exposure(items(spark, ITEMS), odd_findings)
    assert sorted(map(tuple, exposure.collect())) == expected
    assert compute_item_exposure(items(spark, []), odd_findings).isEmpty()


def test_empty_input_returns_no_segments(spark, odd_findings):
    assert extract_clean_segments(make_documents(spark, {}), odd_findings).isEmpty()


def test_query_matches_reference_sql(spark, larger_sample):
    expected = run_sql(
        larger_sample, "documents benchmark", queries.BENCHMARK_OVERLAP_SQL
    )
    assert 0 < sum(expected["contaminated"].to_pylist()) < len(expected) / 4
    assert_same_rows(queries.benchmark_overlap(spark, larger_sample), expected)
