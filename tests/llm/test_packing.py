"""Tests for sequence packing against a sequential best-fit decreasing reference."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tenorline.llm import packing, queries
from tenorline.llm.best_fit import best_fit_decreasing
from tenorline.llm.tokens import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    random_text,
    read_sample_texts,
)

TOKENIZER = "byte_bpe_50k.json"


def reference_packing(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the window fill levels in ascending order."""
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        if best_level := max(
            (level for level in fill_levels if level + length <= capacity), default=0
        ):
            fill_levels.remove(best_level)
        fill_levels.append(best_level + length)
    return sorted(fill_levels)


def assert_packed(pieces: list, capacity: int) -> None:
    fill_levels = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fill_levels[piece.sequence_id]
        fill_levels[piece.sequence_id] += piece.length
    assert sorted(fill_levels) == list(range(len(fill_levels)))
    assert sorted(fill_levels.values()) == reference_packing(
        [piece.length for piece in pieces], capacity
    )


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)), st.integers(32, 40))
def test_bulk_placements_match_sequential_packing(histogram, capacity):
    fill_levels, n_placed = defaultdict(int), 0
    for placement in best_fit_decreasing(histogram, capacity):
        assert placement.first_piece == n_placed
        n_placed += placement.pieces
        for window in range(
            placement.first_window, placement.first_window + placement.windows
        ):
            assert fill_levels[window] == placement.filled
            fill_levels[window] += (
                placement.length * placement.pieces // placement.windows
            )
    assert sorted(fill_levels.values()) == reference_packing(
        list(Counter(histogram).elements()), capacity
    )


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(list(best_fit_decreasing(histogram, 2048))) < 20_000


@pytest.mark.usefixtures("many_partitions")
def test_sequences_contain_every_input_token_exactly_once(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(0, 3000),
                *(random_text(n, n) for n in range(40)),
            ]
        )
    )
    token_ids = reference_token_ids(TOKENIZER, texts | {None: "no id"})
    docs = make_documents(spark, texts, (20, texts[20]), (None, "no id"))
    packed_df = packing.pack(docs, tokenizer_file(TOKENIZER), end_id=1, window=48)
    assert_packed(packed_df.collect(), 48)

    actual = Counter()
    for sequence in packing.assemble_sequences(
        packed_df, pad_id=50256, window=48
    ).collect():
        tokens, padding = np.split(
            np.frombuffer(sequence.ids, "<u2"), [sequence.n_tokens]
        )
        assert list(padding) == [50256] * (
            0 if len(tokens).bit_count() == 1 else 48 - len(tokens)
        )
        actual.update(
            zip(sequence.doc_ids, map(tuple, np.split(tokens, sequence.offsets[1:])))
        )
    assert actual == Counter(
        (doc_id, tuple(token_ids[doc_id][start : start + 48]))
        for doc_id in [*token_ids, 20]
        for start in range(0, len(token_ids[doc_id]), 48)
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    packed_df = packing.pack(
        make_documents(spark, {1: "a"}), tokenizer_file(TOKENIZER), end_id=70_000
    )
    [sequence] = packing.assemble_sequences(packed_df, pad_id=0).collect()
    assert (
        list(np.frombuffer(sequence.ids, "<u4"))
        == reference_token_ids(TOKENIZER, {1: "a"}, 70_000)[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        packing.pack(make_documents(spark, {}), tokenizer_file(TOKENIZER), 1).collect()
        == []
    )


def test_query_accounts_for_every_token(spark, sample):
    pieces = queries.packed_pieces(spark, sample).collect()
    assert_packed(pieces, 2048)
    assert sorted(piece[:5] for piece in pieces) == [
        (doc_id, start, len(chunk), zlib.crc32(np.array(chunk, "<u4")), len(token_ids))
        for doc_id, token_ids in sorted(
            reference_token_ids(TOKENIZER, read_sample_texts(sample)).items()
        )
        for start in range(0, len(token_ids), 2048)
        for chunk in [token_ids[start : start + 2048]]
    ]


@pytest.mark.parametrize("seven", ["0700", "07000000"])
def test_query_computes_checksums_from_packed_token_ids(
    spark, sample, monkeypatch, seven
):
    # Simulate corruption during placement by replacing every token ID with a 16- or 32-bit 7.
    place_pieces = packing.place_pieces
    corrupted_ids = expr(f"unhex(repeat('{seven}', int(length)))")
    monkeypatch.setattr(
        packing,
        "place_pieces",
        lambda *args: place_pieces(*args).withColumn("ids", corrupted_ids),
    )
    pieces = queries.packed_pieces(spark, sample).collect()
    assert pieces and all(
        p.ids_crc32 == zlib.crc32(np.full(p.length, 7, "<u4")) for p in pieces
    )
