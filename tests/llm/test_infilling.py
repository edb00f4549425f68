"""Brute-force comparison and round-trip tests for fill-in-the-middle, using synthetic text."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tenorline.llm import queries, roaring
from tenorline.llm.infilling import Sentinels, fill_in_middle, restore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    hash_draws,
    random_text,
    run_sql,
)
from tests.support import assert_same_rows

PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}

NEAR_SENTINELS = [
    "a <P> b\nc",
    "<M>",
    "<P\n>\n<\nS>\n<",
    "P>\n<p>\n<M",
    "é\r\n\U0001f600\n\nend",
]
LONG_TEXTS = [
    "\n" * 150_000,
    "ab\n" * 70_000,
    "é" * 99_000,
    random_text(0, 40_000).replace("a ", "a\n"),
]
TEXTS = dict(
    enumerate(
        [*EDGE_CASE_TEXTS, *NEAR_SENTINELS * 8, *LONG_TEXTS, *EDGE_CASE_TEXTS], -9
    )
)


def brute_force(
    doc_id, text, unit, percent=100, spm_percent=50, seed=7, sentinels=Sentinels()
):
    text = text or ""
    units = re.findall(PATTERNS[unit], text)
    *split_draws, rate_draw, order_draw = hash_draws(doc_id, seed)
    if (
        not text
        or any(sentinel in text for sentinel in sentinels.all)
        or rate_draw % 100 >= percent
    ):
        return len(units), "plain", None, None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in split_draws)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    form, context = (
        ("spm", context[::-1]) if order_draw % 100 < spm_percent else ("psm", context)
    )
    return (
        len(units),
        form,
        prefix,
        middle,
        suffix,
        "".join([*context, sentinels.middle, middle]),
    )


def test_rank_and_select_match_sorted_array_for_all_container_types():
    rng = np.random.default_rng(1)
    chunks = [
        rng.random(roaring.CHUNK) < density for density in (0, 0.01, 0.5, 0, 1, 0.999)
    ]
    mask = np.concatenate(
        [*chunks, np.arange(40_000) % 1000 > 500, np.zeros(70_000, bool)]
    )
    members = np.flatnonzero(mask)
    bitmap = roaring.PositionSet(mask)
    expected_types = [
        roaring.ArrayContainer,
        roaring.BitmapContainer,
        *[roaring.RunContainer] * 3,
    ]
    assert list(map(type, bitmap.containers)) == expected_types

    ranks = rng.permutation(len(members))
    positions = rng.permutation(len(mask) + 70_000)
    assert np.array_equal(bitmap.select(ranks), members[ranks])
    assert np.array_equal(bitmap.rank(positions), np.searchsorted(members, positions))
    with pytest.raises(IndexError):
        bitmap.select(np.array([len(members)]))


def test_empty_set_returns_rank_zero():
    empty = roaring.PositionSet(np.zeros(9, bool))
    assert empty.rank(np.array([0, 99_999])).tolist() == [0, 0]
    assert (len(empty), len(empty.select(np.empty(0, np.int64)))) == (0, 0)


@pytest.mark.parametrize(
    "unit, options",
    [
        ("line", {}),
        ("word", dict(percent=60, spm_percent=20, seed=1)),
        ("character", dict(sentinels=Sentinels("«pré»", "«suf»", "«mid»"))),
    ],
)
def test_splits_match_brute_force_and_round_trip(spark, unit, options):
    examples = fill_in_middle(make_documents(spark, TEXTS), unit, **options)
    restored_text = restore(
        col("text"), col("form"), options.get("sentinels", Sentinels())
    )
    actual = collect_by_id(examples, *examples.columns[1:], restored_text)
    for doc_id, text in TEXTS.items():
        assert actual[doc_id] == (
            *brute_force(doc_id, text, unit, **options),
            text or "",
        ), doc_id
    assert {row[1] for row in actual.values()} == {"plain", "psm", "spm"}


def test_handles_duplicates_null_ids_and_empty_input(spark):
    text = "one\ntwo\nthree"
    rows = fill_in_middle(
        make_documents(spark, {1: text}, (1, text), (None, text))
    ).collect()
    expected_duplicates = [(1, *brute_force(1, text, "line"))] * 2
    assert list(map(tuple, rows)) == [
        *expected_duplicates,
        (None, 3, "plain", None, None, None, text),
    ]
    assert fill_in_middle(make_documents(spark, {})).collect() == []


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>x", "<M>"), ("|p|", "<S>", "<M>"), ("", "a", "b")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_query_matches_reference_sql_in_single_pass(spark, larger_sample, capsys):
    result = queries.infilling_examples(spark, larger_sample)
    result.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
        plan.count("cut("),
    ) == (0, 1, 1)
    assert_same_rows(
        result, run_sql(larger_sample, "documents", queries.INFILLING_EXAMPLES_SQL)
    )
