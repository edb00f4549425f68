"""Distributed suffix array construction using the difference-cover algorithm (DC3).

From Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (2006):

1. Sort the triples at the sample positions (those not divisible by 3) and replace each with its rank.
2. If those ranks are not unique, recursively sort the suffixes of the reduced strings.
3. Merge in the non-sample suffixes by comparing one or two symbols and then a sample suffix's rank.

Every sort is global. No row holds more than one string.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tenorline.llm import ragged
from tenorline.llm.ordering import dense_ranks, with_prefix_sums
from tenorline.llm.workspace import Workspace

_SUFFIX_KEY = ("string", "position")


def rank_suffixes(work: Workspace, strings: DataFrame, depth: int) -> DataFrame:
    """Return each ``string`` with its suffix ``ranks``, comparing the first ``depth`` symbols.

    ``strings`` has a non-negative ID, ``string``, and an array of positive integers, ``symbols``.
    Ranks are 1-based. Suffixes that tie on ``depth`` symbols get ranks within their shared range,
    in no particular order. If ``depth`` exceeds the longest string, all ranks are unique.
    """
    triple_cols = (
        _symbol_at_offset(offset).alias(name) for offset, name in enumerate("abc")
    )
    triples = _explode_symbols(strings).select(*_SUFFIX_KEY, *triple_cols)
    if depth <= 3:
        ranked = with_prefix_sums(
            work, triples, [*"abc", *_SUFFIX_KEY], _SUFFIX_KEY, before=lit(1)
        )
        return collect_by_position(ranked, col("before") + 1, "ranks")

    triple_ranks, all_unique = dense_ranks(
        work, triples.where("position % 3 > 0"), [*"abc"], _SUFFIX_KEY
    )
    # Positions 1, 4, 7, ... form one reduced string, and positions 2, 5, 8, ... form another.
    triple_ranks = triple_ranks.selectExpr(
        "2 * string + position % 3 - 1 AS string", "position DIV 3 AS position", "rank"
    )
    reduced = work.table(collect_by_position(triple_ranks, col("rank"), "symbols"))
    ranked = (
        reduced
        if all_unique
        else work.step(rank_suffixes, reduced, math.ceil(depth / 3))
    )
    first_list_counts = count_suffixes(strings)[:2]
    for residue in (1, 2):
        sample_ranks = ranked.toDF("half", "ranks").where(
            col("half") % 2 == residue - 1
        )
        sample_ranks = sample_ranks.selectExpr(
            "half DIV 2 AS string", f"ranks AS ranks_{residue}"
        )
        strings = strings.join(sample_ranks, "string", "left")
    return _merge_suffix_ranks(work, strings, *first_list_counts)


def count_suffixes(strings: DataFrame) -> tuple[int, int, int]:
    """Count the suffixes starting at positions 0, 1 and 2 mod 3."""
    count_exprs = (
        f"zeroifnull(sum((size(symbols) + {2 - residue}) DIV 3))"
        for residue in range(3)
    )
    return tuple(strings.selectExpr(*count_exprs).first())


def collect_by_position(
    rows: DataFrame, value: Column, output_col: str, combine: np.ufunc = np.add
) -> DataFrame:
    """Aggregate ``value`` by ``position`` with ``combine`` into one ``output_col`` array per ``string``.

    Missing positions are filled with 0, and the array ends at the last position that has a value.
    """

    def build_arrays(batches: ragged.Batches) -> ragged.Batches:
        for batch in ragged.rebatch_by_key(batches, "string"):
            string_ids, positions, values = (
                column.to_numpy() for column in batch.columns
            )
            group_starts = np.flatnonzero(ragged.run_start_mask(string_ids))
            offsets = ragged.lengths_to_offsets(
                np.maximum.reduceat(positions, group_starts) + 1
            )
            aggregated = np.zeros(offsets[-1], np.int64)
            row_ids = ragged.row_indices(np.append(group_starts, len(batch)))
            combine.at(aggregated, offsets[row_ids] + positions, values)
            lists = ragged.to_lists(aggregated, offsets)
            yield pa.record_batch(
                {"string": string_ids[group_starts], output_col: lists}
            )

    partitioned = (
        rows.select(*_SUFFIX_KEY, value)
        .repartition("string")
        .sortWithinPartitions("string")
    )
    return partitioned.mapInArrow(
        build_arrays, f"string long, {output_col} array<long>"
    )


def _merge_suffix_ranks(
    work: Workspace, strings: DataFrame, n_mod0: int, n_mod1: int
) -> DataFrame:
    """Rank all suffixes, given the sample suffixes' relative ranks in ``ranks_1`` and ``ranks_2``.

    A non-sample suffix (0 mod 3) is compared with those at 1 mod 3 by one symbol and a rank, and with
    those at 2 mod 3 by two symbols and a rank. It is therefore sorted into two lists, one per sample
    residue. A suffix's global rank is derived from the number of entries preceding it in its lists.
    The second list sorts after the first, which holds ``n_mod0 + n_mod1`` suffixes.
    """
    residue = col("position") % 3
    in_first_list = col("list") == 1
    list_ids = when(residue == 0, array(lit(1), lit(2))).otherwise(array(residue))
    # A non-sample suffix appears in both lists, so count it only in the first.
    base_rank = when(residue == 0, in_first_list.cast("long")).otherwise(
        _sample_rank(col("position"))
    )
    entries = (
        _explode_symbols(strings)
        .withColumn("list", explode(list_ids))
        .select(
            *_SUFFIX_KEY,
            (_symbol_at_offset(0) + when(in_first_list, -(2**63)).otherwise(0)).alias(
                "a"
            ),
            when(in_first_list, 0).otherwise(_symbol_at_offset(1)).alias("b"),
            _sample_rank(col("position") + col("list")).alias("c"),
            base_rank.alias("own"),
        )
    )
    prefix_counts = with_prefix_sums(
        work,
        entries,
        [*"abc", *_SUFFIX_KEY],
        [*_SUFFIX_KEY, "own"],
        remaining=residue == 0,
        sampled=residue > 0,
    )
    partial_rank = col("own") + (
        when(residue == 1, col("remaining"))
        .when(residue == 2, col("remaining") - n_mod0)
        .when(col("own") == 1, col("remaining") + col("sampled"))
        .otherwise(col("sampled") - n_mod1)
    )
    return collect_by_position(prefix_counts, partial_rank, "ranks")


def _explode_symbols(strings: DataFrame) -> DataFrame:
    return strings.select("*", posexplode("symbols").alias("position", "symbol"))


def _symbol_at_offset(offset: int) -> Column:
    """Return the symbol at ``position + offset``, or 0 (which sorts first) past the end of the string."""
    return zeroifnull(get("symbols", col("position") + offset))


def _sample_rank(position: Column) -> Column:
    index = (position / 3).cast("int")
    rank = when(position % 3 == 1, get("ranks_1", index)).otherwise(
        get("ranks_2", index)
    )
    return zeroifnull(rank)
