"""Group near-duplicate candidates into tiles of bounded size for ``verification``.

A *member* is a row ``leader, doc_id, seats, bands``: a document that shares an LSH bucket with the
leader in each of those bands. ``seats`` is its size weight, which is higher for long documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tenorline.llm.minhash import SimilarityConfig
from tenorline.llm.prefix_filter import apply_prefix_filter
from tenorline.llm.skew import salted_join
from tenorline.llm.workspace import Workspace

# Pairing up to this many blocks with all others is cheaper than counting their shingles.
_FEW_BLOCKS = 2


def build_leader_tiles(
    work: Workspace, members: DataFrame, block_capacity: int
) -> DataFrame:
    """Build tiles that each pair a leader with one block of its members."""
    group_sizes = work.table(
        members.groupBy("leader").agg(F.sum("seats").alias("all_seats"))
    )
    block = _hash_to_block(ceil(col("all_seats") / block_capacity))
    return (
        salted_join(members, group_sizes, "leader", "doc_id", "all_seats")
        .select(
            concat_ws(":", "leader", block).alias("tile"),
            posexplode(array("leader", "doc_id")).alias("side", "doc_id"),
        )
        .distinct()
        .withColumns(
            {"bands": lit(None).cast("array<int>"), "component": col("doc_id")}
        )
    )


def remaining_tiles(
    work: Workspace,
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_capacity: int,
) -> DataFrame:
    """Build tiles for the pairs of a leader's members that are in different ``components``.

    Groups with many such pairs are pruned by ``apply_prefix_filter`` first. Its row budget for each
    document is the number of tile rows that the document would otherwise produce.
    """
    members = work.table(
        members.where(size("bands") > 0)
        .join(components, "doc_id", "left")
        .withColumns(
            {"component": coalesce("component_id", "doc_id"), "passive": lit(False)}
        )
        .drop("component_id")
    )
    assigned = work.table(_assign_blocks(work, members, block_capacity))
    oversized = assigned.where(col("open_end") > _FEW_BLOCKS)
    if oversized.isEmpty():
        return _build_block_tiles(assigned)

    tile_count = col("blocks") - (col("spared_end") - col("spared_start"))
    budgets = oversized.groupBy("doc_id", "component", "seats").agg(
        F.sum(tile_count).alias("budget")
    )
    pairs, fallback_docs = apply_prefix_filter(
        work, budgets.join(texts.select("doc_id", "text"), "doc_id"), similarity
    )
    fallback_members = work.table(
        oversized.select(members.columns).drop("passive").join(fallback_docs, "doc_id")
    )
    all_bands = sequence(lit(0), lit(similarity.bands - 1))
    return (
        _build_block_tiles(assigned.where(col("open_end") <= _FEW_BLOCKS))
        .union(
            _build_block_tiles(_assign_blocks(work, fallback_members, block_capacity))
        )
        .unionByName(
            build_leader_tiles(work, pairs, block_capacity).withColumn(
                "bands", all_bands
            )
        )
    )


def _assign_blocks(
    work: Workspace, members: DataFrame, block_capacity: int
) -> DataFrame:
    """Assign each member a ``block``, dropping groups whose members are all in one component.

    Blocks before ``open_end`` are paired with every block. They are followed by the blocks of the
    largest component, then the passive blocks. Blocks in these last two categories skip pairs
    within their own category, given by the range ``[spared_start, spared_end)``.
    """
    passive_weight = col("all_passive") - col("largest.passive")
    open_weight = col("all_seats") - col("largest.seats") - passive_weight
    block_ranges = work.table(
        members.groupBy("leader", "component")
        .agg(
            F.sum("seats").alias("seats"), expr("sum(if(passive, seats, 0)) AS passive")
        )
        .groupBy("leader")
        .agg(
            F.max(struct("seats", "component", "passive")).alias("largest"),
            F.sum("seats").alias("all_seats"),
            F.sum("passive").alias("all_passive"),
        )
        .where("all_seats > largest.seats")
        .withColumn("open_end", ceil(open_weight / block_capacity))
        .withColumn(
            "largest_end", col("open_end") + ceil(col("largest.seats") / block_capacity)
        )
        .withColumn(
            "blocks", col("largest_end") + ceil(passive_weight / block_capacity)
        )
    )
    in_largest = col("component") == col("largest.component")
    is_passive = col("passive")
    start = (
        when(in_largest, col("open_end"))
        .when(is_passive, col("largest_end"))
        .otherwise(0)
    )
    end = when(in_largest, col("largest_end")).when(is_passive, col("blocks"))
    return salted_join(members, block_ranges, "leader", "doc_id", "all_seats").select(
        *members.columns,
        "open_end",
        "blocks",
        (start + _hash_to_block(coalesce(end, "open_end") - start)).alias("block"),
        start.alias("spared_start"),
        zeroifnull(end).alias("spared_end"),
    )


def _build_block_tiles(assigned: DataFrame) -> DataFrame:
    """Build one tile for each pair of blocks that must be compared."""
    num_skipped = col("spared_end") - col("spared_start")
    index = col("nth")
    return (
        assigned.withColumn(
            "nth", explode(sequence(lit(0), col("blocks") - num_skipped - 1))
        )
        .withColumn(
            "other",
            when(index < col("spared_start"), index).otherwise(index + num_skipped),
        )
        .selectExpr(
            "concat_ws(':', leader, least(block, other), greatest(block, other)) AS tile",
            "bands",
            "doc_id",
            "if(block = other, doc_id, block) AS side",
            "component",
        )
    )


def _hash_to_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_blocks)
