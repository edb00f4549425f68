"""Connected components using the large-star/small-star operations of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
)

from tenorline.llm.skew import salted_join
from tenorline.llm.workspace import Workspace


def connected_components(ws: Workspace, pairs: DataFrame) -> DataFrame:
    """Return ``doc_id, component_id`` for every connected id except each component's smallest.

    ``pairs`` is an edge list with two id columns. Each iteration reparents nodes to smaller ids
    until every component is a star. The edge count never grows, and the number of iterations is
    logarithmic in practice.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("child"), least(*id_cols).alias("parent")
    )
    while True:
        edges = ws.table(edges.where("child != parent").distinct())
        node_stats = ws.table(_compute_node_stats(edges))
        if node_stats.where("parents > 1 OR (parents > 0 AND children > 0)").isEmpty():
            return edges.toDF("doc_id", "component_id")

        # Reattach each node's other parents and its children to its smallest parent.
        non_roots = node_stats.where("parents > 0")
        child_stats = non_roots.select(col("node").alias("child"), "lowest", "parents")
        small_stars = salted_join(
            edges, child_stats, "child", "parent", "parents"
        ).selectExpr("if(parent = lowest, child, parent) AS child", "lowest AS parent")
        parent_stats = non_roots.select(
            col("node").alias("parent"), "lowest", "children"
        )
        edges = salted_join(
            small_stars, parent_stats, "parent", "child", "children", "left"
        ).select("child", coalesce("lowest", "parent").alias("parent"))


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Count the ``parents`` and ``children`` of each ``node`` and find its ``lowest`` parent."""
    endpoints = edges.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (node, parent)"
    )
    return endpoints.groupBy("node").agg(
        count("parent").alias("parents"),
        count_if(isnull("parent")).alias("children"),
        F.min("parent").alias("lowest"),
    )
