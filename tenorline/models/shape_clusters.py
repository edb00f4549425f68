"""K-means clustering of daily yield curve shapes across all economies."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    sqrt,
    when,
    width_bucket,
)

from tenorline.conventions import KEY_MATURITIES
from tenorline.functions.numbers import to_basis_points
from tenorline.operators.curves import get_curves_with_maturities, yield_column
from tenorline.operators.evaluation import cached
from tenorline.sources.scratch import materialize

# A shape is a mean-centered curve in basis points, with one feature per key maturity.
_FEATURE_COLUMNS = tuple(map(yield_column, KEY_MATURITIES))

_WARM_START_STEPS = 50

_Centroids = dict[int, Sequence[float]]


def cluster_curve_shapes(
    yields: DataFrame, num_regimes: int = 5, tolerance: float = 0.008
) -> DataFrame:
    """Assign every curve to a regime, numbered from the most inverted to the steepest.

    K-means starts from equal-sized groups ordered by steepness and can only improve on them. Unlike
    random initialization, this is deterministic. It stops once the fraction of curves closer to
    another regime's centroid than to their own is at most ``tolerance``.
    """
    shapes = materialize(_sort_shapes_by_steepness(yields), "shapes")
    centroids = _warm_start_centroids(shapes, _distributed_ntile(shapes, num_regimes))
    regime, distance = lit(None), lit(None)
    if centroids:
        with cached(shapes.groupBy(*_FEATURE_COLUMNS).count()) as distinct_shapes:
            label, centroids = _run_kmeans(
                distinct_shapes, centroids, num_regimes, tolerance
            )
        sorted_labels = sorted(
            centroids, key=lambda k: centroids[k][-1] - centroids[k][0]
        )
        regime = array_position(lit(sorted_labels), label).cast("int")
        sq_distances = _squared_distances(centroids[k] for k in sorted_labels)
        distance = sqrt(element_at(sq_distances, col("regime"))) / 100
    return shapes.withColumn("regime", regime.cast("int")).select(
        "economy_id",
        "obs_date",
        "steepness",
        "regime",
        distance.cast("double").alias("distance"),
    )


def _sort_shapes_by_steepness(yields: DataFrame) -> DataFrame:
    """Sort shapes by steepness. ``position`` is consecutive within a partition (``slice_no``)."""
    points = [to_basis_points(col(name)) for name in _FEATURE_COLUMNS]
    level = sum(points) / len(points)
    return (
        get_curves_with_maturities(yields, KEY_MATURITIES)
        .select(
            "economy_id",
            "obs_date",
            (col(_FEATURE_COLUMNS[-1]) - col(_FEATURE_COLUMNS[0])).alias("steepness"),
            *(
                (point - level).alias(name)
                for point, name in zip(points, _FEATURE_COLUMNS)
            ),
        )
        .orderBy("steepness", "economy_id", "obs_date")
        .withColumn("slice_no", spark_partition_id())
        .withColumn("position", monotonically_increasing_id())
    )


def _distributed_ntile(shapes: DataFrame, num_buckets: int) -> Column:
    """Compute a zero-based ``ntile`` without shuffling all shapes into a single partition."""
    partitions = sorted(
        shapes.groupBy("slice_no").agg(F.min("position"), count("*")).collect()
    )
    bucket_size, remainder = divmod(
        sum(row_count for _, _, row_count in partitions), num_buckets
    )
    label = lit(0)
    for bucket in range(1, num_buckets):
        offset = bucket * bucket_size + min(bucket, remainder)
        for _, first_position, row_count in partitions:
            if 0 <= offset < row_count:
                label += (col("position") >= first_position + offset).cast("int")
            offset -= row_count
    return label


def _warm_start_centroids(shapes: DataFrame, label: Column) -> _Centroids:
    """Refine ``label`` with weighted k-means on coarse grid cells, and return the centroids.

    This gets close to convergence in one pass, so few passes over individual shapes are needed.
    The grid is clamped, so its cell count is bounded regardless of the data.
    """
    shortest, middle, _, longest = map(col, _FEATURE_COLUMNS)
    bucket_cols = [
        width_bucket(value, lit(-bound), lit(bound), num_buckets)
        for value, bound, num_buckets in (
            (longest - shortest, 600, 300),
            (middle, 100, 20),
        )
    ]
    grid = shapes.groupBy(label.alias("label"), *bucket_cols).agg(
        count("*"), *map(avg, _FEATURE_COLUMNS)
    )
    cells = np.array(sorted(grid.collect()))
    if not cells.size:
        return {}
    labels, weights, points = cells[:, 0], cells[:, 3], cells[:, 4:]
    for _ in range(_WARM_START_STEPS):
        masks = [labels == k for k in np.unique(labels)]
        centroids = [
            np.average(points[mask], axis=0, weights=weights[mask]).tolist()
            for mask in masks
        ]
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    return dict(enumerate(centroids))


def _run_kmeans(
    shapes: DataFrame, centroids: _Centroids, num_clusters: int, tolerance: float
) -> tuple[Column, _Centroids]:
    """Run Lloyd's algorithm and return the cluster label expression and the centroids."""
    label = lit(-1)
    while True:
        seeds = (
            centroids
            if len(centroids) == num_clusters
            else _reseed_empty_cluster(shapes, centroids)
        )
        next_label = _nearest_centroid(seeds)
        next_centroids, moved_fraction = _compute_centroids(
            shapes, next_label, moved=next_label != label
        )
        if seeds == centroids and moved_fraction <= tolerance:
            return label, centroids
        label, centroids = next_label, next_centroids


def _compute_centroids(
    shapes: DataFrame, label: Column, moved: Column
) -> tuple[_Centroids, float]:
    """Return each cluster's centroid and the fraction of all shapes for which ``moved`` is true."""
    weight = col("count")
    clusters = (
        shapes.groupBy(label.alias("label"))
        .agg(
            F.sum(weight).alias("shapes"),
            F.sum(when(moved, weight).otherwise(0)).alias("moved"),
            array(
                *(
                    F.sum(col(name) * weight) / F.sum(weight)
                    for name in _FEATURE_COLUMNS
                )
            ).alias("mean"),
        )
        .collect()
    )
    moved_fraction = sum(c.moved for c in clusters) / sum(c.shapes for c in clusters)
    return {cluster.label: cluster.mean for cluster in sorted(clusters)}, moved_fraction


def _reseed_empty_cluster(shapes: DataFrame, centroids: _Centroids) -> _Centroids:
    """Add a centroid at the shape farthest from its nearest centroid, unless the two coincide."""
    min_sq_distance = array_min(_squared_distances(centroids.values()))
    farthest = shapes.agg(F.max(array(min_sq_distance, *_FEATURE_COLUMNS))).first()[0]
    return (
        centroids | {max(centroids) + 1: farthest[1:]}
        if farthest[0] > 1e-9
        else centroids
    )


def _nearest_centroid(centroids: _Centroids) -> Column:
    """Return the label of the nearest centroid, choosing the first on ties."""
    sq_distances = _squared_distances(centroids.values())
    position = array_position(sq_distances, array_min(sq_distances)).cast("int")
    return element_at(lit(list(centroids)), position)


def _squared_distances(centroids: Iterable[Sequence[float]]) -> Column:
    def build_distance_sql(centroid: Sequence[float]) -> str:
        diffs = [
            f"({name} - {value!r}D)" for name, value in zip(_FEATURE_COLUMNS, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")
