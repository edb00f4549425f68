"""Nearest-neighbour search for yield curves, by Euclidean distance over the key maturities."""

from decimal import Decimal
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    getbit,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    transform,
    unix_date,
)

from tenorline.conventions import KEY_MATURITIES
from tenorline.functions.aggregates import collect_sorted_records
from tenorline.functions.arrays import map_arrays
from tenorline.functions.numbers import to_basis_points
from tenorline.operators.curves import (
    get_curves_with_maturities,
    get_monthly_points,
    yield_column,
)
from tenorline.sources.scratch import materialize

# Approximation bound: the k-th match is within factor * (true k-th neighbour distance) + slack.
DISTANCE_FACTOR = 1.2
DISTANCE_SLACK_BP = 2

_AXES = range(len(KEY_MATURITIES))
_CURVES_PER_BLOCK = 256


def _build_curve_vectors(yields: DataFrame) -> DataFrame:
    """Convert each curve quoting all key maturities to a ``point`` in integer basis points."""
    point = array(
        *(to_basis_points(col(yield_column(name))) for name in KEY_MATURITIES)
    )
    curves = get_curves_with_maturities(yields, KEY_MATURITIES)
    return curves.select("economy_id", "obs_date", point.alias("point"))


def _squared_distance(a: Column, b: Column) -> Column:
    return sum((a[axis] - b[axis]) * (a[axis] - b[axis]) for axis in _AXES)


def _pairwise_squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the squared distance between each row of ``a`` and each row of ``b``.

    The result is exact because these integers are representable as doubles.
    """
    a, b = a.astype(float), b.astype(float)
    left = np.column_stack([-2 * a, (a * a).sum(axis=1), np.ones(len(a))])
    return left @ np.column_stack([b, np.ones(len(b)), (b * b).sum(axis=1)]).T


def find_nearest_past_curves(
    yields: DataFrame, k: int = 3, min_age_days: int = 365
) -> DataFrame:
    """Find the ``k`` nearest past curves in the same economy for each monthly curve.

    Matches must be at least ``min_age_days`` older, and ties go to the later date. An economy has
    one curve per month, so its search runs in one task and emits only the matches.
    """

    def find_match_indices(days: np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        points = coordinates.reshape(len(days), -1)
        indices = np.full((len(days), k), -1, dtype=np.int32)
        for start in range(0, len(days), _CURVES_PER_BLOCK):
            block = slice(start, start + _CURVES_PER_BLOCK)
            # Order candidates newest first, so that argmin breaks ties by latest date.
            sq_distances = _pairwise_squared_distances(points[block], points[::-1])
            sq_distances[days[block, None] - days[::-1] < min_age_days] = np.inf
            for rank in range(k):
                best = np.arange(len(sq_distances)), sq_distances.argmin(axis=1)
                indices[block, rank] = np.where(
                    np.isinf(sq_distances[best]), -1, len(days) - 1 - best[1]
                )
                sq_distances[best] = np.inf
        return indices.ravel()

    def build_match(match_idx: Column, position: Column) -> Column:
        curve = get("curves", (position / k).cast("int"))
        match = get("curves", match_idx)
        sq_distance = _squared_distance(curve["point"], match["point"]) * lit(
            Decimal("0.0001")
        )
        return struct(
            curve["obs_date"].alias("obs_date"),
            (position % k + 1).alias("match_rank"),
            match["obs_date"].alias("match_date"),
            sq_distance.cast("decimal(18,4)").alias("squared_distance"),
        )

    days = transform("curves.obs_date", lambda day: unix_date(day))
    return (
        _build_curve_vectors(get_monthly_points(yields))
        .groupBy("economy_id")
        .agg(collect_sorted_records("obs_date", "point").alias("curves"))
        .withColumn(
            "found",
            map_arrays(find_match_indices, "int", days, flatten("curves.point")),
        )
        .select("economy_id", inline(transform("found", build_match)))
        .where(isnotnull("match_date"))
    )


def find_nearest_in_other_economies(yields: DataFrame, k: int = 5) -> DataFrame:
    """Find ``k`` approximate nearest neighbours of each economy's latest curve (its probe).

    Candidates come from any date in any other economy. Each probe is joined only to curves in the
    surrounding grid cells. Its search ends once no curve outside those cells could improve on its
    matches by more than the approximation bound, or once all candidates have been found. The
    remaining probes are retried on a grid three times as coarse.
    """
    curves = materialize(_build_curve_vectors(yields), "curves")
    probes = curves.groupBy("economy_id").agg(
        max_by("point", "obs_date").alias("probe"),
        least(lit(k), curves.count() - count("*")).alias("wanted"),
    )
    candidates = curves.withColumnsRenamed(
        {"economy_id": "match_economy_id", "obs_date": "match_date"}
    )
    probes = materialize(probes.where("wanted > 0"), "probes")
    match_dfs, radius = [], DISTANCE_SLACK_BP
    while not match_dfs or not probes.isEmpty():
        neighbours = (
            _search_grid_cells(probes, candidates, k, radius)
            .groupBy("economy_id")
            .agg(
                collect_list(struct("match_economy_id", "match_date", "squared")).alias(
                    "found"
                )
            )
        )
        probe_results = materialize(
            probes.join(neighbours, "economy_id", "left"), "matches"
        )
        match_dfs.append(probe_results.select("economy_id", inline("found")))
        probes = probe_results.where("zeroifnull(array_size(found)) < wanted").drop(
            "found"
        )
        radius *= 3

    distinct_matches = (
        reduce(DataFrame.unionByName, match_dfs).repartition("economy_id").distinct()
    )
    return _keep_nearest_matches(distinct_matches, k).select(
        "economy_id",
        "match_rank",
        "match_economy_id",
        "match_date",
        (sqrt("squared") / 100).alias("distance"),
    )


def _top_n_per_group(
    rows: DataFrame, n: int, keys: list, order_by: list, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def _keep_nearest_matches(pairs: DataFrame, k: int) -> DataFrame:
    order_by = ["squared", "match_economy_id", "match_date"]
    return _top_n_per_group(pairs, k, ["economy_id"], order_by, "match_rank")


def _search_grid_cells(
    probes: DataFrame, candidates: DataFrame, k: int, radius: int
) -> DataFrame:
    """Return the nearest candidates in the 16 grid cells covering ``radius`` around each probe.

    A match is kept only if no curve outside ``radius`` could improve on it by more than the
    approximation bound.
    """

    def grid_cell(
        point_col: str, cell_size: int, shift: int = 0, corner: Column | None = None
    ) -> Column:
        indices = [floor((col(point_col)[axis] - shift) / cell_size) for axis in _AXES]
        if corner is not None:
            indices = [
                start + getbit(corner, lit(axis)) for axis, start in enumerate(indices)
            ]
        return array(*indices)

    corners = explode(sequence(lit(0), lit(2 ** len(_AXES) - 1)))
    probe_cells = probes.withColumn("corner", corners).withColumn(
        "cell", grid_cell("probe", 2 * radius, radius, col("corner"))
    )
    # Curves in one sub-cell ("patch") differ by less than the approximation bound, so a sample is
    # enough. Keeping 2 * k, at most k per economy, leaves enough for a probe from any economy.
    nearby_candidates = (
        candidates.withColumn("cell", grid_cell("point", 2 * radius))
        .join(probe_cells.select("cell").distinct(), "cell", "left_semi")
        .withColumn("patch", grid_cell("point", 2 + radius // 32))
    )
    patch_keys = ["cell", "patch"]
    top_per_economy = _top_n_per_group(
        nearby_candidates, k, [*patch_keys, "match_economy_id"], ["match_date"], "nth"
    )
    representatives = _top_n_per_group(
        top_per_economy, 2 * k, patch_keys, ["nth", "match_economy_id"], "place"
    )
    pairs = (
        probe_cells.join(representatives, "cell")
        .where(col("economy_id") != col("match_economy_id"))
        .withColumn("squared", _squared_distance(col("probe"), col("point")))
        .where(sqrt("squared") <= DISTANCE_FACTOR * radius + DISTANCE_SLACK_BP)
        .select("economy_id", "match_economy_id", "match_date", "squared")
    )
    return _keep_nearest_matches(pairs, k)
