"""Deterministic k-means that runs multiple initializations in the same passes over the data.

MLlib's k-means runs one initialization per fit and its result depends on partitioning. Here
sampling is hash-based, sums are exact, and only the centres are collected to the driver.
"""

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.numbers import deterministic_sum

Centres = dict[int, list[list[float]]]

_MAX_ITERATIONS = 1000


def k_means(points: DataFrame, k: int, n_starts: int = 64) -> DataFrame:
    """Cluster rows by the ``point`` array, adding the ``centre`` index and the ``distance`` to it.

    Produces ``k`` clusters, or one per distinct point if there are fewer. Each start is seeded by
    k-means++ and runs Lloyd's algorithm to convergence. The lowest-cost start is used.
    """
    centres = _init_centres(points, k, n_starts)
    if not centres:
        return points.selectExpr("*", "0 AS centre", "0D AS distance")
    converged = []
    for _ in range(_MAX_ITERATIONS):
        new_centres, costs = _run_lloyd_iteration(points, centres)
        converged += [
            (costs[start], start, coords)
            for start, coords in centres.items()
            if new_centres[start] == coords
        ]
        centres = {
            start: coords
            for start, coords in new_centres.items()
            if coords != centres[start]
        }
        if not centres:
            _, best_start, best_centres = min(converged)
            assigned = _assign_clusters(points, {best_start: best_centres})
            return assigned.selectExpr(
                *points.columns, "centre", "sqrt(cost) AS distance"
            )
    raise RuntimeError(f"k-means did not settle within {_MAX_ITERATIONS} passes")


def _assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each point once per ``start``, with its nearest ``centre`` and squared distance."""
    n_dims = len(next(iter(centres.values()))[0])
    centres_json = json.dumps(
        [{"start": start, "centres": coords} for start, coords in centres.items()]
    )
    schema = "array<struct<start: int, centres: array<array<double>>>>"
    squared_distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(n_dims)
    )
    return (
        points.select("*", F.inline(F.from_json(F.lit(centres_json), schema)))
        .selectExpr("*", f"transform(centres, centre -> {squared_distance}) AS costs")
        .selectExpr(
            *points.columns,
            "start",
            "array_min(costs) AS cost",
            "int(array_position(costs, array_min(costs))) - 1 AS centre",
        )
    )


def _init_centres(points: DataFrame, k: int, n_starts: int) -> Centres:
    """Seed each start by k-means++, weighting points by squared distance to the nearest centre."""
    centres = defaultdict(list)
    weighted = points.selectExpr(
        "*", f"explode(sequence(1, {n_starts})) AS start", "1D AS cost"
    )
    for centre_index in range(k):
        # Weighted sampling: take the minimum of exponential draws, each divided by its weight.
        uniform = (
            F.shiftrightunsigned(F.xxhash64("start", F.lit(centre_index), "point"), 11)
            + 1
        ) / 2**53
        sampled_point = F.min(F.struct(-F.log(uniform) / F.col("cost"), "point"))[
            "point"
        ]
        samples = (
            weighted.filter("cost > 0").groupBy("start").agg(sampled_point).collect()
        )
        if not samples:
            break
        for start, point in samples:
            centres[start].append(point)
        weighted = _assign_clusters(points, centres)
    return dict(centres)


def _run_lloyd_iteration(
    points: DataFrame, centres: Centres
) -> tuple[Centres, dict[int, float]]:
    """Run one Lloyd iteration; return the new centres and each start's cost before the update."""
    n_dims = len(next(iter(centres.values()))[0])
    mean = F.array(
        *(
            deterministic_sum(F.expr(f"point[{axis}]")) / F.count("*")
            for axis in range(n_dims)
        )
    )
    cluster_stats = (
        _assign_clusters(points, centres)
        .groupBy("start", "centre")
        .agg(
            mean.alias("mean"),
            deterministic_sum(F.col("cost")).alias("cost"),
            F.max(F.struct("cost", "point")).alias("farthest"),
        )
    )
    clusters_by_start = defaultdict(dict)
    for cluster in sorted(cluster_stats.collect()):
        clusters_by_start[cluster.start][cluster.centre] = cluster

    new_centres, costs = {}, {}
    for start, clusters in clusters_by_start.items():
        # Reinitialize empty clusters at the point farthest from its assigned centre.
        farthest_point = max(cluster.farthest for cluster in clusters.values()).point
        new_centres[start] = [
            clusters[i].mean if i in clusters else farthest_point
            for i in range(len(centres[start]))
        ]
        costs[start] = sum(cluster.cost for cluster in clusters.values())
    return new_centres, costs
