"""K-means clustering that needs few passes and is deterministic regardless of partitioning or row order.

Initialization follows k-means|| (Bahmani et al. 2012). A few passes over all points sample candidates in proportion
to their squared distance from earlier candidates, so even very small clusters are represented. Each candidate is
weighted by the number of points nearest to it. The best clustering of the candidates gives the initial centroids,
which are then refined in Spark.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from throngmeter.functions.columns import optimization_barrier
from throngmeter.schemas import DOUBLE
from throngmeter.sources.literals import literal_array
from throngmeter.sources.scratch import materialize

INIT_STEPS = 5
CANDIDATES_PER_CLUSTER = 4
NUM_RESTARTS = 20
MAX_ITERATIONS = 100
# Stop iterating when at most this fraction of the points would change cluster.
CONVERGENCE_TOLERANCE = 0.002


def _cluster_candidates(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ once on distinct, weighted points and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        member_weights = (
            np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)].T
            * weights
        )
        if not member_weights.any(axis=1).all():
            break
        prev_centroids, centroids = (
            centroids,
            member_weights / member_weights.sum(axis=1, keepdims=True) @ points,
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids


def _nearest_candidate(candidates: list[list[float]]) -> Column:
    """Like :func:`_nearest_centroid`, but loop over an array to support more candidates than codegen can inline."""
    point = F.col("point")

    def distance_struct(candidate: Column, index: Column) -> Column:
        squared_distance = sum(
            F.pow(point[axis] - candidate[axis], 2)
            for axis in range(len(candidates[0]))
        )
        return F.struct(squared_distance.alias("square"), index.alias("cluster"))

    return F.array_min(
        F.transform(literal_array(candidates, ArrayType(DOUBLE)), distance_struct)
    )


def _initial_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    """Choose ``k`` initial centroids, or one per distinct point if there are fewer than ``k``."""
    point_counts, candidates = materialize(points.groupBy("point").count()), []
    for step in range(INIT_STEPS):
        sampling_weight = F.col("count") * (
            _nearest_candidate(candidates).square if candidates else 1
        )
        # Weighted sampling with hash-based exponential keys needs no global sum, so it is independent of row order.
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(step), "point"), 12)
            + 0.5
        ) / 2**52
        eligible = point_counts.withColumn(
            "odds", optimization_barrier(sampling_weight)
        ).filter(F.col("odds") > 0)
        ranked = eligible.select(
            (-F.log(uniform) / F.col("odds")).alias("wait"), "point"
        ).orderBy("wait", "point")
        candidates += [
            row.point for row in ranked.limit(CANDIDATES_PER_CLUSTER * k).collect()
        ]
        if not candidates:
            return np.empty((0, 0))
    cluster_sizes = dict(
        point_counts.groupBy(_nearest_candidate(candidates).cluster)
        .agg(F.sum("count"))
        .collect()
    )
    coords = np.array(candidates)
    weights = np.array([float(cluster_sizes.get(i, 0)) for i in range(len(candidates))])
    rng = np.random.default_rng(seed)
    return min(
        (_cluster_candidates(coords, weights, k, rng) for _ in range(NUM_RESTARTS)),
        key=lambda run: run[0],
    )[1]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared distance (``square``) and index (``cluster``)."""

    def distance_struct(cluster: int, centroid: list[float]) -> Column:
        squared_distance = " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        return F.expr(f"struct({squared_distance} AS square, {cluster} AS cluster)")

    return F.array_min(
        F.array(*itertools.starmap(distance_struct, enumerate(centroids.tolist())))
    )


def k_means(
    points: DataFrame, k: int, seed: int = 0, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Cluster rows by ``point`` (an array of doubles) and add a zero-based ``cluster`` column.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``. The ``converged``
    column indicates whether they converged within ``max_passes``. ``points`` is read several times, so materialize
    it first.
    """
    centroids = prev_centroids = _initial_centroids(points, k, seed)
    if not len(centroids):
        return points.withColumns({"cluster": F.lit(0), "converged": F.lit(True)})
    all_nonempty = converged = False
    for _ in range(max_passes):
        assignments = points.withColumns(
            {
                "now": _nearest_centroid(centroids),
                "before": _nearest_centroid(prev_centroids),
            }
        )
        cluster_stats = assignments.groupBy(F.col("now.cluster").alias("cluster")).agg(
            F.count("*").alias("size"),
            F.count_if(F.col("now.cluster") != F.col("before.cluster")).alias("moved"),
            F.array(
                *(F.avg(F.col("point")[axis]) for axis in range(centroids.shape[1]))
            ).alias("mean"),
            F.max(F.struct("now.square", "point")).alias("farthest"),
        )
        rows = cluster_stats.collect()
        # Centroids are the means of the previous assignment, so "moved" counts points closer to another cluster's mean.
        if converged := all_nonempty and sum(
            row.moved for row in rows
        ) <= CONVERGENCE_TOLERANCE * sum(row.size for row in rows):
            break
        means, farthest_point = {row.cluster: row.mean for row in rows}, max(
            row.farthest for row in rows
        ).point
        all_nonempty = len(means) == len(centroids)
        prev_centroids, centroids = centroids, np.array(
            [means.get(cluster, farthest_point) for cluster in range(len(centroids))]
        )
    clustered = points.withColumn(
        "cluster", optimization_barrier(_nearest_centroid(prev_centroids)["cluster"])
    )
    return clustered.withColumn("converged", F.lit(converged))
