"""Exact k-nearest-neighbour search for low-dimensional points, without an all-pairs comparison.

A k-d tree partitions the space into cells with roughly equal point counts. Each query point uses its own cell to
find a radius guaranteed to contain its neighbours, and is routed only to the cells within that radius. Each cell
is indexed by another k-d tree, so a task compares each query with only a few small leaves.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.ranking import top_k_per_group
from throngmeter.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TARGET_POINTS_PER_CELL = 100_000
MAX_CELLS = 16_384
SAMPLES_PER_CELL = 32
LEAF_SIZE = 64
QUERY_BATCH_SIZE = 8192


@dataclass(frozen=True)
class KDTreePartitioner:
    """A k-d tree with median splits. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, min_cell_size: int
    ) -> tuple[KDTreePartitioner, list[np.ndarray]]:
        """Split ``points`` into cells of at least ``min_cell_size``; return the tree and each cell's point indices."""
        axes = [0]
        thresholds = [0.0]
        level = [np.arange(len(points))]
        while len(level[0]) >= 2 * min_cell_size:
            next_level = []
            for indices in level:
                axis = points[indices].var(axis=0).argmax()
                middle = len(indices) // 2
                indices = indices[np.argpartition(points[indices, axis], middle)]
                axes.append(axis)
                thresholds.append(points[indices[middle], axis])
                next_level += [indices[:middle], indices[middle:]]
            level = next_level
        return cls(np.array(axes), np.array(thresholds)), level

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (
                points[rows, self.axes[nodes]] >= self.thresholds[nodes]
            )
        return nodes - len(self.axes)

    def reached(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cell IDs for every cell within each point's radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        gaps = np.zeros_like(points)
        for _ in range(len(self.axes).bit_length() - 1):
            axes = self.axes[nodes]
            offsets = points[rows, axes] - self.thresholds[nodes]
            near_nodes = 2 * nodes + (offsets >= 0)
            far_gaps = gaps.copy()
            far_gaps[np.arange(len(rows)), axes] = offsets
            crosses_split = np.linalg.norm(far_gaps, axis=1) <= radii[rows]
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_nodes, near_nodes[crosses_split] ^ 1])
            gaps = np.concatenate([gaps, far_gaps[crosses_split]])
        return rows, nodes - len(self.axes)


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy().reshape(len(values), -1)


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum((left[:, [axis]] - right[:, axis]) ** 2 for axis in range(left.shape[1]))
    )


def _route_queries(
    cell_table: pa.Table, partitioner: KDTreePartitioner, k: int
) -> pa.Table:
    """Route each distinct point in a cell to every cell that may contain one of its ``k`` nearest points."""
    points = _to_matrix(cell_table["point"])
    radii = np.full(len(points), np.inf)
    for leaf in KDTreePartitioner.fit(points, max(LEAF_SIZE, k))[1]:
        if len(leaf) >= k:
            # Pad the radius so that floating-point error cannot exclude a neighbour exactly on the boundary.
            radii[leaf] = np.sort(
                _pairwise_distances(points[leaf], points[leaf]), axis=1
            )[:, k - 1] * (1 + 1e-9)
    query_idx = np.flatnonzero(cell_table["rank"].to_numpy() == 1)
    rows, cell_ids = partitioner.reached(points[query_idx], radii[query_idx])
    return pa.table(
        {
            "cell": cell_ids,
            "point": cell_table["point"].take(query_idx[rows]),
            "radius": radii[query_idx[rows]],
        }
    )


def _may_be_within_radius(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return a mask of the queries that may have one of ``points`` within their radius.

    Computing distances with a matrix product is fast but needs a tolerance for rounding error.
    """
    queries = queries - points[0]
    points = points - points[0]
    query_sq_norms = (queries**2).sum(axis=1)
    point_sq_norms = (points**2).sum(axis=1)
    min_sq_distances = query_sq_norms + (point_sq_norms - 2 * queries @ points.T).min(
        axis=1
    )
    return min_sq_distances <= radii**2 + 1e-12 * (
        query_sq_norms + point_sq_norms.max()
    )


def _iter_leaf_queries(
    tree: KDTreePartitioner, queries: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield leaf IDs with the indices of the queries in range, processing nearby queries in bounded batches."""
    for batch in np.array_split(
        np.argsort(tree.home(queries)), math.ceil(len(queries) / QUERY_BATCH_SIZE)
    ):
        rows, leaf_ids = tree.reached(queries[batch], radii[batch])
        by_leaf = np.argsort(leaf_ids)
        unique_leaf_ids, starts = np.unique(leaf_ids[by_leaf], return_index=True)
        yield from zip(
            unique_leaf_ids, np.split(batch[rows[by_leaf]], starts[1:]), strict=True
        )


def _search_cell(query_table: pa.Table, cell_table: pa.Table, k: int) -> pa.Table:
    """Find the ``k`` nearest points in a cell for each query, limited to the query's radius."""
    best_distances = np.full((len(query_table), k), np.inf)
    best_idx = np.zeros((len(query_table), k), dtype=np.int64)
    radii = query_table["radius"].to_numpy().copy()
    if len(query_table) and len(cell_table):
        queries = _to_matrix(query_table["point"])
        points = _to_matrix(cell_table["point"])
        tree, leaves = KDTreePartitioner.fit(points, LEAF_SIZE)
        for leaf_id, query_idx in _iter_leaf_queries(tree, queries, radii):
            point_idx = leaves[leaf_id]
            query_idx = query_idx[
                _may_be_within_radius(
                    queries[query_idx], radii[query_idx], points[point_idx]
                )
            ]
            distances = np.hstack(
                [
                    best_distances[query_idx],
                    _pairwise_distances(queries[query_idx], points[point_idx]),
                ]
            )
            candidate_idx = np.hstack(
                [best_idx[query_idx], np.tile(point_idx, (len(query_idx), 1))]
            )
            top_k_idx = (
                np.arange(len(query_idx))[:, None],
                np.argpartition(distances, k - 1, axis=1)[:, :k],
            )
            best_distances[query_idx], best_idx[query_idx] = (
                distances[top_k_idx],
                candidate_idx[top_k_idx],
            )
            radii[query_idx] = np.minimum(
                radii[query_idx], best_distances[query_idx, -1]
            )
    rows, cols = np.nonzero(
        np.isfinite(best_distances) & (best_distances <= radii[:, None])
    )
    neighbours = cell_table["name"].take(best_idx[rows, cols])
    return pa.table(
        {
            "point": query_table["point"].take(rows),
            "distance": best_distances[rows, cols],
            "neighbour": neighbours,
        }
    )


def _build_partitioner(points: DataFrame) -> KDTreePartitioner:
    """Fit the global partitioner on a sample of at most ``MAX_CELLS * SAMPLES_PER_CELL`` points."""
    num_points = points.count()
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = SAMPLES_PER_CELL * min(
        MAX_CELLS,
        max(
            min(2 * num_partitions, num_points // 1000),
            num_points // TARGET_POINTS_PER_CELL,
        ),
    )
    sample = points.select("point").sample(
        min(1.0, 2 * sample_size / max(num_points, 1)), seed=0
    )
    rows = sample.orderBy(F.xxhash64("point")).limit(sample_size).collect()
    return KDTreePartitioner.fit(
        np.array([row.point for row in rows]), SAMPLES_PER_CELL
    )[0]


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each row, excluding the row itself.

    Each row must have a unique ``name`` and a ``point`` (an array of doubles). The result has ``name``, a one-based
    ``rank``, ``neighbour`` and the Euclidean ``distance``. ``points`` is read more than once, so materialize it
    first if it is expensive to compute.
    """
    # Duplicate points have the same neighbours, so query once per distinct point. Fetch k + 1 neighbours because
    # each row excludes itself; no result can need more than k + 1 copies of a point.
    search_k = k + 1
    indexed_points = materialize(top_k_per_group(points, ["point"], search_k, ["name"]))
    partitioner = _build_partitioner(indexed_points)

    @F.arrow_udf("bigint")
    def assign_cell(point: pa.Array) -> pa.Array:
        return pa.array(partitioner.home(_to_matrix(point)))

    def group_by_cell():
        return indexed_points.withColumn("cell", assign_cell("point")).groupBy("cell")

    queries = group_by_cell().applyInArrow(
        lambda cell_table: _route_queries(cell_table, partitioner, search_k),
        "cell bigint, point array<double>, radius double",
    )
    cogrouped = queries.groupBy("cell").cogroup(group_by_cell())
    candidates = cogrouped.applyInArrow(
        lambda query_table, cell_table: _search_cell(query_table, cell_table, search_k),
        "point array<double>, distance double, neighbour string",
    )
    nearest = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), 1, search_k
    )
    neighbours_by_point = materialize(
        candidates.groupBy("point").agg(nearest.alias("nearest"))
    )
    nearest_excluding_self = F.slice(
        F.filter("nearest", lambda entry: entry.neighbour != F.col("name")), 1, k
    )
    return (
        skew_aware_join(points, neighbours_by_point, ["point"], "name")
        .select("name", F.posexplode(nearest_excluding_self))
        .select(
            "name", (F.col("pos") + 1).alias("rank"), "col.neighbour", "col.distance"
        )
    )
