"""Maximum inner product search using one vantage-point tree per shard (Yianilos 1993).

The inner product is not a metric, so each vector in a shard is augmented with one component that equalizes their norms.
Queries are scaled to the same norm, with a zero in the extra component (Bachrach et al. 2014). The nearest neighbours
on the resulting sphere have the largest inner products, and the triangle inequality holds.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not cause skew. The
trees are built once and materialized; each task searches one shard for one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.llm.batches import to_list_array
from throngmeter.llm.corpus import read_corpus_table
from throngmeter.sources.scratch import materialize

#: Allowed rounding error in a distance, as a fraction of the sphere's radius. Pruning bounds are widened by this amount.
TOLERANCE = 1e-6
#: Number of queries from a block that are batched into one tree traversal.
QUERIES_PER_TRAVERSAL = 2048
INDEX_SCHEMA = "shard bigint, ids array<bigint>, vectors array<double>, vantages array<bigint>, splits array<double>"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("embedding")
    )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Assign distinct valid vectors to partitions of about ``target_size`` components. Also return the partition count."""
    valid_df = _filter_valid_vectors(vectors)
    total_size = valid_df.agg(F.count("*") * F.max(F.size("embedding"))).first()[0]
    num_partitions = max(1, math.ceil((total_size or 0) / target_size))
    return (
        valid_df.distinct().withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
        ),
        num_partitions,
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, right-padding shorter vectors with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_tree(shard: pa.Table, leaf_size: int) -> pa.Table:
    """Build a shard's tree, in which each node is a contiguous row range whose first half is closer to its vantage point.

    Nodes use binary heap indexing. ``splits`` holds the distance threshold between each node's two halves.
    """
    shard = shard.sort_by("vec_id")
    vectors = _to_padded_matrix(shard["embedding"].combine_chunks())
    squared_norms = np.square(vectors).sum(axis=1)
    points = np.column_stack(
        [vectors, np.sqrt(squared_norms.max() - squared_norms)]
    ) / math.sqrt(squared_norms.max())
    num_internal_nodes = (
        1 << max(0, math.ceil(math.log2(len(points) / leaf_size)))
    ) - 1
    order = np.arange(len(points))
    node_ranges = [(0, len(points))]
    vantages = np.zeros(num_internal_nodes, np.int64)
    splits = np.zeros(num_internal_nodes)
    for node in range(num_internal_nodes):
        low, high = node_ranges[node]
        rows, middle = order[low:high], (low + high) // 2
        # A vantage point far from the centroid gives the widest spread of distances.
        vantages[node] = rows[np.argmin(points[rows] @ points[rows].mean(axis=0))]
        distances = np.linalg.norm(points[rows] - points[vantages[node]], axis=1)
        distance_order = np.argsort(distances, kind="stable")
        order[low:high], splits[node] = (
            rows[distance_order],
            distances[distance_order[middle - low]],
        )
        node_ranges += [(low, middle), (middle, high)]
    arrays = {
        "ids": shard["vec_id"].to_numpy()[order],
        "vectors": vectors[order].ravel(),
        "vantages": np.argsort(order)[vantages],
        "splits": splits,
    }
    return pa.table(
        {"shard": shard["shard"][:1]}
        | {name: to_list_array(data, [len(data)]) for name, data in arrays.items()}
    )


class _TreeSearch:
    """Top-k search of one vantage-point tree for a batch of queries."""

    def __init__(
        self,
        tree: dict[str, np.ndarray],
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        match_own_id: bool,
    ):
        self.ids = tree["ids"]
        self.vantages = tree["vantages"]
        self.splits = tree["splits"]
        self.vectors = tree["vectors"].reshape(len(self.ids), -1)
        dim = self.vectors.shape[1]
        self.query_ids = query_ids
        self.k = k
        self.own = match_own_id
        self.scale = (
            np.linalg.norm(queries, axis=1) * np.linalg.norm(self.vectors, axis=1).max()
        )
        self.queries = np.pad(queries, ((0, 0), (0, max(0, dim - queries.shape[1]))))[
            :, :dim
        ]
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.zeros((len(queries), k), np.int64)

    def run(self, factor: float) -> pa.RecordBatch:
        """Scan the leaf each query falls in to get an initial bound, then search the branches that cannot be pruned."""
        query_indices = np.arange(len(self.queries))
        for pruning_factor in (None, factor):
            self._descend(
                0,
                0,
                len(self.ids),
                query_indices,
                np.ones(len(query_indices), bool),
                pruning_factor,
            )
        rows, ranks = np.nonzero(self.scores > -np.inf)
        columns = [
            self.query_ids[rows],
            self.found[rows, ranks],
            self.scores[rows, ranks],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _distance(self, active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * scores / self.scale[active], 0))

    def _descend(
        self,
        node: int,
        low: int,
        high: int,
        active: np.ndarray,
        in_node: np.ndarray,
        factor: float | None,
    ):
        if not len(active):
            return
        if node >= len(self.splits):
            self._scan(low, high, active if factor is None else active[~in_node])
            return
        scores = self.queries[active] @ self.vectors[self.vantages[node]]
        margin = self._distance(active, scores) - self.splits[node]
        middle = (low + high) // 2
        for child, child_range, inside in (
            (1, (low, middle), margin < 0),
            (2, (middle, high), margin >= 0),
        ):
            visit_mask = inside
            if factor is not None:
                visit_mask = inside | (
                    factor * (np.abs(margin) - TOLERANCE)
                    <= self._distance(active, self.scores[active, -1])
                )
            self._descend(
                2 * node + child,
                *child_range,
                active[visit_mask],
                (in_node & inside)[visit_mask],
                factor,
            )

    def _scan(self, low: int, high: int, active: np.ndarray) -> None:
        approx_scores = self.queries[active] @ self.vectors[low:high].T
        if not self.own:
            approx_scores[self.query_ids[active, None] == self.ids[low:high]] = -np.inf
        threshold = np.partition(
            np.hstack([approx_scores, self.scores[active]]), -self.k, axis=1
        )[:, -self.k]
        rows, columns = np.nonzero(
            approx_scores > (threshold - TOLERANCE**2 * self.scale[active])[:, None]
        )
        queries, candidates = active[rows], low + columns
        # Sum in component order so that identical vectors get exactly the same score regardless of their position.
        exact_scores = np.zeros(len(queries))
        for query_values, vector_values in zip(self.queries.T, self.vectors.T):
            exact_scores += query_values[queries] * vector_values[candidates]
        updated_queries = np.unique(queries)
        query_indices = np.concatenate([np.repeat(updated_queries, self.k), queries])
        scores = np.concatenate([self.scores[updated_queries].ravel(), exact_scores])
        ids = np.concatenate(
            [self.found[updated_queries].ravel(), self.ids[candidates]]
        )
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated_queries], self.found[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )


def build_index(
    vectors: DataFrame, shard_values: int = 1 << 20, leaf_size: int = 128
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``, with one tree of about ``shard_values`` components per row.

    Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or non-finite component.
    Rows are deduplicated, and shorter vectors are zero-padded.
    """
    if leaf_size < 2:
        raise ValueError("a leaf holds two vectors at least")
    partitioned, num_shards = _partition_vectors(vectors, "shard", shard_values)
    # Each tree is a single large row, so aim for about one per task and output file.
    shards = partitioned.repartition(num_shards, "shard").groupBy("shard")
    return materialize(
        shards.applyInArrow(lambda shard: _build_tree(shard, leaf_size), INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    factor: float = 1.0,
    match_own_id: bool = False,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` by inner product: ``query_id``, ``rank`` (1-based), ``vec_id`` and the exact ``score``.

    A branch is pruned when ``factor`` times the minimum distance to it exceeds the current ``k``-th best distance.
    A factor of 1 gives an exact search. Larger factors trade recall for speed and only suit vectors with similar norms:
    one high-norm vector makes all distances in its shard nearly equal, so even 1.25 prunes most true neighbours there.

    Ties are broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns all of them. ``queries``
    has the same schema and validation rules as the input to :func:`build_index`.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor are 1 at least")
    partitioned, num_blocks = _partition_vectors(queries, "block", block_values)
    blocks = partitioned.groupBy("block").agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )
    max_shard_id = index.agg(F.max("shard")).first()[0] or 0

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                tree = {
                    name: batch[name][row].values.to_numpy()
                    for name in ("ids", "vectors", "vantages", "splits")
                }
                block = batch["queries"][row].values
                for start in range(0, len(block), QUERIES_PER_TRAVERSAL):
                    ids, vectors = block.slice(start, QUERIES_PER_TRAVERSAL).flatten()
                    yield _TreeSearch(
                        tree,
                        ids.to_numpy(),
                        _to_padded_matrix(vectors),
                        k,
                        match_own_id,
                    ).run(factor)

    def replicate_rows(df: DataFrame, partition_col: str, max_id: int) -> DataFrame:
        return df.withColumn(
            partition_col, F.explode(F.sequence(F.lit(0), F.lit(max_id).cast("bigint")))
        )

    trees = replicate_rows(index, "block", num_blocks - 1).hint("merge")
    shard_block_pairs = trees.join(
        replicate_rows(blocks, "shard", max_shard_id), ["shard", "block"]
    )
    candidates = shard_block_pairs.mapInArrow(
        search_batches, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 matches by inner product across all embeddings, using every twentieth ``vec_id`` as a query."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0)
    )
