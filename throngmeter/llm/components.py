"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from throngmeter.llm.joins import broadcast_or_salted_join
from throngmeter.operators.sizes import source_bytes
from throngmeter.sources.scratch import materialize

TASK_BYTES = 8 << 20


def _written(df: DataFrame) -> DataFrame:
    """Materialize with one task per ``TASK_BYTES`` of input. Session partitioning targets the corpus, not its edges."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = source_bytes(df)
    return materialize(df.coalesce(max(parallelism, input_bytes // TASK_BYTES)))


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and duplicates, and flag changed edges."""
    grouped = edges.filter(src != dst).groupBy(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return grouped.agg(F.bool_or(changed).alias("moved"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each non-root ``node`` to ``root``, the smallest node in its component.

    A node's parent is its smallest neighbor. Each iteration advances the parent edge to the grandparent (pointer
    jumping) and reassigns the node's other edges to its parent. Path lengths halve, the edge count never grows, and
    no iteration collects a node's adjacency list.
    """
    node, root = F.col("node"), F.col("root")
    edges = materialize(_orient_edges(edges, node, root, F.lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = _written(edges.groupBy("node").agg(F.min("root").alias("parent")))
        with_parent = broadcast_or_salted_join(edges, parents, ["node"], "root")
        with_next = broadcast_or_salted_join(
            with_parent, parents.toDF("root", "next"), ["root"], "node", "left"
        )
        is_parent_edge = root == F.col("parent")
        src = F.when(is_parent_edge, node).otherwise(F.col("parent"))
        changed = ~is_parent_edge | F.col("next").isNotNull()
        edges = _written(
            _orient_edges(with_next, src, F.coalesce("next", "root"), changed)
        )
    return edges.select("node", "root")
