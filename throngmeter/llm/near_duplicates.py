"""Group near-duplicate documents using MinHash LSH, sequential Bayesian pruning and exact Jaccard verification.

No step enumerates all pairs in a bucket or holds a whole bucket in memory, and bucket sizes are not capped:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes that share buckets are grouped into *cells*, and each cell is hash-partitioned into *blocks* of bounded size.
3. A *tile* is one block, or two whose cells share a bucket. A task prunes a tile's candidates using only signatures.
   Texts are then joined to the remaining candidates, which are verified to produce a spanning forest per tile.
4. Multi-block cells are first compared in a linear number of tiles, which connects large groups of duplicates. A
   second pass covers their other tiles, skipping those that would compare a component with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.llm.batches import make_text_udf
from throngmeter.llm.components import connected_components
from throngmeter.llm.corpus import (
    keyed_texts,
    semi_join_documents,
    read_corpus_table,
    anti_join_documents,
)
from throngmeter.llm.joins import broadcast_or_salted_join, broadcast_if_small
from throngmeter.llm.minhash import SKETCH_TYPE, Similarity
from throngmeter.sources.scratch import materialize

#: A block holds about ``block_nodes`` nodes, and fewer if their texts would exceed this many bytes.
BLOCK_BYTES = 2 << 20


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray]]:
    """Yield ``(offset, rows)`` for each tile, where ``offset`` is its start in the flattened batch."""
    tile_rows, offset = batch["seats"].flatten(), 0
    for size in batch["seats"].value_lengths().to_pylist():
        yield offset, tile_rows.slice(offset, size)
        offset += size


def _find_candidate_pairs(
    similarity: Similarity, tile_rows: pa.StructArray
) -> tuple[np.ndarray, np.ndarray]:
    return similarity.likely_pairs(
        tile_rows.field("signature"), tile_rows.field("side").to_numpy()
    )


def _find_spanning_edges(
    tile_rows: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, root)`` edges that span the connected components within each tile."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidate_indices = np.concatenate(
                [
                    offset + np.union1d(*_find_candidate_pairs(similarity, tile))
                    for offset, tile in _iter_tiles(batch)
                ]
            )
            tiles = batch["tile"].take(
                batch["seats"].value_parent_indices().take(candidate_indices)
            )
            yield pa.RecordBatch.from_struct_array(
                batch["seats"].flatten().take(candidate_indices)
            ).add_column(0, "tile", tiles)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [
                similarity.linked_groups(
                    tile.field("text"),
                    tile.field("node").to_numpy(),
                    *_find_candidate_pairs(similarity, tile),
                )
                for _, tile in _iter_tiles(batch)
            ]
            yield pa.record_batch(
                {
                    "node": batch["seats"].flatten().field("node"),
                    "root": np.concatenate(roots),
                }
            )

    def group_by_tile(df: DataFrame) -> DataFrame:
        return df.groupBy("tile").agg(
            F.collect_list(F.struct(*df.drop("tile").columns)).alias("seats")
        )

    candidates = group_by_tile(tile_rows).mapInArrow(
        prune, tile_rows.schema.toNullable()
    )
    return group_by_tile(candidates.join(texts, "node")).mapInArrow(
        verify, "node bigint, root bigint"
    )


def _assign_cells(memberships: DataFrame) -> DataFrame:
    """Assign each node a ``cell``: the largest bucket containing the node or any node it shares a bucket with."""
    max_by_node = memberships.groupBy("node").agg(
        F.max(F.struct("size", "bucket")).alias("largest")
    )
    max_by_bucket = materialize(
        memberships.join(max_by_node, "node")
        .groupBy("bucket")
        .agg(F.max("largest").alias("largest"))
    )
    return (
        broadcast_or_salted_join(memberships, max_by_bucket, ["bucket"], "node")
        .groupBy("node")
        .agg(F.max("largest")["bucket"].alias("cell"))
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Add each node's ``block`` and the number of ``blocks`` in its cell."""
    block_counts = materialize(
        nodes.groupBy("cell").agg(F.ceil(F.sum("weight")).alias("blocks"))
    )
    return broadcast_or_salted_join(nodes, block_counts, ["cell"], "node").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks"))
    )


def _find_cell_pairs(node_blocks: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return cell pairs (``one``, ``other``) that share a bucket, with one row per ``block`` of the larger cell.

    Self-pairs are included.
    """
    cell = F.struct("blocks", "cell", "connected").alias("one")
    bucket_cells = (
        memberships.join(node_blocks, "node").select("bucket", cell).distinct()
    )
    pairs = (
        bucket_cells.join(bucket_cells.toDF("bucket", "other"), "bucket")
        .filter("one >= other")
        .select("one", "other")
    )
    return pairs.distinct().withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("one.blocks") - 1))
    )


def _initial_block_pairs() -> Column:
    """Pair a block with itself and its binary-tree parent within a cell, or with a single block of another cell."""
    block = F.col("block")
    same_cell_blocks = F.array_distinct(F.array(block, F.shiftright(block, 1)))
    return F.when(F.col("one") == F.col("other"), same_cell_blocks).otherwise(
        F.array(block % F.col("other.blocks"))
    )


def _all_block_pairs() -> Column:
    """Generate every block pair once, skipping pairs within a cell that is already connected."""
    other_cell_blocks = F.sequence(F.lit(0), F.col("other.blocks") - 1)
    return F.when(F.col("one") != F.col("other"), other_cell_blocks).when(
        ~F.col("one.connected"), F.sequence(F.lit(0), "block")
    )


def _assign_tiles(
    node_blocks: DataFrame, memberships: DataFrame, paired_blocks: Column
) -> DataFrame:
    """Return one row per ``tile`` and ``node``, with the node's ``side`` and ``signature``."""
    left_block = F.struct(F.col("one.cell").alias("cell"), "block")
    right_block = F.struct(
        F.col("other.cell").alias("cell"), F.col("partner").alias("block")
    )
    tile_blocks = (
        _find_cell_pairs(node_blocks, memberships)
        .repartition("one", "other", "block")
        .withColumn("partner", F.explode(paired_blocks))
        .select(F.array_distinct(F.array(left_block, right_block)).alias("tile"))
        .select("tile", F.posexplode("tile").alias("side", "place"))
        .select("tile", "side", "place.*")
    )
    return tile_blocks.join(node_blocks, ["cell", "block"]).select(
        "tile", "side", "node", "signature"
    )


def _find_unresolved_nodes(
    multi_block_nodes: DataFrame, memberships: DataFrame, roots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ``multi_block_nodes`` that share a bucket across components, and their memberships in such buckets."""
    labelled = multi_block_nodes.join(
        broadcast_if_small(roots), "node", "left"
    ).withColumn("root", F.coalesce("root", "node"))
    bucket_roots = materialize(
        memberships.join(labelled, "node").select("bucket", "node", "root")
    )
    mixed_buckets = (
        bucket_roots.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    memberships = broadcast_or_salted_join(
        bucket_roots, materialize(mixed_buckets), ["bucket"], "node"
    ).select("bucket", "node")
    unresolved = labelled.join(memberships, "node", "left_semi").select(
        "node", "signature", "weight", "cell", "root"
    )
    return materialize(unresolved), memberships


def _isolate_large_components(nodes: DataFrame) -> DataFrame:
    """Move each component larger than one block into its own cell, flagged as ``connected``."""
    large_components = (
        nodes.groupBy("root")
        .agg((F.sum("weight") > 1).alias("connected"))
        .filter("connected")
    )
    flagged = broadcast_or_salted_join(
        nodes, materialize(large_components), ["root"], "node", "left"
    ).fillna({"connected": False})
    cell_id = F.when(F.col("connected"), F.col("root")).otherwise(F.col("cell"))
    return flagged.withColumn("cell", F.struct("connected", cell_id.alias("name")))


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a node with a smaller id."""
    bands = nodes.select("node", F.posexplode("signature")).select(
        "node", F.xxhash64("pos", "col").alias("bucket")
    )
    shared_buckets = materialize(
        bands.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    memberships = materialize(
        broadcast_or_salted_join(bands, shared_buckets, ["bucket"], "node")
    )
    node_cells = nodes.join(_assign_cells(memberships), "node").select(
        "node", "key", "signature", "weight", "cell"
    )
    candidates = materialize(node_cells).withColumn("connected", F.lit(False))
    candidate_keys = broadcast_if_small(materialize(candidates.select("key", "node")))
    texts = materialize(
        keyed_texts(docs).join(candidate_keys, "key").select("node", "text").distinct()
    )

    node_blocks = _assign_blocks(candidates)
    roots = connected_components(
        _find_spanning_edges(
            _assign_tiles(node_blocks, memberships, _initial_block_pairs()),
            texts,
            similarity,
        )
    )
    multi_block_nodes = node_blocks.filter("blocks > 1")
    if multi_block_nodes.isEmpty():
        return roots
    unresolved, memberships = _find_unresolved_nodes(
        multi_block_nodes, memberships, roots
    )
    tile_rows = _assign_tiles(
        _assign_blocks(_isolate_large_components(unresolved)),
        memberships,
        _all_block_pairs(),
    )
    return connected_components(
        roots.unionByName(_find_spanning_edges(tile_rows, texts, similarity))
    )


def _assign_representatives(
    docs: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Return each row's ``key`` and ``n_shingles``, with the smallest key in its component as ``leader``."""
    sketch = make_text_udf(similarity.sketch, SKETCH_TYPE)(F.col("text"))
    weight = F.least(
        F.greatest(F.octet_length("text") / BLOCK_BYTES, F.lit(1 / block_nodes)),
        F.lit(1.0),
    )
    sketched = keyed_texts(docs).select(
        "key", weight.alias("weight"), sketch.alias("sketch")
    )
    sketches = materialize(sketched.select("key", "weight", "sketch.*"))
    by_shingle_set = sketches.filter("n_shingles > 0").groupBy("set_id", "signature")
    deduplicated = by_shingle_set.agg(
        F.min("key").alias("key"),
        F.max("weight").alias("weight"),
        F.count("*").alias("copies"),
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )

    roots = _find_component_roots(docs, nodes, similarity)
    components = materialize(
        roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    )
    duplicate_nodes = (
        nodes.join(broadcast_if_small(components), "node", "left")
        .filter(F.col("root").isNotNull() | (F.col("copies") > 1))
        .select("set_id", "key", F.coalesce("root", "node").alias("root"))
    )
    representatives = materialize(
        duplicate_nodes.groupBy("root").agg(F.min("key").alias("leader"))
    )
    representative_by_set = materialize(
        broadcast_or_salted_join(
            duplicate_nodes, representatives, ["root"], "key"
        ).select("set_id", "leader")
    )
    assignments = broadcast_or_salted_join(
        sketches.select("key", "set_id", "n_shingles"),
        representative_by_set,
        ["set_id"],
        "key",
        "left",
    )
    return assignments.select(
        "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
    )


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-5,
    block_nodes: int = 400,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag marking the representative.

    Two documents match if their shingle sets have a Jaccard similarity of at least ``threshold``. Each connected
    component is identified by its smallest ``doc_id``, with nulls first. There are no false positives; see
    :class:`Similarity` for the false negative rate. ``block_nodes`` controls task size and never affects the result.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms one shingle, and a text with no words matches nothing. Duplicate input rows produce identical output rows.
    """
    assignments = _assign_representatives(
        docs, Similarity(threshold, shingle_words, miss_probability), block_nodes
    )
    is_representative = F.col("key") == F.col("leader")
    return assignments.select(
        "key.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-5,
    block_nodes: int = 400,
) -> DataFrame:
    """Keep one row of ``docs`` per group from :func:`near_duplicate_groups`, even if that row has exact duplicates."""
    assignments = _assign_representatives(
        docs, Similarity(threshold, shingle_words, miss_probability), block_nodes
    )
    key_counts = assignments.groupBy(
        "key", (F.col("key") == F.col("leader")).alias("kept")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = anti_join_documents(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.filter("kept")
    if repeated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(docs, repeated_representatives).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents at a Jaccard threshold of 0.85 on five-word shingles, and flag each group's representative."""
    return near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), threshold=0.85
    )
