"""Size-based broadcast and partitioning decisions.

These rely on Spark's size estimates, which are accurate for files and tend to be too high for derived DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Source bytes per task. In a hash table or a sort, samples take about 20 times their size in Parquet.
MIN_TASK_BYTES, MAX_TASK_BYTES = 1 << 20, 8 << 20
MAX_TASKS = 100_000


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(df: DataFrame) -> int | None:
    """Return the total size of the files and other sources of ``df``, or None if any size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return total if total < 2**63 - 1 else None


def is_broadcastable(df: DataFrame, num_parts: int = 1) -> bool:
    """Whether ``rows``, or each of so many ``parts`` of them, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession) * num_parts


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Return a large input unchanged.

    A small Parquet file has too few row groups to be read by more than a task or two.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if not df.isStreaming and is_broadcastable(df, cores)
        else df
    )


def spread(df: DataFrame, keys: Sequence[str], in_ranges: bool = False) -> DataFrame:
    """Repartition ``df`` by ``keys``, scaling the partition count with the size of its source files.

    A later aggregation, window or join on these keys needs no extra shuffle, and memory per task stays constant as
    the input grows. If the source size is unknown, Spark picks the partition count. ``in_ranges`` enables range
    partitioning, which costs an extra pass over ``df`` to find the bounds.
    """
    repartition = df.repartitionByRange if in_ranges else df.repartition
    size_bytes = source_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size_bytes is None:
        return repartition(*keys)
    num_partitions = max(
        1,
        min(cores, size_bytes // MIN_TASK_BYTES),
        math.ceil(size_bytes / MAX_TASK_BYTES),
    )
    return repartition(min(num_partitions, MAX_TASKS), *keys)
