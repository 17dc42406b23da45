"""Aggregate key/value rows into map columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_to_map(
    pairs: DataFrame, group_by: Sequence[str] = (), output_column: str = "settings"
) -> DataFrame:
    """Aggregate (``id``, ``key``, ``value``) rows into one map per group, sorted by key.

    For duplicate keys, the value with the highest ``id`` is kept, even if it is null. Keys are deduplicated first,
    so each map is built from one row per key regardless of the group's size.
    """
    entries = pairs.groupBy(*group_by, "key").agg(
        F.max_by("value", "id").alias("value")
    )
    return entries.groupBy(*group_by).agg(
        F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("key", "value")))
        ).alias(output_column)
    )
