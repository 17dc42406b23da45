"""Skew detection: find groups that are too large for a single task.

This affects only how rows are partitioned, never the query results.
"""

from __future__ import annotations

import collections
import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from throngmeter.functions.columns import as_column
from throngmeter.operators.sizes import source_bytes

SLICES_PER_PARTITION = 4
TARGET_SLICE_BYTES = 48 << 20
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20
# Source bytes per row, used to set the sampling fraction. Rows of the samples table are smaller, which only oversamples.
ASSUMED_ROW_BYTES = 100


def group_hash(keys: Sequence[str]) -> Column:
    """Return a hash of the grouping keys. Without keys, all rows form one group."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def place(order: Sequence[Column | str]) -> Column:
    """Combine the ``order`` columns into a single struct sort key."""
    return F.struct(
        *(
            as_column(column).alias(f"order_{index}")
            for index, column in enumerate(order)
        )
    )


def _slice_count(df: DataFrame, size_bytes: int) -> int:
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        MAX_SLICES,
        max(SLICES_PER_PARTITION * partitions, size_bytes // TARGET_SLICE_BYTES),
    )


def find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str] = ()
) -> dict[int, list[str]]:
    """Find the boundaries that split each skewed group into slices of about a quarter of a shuffle partition.

    The result maps each :func:`group_hash` to JSON-encoded :func:`place` sort keys, all in ascending order, with at
    most ``MAX_SLICES`` boundaries. They are estimated from a random sample of bounded size. The sampling fraction
    is derived from the source file size, so one pass is enough unless there are far fewer rows than estimated.
    """
    size_bytes = source_bytes(df) or ASSUMED_ROW_BYTES * df.count()
    num_slices = _slice_count(df, size_bytes)
    target_count = num_slices * SAMPLES_PER_SLICE
    step = F.ceil(F.size("entries") / num_slices).cast("int")
    entry = F.struct(
        group_hash(keys).alias("group"), place(order).alias("place")
    ).alias("entry")

    def is_boundary(entry: Column, index: Column) -> Column:
        return (index % step == 0) & (
            F.get("entries", index - step)["group"] == entry["group"]
        )

    boundaries_col = F.transform(
        F.filter("entries", is_boundary),
        lambda x: F.struct(x["group"], F.to_json(x["place"])),
    )
    fraction = min(1.0, target_count * ASSUMED_ROW_BYTES / max(size_bytes, 1))
    while True:
        sampled = (
            df.sample(fraction, seed=0)
            .select(entry, F.rand(1).alias("lot"))
            .orderBy("lot")
            .limit(target_count)
        )
        entries = sampled.agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        sampled_count, boundary_rows = entries.select(
            F.size("entries"), boundaries_col
        ).first()
        if fraction == 1 or 2 * sampled_count >= target_count:
            break
        fraction = min(1.0, 4 * fraction * target_count / (sampled_count + 1))
    boundaries = collections.defaultdict(list)
    for group, boundary_json in boundary_rows:
        boundaries[group].append(boundary_json)
    return dict(boundaries)


class HotKeys:
    """The skewed groups for ``keys``, detected lazily and cached for reuse across joins."""

    def __init__(
        self, keys: Sequence[str], compute_slices: Callable[[], dict[int, int]]
    ):
        self.keys = list(keys)
        self._find = compute_slices

    @functools.cached_property
    def slices(self) -> dict[int, int]:
        """The number of tasks to split each skewed group across, keyed by :func:`group_hash`."""
        return self._find()

    @classmethod
    def probed(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys by sampling ``df``."""
        return cls(
            keys,
            lambda: {
                group: len(bounds) + 1
                for group, bounds in find_slice_boundaries(df, keys).items()
            },
        )

    @classmethod
    def counted(cls, counts: DataFrame, keys: Sequence[str], count_col: str) -> HotKeys:
        """Detect hot keys from the row counts in ``count_col`` of a materialized aggregate, without rescanning the source."""

        def compute_slices() -> dict[int, int]:
            total = counts.agg(F.sum(count_col)).first()[0] or 1
            num_slices = F.ceil(
                F.sum(count_col)
                / total
                * _slice_count(counts, ASSUMED_ROW_BYTES * total)
            ).alias("slices")
            return dict(
                counts.groupBy(group_hash(keys))
                .agg(num_slices)
                .filter(F.col("slices") > 1)
                .collect()
            )

        return cls(keys, compute_slices)
