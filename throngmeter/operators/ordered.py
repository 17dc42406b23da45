"""Window functions over ordered groups of any size.

``Window.partitionBy(key)`` sends an entire group to one task, which fails when the group is a large community or the
whole table. This module splits large groups into contiguous slices and computes each measure in three steps:

1. Apply a regular window within each slice.
2. Apply the same window across the slices of a group, using one summary row per slice.
3. Merge the two results.

The input is computed and shuffled once, and the first two steps reuse that shuffle. The number of summaries is
bounded by the number of slices, so they are broadcast. Results are identical to those of a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from throngmeter.functions.clock import floor_div
from throngmeter.functions.columns import as_column, optimization_barrier
from throngmeter.operators import skew
from throngmeter.schemas import LONG, schema
from throngmeter.sources.literals import create_df_from_json

# Block size as a multiple of the sliding window size. Large blocks keep the fraction of duplicated rows small.
_BLOCK_LENGTHS = 64


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over ``value`` that can be computed per slice and then merged.

    * ``over(column_name, window)`` applies the window function.
    * ``summarise(column, sort_key)`` aggregates a slice to one summary value; ``sort_key`` orders the rows.
    * ``merge(within, across)`` combines the within-slice result with the cross-slice result, which may be null.
    """

    value: Column | str
    over: Callable[[str, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the last non-null value among the preceding rows of the group."""
    return WindowMeasure(
        value,
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def next_non_null(value: Column | str) -> WindowMeasure:
    """Return a measure for the first non-null value among the following rows of the group."""
    return WindowMeasure(
        value,
        over=lambda name, window: F.expr(f"lead({name}) IGNORE NULLS").over(window),
        summarise=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum over the preceding rows of the group."""
    return WindowMeasure(
        value,
        over=lambda name, window: F.max(name).over(_preceding_frame(window)),
        summarise=lambda column, _: F.max(column),
        merge=F.greatest,
    )


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the preceding rows of the group, or 0 if they have no non-null values."""
    return WindowMeasure(
        value,
        over=lambda name, window: F.sum(name).over(_preceding_frame(window)),
        summarise=lambda column, _: F.sum(column),
        merge=lambda within, across: F.coalesce(within, F.lit(0))
        + F.coalesce(across, F.lit(0)),
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda name, window: F.sum(name).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarise=lambda column, _: F.sum(column),
        merge=lambda within, across: F.coalesce(across, within),
    )


def row_position() -> WindowMeasure:
    """Return a measure for the row's zero-based position in its group."""
    return sum_before(F.lit(1))


def group_size() -> WindowMeasure:
    """Return a measure for the number of rows in the group."""
    return group_sum(F.lit(1))


class OrderedGroups:
    """Groups ``rows`` by ``keys`` in ascending ``order``, splitting large groups into slices.

    Keys must be non-null, and ``order`` must be unique within a group. With no keys, the whole table is one group.
    ``rows`` is read to find the slice boundaries, so materialize it first if it is expensive to compute. The
    boundaries can be reused for any DataFrame with the same columns, such as a subset or the result of an earlier scan.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self._keys = list(keys)
        self._order = list(order)
        self._place = skew.place(order)
        self._place_type = rows.select(self._place).schema[0].dataType
        self._cuts = skew.find_slice_boundaries(rows, keys, order)
        self.hot = skew.HotKeys(
            keys,
            lambda: {
                group: len(boundaries) + 1 for group, boundaries in self._cuts.items()
            },
        )

    def scan(self, rows: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure to ``rows``. All columns are shuffled, so drop unused ones first."""
        with_values = rows.withColumns(
            {name: as_column(measure.value) for name, measure in measures.items()}
        )
        if not self._cuts:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return with_values.withColumns(
                {
                    name: measure.merge(measure.over(name, window), F.lit(None))
                    for name, measure in measures.items()
                }
            )

        partition_keys = ["_group", "_slice"]
        # Pack rows into a struct so that both consumers need the same columns and Spark reuses a single shuffle.
        packed = self._with_slice(with_values).select(
            *partition_keys, F.struct(*with_values.columns, "_is_large").alias("_row")
        )
        shuffled = packed.repartition(*partition_keys).select(
            *partition_keys, optimization_barrier(F.col("_row")).alias("_row")
        )
        sliced = shuffled.select(*partition_keys, "_row.*")
        slice_keys = [*partition_keys, *self._keys]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        group_window = Window.partitionBy("_group", *self._keys).orderBy("_slice")

        summaries = [
            measure.summarise(F.col(name), self._place).alias(name)
            for name, measure in measures.items()
        ]
        cross_slice_results = (
            sliced.filter("_is_large")
            .groupBy(*slice_keys)
            .agg(*summaries)
            .select(
                *slice_keys,
                *(
                    measure.over(name, group_window).alias(f"_{name}")
                    for name, measure in measures.items()
                ),
            )
        )
        return (
            sliced.withColumns(
                {
                    name: measure.over(name, slice_window)
                    for name, measure in measures.items()
                }
            )
            .join(F.broadcast(cross_slice_results), slice_keys, "left")
            .select(
                *rows.columns,
                *(
                    measure.merge(F.col(name), F.col(f"_{name}")).alias(name)
                    for name, measure in measures.items()
                ),
            )
        )

    def _with_cuts(self, rows: DataFrame) -> DataFrame:
        """Add each large group's slice boundaries as ``_cuts``, using a literal for one group or a join for several."""
        json_by_group = {
            group: f"[{','.join(sort_keys)}]" for group, sort_keys in self._cuts.items()
        }
        array_type = ArrayType(self._place_type)
        if len(json_by_group) == 1:
            ((group, array_json),) = json_by_group.items()
            boundaries = F.when(
                F.col("_group") == group, F.from_json(F.lit(array_json), array_type)
            )
            return rows.withColumn("_cuts", optimization_barrier(boundaries))
        records_json = ",".join(
            f'{{"_group":{group},"_cuts":{array_json}}}'
            for group, array_json in json_by_group.items()
        )
        boundaries_df = create_df_from_json(
            rows.sparkSession,
            f"[{records_json}]",
            schema(_group=LONG, _cuts=array_type),
        )
        return rows.join(F.broadcast(boundaries_df), "_group", "left")

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the ``_slice`` index: the number of the group's slice boundaries at or before each row."""
        rows = rows.withColumn(
            "_group", optimization_barrier(skew.group_hash(self._keys))
        )
        rows = rows.withColumns({"_place": self._place, "_slice": F.lit(0)})
        rows = self._with_cuts(rows).withColumn("_is_large", F.isnotnull("_cuts"))
        # Unroll the binary search so that it runs in generated code, which reads the boundaries without copying them.
        for bit in reversed(range(max(map(len, self._cuts.values())).bit_length())):
            step = F.expr(
                f"_slice + if(get(_cuts, _slice + {2**bit - 1}) <= _place, {2**bit}, 0)"
            )
            rows = rows.withColumn("_slice", optimization_barrier(step))
        return rows


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Run a one-off :meth:`OrderedGroups.scan` over ``rows``."""
    return OrderedGroups(rows, keys, order).scan(rows, **measures)


def trailing_mean(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    window_size: int,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the mean of ``value_column`` over the preceding ``window_size`` rows of the group.

    The result is null if there are fewer preceding rows. ``rows`` must have a ``position`` column from
    :func:`row_position`, which is used to split each group into blocks. Each block also gets a copy of the last
    ``window_size`` rows of the previous block.
    """
    block_size = _BLOCK_LENGTHS * window_size
    position = F.col("position")
    primary_block = floor_div(position, block_size)
    overlap_block = floor_div(position + window_size, block_size)
    window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position)
        .rowsBetween(-window_size, -1)
    )
    return (
        rows.withColumn("_block", F.explode(F.sequence(primary_block, overlap_block)))
        .withColumn(
            output_column,
            F.when(position >= window_size, F.avg(value_column).over(window)),
        )
        .filter(F.col("_block") == primary_block)
        .drop("_block")
    )
