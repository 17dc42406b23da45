"""Compute ranks and exact percentiles without sorting a large group in a single task."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from throngmeter.operators.ordered import group_size, row_position, scan


def top_k(df: DataFrame, k: int, order: Sequence[Column | str]) -> DataFrame:
    """Return the first ``k`` rows in ascending ``order``, with a one-based ``rank`` as the first column.

    Each task keeps its local top ``k``, so only those rows are merged.
    """
    entry = F.struct(F.struct(*order).alias("place"), F.struct("*").alias("row"))
    top_entries = (
        df.orderBy(*order)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias("rank"), "col.row.*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows of each group in ascending ``order``, with a one-based ``rank``.

    For small ``k``, Spark's window group limit keeps only ``k`` rows per group in each task before the shuffle.
    Above that optimization's threshold, groups are ranked in slices.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = with_rank(df, keys, order)
    return ranked.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    output_column: str = "rank",
) -> DataFrame:
    """Add a one-based row number per group in ascending ``order``. Materialize ``df`` first if it is expensive."""
    return scan(df, keys, order, **{output_column: row_position()}).withColumn(
        output_column, F.col(output_column) + 1
    )


def _percentile_position(fraction: float) -> Column:
    return (F.col("group_size") - 1) * fraction


def decides(fraction: float) -> Column:
    """Check whether a row is needed to interpolate the percentile. Requires ``position`` and ``group_size`` columns."""
    return F.abs(F.col("position") - _percentile_position(fraction)) < 1


def percentile_of(value_column: str, fraction: float) -> Column:
    """Aggregate to the linearly interpolated percentile. Requires ``position`` and ``group_size`` columns."""
    target_position = _percentile_position(fraction)
    position = F.col("position")
    lower = F.max(
        F.when(position == F.floor(target_position), F.col(value_column))
    ).cast("double")
    upper = F.max(
        F.when(position == F.ceil(target_position), F.col(value_column))
    ).cast("double")
    return lower + (upper - lower) * F.max(target_position - F.floor(target_position))


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    tiebreak_column: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with its ``group_size`` and one percentile column per entry in ``fractions``.

    Spark's built-in exact ``percentile`` holds all distinct values of a group in one task's memory. This function
    instead ranks the values in slices and keeps only the rows adjacent to each percentile. Null values are ignored.
    ``tiebreak_column`` must be unique within a group.
    """
    values = df.filter(F.col(value_column).isNotNull()).select(
        *keys, value_column, tiebreak_column
    )
    ranked = scan(
        values,
        keys,
        [value_column, tiebreak_column],
        position=row_position(),
        group_size=group_size(),
    )
    return (
        ranked.filter(functools.reduce(operator.or_, map(decides, fractions.values())))
        .groupBy(*keys, "group_size")
        .agg(
            *(
                percentile_of(value_column, fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
    )
