"""Subscriber growth trends and activity change point detection for each community.

Both use one value per community and day, so the length of a series is bounded by the number of calendar days.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import utc_day
from throngmeter.functions.columns import array_mean
from throngmeter.operators.joins import replace_id_with_name
from throngmeter.plans.reports.rhythm import audience
from throngmeter.plans.reports.trends import get_daily_closing_subscribers
from throngmeter.sources.inputs import read_history

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Treat gains within this tolerance as tied, to allow for floating-point error.
_TIE_TOLERANCE = 1e-10


def _collect_series(daily: DataFrame, value: Column) -> DataFrame:
    """Collect each community's ``day`` and ``value`` pairs into a ``series`` array sorted by day."""
    entry = F.struct("day", value.alias("value"))
    return daily.groupBy("community_id").agg(
        F.sort_array(F.collect_list(entry)).alias("series")
    )


def median_slope(days: np.ndarray, values: np.ndarray) -> float:
    """Return the Theil-Sen slope of a series of at least two days, without exploding pairwise slopes into rows."""
    earlier, later = np.triu_indices(len(days), 1)
    return float(
        np.median((values[later] - values[earlier]) / (days[later] - days[earlier]))
    )


def robust_growth_trend(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Return the Theil-Sen slope of each community's daily closing subscriber counts, with a 30-day projection."""

    @F.pandas_udf("double")
    def median_slope_udf(days: pd.Series, closings: pd.Series) -> pd.Series:
        return pd.Series(map(median_slope, days, closings), dtype="float64")

    series = _collect_series(
        get_daily_closing_subscribers(samples), F.col("closing")
    ).where(F.size("series") >= 2)
    trends = series.select(
        "community_id",
        F.size("series").cast("bigint").alias("day_count"),
        median_slope_udf(F.transform("series.day", F.unix_date), "series.value").alias(
            "slope"
        ),
        F.element_at("series.value", -1).alias("last_closing"),
    )
    projected = F.greatest(F.col("last_closing") + 30 * F.col("slope"), F.lit(0))
    return replace_id_with_name(
        trends.withColumn("projected_30d", projected), communities
    )


def segment_bounds(values: np.ndarray, min_length: int, min_gain: float) -> list[int]:
    """Return segment boundaries from 0 to ``len(values)``, using binary segmentation with a squared error cost."""
    bounds, stack = [0], [(0, len(values))]
    while stack:
        start, end = stack.pop()
        length = end - start
        left_sizes = np.arange(min_length, length - min_length + 1)
        cusum = np.cumsum(values[start:end] - values[start:end].mean())[left_sizes - 1]
        gains = cusum**2 * length / (left_sizes * (length - left_sizes))
        if gains.max(initial=0) > min_gain:
            split = start + int(
                left_sizes[np.argmax(gains >= gains.max() - _TIE_TOLERANCE)]
            )
            stack += [(split, end), (start, split)]
        else:
            bounds.append(end)
    return bounds


def activity_change_points(
    samples: DataFrame, communities: DataFrame, min_days: int = 3, min_gain: float = 0.5
) -> DataFrame:
    """Split each community's history into segments, each with its mean ``ln(1 + daily audience)`` as ``level``.

    A segment is split at the point that reduces the squared error most, provided the reduction exceeds ``min_gain``
    and both sides have at least ``min_days`` observed days.
    """

    @F.pandas_udf("array<int>")
    def segment_bounds_udf(series: pd.Series) -> pd.Series:
        return series.map(lambda values: segment_bounds(values, min_days, min_gain))

    series = _collect_series(
        audience(samples, utc_day("ts_ms").alias("day")), F.log1p("audience")
    )
    bounds = F.col("bounds")
    slices = F.transform(
        F.slice(bounds, 2, F.size(bounds)),
        lambda end, index: F.slice("series", bounds[index] + 1, end - bounds[index]),
    )
    segments = series.withColumn(
        "bounds", segment_bounds_udf("series.value")
    ).withColumn("period", F.explode(slices))
    segment_stats = segments.select(
        "community_id",
        F.array_min("period.day").alias("first_day"),
        F.array_max("period.day").alias("last_day"),
        F.size("period").cast("bigint").alias("day_count"),
        array_mean("period.value").alias("level"),
    )
    return replace_id_with_name(segment_stats, communities)


def run_robust_growth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each community's subscriber growth trend and project it 30 days ahead."""
    return robust_growth_trend(*read_history(spark, folder))


def run_activity_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Segment each community's history at sustained shifts in its activity level."""
    return activity_change_points(*read_history(spark, folder))
