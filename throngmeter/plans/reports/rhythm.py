"""Daily and weekly seasonality of community activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.functions.clock import (
    DAY_S,
    HOUR_S,
    epoch_seconds,
    floor_div,
    hour_bucket,
    slot_of_day,
    to_local_seconds,
)
from throngmeter.functions.sliding import sliding_sum, stable_sliding_sum
from throngmeter.operators import totals
from throngmeter.operators.joins import replace_id_with_name
from throngmeter.sources.inputs import read_history

# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3
# The trend is a centred one-week moving average, which cancels out daily and weekly seasonality.
_TREND_RADIUS_S = 84 * HOUR_S


def audience(samples: DataFrame, period: Column) -> DataFrame:
    """Compute ``audience``, the mean of the non-negative active counts, per ``community_id`` and ``period``."""
    valid_samples = samples.filter(F.col("accounts_active") >= 0)
    return valid_samples.groupBy("community_id", period).agg(
        F.avg("accounts_active").alias("audience")
    )


def weekly_heatmap(
    samples: DataFrame, communities: DataFrame, time_zone: str
) -> DataFrame:
    """Compute activity per community, local ``weekday`` (1 is Monday) and ``local_hour``.

    ``vs_usual`` is the ratio to the community's overall activity.
    """
    local_seconds = to_local_seconds(epoch_seconds("ts_ms"), time_zone)
    hour_of_week = F.pmod(
        floor_div("clock", HOUR_S) + 24 * _EPOCH_WEEKDAY, F.lit(7 * 24)
    ).cast("int")
    by_hour_of_week = samples.withColumn("clock", local_seconds).groupBy(
        "community_id", hour_of_week.alias("cell")
    )
    heatmap = by_hour_of_week.agg(*totals.sample_aggregates()).select(
        "community_id",
        ((F.col("cell") / 24).cast("int") + 1).alias("weekday"),
        (F.col("cell") % 24).alias("local_hour"),
        "sample_count",
        totals.activity().alias("active"),
        F.try_divide(
            totals.activity(), totals.activity_over(Window.partitionBy("community_id"))
        ).alias("vs_usual"),
    )
    return replace_id_with_name(heatmap, communities)


def peak_hours(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Find each community's busiest and quietest UTC hour of day (earliest on ties) and the peak-to-trough ratio."""
    by_hour = audience(samples, slot_of_day("ts_ms").alias("hour"))
    extremes = by_hour.groupBy("community_id").agg(
        F.count("*").cast("int").alias("hours_seen"),
        F.min_by("hour", F.struct(-F.col("audience"), "hour")).alias("peak_hour"),
        F.max("audience").alias("peak_accounts"),
        F.min_by("hour", F.struct("audience", "hour")).alias("quiet_hour"),
        F.min("audience").alias("quiet_accounts"),
        F.try_divide(F.max("audience"), F.min("audience")).alias("swing"),
    )
    return replace_id_with_name(extremes, communities)


def seasonal_adjustment(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Return the hourly audience with its ``trend``, hour-of-day ``seasonal`` factor and seasonally adjusted value."""
    trend_window_args = (
        Window.partitionBy("community_id").orderBy("hour"),
        _TREND_RADIUS_S,
        _TREND_RADIUS_S,
    )
    hour_of_day_window = Window.partitionBy(
        "community_id", F.pmod("hour", F.lit(DAY_S))
    )
    decomposed = (
        audience(samples, hour_bucket("ts_ms").alias("hour"))
        .withColumn(
            "trend",
            stable_sliding_sum("audience", *trend_window_args)
            / sliding_sum(F.lit(1), *trend_window_args),
        )
        .withColumn(
            "seasonal",
            F.avg(F.try_divide("audience", "trend")).over(hour_of_day_window),
        )
        .withColumn("adjusted", F.try_divide("audience", "seasonal"))
    )
    return replace_id_with_name(decomposed, communities)


def run_weekly_heatmap(
    spark: SparkSession, folder: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Report each community's activity by local weekday and hour."""
    return weekly_heatmap(*read_history(spark, folder), time_zone)


def run_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find each community's busiest and quietest hour of the day."""
    return peak_hours(*read_history(spark, folder))


def run_seasonal_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each community's hourly audience into trend and daily seasonality."""
    return seasonal_adjustment(*read_history(spark, folder))
