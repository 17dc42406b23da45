"""Resampled, smoothed and downsampled time series built from irregular samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from throngmeter.functions.activity import TIME_ORDER, percent, sample_activity
from throngmeter.functions.clock import DAY_MS, HOUR_S, floor_to, utc_day
from throngmeter.functions.sliding import sliding_sum, stable_sliding_sum
from throngmeter.operators import totals
from throngmeter.operators.joins import replace_id_with_name, join_community_names
from throngmeter.operators.ordered import next_non_null, scan
from throngmeter.operators.periods import community_hours
from throngmeter.operators.sizes import spread
from throngmeter.plans.reports.activity import hourly_series
from throngmeter.sources.inputs import read_history

# Over this many half-lives a weight grows to 2**512, which can still scale any activity without overflowing a double.
_HALF_LIVES_PER_ERA = 512


def _by_hour() -> WindowSpec:
    return Window.partitionBy("community_id").orderBy("hour")


def _observed_hours(samples: DataFrame) -> DataFrame:
    """Return the hours with non-null activity, partitioned by community for window functions."""
    return spread(
        hourly_series(samples).filter(F.col("active").isNotNull()), ["community_id"]
    )


def calendar_rollup(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Roll up the activity ranking metrics per community and UTC day, week (starting Monday) and month.

    Weeks and months are merged from daily partial aggregates, so every sample has equal weight.
    """
    daily = samples.groupBy("community_id", utc_day("ts_ms").alias("day")).agg(
        *totals.sample_aggregates()
    )
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        )
    )
    by_period = daily.select("*", F.inline(periods)).groupBy(
        "community_id", "grain", "period_start"
    )
    return join_community_names(
        by_period.agg(*totals.merge_aggregates()), communities
    ).select("name", "grain", "period_start", "sample_count", *totals.ranking_metrics())


def rolling_activity(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute each community's trailing 24-hour and 7-day sample count and activity at every hour with a sample."""
    hourly = spread(
        community_hours(samples).agg(*totals.sample_aggregates()), ["community_id"]
    )

    def trailing_metrics(hours: int, suffix: str) -> list[Column]:
        window_args = _by_hour(), (hours - 1) * HOUR_S
        avg_accounts, avg_subscribers = (
            F.try_divide(
                stable_sliding_sum(f"{prefix}_sum", *window_args),
                sliding_sum(f"{prefix}_count", *window_args),
            )
            for prefix in ("accounts", "subscribers")
        )
        return [
            sliding_sum("sample_count", *window_args).alias(f"samples_{suffix}"),
            percent(avg_accounts, avg_subscribers).alias(f"active_{suffix}"),
        ]

    rolling_metrics = hourly.select(
        "community_id",
        "hour",
        *trailing_metrics(24, "24h"),
        *trailing_metrics(7 * 24, "7d"),
    )
    return replace_id_with_name(rolling_metrics, communities)


def hourly_grid_filled(
    samples: DataFrame, communities: DataFrame, max_gap_hours: int = 6
) -> DataFrame:
    """Return hourly activity, linearly interpolated between observed hours at most ``max_gap_hours`` apart."""
    intervals = _observed_hours(samples).withColumns(
        {
            "gap": ((F.lead("hour").over(_by_hour()) - F.col("hour")) / HOUR_S).cast(
                "bigint"
            ),
            "rise": F.lead("active").over(_by_hour()) - F.col("active"),
        }
    )
    step, gap = F.col("step"), F.col("gap")
    steps = F.sequence(F.lit(0), F.when(gap <= max_gap_hours, gap - 1).otherwise(0))
    return (
        join_community_names(intervals, communities)
        .withColumn("step", F.explode(steps))
        .select(
            "name",
            (F.col("hour") + step * HOUR_S).alias("hour"),
            (
                F.col("active")
                + F.when(step > 0, F.col("rise") * step / gap).otherwise(0)
            ).alias("active"),
            (step > 0).alias("interpolated"),
        )
    )


def smoothed_activity(
    samples: DataFrame, communities: DataFrame, half_life_hours: int = 6
) -> DataFrame:
    """Return hourly activity and its exponentially weighted moving average, decayed by time rather than per sample.

    The recurrence ``s = w * s_before + (1 - w) * active`` unrolls into a sum of terms that each decay from their
    own hour. Rescaling the terms to a common reference time turns this into a running sum. The reference time
    resets with each era (a fixed-length time bucket) to prevent overflow, and the final sums of all earlier eras
    are decayed and added back.
    """
    half_life = half_life_hours * HOUR_S
    hour, era = F.col("hour"), F.col("era")

    def decay(elapsed: Column) -> Column:
        return F.pow(0.5, elapsed / half_life)

    cumulative_window = _by_hour().rowsBetween(Window.unboundedPreceding, 0)
    decay_factor = F.coalesce(decay(hour - F.lag("hour").over(_by_hour())), F.lit(0))
    era_window = (
        Window.partitionBy("community_id", "era")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    era_final_state = F.when(
        F.lead("era").over(_by_hour()) != era, F.struct("hour", "recent")
    )
    history = (
        _observed_hours(samples)
        .withColumns(
            {
                "era": floor_to("hour", _HALF_LIVES_PER_ERA * half_life),
                "term": (1 - decay_factor) * F.col("active"),
            }
        )
        .withColumn(
            "recent",
            F.sum(F.col("term") * decay(era - hour)).over(era_window)
            * decay(hour - era),
        )
        .withColumn("closing", era_final_state)
        .withColumns(
            {
                "eras": F.collect_list("closing").over(
                    _by_hour().rowsBetween(Window.unboundedPreceding, -1)
                ),
                "low": F.min("active").over(cumulative_window),
                "high": F.max("active").over(cumulative_window),
            }
        )
    )
    ewma = F.aggregate(
        "eras",
        F.col("recent"),
        lambda acc, state: acc + state.recent * decay(hour - state.hour),
    )
    # A weighted mean always lies within the range of its values; clamping only corrects floating-point error.
    smoothed = F.least(F.greatest(ewma, "low"), "high")
    return join_community_names(history, communities).select(
        "name", "hour", "active", smoothed.alias("smoothed")
    )


def chart_points(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Downsample for line charts to the first, last, minimum and maximum point per community and UTC day (M4)."""
    points = samples.withColumn("active", sample_activity()).filter(
        F.col("active").isNotNull()
    )
    point = F.struct(*TIME_ORDER, "active")
    point_aggs = {
        "first": F.min(point),
        "last": F.max(point),
        "low": F.min_by(point, F.struct("active", *TIME_ORDER)),
        "high": F.min_by(point, F.struct(-F.col("active"), *TIME_ORDER)),
    }
    daily = points.groupBy("community_id", utc_day("ts_ms")).agg(
        *(expr.alias(label) for label, expr in point_aggs.items())
    )
    downsampled = join_community_names(daily, communities).select(
        "name", *point_aggs, F.inline(F.array_distinct(F.array(*point_aggs)))
    )
    flags = [
        (F.col("sample_id") == F.col(label).sample_id).alias(f"is_{label}")
        for label in point_aggs
    ]
    return downsampled.select("sample_id", "name", "ts_ms", "active", *flags)


def time_weighted_activity(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute daily activity weighted by each sample's duration, so that irregular polling does not bias it.

    Each sample with both counts is carried forward until the next, for at most a day. Intervals are split at
    UTC midnight.
    """
    complete_samples = samples.select(
        "community_id", *TIME_ORDER, "subscribers", "accounts_active"
    ).dropna()
    intervals = scan(
        complete_samples, ["community_id"], TIME_ORDER, next_ms=next_non_null("ts_ms")
    ).filter("next_ms > ts_ms")
    start = F.col("ts_ms")
    end = F.least("next_ms", F.col("ts_ms") + DAY_MS)
    next_midnight = floor_to(start, DAY_MS) + DAY_MS
    day_segments = F.array(
        F.struct(
            utc_day(start).alias("day"),
            (F.least(end, next_midnight) - start).alias("ms"),
        ),
        F.struct(
            utc_day(next_midnight).alias("day"), (end - next_midnight).alias("ms")
        ),
    )
    weight = F.col("ms").cast("double")
    daily = (
        intervals.select("*", F.inline(day_segments))
        .filter(F.col("ms") > 0)
        .groupBy("community_id", "day")
        .agg(
            F.sum("ms").alias("covered_ms"),
            percent(
                F.sum(weight * F.col("accounts_active")),
                F.sum(weight * F.col("subscribers")),
            ).alias("active"),
        )
    )
    return replace_id_with_name(daily, communities)


def run_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each community's activity by day, week and month in one table."""
    return calendar_rollup(*read_history(spark, folder))


def run_rolling_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Average each community's activity over the trailing day and week."""
    return rolling_activity(*read_history(spark, folder))


def run_hourly_grid_filled(
    spark: SparkSession, folder: str, max_gap_hours: int = 6
) -> DataFrame:
    """Resample activity to an hourly series, interpolating short gaps only."""
    return hourly_grid_filled(*read_history(spark, folder), max_gap_hours)


def run_smoothed_activity(
    spark: SparkSession, folder: str, half_life_hours: int = 6
) -> DataFrame:
    """Apply exponential smoothing to each community's hourly activity, accounting for irregular intervals."""
    return smoothed_activity(*read_history(spark, folder), half_life_hours)


def run_chart_points(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each series for charting, preserving the daily minimum and maximum."""
    return chart_points(*read_history(spark, folder))


def run_time_weighted_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each community's time-weighted daily activity."""
    return time_weighted_activity(*read_history(spark, folder))
