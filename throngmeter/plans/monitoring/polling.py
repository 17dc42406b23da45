"""Poller health metrics: request rate, cadence, outages and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.functions.activity import TIME_ORDER
from throngmeter.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_div,
    floor_to,
    hour_bucket,
    utc_day,
)
from throngmeter.operators.joins import replace_id_with_name
from throngmeter.operators.ordered import max_before, previous_non_null, scan
from throngmeter.sources.inputs import read_history, read_table
from throngmeter.sources.scratch import materialize

# The site's rate limit, the poller's interval between requests, and its backoff after a server error.
REQUESTS_PER_MINUTE = 60
POLL_INTERVAL_MS = 1100
ERROR_PAUSE_MS = 120_000


def request_rate_peaks(
    responses: DataFrame, limit: int = REQUESTS_PER_MINUTE
) -> DataFrame:
    """Compute total requests, the peak one-minute sliding count and requests over ``limit`` for each UTC hour.

    A request counts towards the load during ``[received_ms, received_ms + MINUTE_MS)``. The window is partitioned
    by clock minute, so each partition has at most 60,000 rows regardless of request volume.
    """
    minute = floor_to("received_ms", MINUTE_MS)
    offset = F.pmod("received_ms", F.lit(MINUTE_MS))
    counts_per_ms = (
        responses.select("response_id", "received_ms")
        .distinct()
        .withColumn("age", F.explode(F.lit([0, MINUTE_MS])))
        .groupBy((minute + F.col("age")).alias("minute"), offset.alias("offset"))
        .agg(
            F.count_if(F.col("age") == 0).alias("sent"),
            F.count_if(F.col("age") > 0).alias("lapsed"),
        )
    )
    running_window = Window.partitionBy("minute").orderBy("offset")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    load = F.sum("lapsed").over(full_window) + F.sum(
        F.col("sent") - F.col("lapsed")
    ).over(running_window)
    return (
        counts_per_ms.withColumn("load", load)
        .filter(F.col("sent") > 0)
        .groupBy(hour_bucket("minute").alias("hour"))
        .agg(
            F.sum("sent").alias("requests"),
            F.max("load").alias("peak_load"),
            F.sum(F.when(F.col("load") > limit, F.col("sent")).otherwise(0)).alias(
                "over_limit"
            ),
        )
    )


def poll_cadence(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute each community's distinct poll count, median and maximum gap between polls, and hourly coverage."""
    lagged = scan(
        samples.select("community_id", *TIME_ORDER),
        ["community_id"],
        TIME_ORDER,
        before=previous_non_null("ts_ms"),
    )
    polls = lagged.filter(~F.col("before").eqNullSafe(F.col("ts_ms")))
    gap = F.col("ts_ms") - F.col("before")
    hour = floor_div("ts_ms", HOUR_MS)
    hours_covered = F.count_if(~hour.eqNullSafe(floor_div("before", HOUR_MS)))
    cadence = polls.groupBy("community_id").agg(
        F.count("*").alias("polls"),
        # The exact median stores a count per distinct gap. Gaps sum to the history's time span, so there are
        # fewer than sqrt(2 * span) distinct values: under a million for ten years.
        F.median(gap).alias("median_gap_ms"),
        F.max(gap).alias("max_gap_ms"),
        hours_covered.alias("hours_covered"),
        (hours_covered / (F.max(hour) - F.min(hour) + 1)).alias("coverage"),
    )
    return replace_id_with_name(cadence, communities)


def bucket_timestamps(df: DataFrame, ts_col: str, width_ms: int) -> DataFrame:
    """Aggregate the timestamps in ``ts_col`` into one row per ``width_ms`` bucket, keyed by ``span``.

    Each row has the bucket's ``first_ms`` and ``last_ms``, and ``before_ms``, the last timestamp before the bucket.
    A gap of ``width_ms`` or more cannot fit inside a bucket, so all such gaps appear between consecutive rows.
    """
    buckets = df.groupBy(floor_div(ts_col, width_ms).alias("span")).agg(
        F.min(ts_col).alias("first_ms"), F.max(ts_col).alias("last_ms")
    )
    return scan(materialize(buckets), [], ["span"], before_ms=max_before("last_ms"))


def collector_outages(samples: DataFrame, pause_ms: int = ERROR_PAUSE_MS) -> DataFrame:
    """Find gaps longer than ``pause_ms`` with no samples for any community, and estimate the polls missed in each."""
    duration = F.col("first_ms") - F.col("before_ms")
    return (
        bucket_timestamps(samples, "ts_ms", pause_ms)
        .filter(duration > pause_ms)
        .select(
            F.col("before_ms").alias("start_ms"),
            F.col("first_ms").alias("end_ms"),
            duration.alias("duration_ms"),
            (floor_div(duration, POLL_INTERVAL_MS) - 1).alias("missed_polls"),
        )
    )


def late_arrivals(samples: DataFrame) -> DataFrame:
    """Count out-of-order samples per UTC day and measure their lateness. Useful for tuning streaming watermarks."""
    arrivals = scan(
        samples.select("sample_id", "ts_ms"),
        [],
        ["sample_id"],
        newest_ms=max_before("ts_ms"),
    )
    lateness = F.greatest(F.col("newest_ms") - F.col("ts_ms"), F.lit(0))
    return arrivals.groupBy(utc_day("ts_ms").alias("day")).agg(
        F.count("*").alias("sample_count"),
        F.count_if(lateness > 0).alias("late"),
        F.count_if(lateness > HOUR_MS).alias("over_hour"),
        F.count_if(lateness > DAY_MS).alias("over_day"),
        F.max(lateness).alias("max_lateness_ms"),
    )


def run_request_rate_peaks(
    spark: SparkSession, folder: str, limit: int = REQUESTS_PER_MINUTE
) -> DataFrame:
    """Check the request rate against the site's rate limit for each hour."""
    return request_rate_peaks(read_table(spark, folder, "responses"), limit)


def run_poll_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Show how regularly each community was sampled."""
    return poll_cadence(*read_history(spark, folder))


def run_collector_outages(
    spark: SparkSession, folder: str, pause_ms: int = ERROR_PAUSE_MS
) -> DataFrame:
    """Find periods in which the collector stored no samples."""
    return collector_outages(read_table(spark, folder, "samples"), pause_ms)


def run_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the lateness of out-of-order samples."""
    return late_arrivals(read_table(spark, folder, "samples"))
