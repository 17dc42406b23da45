"""Compact summaries of a long history: mergeable sketches and a weighted stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import HOUR_S, hour_bucket, utc_day
from throngmeter.operators.ranking import top_k_per_group
from throngmeter.plans.reports.comparisons import valid_activity_percentages
from throngmeter.sources.inputs import read_table
from throngmeter.sources.scratch import new_work_folder
from throngmeter.sources.tables import save

PERCENTILES = (5, 25, 50, 75, 95, 99)
# A KLL sketch of this size takes about 50 KB and has a rank error below 0.15% at 99% confidence.
QUANTILE_SKETCH_SIZE = 2048
# A HyperLogLog sketch of 2**14 buckets takes at most 16 KB and has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def daily_activity_sketches(samples: DataFrame) -> DataFrame:
    """Return the valid sample count and a quantile ``sketch`` of relative activity per UTC ``day``."""
    by_day = valid_activity_percentages(samples).groupBy(utc_day("ts_ms").alias("day"))
    sketch = F.kll_sketch_agg_double("active", QUANTILE_SKETCH_SIZE)
    return by_day.agg(F.count("*").alias("sample_count"), sketch.alias("sketch"))


def approx_activity_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate site-wide activity percentiles for each day in ``sketches`` and overall (period ``all``)."""
    daily = sketches.select(
        F.col("day").cast("string").alias("period"), "sample_count", "sketch"
    )
    overall = daily.groupBy(F.lit("all").alias("period")).agg(
        F.sum("sample_count").alias("sample_count"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in PERCENTILES])
    )
    entries = F.explode(F.map_from_arrays(F.lit(list(PERCENTILES)), estimates)).alias(
        "percentile", "active"
    )
    periods = daily.unionByName(overall).select("period", "sample_count", entries)
    return periods.select("period", "percentile", "sample_count", "active")


def hourly_community_sketches(samples: DataFrame) -> DataFrame:
    """Return the sample count and a distinct-count ``sketch`` of communities per UTC ``hour``."""
    by_hour = samples.groupBy(hour_bucket("ts_ms").alias("hour"))
    sketch = F.hll_sketch_agg("community_id", DISTINCT_SKETCH_BITS)
    return by_hour.agg(F.count("*").alias("sample_count"), sketch.alias("sketch"))


def approx_communities_polled(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct communities polled in each hour of ``sketches`` and in its trailing 24-hour window."""
    is_current_hour = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy((F.col("hour") + F.col("age") * HOUR_S).alias("hour"))
        .agg(
            F.max(F.when(is_current_hour, F.col("sample_count"))).alias("sample_count"),
            F.max(F.when(is_current_hour, F.hll_sketch_estimate("sketch"))).alias(
                "polled_hour"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("polled_24h"),
        )
        .filter(F.col("sample_count").isNotNull())
    )


def balanced_sample(
    samples: DataFrame, per_community: int = 50, seed: int = 0
) -> DataFrame:
    """Draw up to ``per_community`` random samples per community, each with an inverse-probability ``weight``.

    Rows are selected by a hash of the seed and sample ID, so the result does not depend on row order.
    """
    columns = ["sample_id", "community_id", "ts_ms", "subscribers", "accounts_active"]
    hashed = samples.select(
        *columns, F.xxhash64(F.lit(seed), "sample_id").alias("ticket")
    )
    selected = top_k_per_group(
        hashed, ["community_id"], per_community, ["ticket", "sample_id"]
    )
    weight = F.col("count") / F.least("count", F.lit(per_community))
    return selected.join(
        samples.groupBy("community_id").count(), "community_id"
    ).select(*columns, weight.alias("weight"))


def run_approx_activity_quantiles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate site-wide percentiles of activity, per day and overall, from stored daily sketches."""
    sketches = daily_activity_sketches(read_table(spark, folder, "samples"))
    return approx_activity_quantiles(
        save(sketches, output or new_work_folder(spark, "activity-sketches"))
    )


def run_approx_communities_polled(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate how many communities were polled per hour and trailing day, from stored hourly sketches."""
    sketches = hourly_community_sketches(read_table(spark, folder, "samples"))
    return approx_communities_polled(
        save(sketches, output or new_work_folder(spark, "community-sketches"))
    )


def run_balanced_sample(
    spark: SparkSession, folder: str, per_community: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a weighted random sample of the history, stratified by community with equal allocation."""
    return balanced_sample(read_table(spark, folder, "samples"), per_community, seed)
