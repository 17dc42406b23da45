"""Community comparison reports: activity distributions, peer rankings, cohorts and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.activity import (
    latest_subscriber_count,
    has_valid_creation_time,
    relative_activity,
    sample_activity,
)
from throngmeter.functions.clock import SECOND_MS, hour_bucket, utc_day
from throngmeter.operators import totals
from throngmeter.operators.joins import (
    replace_id_with_name,
    skew_aware_join,
    join_community_names,
)
from throngmeter.operators.ordered import group_size, row_position, scan
from throngmeter.operators.ranking import decides, exact_percentiles, percentile_of
from throngmeter.operators.sizes import is_broadcastable, spread
from throngmeter.operators.skew import HotKeys
from throngmeter.plans.reports.activity import hourly_series, top_communities
from throngmeter.plans.reports.rhythm import audience
from throngmeter.schemas import LONG, TEXT, schema
from throngmeter.sources.inputs import read_history
from throngmeter.sources.literals import create_df_from_rows
from throngmeter.sources.scratch import materialize

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def valid_activity_percentages(samples: DataFrame) -> DataFrame:
    """Keep samples with positive subscribers and a non-negative active count; add relative activity as ``active``."""
    valid_samples = samples.filter(
        (F.col("accounts_active") >= 0) & (F.col("subscribers") > 0)
    )
    return valid_samples.withColumn("active", sample_activity())


def activity_percentiles(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute five exact percentiles of each community's relative activity, as a summary robust to outliers."""
    percentiles = exact_percentiles(
        valid_activity_percentages(samples),
        ["community_id"],
        "active",
        "sample_id",
        PERCENTILES,
    )
    return replace_id_with_name(
        percentiles.withColumnRenamed("group_size", "sample_count"), communities
    )


def fuzzing_effect(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute each community's activity over all, fuzzed and unfuzzed samples. A null flag counts as unknown."""
    is_fuzzed = F.col("accounts_active_is_fuzzed")
    fuzzing_stats = samples.groupBy("community_id").agg(
        F.count_if(is_fuzzed).alias("fuzzed_samples"),
        F.count_if(~is_fuzzed).alias("clear_samples"),
        F.count_if(is_fuzzed.isNull()).alias("unknown_samples"),
        relative_activity().alias("active"),
        relative_activity(where=is_fuzzed).alias("active_fuzzed"),
        relative_activity(where=~is_fuzzed).alias("active_clear"),
    )
    return replace_id_with_name(fuzzing_stats, communities)


def size_band_ranking(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Rank communities by activity within size bands, bucketing the latest subscriber count by order of magnitude."""
    lifetime = samples.groupBy("community_id").agg(
        latest_subscriber_count().alias("size"), relative_activity().alias("active")
    )
    band = F.rpad(F.lit("1"), F.length(F.col("size").cast("string")), F.lit("0")).cast(
        "bigint"
    )
    banded = materialize(
        replace_id_with_name(lifetime.dropna(), communities).select(
            "name", band.alias("size_band"), "active"
        )
    )
    ranked = scan(
        banded,
        ["size_band"],
        [-F.col("active"), "name"],
        position=row_position(),
        group_size=group_size(),
    )
    # Safe to broadcast: a 64-bit size has at most 19 digits, so there are at most 19 band medians.
    medians = (
        ranked.filter(decides(0.5))
        .groupBy("size_band")
        .agg(percentile_of("active", 0.5).alias("band_median"))
    )
    return ranked.join(F.broadcast(medians), "size_band").select(
        *banded.columns,
        (F.col("position") + 1).alias("band_rank"),
        F.col("group_size").alias("band_count"),
        "band_median",
    )


def age_cohorts(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute the community count, inactive count, median activity and median size per UTC creation year.

    A community's creation time is the most frequent valid ``created_utc`` in its samples, the earliest on ties.
    """
    reported_creation_time = F.when(
        has_valid_creation_time(), F.col("created_utc")
    ).alias("claim")
    by_creation_time = samples.groupBy("community_id", reported_creation_time).agg(
        *totals.sample_aggregates()
    )
    mode_sort_key = F.when(
        F.col("claim").isNotNull(), F.struct("sample_count", -F.col("claim"))
    )
    lifetime = by_creation_time.groupBy("community_id").agg(
        F.max_by("claim", mode_sort_key).alias("founded"), *totals.merge_aggregates()
    )
    cohort_members = materialize(
        lifetime.filter(F.col("founded").isNotNull())
        .join(communities, "community_id")
        .select(
            F.year(utc_day(F.col("founded") * SECOND_MS)).alias("founded_year"),
            "community_id",
            "is_active",
            totals.activity().alias("median_active"),
            F.try_divide("subscribers_sum", "subscribers_count").alias(
                "median_subscribers"
            ),
        )
    )
    measures = ["median_active", "median_subscribers"]
    unpivoted = cohort_members.unpivot(
        ["founded_year", "community_id"], measures, "measure", "value"
    )
    medians = (
        exact_percentiles(
            unpivoted,
            ["founded_year", "measure"],
            "value",
            "community_id",
            {"median": 0.5},
        )
        .groupBy("founded_year")
        .agg(
            *(
                F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name)
                for name in measures
            )
        )
    )
    cohort_counts = cohort_members.groupBy("founded_year").agg(
        F.count("*").alias("community_count"),
        F.count_if(~F.col("is_active")).alias("inactive_count"),
    )
    return cohort_counts.join(medians, "founded_year", "left")


def audience_concentration(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute the total audience, the ten largest communities' share and the Gini coefficient per UTC day.

    The sum of pairwise differences is derived from each audience's rank, which avoids a self-join.
    """
    daily = audience(samples, utc_day("ts_ms").alias("day")).join(
        communities, "community_id", "left_semi"
    )
    size = F.col("audience")
    rows_before = F.col("ahead")
    ranked = scan(
        materialize(daily),
        ["day"],
        [-size, "community_id"],
        ahead=row_position(),
        members=group_size(),
    )
    rows_after = F.col("members") - 1 - rows_before
    total = F.sum(size)
    pairwise_diff_sum = F.greatest(F.sum((rows_after - rows_before) * size), F.lit(0))
    return ranked.groupBy("day").agg(
        F.count("*").alias("community_count"),
        total.alias("total_audience"),
        F.try_divide(F.sum(F.when(rows_before < 10, size)), total).alias(
            "top_ten_share"
        ),
        F.try_divide(pairwise_diff_sum, F.count("*") * total).alias("gini"),
    )


def leader_correlation(
    samples: DataFrame, communities: DataFrame, k: int = 10, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly activity between each community and each of the ``k`` most active.

    Only hours present in both series are used, and pairs with fewer than ``min_hours`` of them are dropped.
    The correlation is null if either series is constant.
    """
    ranked = top_communities(samples, communities, k).filter(
        F.col("active").isNotNull()
    )
    leaders = dict(ranked.select("community_id", "name").collect())
    leader_series = hourly_series(
        samples.filter(F.col("community_id").isin(list(leaders))), few_communities=True
    ).dropna()
    leader_struct = F.struct(
        F.col("community_id").alias("leader_id"), F.col("active").alias("lead")
    )
    leaders_by_hour = materialize(
        leader_series.groupBy("hour").agg(F.collect_list(leader_struct).alias("leads"))
    )

    # Partition by community before exploding into pairs, or every task would hold partial aggregates for all pairs.
    hourly = hourly_series(samples).dropna()
    if is_broadcastable(leaders_by_hour):
        joined = spread(hourly, ["community_id"]).join(
            F.broadcast(leaders_by_hour), "hour"
        )
    else:
        hot_keys = HotKeys.probed(
            samples.select(hour_bucket("ts_ms").alias("hour")), ["hour"]
        )
        joined = spread(
            skew_aware_join(
                hourly, leaders_by_hour, ["hour"], "community_id", hot=hot_keys
            ),
            ["community_id"],
        )
    has_variance = (F.min("active") < F.max("active")) & (F.min("lead") < F.max("lead"))
    pearson = F.try_divide(
        F.covar_pop("active", "lead"), F.stddev_pop("active") * F.stddev_pop("lead")
    )
    correlations = (
        joined.select("community_id", "active", F.inline("leads"))
        .filter(F.col("community_id") != F.col("leader_id"))
        .groupBy("community_id", "leader_id")
        .agg(
            F.count("*").alias("shared_hours"),
            F.when(has_variance, pearson).alias("correlation"),
        )
        .filter(F.col("shared_hours") >= min_hours)
    )
    leader_names = create_df_from_rows(
        samples.sparkSession, leaders.items(), schema(leader_id=LONG, leader=TEXT)
    )
    with_names = join_community_names(correlations, communities).join(
        F.broadcast(leader_names), "leader_id"
    )
    return with_names.select("leader", "name", "shared_hours", "correlation")


def run_activity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each community's activity distribution with exact percentiles."""
    return activity_percentiles(*read_history(spark, folder))


def run_fuzzing_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each community's activity depends on counts that the site deliberately fuzzed."""
    return fuzzing_effect(*read_history(spark, folder))


def run_size_band_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each community by activity within its size band."""
    return size_band_ranking(*read_history(spark, folder))


def run_age_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare community size, activity and survival by creation year."""
    return age_cohorts(*read_history(spark, folder))


def run_audience_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Report the site's daily audience and its concentration in the largest communities."""
    return audience_concentration(*read_history(spark, folder))


def run_leader_correlation(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Correlate each community's hourly activity with that of each of the most active communities."""
    return leader_correlation(*read_history(spark, folder), k)
