"""Day-over-day and week-over-week trend reports for community activity and subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.functions.activity import (
    ranking_sort_keys,
    latest_subscriber_count,
    percent,
    relative_activity,
)
from throngmeter.functions.clock import DAY_MS, WEEK_MS, utc_day
from throngmeter.operators.joins import replace_id_with_name, skew_aware_join
from throngmeter.operators.periods import newest_ms, since_ms
from throngmeter.operators.ranking import top_k_per_group, with_rank
from throngmeter.sources.inputs import read_history
from throngmeter.sources.scratch import materialize


def compute_daily_leaderboard(
    samples: DataFrame, communities: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most active communities per UTC day, with their previous-day rank and leaderboard streak.

    The previous rank can be far greater than ``k``. It is computed by counting the communities ranked ahead on
    that day, which avoids sorting all communities.
    """
    by_day = samples.groupBy("community_id", utc_day("ts_ms").alias("day")).agg(
        relative_activity().alias("active")
    )
    daily = materialize(
        replace_id_with_name(by_day.filter(F.col("active").isNotNull()), communities)
    )
    leaderboard = materialize(
        top_k_per_group(daily, ["day"], k, [-F.col("active"), "name"])
    )

    sort_key = F.struct((-F.col("active")).alias("key"), "name")
    prior_day = daily.join(
        leaderboard.select("name", F.date_sub("day", 1).alias("day")),
        ["name", "day"],
        "left_semi",
    )
    leaders = materialize(
        prior_day.groupBy("day").agg(F.collect_list(sort_key).alias("leaders"))
    )
    previous_ranks = (
        skew_aware_join(daily, leaders, ["day"], "name")
        .withColumn("leader", F.explode("leaders"))
        .filter(sort_key <= F.col("leader"))
        .groupBy(F.col("leader.name").alias("name"), F.date_add("day", 1).alias("day"))
        .agg(F.count("*").alias("previous_rank"))
    )

    # Gaps and islands: the day minus its row number is constant within a run of consecutive days.
    streak_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("name").orderBy("day"))
    )
    streak_days = F.row_number().over(Window.partitionBy("name", "run").orderBy("day"))
    return (
        leaderboard.withColumn("run", streak_key)
        .withColumn("streak_days", streak_days)
        .join(previous_ranks, ["name", "day"], "left")
        .select("day", "rank", "name", "active", "previous_rank", "streak_days")
    )


def get_daily_closing_subscribers(samples: DataFrame) -> DataFrame:
    """Return the latest positive subscriber count per ``community_id`` and UTC ``day`` as ``closing``."""
    valid = samples.filter(F.col("subscribers") > 0)
    return valid.groupBy("community_id", utc_day("ts_ms").alias("day")).agg(
        latest_subscriber_count().alias("closing")
    )


def compute_subscriber_growth(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Return each community's daily closing subscriber count and its change from the previous available day."""
    window = Window.partitionBy("community_id").orderBy("day")
    previous_closing = F.lag("closing").over(window)
    changes = get_daily_closing_subscribers(samples).withColumns(
        {
            "days_since": F.datediff("day", F.lag("day").over(window)),
            "net_change": F.col("closing") - previous_closing,
            "growth_pct": percent(
                F.col("closing") - previous_closing, previous_closing
            ),
        }
    )
    return replace_id_with_name(changes, communities)


def rank_trending_communities(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Rank communities by the ratio of activity in the last seven UTC days of data to the preceding seven."""
    week_start = (newest_ms(samples) // DAY_MS + 1) * DAY_MS - WEEK_MS
    is_latest_week = F.col("ts_ms") >= week_start
    weekly_activity = (
        since_ms(samples, week_start - WEEK_MS)
        .groupBy("community_id")
        .agg(
            relative_activity(where=~is_latest_week).alias("active_previous"),
            relative_activity(where=is_latest_week).alias("active_latest"),
        )
        .filter(F.col("active_latest").isNotNull() & (F.col("active_previous") > 0))
        .withColumn("ratio", F.col("active_latest") / F.col("active_previous"))
    )
    trends = materialize(replace_id_with_name(weekly_activity, communities))
    return with_rank(trends, [], ranking_sort_keys("ratio")).select(
        "rank", *trends.columns
    )


def run_daily_leaderboard(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """List each day's most active communities, with their previous rank and leaderboard streak."""
    return compute_daily_leaderboard(*read_history(spark, folder), k)


def run_subscriber_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Track each community's closing subscriber count from day to day."""
    return compute_subscriber_growth(*read_history(spark, folder))


def run_trending_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Rank communities by their activity in the latest week relative to the previous week."""
    return rank_trending_communities(*read_history(spark, folder))
