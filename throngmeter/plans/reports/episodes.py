"""Community event reports: traffic surges and quarantines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.activity import TIME_ORDER, percent
from throngmeter.functions.clock import WEEK_MS, slot_of_day
from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.ordered import (
    OrderedGroups,
    previous_non_null,
    scan,
    sum_before,
)
from throngmeter.operators.ranking import exact_percentiles
from throngmeter.operators.skew import HotKeys
from throngmeter.sources.inputs import read_history
from throngmeter.sources.scratch import materialize

SURGE_FACTOR = 3


def _join_community_names(
    events: DataFrame, event_id_col: str, hot_keys: HotKeys, communities: DataFrame
) -> DataFrame:
    """Replace ``community_id`` with ``name``, using a skew-aware join since ``hot_keys`` can have many events."""
    names = communities.select("community_id", "name")
    with_names = skew_aware_join(
        events, names, ["community_id"], event_id_col, hot=hot_keys
    )
    return with_names.select("name", *events.drop("community_id").columns)


def surge_episodes(
    samples: DataFrame, communities: DataFrame, factor: float = SURGE_FACTOR
) -> DataFrame:
    """Find runs of consecutive samples with at least ``factor`` times the community's baseline active users.

    The baseline is the median over all days in the same three-hour slot of the UTC day.
    """
    valid_samples = samples.filter(F.col("accounts_active") >= 0).select(
        "community_id",
        *TIME_ORDER,
        "accounts_active",
        slot_of_day("ts_ms", 3).alias("slot"),
    )
    slot_keys = ["community_id", "slot"]
    baselines = exact_percentiles(
        valid_samples, slot_keys, "accounts_active", "sample_id", {"baseline": 0.5}
    )
    baseline = F.col("baseline")
    accounts = F.col("accounts_active")
    history = OrderedGroups(valid_samples, ["community_id"], TIME_ORDER)
    with_ratio = skew_aware_join(
        valid_samples,
        materialize(baselines.drop("group_size")),
        slot_keys,
        "sample_id",
        hot=history.hot,
    ).withColumn(
        "ratio",
        F.when((baseline > 0) & (accounts >= factor * baseline), accounts / baseline),
    )
    # Gaps and islands: the preceding non-surge sample uniquely identifies each episode within a community.
    non_surge_id = F.when(F.col("ratio").isNull(), F.col("sample_id"))
    episodes = (
        history.scan(
            with_ratio.drop("slot", "baseline"),
            last_calm=previous_non_null(non_surge_id),
        )
        .filter(F.col("ratio").isNotNull())
        .groupBy("community_id", "last_calm")
        .agg(
            F.min_by("sample_id", F.struct(*TIME_ORDER)).alias("first_sample_id"),
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("end_ms"),
            F.count("*").alias("sample_count"),
            F.max("accounts_active").alias("peak_accounts"),
            F.max("ratio").alias("peak_ratio"),
        )
    )
    return _join_community_names(
        episodes.drop("last_calm"), "first_sample_id", history.hot, communities
    )


def quarantine_impact(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Compute a community's sample count and activity in the week before and the week after each quarantine onset.

    Each onset adds three marker rows, a week apart, at which the running totals are read. A weekly total is the
    difference between two markers, so even a flapping flag adds only three rows per onset.
    """
    flags = samples.groupBy("community_id").agg(
        (F.min("quarantine") != F.max("quarantine")).alias("switches")
    )
    changed_communities = materialize(flags.filter("switches").select("community_id"))
    history = samples.select(
        "community_id", *TIME_ORDER, "subscribers", "accounts_active", "quarantine"
    )
    history = materialize(
        skew_aware_join(history, changed_communities, ["community_id"], "sample_id")
    )
    with_previous_flag = scan(
        history, ["community_id"], TIME_ORDER, before=previous_non_null("quarantine")
    )
    markers = materialize(
        with_previous_flag.filter(F.col("quarantine") & ~F.col("before"))
        .select("community_id", *TIME_ORDER, F.explode(F.lit([-1, 0, 1])).alias("mark"))
        .withColumn("ts_ms", F.col("ts_ms") + F.col("mark") * WEEK_MS)
    )

    is_sample = F.col("mark").isNull()
    # Sum as decimals to avoid precision loss: two running totals can be far larger than their difference.
    measures = {
        "samples": is_sample.cast("int"),
        "accounts_count": F.col("accounts_active").isNotNull().cast("int"),
        "accounts_sum": F.col("accounts_active").cast("decimal(27, 0)"),
        "subscribers_count": F.col("subscribers").isNotNull().cast("int"),
        "subscribers_sum": F.col("subscribers").cast("decimal(27, 0)"),
    }
    running_totals = scan(
        history.unionByName(markers, allowMissingColumns=True),
        ["community_id"],
        ["ts_ms", is_sample, "sample_id"],
        **{name: sum_before(expr) for name, expr in measures.items()},
    )

    def weekly_sum(column: str, end_marker: int) -> Column:
        return F.sum(
            F.when(F.col("mark") == end_marker, F.col(column)).when(
                F.col("mark") == end_marker - 1, -F.col(column)
            )
        )

    def weekly_mean(prefix: str, end_marker: int) -> Column:
        return F.try_divide(
            weekly_sum(f"{prefix}_sum", end_marker).cast("double"),
            weekly_sum(f"{prefix}_count", end_marker),
        )

    onsets = (
        running_totals.filter(~is_sample)
        .groupBy("community_id", "sample_id")
        .agg(
            (F.min("ts_ms") + WEEK_MS).alias("onset_ms"),
            weekly_sum("samples", 0).alias("samples_before"),
            weekly_sum("samples", 1).alias("samples_after"),
            percent(weekly_mean("accounts", 0), weekly_mean("subscribers", 0)).alias(
                "active_before"
            ),
            percent(weekly_mean("accounts", 1), weekly_mean("subscribers", 1)).alias(
                "active_after"
            ),
        )
    )
    return _join_community_names(
        onsets, "sample_id", HotKeys.probed(markers, ["community_id"]), communities
    )


def run_surge_episodes(
    spark: SparkSession, folder: str, factor: float = SURGE_FACTOR
) -> DataFrame:
    """Find episodes in which a community's active users far exceeded its baseline for the time of day."""
    return surge_episodes(*read_history(spark, folder), factor)


def run_quarantine_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a community's activity in the weeks before and after it is quarantined."""
    return quarantine_impact(*read_history(spark, folder))
