"""Data quality audits for inputs that the collector does not validate: samples and the watchlist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.activity import TIME_ORDER, has_valid_creation_time
from throngmeter.functions.clock import HOUR_MS, utc_day
from throngmeter.functions.text import ascii_lower
from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    row_position,
)
from throngmeter.operators.skew import HotKeys
from throngmeter.plans.collector.registry import clean_watchlist
from throngmeter.plans.maintenance.compaction import DEDUP_KEY
from throngmeter.schemas import SAMPLES
from throngmeter.sources.inputs import read_history, read_table
from throngmeter.sources.scratch import materialize, new_work_folder
from throngmeter.sources.tables import save


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""
    subscribers = F.col("subscribers")
    accounts = F.col("accounts_active")
    return {
        "orphan": F.col("is_orphan"),
        "null_count": subscribers.isNull() | accounts.isNull(),
        "negative_count": (subscribers < 0) | (accounts < 0),
        "zero_subscribers": subscribers == 0,
        "active_over_subscribers": accounts > subscribers,
        "bad_created": ~has_valid_creation_time(),
        "repeated": F.col("sample_id") > F.col("original_id"),
    }


def _sample_counts(samples: DataFrame) -> DataFrame:
    """Materialize sample counts per community and day. Each duplicated key gets a separate row with its ``ts_ms``."""
    key_counts = samples.groupBy(*DEDUP_KEY).agg(
        F.min("sample_id").alias("original_id"), F.count("*").alias("count")
    )
    duplicate_ts = F.when(F.col("count") > 1, F.col("ts_ms")).alias("ts_ms")
    by_day = key_counts.groupBy(
        "community_id", utc_day("ts_ms").alias("day"), duplicate_ts
    )
    return materialize(
        by_day.agg(
            F.min("original_id").alias("original_id"), F.sum("count").alias("count")
        )
    )


def _violating_samples(
    samples: DataFrame, sample_counts: DataFrame, communities: DataFrame
) -> DataFrame:
    """Return one row per invalid sample, listing the rules it violates in ``broken_rules``."""
    orphan_ids = (
        sample_counts.select("community_id")
        .distinct()
        .join(communities, "community_id", "left_anti")
    )
    violation_lookups = {
        ("community_id",): orphan_ids.withColumn("is_orphan", F.lit(True)),
        DEDUP_KEY: sample_counts.dropna(subset="ts_ms").select(
            *DEDUP_KEY, "original_id"
        ),
    }
    # Join back only the orphaned and duplicated keys. There are usually few enough to avoid shuffling the samples.
    flagged = samples
    for join_keys, lookup in violation_lookups.items():
        hot_keys = HotKeys.counted(
            sample_counts.dropna(subset=list(join_keys)), join_keys, "count"
        )
        flagged = skew_aware_join(
            flagged, materialize(lookup), join_keys, "sample_id", "left", hot_keys
        )
    rules = _violation_conditions()
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return flagged.filter(F.greatest(*rules.values())).select(
        *SAMPLES.names, violated_rules.alias("broken_rules")
    )


def sample_quality_audit(
    samples: DataFrame, communities: DataFrame, quarantine_path: str
) -> DataFrame:
    """Write the violating samples to ``quarantine_path`` and count the violations per UTC day and rule."""
    day = utc_day("ts_ms").alias("day")
    sample_counts = _sample_counts(samples)
    quarantined = save(
        _violating_samples(samples, sample_counts, communities), quarantine_path
    )
    violations = (
        quarantined.select(
            day, F.explode("broken_rules").alias("rule"), "community_id", "sample_id"
        )
        .groupBy("day", "rule")
        .agg(
            F.count("*").alias("violations"),
            F.count_distinct("community_id").alias("community_count"),
            F.min("sample_id").alias("first_sample_id"),
        )
    )
    with_totals = violations.join(
        sample_counts.groupBy("day").agg(F.sum("count").alias("count")), "day"
    )
    return with_totals.withColumn("share", F.col("violations") / F.col("count")).drop(
        "count"
    )


def frozen_readings(
    samples: DataFrame, min_samples: int = 5, min_duration_ms: int = HOUR_MS
) -> DataFrame:
    """Find long runs of consecutive samples with both counts unchanged, a sign that the site served stale data."""
    readings = samples.select(
        "community_id", *TIME_ORDER, "subscribers", "accounts_active"
    ).dropna()
    history = OrderedGroups(readings, ["community_id"], TIME_ORDER)
    counts = F.struct("subscribers", "accounts_active")
    with_adjacent = history.scan(
        readings,
        before=previous_non_null(counts),
        after=next_non_null(counts),
        position=row_position(),
    )
    is_start = ~counts.eqNullSafe(F.col("before"))
    is_end = ~counts.eqNullSafe(F.col("after"))
    # Keep only the first and last row of each multi-sample run, so each end row directly follows its start row.
    boundaries = materialize(
        with_adjacent.filter(is_start != is_end).select(
            *readings.columns, "position", is_end.alias("closes")
        )
    )
    return (
        history.scan(boundaries, start=previous_non_null(F.struct("ts_ms", "position")))
        .filter("closes")
        .select(
            "community_id",
            F.col("start.ts_ms").alias("start_ms"),
            F.col("ts_ms").alias("end_ms"),
            (F.col("position") - F.col("start.position") + 1).alias("sample_count"),
            "subscribers",
            "accounts_active",
        )
        .filter(
            (F.col("sample_count") >= min_samples)
            & (F.col("end_ms") - F.col("start_ms") >= min_duration_ms)
        )
    )


def watchlist_audit(watchlist: DataFrame, communities: DataFrame) -> DataFrame:
    """Report each listed or registered name's ``state``, watchlist occurrences and number of other case variants."""
    listed = clean_watchlist(watchlist).groupBy("name")
    listed = listed.agg(
        F.count("*").alias("times_listed"), F.min("line_no").alias("first_line_no")
    )
    list_status = F.when(F.col("times_listed").isNull(), "unlisted").otherwise("listed")
    active_status = F.when(F.col("is_active"), "active").otherwise("inactive")
    names = materialize(
        listed.join(communities, "name", "full").select(
            "name",
            F.when(F.col("community_id").isNull(), "new")
            .otherwise(F.concat_ws("_", list_status, active_status))
            .alias("state"),
            F.coalesce("times_listed", F.lit(0)).alias("times_listed"),
            "first_line_no",
            ascii_lower("name").alias("folded"),
        )
    )
    case_variants = (
        names.groupBy("folded")
        .agg((F.count("*") - 1).alias("case_twins"))
        .filter(F.col("case_twins") > 0)
    )
    return (
        skew_aware_join(names, case_variants, ["folded"], "name", "left")
        .fillna({"case_twins": 0})
        .drop("folded")
    )


def run_sample_quality_audit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the history and count the violations per day and rule."""
    return sample_quality_audit(
        *read_history(spark, folder),
        output or new_work_folder(spark, "sample-quarantine"),
    )


def run_frozen_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods in which the site kept returning the same counts."""
    return frozen_readings(read_table(spark, folder, "samples"))


def run_watchlist_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the watchlist for new, inactive, unlisted, duplicate and case-variant names."""
    return watchlist_audit(
        read_table(spark, folder, "watchlist"), read_table(spark, folder, "communities")
    )
