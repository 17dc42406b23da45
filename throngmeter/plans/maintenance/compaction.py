"""Compaction jobs that deduplicate samples and collapse repeated flag values into validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.activity import TIME_ORDER
from throngmeter.functions.clock import utc_day
from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    row_position,
)
from throngmeter.operators.skew import HotKeys
from throngmeter.schemas import METRICS, SAMPLES
from throngmeter.sources.inputs import read_table
from throngmeter.sources.scratch import materialize, new_work_folder
from throngmeter.sources.tables import save

DEDUP_KEY = ("community_id", "ts_ms")
TRACKED_FLAGS = ("quarantine", "public_traffic")
_FLAG_KEY = ("community_id", "flag")


def find_duplicate_keys(samples: DataFrame) -> DataFrame:
    """Materialize each duplicated (community, timestamp) key with its number of ``copies`` and lowest sample id."""
    key_counts = samples.groupBy(*DEDUP_KEY).agg(
        F.min("sample_id").alias("original_id"), F.count("*").alias("copies")
    )
    return materialize(key_counts.filter(F.col("copies") > 1))


def compact_repeated_readings(samples: DataFrame, output: str) -> DataFrame:
    """Deduplicate samples by community and timestamp, keeping the lowest sample id.

    Each row records its number of ``copies`` and whether they conflict. The result is written to ``history`` under
    ``output``, partitioned by UTC day, and the dropped duplicates are written to ``removed``.
    """
    dup_keys = find_duplicate_keys(samples)
    hot_keys = HotKeys.counted(dup_keys, DEDUP_KEY, "copies")
    joined = skew_aware_join(
        samples.select(*SAMPLES.names),
        dup_keys.drop("copies"),
        DEDUP_KEY,
        "sample_id",
        "left",
        hot_keys,
    )
    unique = joined.filter(F.isnull("original_id")).withColumns(
        {"copies": F.lit(1), "conflicting": F.lit(False)}
    )
    duplicates = materialize(joined.filter(F.isnotnull("original_id")))
    save(
        duplicates.filter(F.col("sample_id") != F.col("original_id")),
        f"{output}/removed",
    )

    copies = F.count("*")
    conflict_checks = [
        (F.min(name) != F.max(name)) | F.count(name).between(1, copies - 1)
        for name in METRICS.names
    ]
    deduplicated = duplicates.groupBy(*DEDUP_KEY).agg(
        F.min("sample_id").alias("sample_id"),
        *(F.min_by(name, "sample_id").alias(name) for name in METRICS.names),
        copies.alias("copies"),
        F.greatest(F.lit(False), *conflict_checks).alias("conflicting"),
    )
    compacted = unique.drop("original_id").unionByName(deduplicated)
    output_rows = compacted.select(
        *SAMPLES.names, "copies", "conflicting", utc_day("ts_ms").alias("day")
    )
    return save(output_rows, f"{output}/history", by_day=True).drop("day")


def flag_history(samples: DataFrame) -> DataFrame:
    """Return the validity periods (SCD Type 2) of each tracked flag per community, ignoring nulls.

    Most flags never change, so an aggregation yields their single period. Only flags that change are sorted.
    """
    flags = samples.unpivot(
        ["community_id", *TIME_ORDER], TRACKED_FLAGS, "flag", "flag_value"
    ).dropna()
    flag_stats = materialize(
        flags.groupBy(*_FLAG_KEY).agg(
            F.lit(1).alias("version"),
            F.min("flag_value").alias("flag_value"),
            F.min("ts_ms").alias("valid_from_ms"),
            F.lit(None).cast("bigint").alias("valid_to_ms"),
            F.count("*").alias("sample_count"),
            (F.min("flag_value") != F.max("flag_value")).alias("changes"),
        )
    )
    changed_keys = flag_stats.filter("changes").select(
        *_FLAG_KEY, F.col("sample_count").alias("total")
    )
    hot_keys = HotKeys.counted(flag_stats, _FLAG_KEY, "sample_count")
    periods = _validity_periods(
        materialize(
            skew_aware_join(flags, changed_keys, _FLAG_KEY, "sample_id", hot=hot_keys)
        )
    )
    return periods.unionByName(flag_stats.filter(~F.col("changes")).drop("changes"))


def _validity_periods(flags: DataFrame) -> DataFrame:
    """Return one row per run of equal values. ``total`` must hold the row count for each community and flag."""
    groups = OrderedGroups(flags, _FLAG_KEY, TIME_ORDER)
    with_previous = groups.scan(
        flags, before=previous_non_null("flag_value"), position=row_position()
    )
    starts = materialize(
        with_previous.filter(~F.col("flag_value").eqNullSafe(F.col("before")))
    )
    return groups.scan(
        starts,
        earlier=row_position(),
        successor=next_non_null(F.struct("ts_ms", "position")),
    ).select(
        *_FLAG_KEY,
        (F.col("earlier") + 1).cast("int").alias("version"),
        "flag_value",
        F.col("ts_ms").alias("valid_from_ms"),
        F.col("successor.ts_ms").alias("valid_to_ms"),
        (F.coalesce("successor.position", "total") - F.col("position")).alias(
            "sample_count"
        ),
    )


def run_compact_repeated_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rewrite the history with one sample per community and timestamp, flagging conflicting duplicates."""
    return compact_repeated_readings(
        read_table(spark, folder, "samples"),
        output or new_work_folder(spark, "compacted"),
    )


def run_flag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse per-sample flag values into validity periods."""
    return flag_history(read_table(spark, folder, "samples"))
