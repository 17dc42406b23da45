"""Test that per-task memory and shuffle volume stay small as the history grows."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, capture_spark_events
from throngmeter import schemas
from throngmeter.functions.clock import HOUR_MS
from throngmeter.plans.maintenance import summaries
from throngmeter.plans.reports import comparisons, series


def make_hourly_samples(
    spark: SparkSession, path: Path, num_communities: int, num_hours: int
) -> DataFrame:
    """Write one synthetic sample per community and hour to a single Parquet file and read it back."""
    row_id = F.col("id")
    spark.range(0, num_communities * num_hours, 1, 1).select(
        row_id.alias("sample_id"),
        (row_id % num_communities).alias("community_id"),
        (F.floor(row_id / num_communities) * HOUR_MS).alias("ts_ms"),
        (1000 + row_id % 7).alias("subscribers"),
        (row_id % 101).alias("accounts_active"),
    ).write.parquet(str(path))
    return spark.read.schema(schemas.SAMPLES).parquet(str(path))


def capture_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    log_dir.mkdir()
    return [
        event["Task Metrics"]
        for event in capture_spark_events(spark, log_dir, action)
        if "Task Metrics" in event
    ]


def test_snapshot_peak_memory_does_not_grow_with_load_size(spark, tmp_path):
    def measure_peak_memory(hours: int) -> int:
        samples = make_hourly_samples(spark, tmp_path / f"samples-{hours}", 100, hours)
        snapshot = summaries.LatestSnapshot(spark, str(tmp_path / f"snapshot-{hours}"))
        tasks = capture_task_metrics(
            spark, tmp_path / f"log-{hours}", lambda: snapshot.upsert(samples, "all")
        )
        return max(task["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(6000) < 1.25 * measure_peak_memory(10)


def test_snapshot_breaks_ties_by_id_and_keeps_latest_non_null_values(spark, tmp_path):
    rows = [
        (1, 1, 5),
        (2, 1, 10, 7, 9, True),
        (4, 1, 20, 1),
        (3, 1, 20, 8, 2),
        (4, 1, 20, 1),
        (5, 1, 30),
    ]
    rows += [
        (6, 2, None, 3, 4),
        (7, 2, 20, None, 6),
        (None, 2, 20, None, 8),
        (7, 2, 20, None, 5),
    ]
    snapshot = summaries.LatestSnapshot(spark, str(tmp_path))
    snapshot.upsert(make_df(spark, rows, schemas.SAMPLES), "all")
    expected = [
        (1, "a", True, 5, 30, 1, 2, True, None, None, None),
        (2, "b", True, 20, 20, 3, 6, *[None] * 4),
    ]
    assert_rows(
        snapshot.current(
            make_df(spark, [row[:3] for row in expected], schemas.COMMUNITIES)
        ),
        expected,
    )


def test_rollup_shuffles_load_at_most_twice_to_aggregate_and_merge(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("throngmeter.operators.sizes.MAX_TASK_BYTES", 8 << 10)
    samples = make_hourly_samples(spark, tmp_path / "samples", 50, 240)
    rollup = summaries.HourlyRollup(spark, str(tmp_path / "rollup"))
    tasks = capture_task_metrics(
        spark, tmp_path / "log", lambda: rollup.upsert(samples, "all")
    )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        <= 2 * 50 * 240
    )
    assert 10 < len(list(tmp_path.glob("rollup/changes/*/day=*/*.parquet"))) < 30
    assert_rows(rollup.totals().groupBy("sample_count").count(), [(1, 50 * 240)])


def assert_no_task_skew(
    spark: SparkSession, work_dir: Path, monkeypatch, report: Callable[..., DataFrame]
) -> None:
    """Assert that, with a small task size limit, every task reads under 10% of the history and results are unchanged."""
    samples = make_hourly_samples(spark, work_dir / "samples", 300, 48)
    rows = []
    communities = make_df(
        spark, [(key, f"c{key}", True) for key in range(300)], schemas.COMMUNITIES
    )
    expected = report(samples, communities).collect()
    monkeypatch.setattr("throngmeter.operators.sizes.MAX_TASK_BYTES", 2 << 10)
    tasks = capture_task_metrics(
        spark,
        work_dir / "log",
        lambda: rows.extend(report(samples, communities).collect()),
    )
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 300 * 48 / 10
    )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        < 2.2 * 300 * 48
    )
    assert expected
    assert_rows(rows, expected)


def test_correlation_partition_count_scales_with_history_size(
    spark, tmp_path, monkeypatch
):
    assert_no_task_skew(spark, tmp_path, monkeypatch, comparisons.leader_correlation)


@pytest.mark.parametrize(
    "report",
    [series.smoothed_activity, series.hourly_grid_filled, series.rolling_activity],
)
def test_series_partition_count_scales_with_history_size(
    spark, tmp_path, monkeypatch, report
):
    assert_no_task_skew(spark, tmp_path, monkeypatch, report)
