"""Test that physical plans minimise scans and shuffles and run entirely in the JVM."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    capture_spark_events,
    get_physical_plan,
    count_scanned_rows,
    shared_tables_path,
)
from tests.worked_example import COMMUNITIES, SAMPLES
from throngmeter import catalog
from throngmeter.plans.monitoring.payloads import payload_shapes
from throngmeter.sources.inputs import read_table

JOBS = catalog.discover_jobs()


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*/{table}[./]", node)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "calendar_rollup",
        "chart_points",
        "rolling_activity",
        "smoothed_activity",
        "stale_communities",
        "weekly_heatmap",
    ],
)
def test_report_scans_samples_once_without_python_udfs(large_spark, odd_dump, name):
    plan = get_physical_plan(JOBS[name](large_spark, odd_dump))
    (scan,) = find_table_scans(plan, "samples")
    assert "created_utc" not in scan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def shapes_of(spark, folder: str):
    return payload_shapes(read_table(spark, folder, "responses"))


@pytest.mark.parametrize(
    "name",
    [
        "classify_responses",
        "extract_samples",
        "salvage_broken_bodies",
        "payload_shapes",
    ],
)
def test_bodies_are_parsed_once_and_never_shuffled(large_spark, odd_dump, name):
    plan = get_physical_plan(JOBS.get(name, shapes_of)(large_spark, odd_dump))
    exchanges = [
        node for node in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", node)
    ]
    assert plan.count("parseJson") == 1
    assert exchanges and not any("body#" in node for node in exchanges)


def test_balanced_sample_applies_group_limit_before_shuffle(spark, odd_dump):
    assert re.search(
        r"row_number\(\), 50, Partial",
        get_physical_plan(JOBS["balanced_sample"](spark, odd_dump)),
    )


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("late_arrivals", 2),
        ("poll_cadence", 2),
        ("activity_percentiles", 2),
        ("time_weighted_activity", 2),
        ("frozen_readings", 2),
        ("flag_history", 2),
        ("sample_quality_audit", 2),
        ("impute_active_counts", 2),
        ("compact_repeated_readings", 3),
        ("quarantine_impact", 3),
        ("surge_episodes", 4),
    ],
)
def test_job_stays_within_scan_limit_including_eager_actions(
    large_spark, tmp_path, name, passes
):
    folder = shared_tables_path("sf0.01")
    events = capture_spark_events(
        large_spark, tmp_path, lambda: JOBS[name](large_spark, folder).collect()
    )
    assert (
        1
        <= count_scanned_rows(events, "samples")
        / read_table(large_spark, folder, "samples").count()
        <= passes
    )
