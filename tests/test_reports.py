"""Test the reports and their parameters against hand-calculated examples."""

from __future__ import annotations

import pytest

from tests.support import assert_rows, make_df, read_json_documents, write_tables
from tests.worked_example import COMMUNITIES, SAMPLES
from throngmeter import schemas
from throngmeter.plans.reports import series, status, trends


@pytest.fixture(scope="module")
def history(spark):
    return make_df(spark, SAMPLES, schemas.SAMPLES), make_df(
        spark, COMMUNITIES, schemas.COMMUNITIES
    )


def test_stale_communities_lists_never_sampled_first(history):
    expected = [
        (4, "empty", None),
        (6, "Alpha", None),
        (2, "beta", 1487073800000),
        (1, "alpha", 1487077199999),
        (5, "zero", 1487077300000),
    ]
    assert_rows(status.stale_communities(*history), expected, ordered=True)


def test_status_counts_orphans_but_excludes_them_from_last_check(
    spark, tmp_path, empty_dump
):
    dump = write_tables(
        tmp_path / "dump", {"samples": SAMPLES, "communities": COMMUNITIES}
    )
    output = str(tmp_path / "status")
    status.run_collection_status(spark, dump, output=output)
    last_check = {
        "name": "beta",
        "datetime": "2017-02-14 12:00:50",
        "accounts_active": 70,
        "subscribers": None,
    }
    assert read_json_documents(output) == [
        {"total_records": 10, "last_check": last_check}
    ]
    status.run_collection_status(spark, empty_dump, output=output)
    assert read_json_documents(output) == [{"total_records": 0, "last_check": None}]
    status.run_export_json(spark, dump, output=output)
    assert {
        "name": "empty",
        "is_active": True,
        "total_records": 0,
        "last_check": None,
    } in read_json_documents(output)


def test_settings_readout_preserves_strings_and_nulls(spark, tmp_path):
    dump = write_tables(
        tmp_path / "dump",
        {"store_settings": [(1, "build", "2"), (2, "a.b", None), (3, "A.b", " ")]},
    )
    status.run_settings_readout(spark, dump, str(tmp_path / "settings"))
    assert read_json_documents(tmp_path / "settings") == [
        {"settings": {"build": "2", "a.b": None, "A.b": " "}}
    ]


def test_smoothed_activity_matches_ewma_recurrence_over_years(spark, history):
    hours = [
        hour for hour in range(400_000, 420_000, 7) if not 405_000 < hour < 413_000
    ]
    samples = [(hour, 1, hour * 3_600_000, 100, hour * 37 % 101) for hour in hours]
    expected, smoothed, prev_hour = [], 0.0, None
    for hour, _, _, _, active in samples:
        decay = 0 if prev_hour is None else 0.5 ** ((hour - prev_hour) / 6)
        smoothed = decay * smoothed + (1 - decay) * active
        prev_hour = hour
        expected.append(("alpha", hour * 3600, float(active), smoothed))
    assert_rows(
        series.smoothed_activity(make_df(spark, samples, schemas.SAMPLES), history[1]),
        expected,
    )


def test_leaderboard_reports_previous_rank_outside_top_k(spark, history):
    days = {0: {1: 9, 2: 5, 3: 1}, 1: {1: 1, 2: 5, 3: 9}, 2: {3: 9}, 4: {3: 9}}
    rows = [
        (10 * day + key, key, day * 86_400_000, 100, count)
        for day in days
        for key, count in days[day].items()
    ]
    leaderboard_df = trends.compute_daily_leaderboard(
        make_df(spark, rows, schemas.SAMPLES), history[1], k=1
    ).orderBy("day")
    expected = [
        ("alpha", None, 1),
        ("dot.com", 3, 1),
        ("dot.com", 1, 2),
        ("dot.com", None, 1),
    ]
    assert_rows(
        leaderboard_df.select("name", "previous_rank", "streak_days"),
        expected,
        ordered=True,
    )
