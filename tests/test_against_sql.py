"""Compare every job expressible in SQL with its reference query on the shared, edge-case and empty datasets.

The shared dataset is read through a store where the job supports it. The edge-case dataset runs without broadcasts.
"""

from __future__ import annotations

import importlib
import re

import pytest

from tests.support import assert_matches_sql, run_cases_ahead, shared_tables_path
from throngmeter import catalog
from throngmeter.sources.store import Store

JOBS = catalog.discover_jobs()
SQL_NAMES = {
    "export_json": "COMMUNITY_STATUS",
    "pairs_to_map": "TEXT_ATTRIBUTES",
    "retention_downsample": "RETENTION_REPORT",
}
ORDERED_JOBS = {
    "stale_communities",
}


def get_reference_sql(job_name: str) -> str | None:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"),
        SQL_NAMES.get(job_name, job_name.upper()),
        None,
    )


def reads_only_history(job_name: str) -> bool:
    non_history_pattern = (
        r"\b(responses|saved_responses|watchlist|peer_samples|store_settings)\b"
    )
    return job_name != "merge_case_twins" and not re.search(
        non_history_pattern, get_reference_sql(job_name)
    )


CASES = [
    (tables, name)
    for tables in ("shared", "odd", "empty")
    for name in JOBS
    if get_reference_sql(name) or tables == "empty"
]


@pytest.fixture(scope="module")
def comparisons(request, spark, large_spark, odd_dump, empty_dump, tmp_path_factory):
    stores_dir = tmp_path_factory.mktemp("stores")
    setups = {"odd": (large_spark, odd_dump), "empty": (spark, empty_dump)}

    def check_job(tables: str, name: str) -> None:
        session, data_dir = setups.get(tables) or (spark, shared_tables_path("sf0.01"))
        use_store = tables == "shared" and reads_only_history(name)
        result_df = JOBS[name](
            session,
            (
                Store(spark, str(stores_dir / name)).adopt(data_dir).root
                if use_store
                else data_dir
            ),
        )
        if sql := get_reference_sql(name):
            assert_matches_sql(result_df, data_dir, sql, ordered=name in ORDERED_JOBS)
        else:
            assert result_df.collect() == []

    with run_cases_ahead(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()


def test_only_models_and_dead_letter_replay_lack_reference_sql():
    jobs_without_sql = [
        name
        for name, job in JOBS.items()
        if not get_reference_sql(name) and ".models." not in job.__module__
    ]
    assert jobs_without_sql == ["replay_dead_letters"]
