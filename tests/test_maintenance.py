"""Test the table output and idempotency of imports, merges, summaries, retention and audits."""

from __future__ import annotations

import json
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    failing_writes,
    make_df,
    read_rows,
    get_file_mtimes,
)
from tests.worked_example import COMMUNITIES, SAMPLES
from throngmeter import schemas
from throngmeter.functions.clock import DAY_MS
from throngmeter.plans.collector.cycle import store_ranking
from throngmeter.plans.collector.ingest import dispositions, ingest, store_overview
from throngmeter.plans.maintenance import sql
from throngmeter.plans.maintenance.compaction import compact_repeated_readings
from throngmeter.plans.maintenance.moving import consolidate, import_sqlite_store
from throngmeter.plans.maintenance.peers import import_peer_store, merge_peer_store
from throngmeter.plans.maintenance.retention import (
    downsample_history,
    list_expired_partitions,
    run_retention_downsample,
)
from throngmeter.plans.maintenance.saved_answers import parse_saved_responses
from throngmeter.plans.maintenance.summaries import HourlyRollup, LatestSnapshot
from throngmeter.plans.maintenance.twins import merge_case_twins
from throngmeter.plans.monitoring.quality import sample_quality_audit
from throngmeter.plans.reports.sql import ACTIVITY_BY_COMMUNITY
from throngmeter.sources.inputs import read_history, read_table
from throngmeter.sources.sqlite import read_sqlite_table
from throngmeter.sources.store import Store

PEERS = [(1, "alpha", 0), (2, "gamma", 1), (3, "dot.com", 1)]
PEER_SAMPLES = [
    (1, 1, 1487073600000, "100", "99"),  # timestamp already in the local store
    (2, 1, 1487073600001, "12,480", "7", "true"),
    (3, 2, 1487073600000, "10", "1"),
    (4, 2, 1487073600000, "10", "9"),  # duplicate key within the peer data
    (5, 8, 1487073600000, "10", "1"),  # unknown community ID
]


@pytest.fixture
def peer(spark):
    return make_df(spark, PEER_SAMPLES, schemas.PEER_SAMPLES), make_df(
        spark, PEERS, schemas.PEER_COMMUNITIES
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path / "store"))
    store.registry.append(make_df(spark, COMMUNITIES, schemas.COMMUNITIES), "first")
    store.append_samples(make_df(spark, SAMPLES, schemas.SAMPLES), "first")
    return store


def test_peer_import_quarantines_invalid_rows_with_raw_values(spark, peer, tmp_path):
    assert import_peer_store(*peer, str(tmp_path)).count() == len(PEER_SAMPLES)
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "row_id", "subscribers", "bad_fields"
    )
    assert_rows(
        quarantine, [(2, "12,480", "subscribers,public_traffic"), (5, "10", "")]
    )
    assert list(tmp_path.glob("samples/*/day=2017-02-14"))
    with pytest.raises(RuntimeError, match="read 5 peer samples but wrote 9"):
        import_peer_store(peer[0], peer[1].union(peer[1]), str(tmp_path))


def test_peer_merge_recovers_from_crash_and_is_idempotent(store, peer):
    with failing_writes("samples"):
        merge_peer_store(store, *peer)
    merged = (
        merge_peer_store(store, *peer)
        .filter("name IN ('alpha', 'gamma', 'dot.com')")
        .drop("active")
    )
    assert_rows(
        merged,
        [
            ("alpha", 1, False, 3, 1),
            ("gamma", 100, True, 0, 1),
            ("dot.com", 3, False, 1, 0),
        ],
    )
    added = store.samples().filter("sample_id < 0")
    assert_rows(
        added.select("community_id", "subscribers", "accounts_active"),
        [(1, None, 7), (100, 10, 1)],
    )
    assert store.samples().select("sample_id").distinct().count() == len(SAMPLES) + 2
    assert_rows(
        store.peer_quarantine.read().select("row_id", "reason"),
        [(5, "unknown_peer_id")],
    )

    mtimes_before = get_file_mtimes(store.root)
    merge_peer_store(store, *peer)
    assert get_file_mtimes(store.root) == mtimes_before


def test_saved_responses_redact_every_token_occurrence(spark):
    def make_json(header: str, value: str, token: str) -> str:
        request = {"path": f"/r/alpha{token}/about", "headers": {header: value}}
        response = {
            "status": 400,
            "headers": {"content-type": token},
            "content": f"bad token {token}!",
            "error": {},
        }
        return json.dumps({"request": request, **response})

    # These are dummy tokens, not real credentials.
    docs = [
        make_json("Authorization", "bearer MADE-UP", "MADE-UP"),
        make_json("authorization", "BEARER x", "x"),
    ]
    docs += [
        make_json("AUTHORIZATION", "$. y", "$. y"),
        make_json("Authorization", "bearer ", ""),
        docs[0][:-3],
    ]
    responses = make_df(
        spark,
        [(f"data/{i}.txt", doc) for i, doc in enumerate(docs)],
        schemas.SAVED_RESPONSES,
    )
    expected = [
        *(
            (
                i,
                "parse_error",
                "alpha[redacted]",
                400,
                "[redacted]",
                "bad token [redacted]!",
            )
            for i in range(3)
        ),
        (3, "parse_error", "alpha", 400, "", "bad token !"),
        (4, "unreadable", None, None, None, None),
    ]
    assert_rows(
        parse_saved_responses(responses),
        [(f"data/{row[0]}.txt", *row) for row in expected],
    )


def test_summaries_are_unaffected_by_load_order_replays_or_crashes(
    spark, tmp_path, odd_dump
):
    rows = read_rows(odd_dump, "samples")
    loads = {
        "newer": make_df(spark, rows[1500:], schemas.SAMPLES),
        "older": make_df(spark, rows[:1500], schemas.SAMPLES),
    }
    rollup = HourlyRollup(spark, str(tmp_path / "hours"))
    snapshot = LatestSnapshot(spark, str(tmp_path / "latest"))
    for summary in (rollup, snapshot):
        summary.upsert(loads["newer"], "newer")
        with failing_writes("merged"):
            summary.upsert(loads["older"], "older")
        for label, load in loads.items():
            summary.upsert(load, label)
    assert_matches_sql(rollup.totals(), odd_dump, sql.HOURLY_TOTALS)
    assert_matches_sql(
        snapshot.current(read_table(spark, odd_dump, "communities")),
        odd_dump,
        sql.LATEST_SNAPSHOT,
    )


def test_retention_preserves_ranking_and_handles_late_arriving_samples(
    spark, tmp_path, odd_dump
):
    samples, communities = read_history(spark, odd_dump)
    store = Store(spark, str(tmp_path))
    store.registry.append(communities)
    store.append_samples(samples.filter("NOT quarantine <=> true"))
    downsample_history(store)
    store.append_samples(samples.filter("quarantine"))
    assert_matches_sql(
        store_ranking(store).drop("is_active", "sample_count"),
        odd_dump,
        ACTIVITY_BY_COMMUNITY,
    )
    downsample_history(store)
    assert_matches_sql(
        store_ranking(store).drop("is_active", "sample_count"),
        odd_dump,
        ACTIVITY_BY_COMMUNITY,
    )

    retained_partitions = {
        f"day={row.day}" for row in store.samples().select("day").distinct().collect()
    }
    assert len(retained_partitions) == 7
    assert {
        Path(store.history.path, partition)
        for partition in list_expired_partitions(store)
    } == {
        partition
        for partition in tmp_path.glob("samples/*/day=*")
        if partition.name not in retained_partitions
    }
    mtimes_before = get_file_mtimes(tmp_path)
    downsample_history(store)
    downsample_history(store, keep_days=30)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_case_duplicates_and_their_summaries_merge_exactly_once_after_crash(
    spark, store, tmp_path
):
    later_ms = SAMPLES[0][2] + 20 * DAY_MS
    store.append_samples(
        make_df(spark, [(11, 6, 0, 100, 1), (12, 6, later_ms, 100, 1)], schemas.SAMPLES)
    )
    downsample_history(store)
    overview_before = store_overview(store).collect()
    with failing_writes("moved_samples"):
        merge_case_twins(store)
    assert_rows(store_overview(store), overview_before)
    merge_case_twins(store)
    store.append_samples(
        make_df(spark, [(13, 6, later_ms + 20 * DAY_MS)], schemas.SAMPLES)
    )
    merge_case_twins(store)
    assert_rows(store.samples().select("sample_id", "community_id"), [(12, 1), (13, 1)])

    mtimes_before = get_file_mtimes(store.root)
    merge_case_twins(store)
    assert get_file_mtimes(store.root) == mtimes_before
    downsample_history(store)
    consolidate(store, consolidated := Store(spark, str(tmp_path / "consolidated")))
    for merged in (store, consolidated):
        counts = (
            store_overview(merged)
            .filter("community_id IN (1, 6)")
            .select("name", "is_active", "sample_count")
        )
        assert_rows(counts, [("alpha", True, 6), ("Alpha", False, 0)])


def test_retention_job_downsamples_its_own_copy_and_rejects_non_empty_output(
    spark, tmp_path, odd_dump
):
    run_retention_downsample(spark, odd_dump, keep_days=3, output=str(tmp_path))
    assert len(list(tmp_path.glob("samples/*/day=*"))) == 3
    with pytest.raises(ValueError, match="content already"):
        run_retention_downsample(spark, odd_dump, output=str(tmp_path))


def test_compaction_accounts_for_every_sample(spark, tmp_path, odd_dump):
    retained = compact_repeated_readings(
        read_table(spark, odd_dump, "samples"), str(tmp_path)
    )
    removed = spark.read.parquet(str(tmp_path / "removed"))
    assert_rows(
        retained.to(schemas.SAMPLES).union(removed.to(schemas.SAMPLES)),
        read_rows(odd_dump, "samples"),
    )
    assert list(tmp_path.glob("history/*/day=2017-02-14"))


def test_audit_quarantines_each_invalid_sample_once(spark, tmp_path):
    rows = [
        (1, 1, 5000, 10, 1, None, 5),
        (2, 1, 5000, 0, 1, None, 6),
        (3, 9, 5000, None, -1),
    ]
    history = make_df(spark, rows, schemas.SAMPLES), make_df(
        spark, COMMUNITIES, schemas.COMMUNITIES
    )
    sample_quality_audit(*history, str(tmp_path))
    expected = [
        (2, ["zero_subscribers", "active_over_subscribers", "bad_created", "repeated"]),
        (3, ["orphan", "null_count", "negative_count"]),
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("sample_id", "broken_rules"), expected
    )


def test_sqlite_import_preserves_ids(spark, tmp_path):
    path = str(tmp_path / "old store.sqlite3")
    metric_columns = ", ".join(schemas.METRICS.names)
    invalid_rows = [(11, 1, 7, "n/a", 17.5), (40, None, 7, 1, 1)]
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.execute("CREATE TABLE subs (id INTEGER PRIMARY KEY, name, is_active)")
        conn.execute("CREATE TABLE settings (id INTEGER PRIMARY KEY, key, value)")
        conn.execute(
            f"CREATE TABLE sub_info (id INTEGER PRIMARY KEY, sub_id, timestamp, {metric_columns})"
        )
        conn.executemany("INSERT INTO subs VALUES (?, ?, ?)", COMMUNITIES)
        conn.execute("INSERT INTO settings VALUES (1, 'build', 1)")
        conn.executemany(
            "INSERT INTO sub_info VALUES (?, ?, ?, ?, ?, 1, NULL, 0, NULL)",
            SAMPLES + invalid_rows,
        )
    assert (
        read_sqlite_table(spark, path, "peer_samples", ids_per_range=3).count()
        == len(SAMPLES) + 2
    )

    store = Store(spark, str(tmp_path / "store"))
    import_sqlite_store(path, store)
    assert_rows(store.communities(), COMMUNITIES)
    assert_rows(store.settings(), [(1, "build", "1")])
    expected = [*SAMPLES, (11, 1, 7, None, None)]
    assert_rows(
        store.samples().drop("day"),
        [(*row, True, None, False, None) for row in expected],
    )
    assert_rows(store.peer_quarantine.read().select("row_id"), [(40,)])


def test_consolidated_store_resumes_from_source_state(spark, store, tmp_path):
    later_ms = SAMPLES[0][2] + 20 * DAY_MS
    bodies = ['{"data":{"subscribers":7}}', "?", '{"error":404}']
    rows = [
        (response_id, "beta", later_ms, 200, None, body)
        for response_id, body in enumerate(bodies, 20)
    ]
    responses = make_df(spark, rows, schemas.RESPONSES)
    ingest(store, responses)
    downsample_history(store)

    target = Store(spark, str(tmp_path / "consolidated"))
    with failing_writes("ledger"):
        consolidate(store, target)
    consolidate(store, target)
    mtimes_before = get_file_mtimes(target.root)
    consolidate(store, target)
    assert ingest(target, responses).collect() == []
    assert (
        target.append_samples(make_df(spark, SAMPLES, schemas.SAMPLES), "first") is None
    )
    assert get_file_mtimes(target.root) == mtimes_before and all(
        len(table.loads()) <= 1 for table in target.tables()
    )
    for view in (store_overview, store_ranking, dispositions, Store.standing):
        assert_rows(view(target), view(store).collect())
    assert [
        partition.name for partition in Path(target.history.path).glob("*/day=*")
    ] == ["day=2017-03-06"]
    assert (
        ingest(
            target,
            make_df(
                spark,
                [(23, "alpha", later_ms, 200, None, bodies[0])],
                schemas.RESPONSES,
            ),
        ).count()
        == 1
    )

    store.append_samples(make_df(spark, [(30, 1, later_ms)], schemas.SAMPLES))
    for source, destination in [(target, store), (store, target)]:
        with pytest.raises(ValueError, match="content already"):
            consolidate(source, destination)
