"""Tests for collector startup, registration, ingestion and the full cycle, including idempotency and crash recovery."""

from __future__ import annotations

import json
import shutil
from unittest import mock

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    failing_writes,
    make_df,
    read_json_documents,
    opened_loads,
    read_rows,
    get_file_mtimes,
    write_tables,
)
from tests.worked_example import COMMUNITIES, SAMPLES
from throngmeter import schemas
from throngmeter.plans.collector import sql
from throngmeter.plans.collector.cycle import CollectorSettings, collect_and_report
from throngmeter.plans.collector.ingest import dispositions, ingest, store_overview
from throngmeter.plans.collector.registry import register_communities
from throngmeter.plans.collector.replay import replay_dead_letters, replay_report
from throngmeter.plans.collector.responses import classify_responses, extract_samples
from throngmeter.plans.collector.routing import append_dead_letters
from throngmeter.plans.collector.startup import start, upgrade_settings
from throngmeter.sources.store import Store
from throngmeter.sources.tables import MERGE_LOADS, Table

VALID_BODY = '{"data":{"subscribers":5,"accounts_active":"2","created_utc":1201233135.0,"quarantine":false}}'
NOT_FOUND_BODY = '{"error":404}'
# Synthetic responses, most of them intentionally invalid.
OUTCOME_CASES = [
    (200, "application/json", VALID_BODY, "ok"),
    (200, "application/json", '{"data":{}}', "ok"),
    (404, "application/json", '{"data":{}}', "ok"),
    (200, None, '{"data":false}', "ok"),
    (200, "TEXT/HTML", '{"data":{"error":404}}', "ok"),
    (200, None, '{"error":404,"error":1,"data":null,"data":{}}', "ok"),
    (404, "application/json", NOT_FOUND_BODY, "not_found"),
    (200, "application/json", '{"error":"404","data":{}}', "not_found"),
    (200, None, '{"error":4.04e2}', "not_found"),
    (200, None, '{"error":"404.0"}', "not_found"),
    (200, None, '{"error":"404d"}', "missing_data"),
    (200, None, '{"error":404.5}', "missing_data"),
    (403, "application/json", '{"error":403}', "missing_data"),
    (200, "application/json", '{"data":null}', "missing_data"),
    (200, "application/json", "7", "missing_data"),
    (500, "application/json", NOT_FOUND_BODY, "server_error"),
    (200, "text/html", "<html>", "server_error"),
    (200, "text/html; charset=UTF-8", "<html>", "parse_error"),
    (200, "application/json", '{"data":', "parse_error"),
    (200, "application/json", "{'data':{}}", "parse_error"),
    (200, "application/json", '{"data":{}} x', "parse_error"),
    (200, "application/json", None, "parse_error"),
]
WATCHLIST = ["# c", "  # c", "", "\tnew1 ", "beta", "new1", "a # b", "dot.com"]


def make_responses_df(spark, *rows: tuple):
    """Build a responses DataFrame from ``(id, name, body)`` tuples."""
    return make_df(
        spark,
        [(key, name, 1000 * key, 200, None, body) for key, name, body in rows],
        schemas.RESPONSES,
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    settings = [(1, "version", "0.0.1"), (2, "build", "1"), (5, "note", None)]
    dump_dir = write_tables(
        tmp_path / "dump",
        {"communities": COMMUNITIES, "samples": SAMPLES, "store_settings": settings},
    )
    return Store(spark, str(tmp_path / "store")).adopt(dump_dir)


@pytest.fixture
def watchlist(tmp_path) -> str:
    (tmp_path / "watchlist.txt").write_text("\n".join(WATCHLIST))
    return str(tmp_path / "watchlist.txt")


def test_classifies_responses_by_first_matching_outcome(spark):
    responses_df = make_df(
        spark,
        [(key, "alpha", 7, *case) for key, case in enumerate(OUTCOME_CASES)] * 2,
        schemas.RESPONSES,
    )
    assert_rows(
        classify_responses(responses_df),
        [(key, "alpha", case[3]) for key, case in enumerate(OUTCOME_CASES)],
    )
    samples = sorted(
        extract_samples(
            responses_df, make_df(spark, COMMUNITIES, schemas.COMMUNITIES)
        ).collect()
    )
    assert samples[:2] == [
        (0, 1, 7, 5, 2, None, 1201233135, False, None),
        (1, 1, 7, *[None] * 6),
    ]


def test_registration_adds_new_names_once_without_reactivating_communities(
    spark, store
):
    watchlist_df = make_df(spark, enumerate(WATCHLIST), schemas.WATCHLIST)
    expected = [(*row, False) for row in COMMUNITIES] + [
        (7, "new1", True, True),
        (8, "a # b", True, True),
    ]
    assert_rows(register_communities(store, watchlist_df), expected)
    assert_rows(
        register_communities(store, watchlist_df),
        [(*row[:3], False) for row in expected],
    )


def test_start_initializes_store_and_is_idempotent(spark, tmp_path, watchlist):
    store = Store(spark, str(tmp_path / "store"))
    names = list(enumerate(["new1", "beta", "a # b", "dot.com"], 1))
    assert_rows(
        start(store, watchlist), [(key, key, name, None) for key, name in names]
    )
    assert_rows(store.communities(), [(key, name, True) for key, name in names])
    assert_rows(
        store.settings().drop("id"),
        [("version", "0.0.2"), ("build", "2"), ("last_query", "0")],
    )
    history_df = spark.read.parquet(store.history.path)
    assert (
        history_df.drop("load", "day").schema == schemas.SAMPLES
        and history_df.count() == 0
    )

    mtimes_before = get_file_mtimes(tmp_path)
    start(store, watchlist)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_restart_upgrades_settings_and_queues_stalest_communities_first(
    store, watchlist
):
    queue_df = start(store, watchlist).orderBy("position")
    assert_rows(
        queue_df.select("position", "id"),
        enumerate([4, 6, 7, 8, 2, 1, 5], 1),
        ordered=True,
    )
    expected_settings = [
        (1, "version", "0.0.1"),
        (2, "build", "2"),
        (5, "note", None),
        (6, "last_query", "0"),
    ]
    assert_rows(store.settings(), expected_settings)
    upgrade_settings(store)
    assert len(store.setting_versions.loads()) == 1


@pytest.mark.parametrize(
    "crash_at", ["ledger", "samples", "dead_letters", "deactivations"]
)
def test_ingest_recovers_from_crash_without_duplicates(
    spark, store, tmp_path, crash_at
):
    alpha_rows = [
        (11, "alpha", VALID_BODY),
        (12, "alpha", "?"),
        (13, "alpha", NOT_FOUND_BODY),
        (14, "alpha", VALID_BODY),
    ]
    responses_df = make_responses_df(spark, (10, "beta", VALID_BODY), *alpha_rows)
    with failing_writes(crash_at):
        ingest(store, responses_df)
    ingest(store, responses_df)
    expected = [
        (1, "alpha", False, 4, 1487077199999, 1),
        (2, "beta", True, 3, 1487073800000, 0),
    ]
    assert_rows(store_overview(store).filter("community_id <= 2"), expected)
    expected_dispositions = [
        "already_stored",
        "stored",
        "parse_error",
        "not_found",
        "skipped",
    ]
    assert_rows(
        dispositions(store).select("response_id", "disposition"),
        enumerate(expected_dispositions, 10),
    )


def test_ingesting_overlapping_batches_matches_single_batch(
    large_spark, tmp_path, odd_dump
):
    store = Store(large_spark, str(tmp_path)).adopt(odd_dump)
    rows = read_rows(odd_dump, "responses")
    for batch in (rows[:400], rows[300:] + rows[:20]):
        ingest(store, make_df(large_spark, batch, schemas.RESPONSES))
    new_samples_sql = f"FROM ({sql.routed_responses()}) WHERE disposition = 'stored' AND response_id NOT IN (SELECT sample_id FROM samples)"
    history_sql = (
        f"FROM samples UNION ALL SELECT {sql.SAMPLE_COLUMNS} {new_samples_sql}"
    )
    registry_sql = (
        f"SELECT community_id, name, is_active FROM ({sql.DEACTIVATE_MISSING})"
    )
    assert_matches_sql(store.samples().drop("day"), odd_dump, history_sql)
    assert_matches_sql(store.dead_letters.read(), odd_dump, sql.DEAD_LETTERS)
    assert_matches_sql(store.communities(), odd_dump, registry_sql)

    mtimes_before = get_file_mtimes(tmp_path)
    assert ingest(store, make_df(large_spark, rows, schemas.RESPONSES)).collect() == []
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_response_is_ingested_only_after_community_is_registered(spark, store):
    responses_df = make_responses_df(spark, (20, "new1", VALID_BODY))
    assert ingest(store, responses_df).collect() == []
    store.registry.append(make_df(spark, [(7, "new1", True)], schemas.COMMUNITIES))
    assert_rows(
        ingest(store, responses_df).select("sample_id", "community_id"), [(20, 7)]
    )
    assert_rows(dispositions(store), [(20, 7, "stored", 5, 2)])


def test_ingest_reads_only_overlapping_loads_and_skips_empty_writes(spark, store):
    ingest(store, make_responses_df(spark, (1001, "alpha", VALID_BODY)))
    for table in (store.ledger, store.history):
        (first_load,) = table.loads()
        for number in range(2, 501):
            load_name = (
                f"load={number:09d}-ledger-{number}~{1000 + number}~{1000 + number}"
            )
            shutil.copytree(f"{table.path}/{first_load}", f"{table.path}/{load_name}")

    for key, expected_count in ((1001, 0), (2000, 1)):
        with opened_loads() as opened_paths, mock.patch.object(
            Table, "merge_small_loads"
        ):
            assert (
                ingest(
                    store, make_responses_df(spark, (key, "alpha", VALID_BODY))
                ).count()
                == expected_count
            )
        assert {
            path.partition("~")[2]
            for path in opened_paths
            if "/communities/" not in path
        } == {f"{key}~{key}"}
    with opened_loads() as opened_paths:
        assert (
            ingest(store, make_responses_df(spark, (2000, "alpha", VALID_BODY))).count()
            == 0
        )
    assert (
        len(store.ledger.loads()) == 502 - MERGE_LOADS
        and len(opened_paths) < MERGE_LOADS + 5
    )
    assert store.dead_letters.loads() == store.deactivations.loads() == []
    assert (
        store.samples((2000, 2000)).inputFiles() == store.history.latest().inputFiles()
    )


def test_replay_recovers_dead_letters_exactly_once_after_crash(spark, store):
    # Synthetic, intentionally malformed bodies with the expected lenient parsing outcome and subscriber count.
    cases = {
        10: ("{'data':{'subscribers':1}}", "ok", 10),
        11: ("{'data':{'subscribers':7,'accounts_active':NaN , } ,} tail", "ok", 7),
        12: ('{"data":{"x":"NaN,}\\"","subscribers":8,}}{"error":404}', "ok", 8),
        13: ("{'error':404}", "not_found", None),
        14: ('{"data":{"subscribers":9}} "', "ok", 9),
        15: ('{"data":NaN}', "missing_data", None),
        16: ("{\"data\":{'a':1}}", "parse_error", None),
        17: ('{"data":{,}}', "parse_error", None),
        18: ('{"data":{"a":1,,}}', "parse_error", None),
        19: ('{"data":[1,]}', "parse_error", None),
        20: ('{"data":{"a":-NaN}}', "parse_error", None),
        21: ('{"data":{"a":1}', "parse_error", None),
        22: ("[1] tail", "parse_error", None),
        23: (None, "parse_error", None),
    }
    ingest(
        store,
        make_responses_df(
            spark, *((key, "alpha", body) for key, (body, *_) in cases.items())
        ),
    )
    with failing_writes("recovered_letters"):
        replay_dead_letters(store)
    replay_dead_letters(store)
    expected = [
        (key, outcome, key in (11, 12, 14), subscribers)
        for key, (_, outcome, subscribers) in cases.items()
    ]
    assert_rows(
        replay_report(store).select("response_id", "outcome", "added", "subscribers"),
        expected,
    )
    assert_rows(
        store.open_letters().select("response_id", "body"),
        [(key, cases[key][0]) for key in range(15, 24)],
    )
    assert_rows(
        store_overview(store).filter("name = 'alpha'").drop("last_ts_ms"),
        [(1, "alpha", False, 6, 9)],
    )
    assert (
        dispositions(store).filter("response_id = 11").first().disposition == "stored"
    )

    mtimes_before = get_file_mtimes(store.root)
    replay_dead_letters(store)
    assert get_file_mtimes(store.root) == mtimes_before


def test_dead_letters_are_stored_without_truncation_or_duplicates(spark, tmp_path):
    bodies = [None, "", " <html>" + "x" * 200_000]
    responses_df = make_responses_df(
        spark,
        *(
            (key, "alpha", body)
            for key, body in enumerate([*bodies, NOT_FOUND_BODY, "?"])
        ),
    )
    for _ in range(2):
        dead_letters_df = append_dead_letters(
            responses_df,
            make_df(spark, COMMUNITIES, schemas.COMMUNITIES),
            str(tmp_path),
        )
        assert_rows(dead_letters_df.select("response_id", "body"), enumerate(bodies))


def test_cycle_publishes_reports_and_is_idempotent(spark, store, watchlist, tmp_path):
    rows = [
        (11, "new1", 1487090000000, 200, None, VALID_BODY),
        (12, "zero", 1487090001000, 404, None, NOT_FOUND_BODY),
    ]
    lines = [json.dumps(dict(zip(schemas.RESPONSES.names, row))) for row in rows]
    (tmp_path / "landed.json").write_text("\n".join([*lines, lines[0][:25]]))
    settings = CollectorSettings(
        store.root, watchlist, str(tmp_path / "landed.json"), str(tmp_path / "out")
    )

    ranking = collect_and_report(spark, settings).collect()
    assert [row.name for row in ranking] == ["dot.com", "new1", "alpha", "beta", "zero"]
    assert ranking[-1] == ("zero", False, 1, 0, 0, None, None, None)
    assert read_json_documents(tmp_path / "out/ranking") == [
        row.asDict() for row in ranking
    ]
    last_check = {
        "name": "new1",
        "datetime": "2017-02-14 16:33:20",
        "accounts_active": 2,
        "subscribers": 5,
    }
    assert read_json_documents(tmp_path / "out/status") == [
        {"total_records": 11, "last_check": last_check}
    ]
    assert_rows(store.damaged_lines.read(), [(lines[0][:25],)])

    mtimes_before = get_file_mtimes(store.root)
    assert collect_and_report(spark, settings).collect() == ranking
    assert get_file_mtimes(store.root) == mtimes_before


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"landing": ""}, "missing settings: landing"),
        ({"stor": "x"}, "unknown settings: stor"),
        ({"time_zone": "Moon"}, "unknown time zone"),
    ],
)
def test_collector_rejects_invalid_settings(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        CollectorSettings.from_mapping(
            {"store": "a", "watchlist": "b", "landing": "c", "output": "d"} | change
        )
