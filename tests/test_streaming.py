"""Test that streaming jobs produce the expected results across stops, crashes and restarts."""

from __future__ import annotations

import collections
import itertools
import json
import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    failing_writes,
    make_df,
    read_json_documents,
    opened_loads,
    read_rows,
    run_sql,
    get_file_mtimes,
    write_tables,
)
from tests.worked_example import COMMUNITIES
from throngmeter import schemas
from throngmeter.functions.clock import DAY_MS, HOUR_MS
from throngmeter.plans.collector import sql as collector_sql
from throngmeter.plans.collector.ingest import dispositions
from throngmeter.plans.collector.responses import OUTCOMES
from throngmeter.plans.reports import sql as reports_sql
from throngmeter.sources.inputs import read_table
from throngmeter.sources.landing import (
    stream_store_samples,
    stream_responses,
    stream_samples,
)
from throngmeter.sources.store import Store
from throngmeter.streaming.activity import ClosedHours, HourlyActivity, LiveRanking
from throngmeter.streaming.alerts import SilenceAlerts, SurgeAlerts
from throngmeter.streaming.responses import ErrorRates, ingest_stream


class LandingZone:
    """A landing folder that simulates files arriving in sequence."""

    def __init__(self, spark, folder: Path):
        folder.mkdir()
        self._spark = spark
        self._folder = folder
        self._numbers = itertools.count(1)

    def samples(self, *batches: list[tuple]):
        """Write each batch as a Parquet file and return a streaming DataFrame over the folder."""
        for rows in batches:
            self._land(
                lambda path, rows=rows: pq.write_table(
                    make_arrow_table(rows, schemas.SAMPLES), path
                )
            )
        return stream_samples(self._spark, str(self._folder), files_per_batch=1)

    def responses(self, *batches: list[tuple]):
        """Write each batch as a JSON Lines file with a deliberately truncated last line, and return the stream."""
        for rows in batches:
            text = (
                "".join(
                    json.dumps(dict(zip(schemas.RESPONSES.names, row))) + "\n"
                    for row in rows
                )
                + '{"resp'
            )
            self._land(lambda path, text=text: path.write_text(text))
        return stream_responses(self._spark, str(self._folder), files_per_batch=1)

    def _land(self, write_file) -> None:
        file_number = next(self._numbers)
        write_file(self._folder / f"part-{file_number}")
        os.utime(
            self._folder / f"part-{file_number}", (1e9 + file_number, 1e9 + file_number)
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture(scope="module")
def communities(spark):
    return make_df(spark, COMMUNITIES, schemas.COMMUNITIES)


def test_ingest_stream_resumes_after_mid_batch_crash(spark, landing, path, odd_dump):
    rows = read_rows(odd_dump, "responses")
    store = Store(spark, path)
    store.registry.append(read_table(spark, odd_dump, "communities"))
    stream = landing.responses(rows[:350], rows[350:] + rows[:60])
    with failing_writes("samples"):
        ingest_stream(stream, store).awaitTermination()
    ingest_stream(stream, store).awaitTermination()

    routed_sql = collector_sql.routed_responses()
    dispositions_df = dispositions(store).select(
        "response_id", "community_id", "disposition"
    )
    assert_matches_sql(
        dispositions_df,
        odd_dump,
        f"SELECT response_id, community_id, disposition FROM ({routed_sql})",
    )
    stored_sql = f"SELECT {collector_sql.SAMPLE_COLUMNS} FROM ({routed_sql}) WHERE disposition = 'stored'"
    assert_matches_sql(store.samples().drop("day"), odd_dump, stored_sql)
    assert_matches_sql(store.dead_letters.read(), odd_dump, collector_sql.DEAD_LETTERS)


def test_error_rates_count_each_response_once_per_sliding_window(
    spark, landing, path, odd_dump
):
    rows = read_rows(odd_dump, "responses")
    job = ErrorRates(spark, path)
    stream = landing.responses(rows[300:], rows[:320])
    with failing_writes("changes"):
        job.start(stream).awaitTermination()
    job.start(stream).awaitTermination()

    windows = collections.defaultdict(collections.Counter)
    for time, outcome in run_sql(
        odd_dump, f"SELECT received_ms, outcome FROM ({collector_sql.OUTCOMES})"
    ).fetchall():
        for offset in (0, 1):
            windows[(time // 300_000 - offset) * 300_000][outcome] += 1
    expected = [
        (
            start,
            counts.total(),
            *(counts[outcome] for outcome in OUTCOMES),
            1 - counts["ok"] / counts.total(),
        )
        for start, counts in windows.items()
    ]
    assert_rows(job.read(), expected)


def test_hourly_activity_streamed_from_store_matches_batch_report(
    spark, tmp_path, path, odd_dump
):
    rows = read_rows(odd_dump, "samples")
    store = Store(spark, str(tmp_path / "store"))
    job = HourlyActivity(spark, path, read_table(spark, odd_dump, "communities"))
    for batch in (rows[:1200], rows[1200:]):
        store.append_samples(make_df(spark, batch, schemas.SAMPLES))
        job.start(stream_samples(spark, store.history.path)).awaitTermination()
    assert_matches_sql(
        job.read().drop("sample_count"), odd_dump, reports_sql.HOURLY_ACTIVITY
    )


def test_hour_closes_once_even_when_orphan_advances_watermark(
    spark, landing, path, communities
):
    job = ClosedHours(spark, path, communities)
    assert job.read().collect() == []
    job.start(
        landing.samples([(1, 1, 10 * HOUR_MS, 100, 1), (2, 99, 13 * HOUR_MS - 1)])
    ).awaitTermination()
    assert job.read().collect() == []
    job.start(
        landing.samples([(3, 1, 11 * HOUR_MS - 1, 100, 3), (4, 99, 13 * HOUR_MS)])
    ).awaitTermination()
    assert_rows(job.read(), [("alpha", 36000, 2, 2.0)])
    job.start(
        landing.samples([(5, 1, 10 * HOUR_MS, 100, 50), (6, 1, 12 * HOUR_MS, 100, 50)])
    ).awaitTermination()
    assert_rows(job.read(), [("alpha", 36000, 2, 2.0)])


def test_closed_hours_handles_pre_epoch_timestamps(spark, landing, path, communities):
    job = ClosedHours(spark, path, communities)
    stream = landing.samples(
        [(1, 1, -10 * HOUR_MS, 100, 1)],
        [(2, 1, -9 * HOUR_MS - 1, 100, 3), (3, 99, -7 * HOUR_MS)],
    )
    with failing_writes("hours"):
        job.start(stream).awaitTermination()
    job.start(stream).awaitTermination()
    assert_rows(job.read(), [("alpha", -36000, 2, 2.0)])


def test_running_stream_reads_adopted_samples_and_newly_registered_communities(
    spark, tmp_path, path
):
    dump = write_tables(
        tmp_path / "dump", {"communities": COMMUNITIES, "samples": [(1, 1, 0, 100, 1)]}
    )
    store = Store(spark, str(tmp_path / "store")).adopt(dump)
    job = ClosedHours(spark, path, store.communities)
    query = job.start(stream_store_samples(store), "100 milliseconds")
    try:
        query.processAllAvailable()
        store.registry.append(make_df(spark, [(7, "new", True)], schemas.COMMUNITIES))
        store.append_samples(
            make_df(spark, [(2, 7, 0, 100, 5), (3, 7, 3 * HOUR_MS)], schemas.SAMPLES)
        )
        # The first call may return based on a file listing that started before the load was committed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.read(), [("alpha", 0, 1, 1.0), ("new", 0, 1, 5.0)])


@pytest.mark.parametrize(
    "kind",
    [HourlyActivity, ClosedHours, LiveRanking, SilenceAlerts, SurgeAlerts, ErrorRates],
)
def test_stream_restart_raises_on_missing_checkpoint(
    spark, landing, tmp_path, path, communities, kind
):
    if kind is ErrorRates:
        job_args = []
        stream = landing.responses([(1, "alpha", 0, 200)])
    else:
        job_args = [communities]
        stream = landing.samples([(1, 1, 0, 100, 1)])
    kind(spark, path, *job_args).start(stream).awaitTermination()
    restored_path = shutil.copytree(
        path, tmp_path / "restored", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(ValueError, match="checkpoint that is gone"):
        kind(spark, str(restored_path), *job_args).start(stream)


def test_error_rates_batch_does_not_read_or_rewrite_other_partitions(spark, path):
    job = ErrorRates(spark, path)
    job.apply(make_df(spark, [(1, "alpha", HOUR_MS, 500)], schemas.RESPONSES), "first")
    (first_partition,) = Path(job.windows.merged.path).glob("*/day=1970-01-01")
    mtimes = get_file_mtimes(first_partition)
    with opened_loads() as opened_paths:
        job.apply(
            make_df(spark, [(2, "alpha", DAY_MS + HOUR_MS, 500)], schemas.RESPONSES),
            "second",
        )
    assert get_file_mtimes(first_partition) == mtimes and not any(
        "load=000000001" in folder for folder in opened_paths
    )
    assert job.read().count() == 4


def test_silence_alerts_batch_does_not_read_or_rewrite_closed_alerts(
    spark, path, communities
):
    job = SilenceAlerts(spark, path, communities)
    job.apply(make_df(spark, [(1, 1, 0), (2, 1, 2 * DAY_MS)], schemas.SAMPLES), "first")
    (closed_partition,) = Path(job.closed.merged.path).glob("*/day=*")
    mtimes = get_file_mtimes(closed_partition)
    with opened_loads() as opened_paths:
        job.apply(make_df(spark, [(3, 1, 4 * DAY_MS)], schemas.SAMPLES), "second")
    assert (
        get_file_mtimes(closed_partition) == mtimes
        and str(closed_partition) not in opened_paths
    )
    assert_rows(
        job.read(),
        [
            ("alpha", 0, 2 * DAY_MS, 2 * DAY_MS),
            ("alpha", 2 * DAY_MS, 4 * DAY_MS, 2 * DAY_MS),
        ],
    )


def test_silence_alerts_are_independent_of_arrival_order(spark, path):
    rng, keys = random.Random(2), range(40)
    rows = [
        (sample_id, rng.choice(keys), rng.randrange(-20, 20) * DAY_MS // 2)
        for sample_id in range(400)
    ]
    rows.sort(key=lambda row: row[2] + rng.randrange(12) * DAY_MS)
    job = SilenceAlerts(
        spark,
        path,
        make_df(spark, [(key, str(key), True) for key in keys], schemas.COMMUNITIES),
    )
    for offset in range(0, 400, 100):
        job.apply(
            make_df(spark, rows[offset : offset + 100], schemas.SAMPLES), str(offset)
        )
    max_event_time = max(row[2] for row in rows)
    expected = []
    for key in keys:
        times = sorted(row[2] for row in rows if row[1] == key)
        gaps = zip(times, [*times[1:], None], [*times[1:], max_event_time])
        expected += [
            (str(key), start, resumed, end - start)
            for start, resumed, end in gaps
            if end - start > DAY_MS
        ]
    assert_rows(job.read(), expected)


def test_live_ranking_retains_history_for_communities_outside_top_k(
    spark, landing, path, communities
):
    job = LiveRanking(spark, path, communities, k=1)
    job.start(
        landing.samples([(1, 1, 9000, 100, 10), (2, 2, 8000, 100, 20)])
    ).awaitTermination()
    assert_rows(job.read(), [(1, "beta", 20.0, 1, 8000, 20, 2)])
    stream = landing.samples(
        [(3, 1, 2000, 100, 50), (4, 1, 1000, 100, None), (5, 99, 3000, 1, 1)]
    )
    with failing_writes("leaders"):
        job.start(stream).awaitTermination()
    assert_rows(job.read(), [(1, "beta", 20.0, 1, 8000, 20, 2)])
    job.start(stream).awaitTermination()
    assert_rows(job.read(), [(1, "alpha", 30.0, 3, 1000, None, 5)])
    last_check = {
        "name": "alpha",
        "datetime": "1970-01-01 00:00:01",
        "accounts_active": None,
        "subscribers": 100,
    }
    assert read_json_documents(job.status.path) == [
        {"total_records": 5, "last_check": last_check}
    ]


def test_silence_alerts_are_opened_closed_split_and_retracted(
    spark, landing, path, communities
):
    job = SilenceAlerts(spark, path, communities)
    job.start(
        landing.samples([(1, 1, 0), (2, 2, 2 * DAY_MS), (3, 3, 0), (4, 99, 3 * DAY_MS)])
    ).awaitTermination()
    assert_rows(job.read(), [("alpha", 0, None, 3 * DAY_MS)])
    stream = landing.samples([(5, 1, 5 * DAY_MS)])
    with failing_writes("alerts"):
        job.start(stream).awaitTermination()
    job.start(stream).awaitTermination()
    assert_rows(
        job.read(),
        [("alpha", 0, 5 * DAY_MS, 5 * DAY_MS), ("beta", 2 * DAY_MS, None, 3 * DAY_MS)],
    )
    job.start(
        landing.samples([(6, 1, 2 * DAY_MS), (7, 2, 3 * DAY_MS), (8, 2, 4 * DAY_MS)])
    ).awaitTermination()
    assert_rows(
        job.read(),
        [
            ("alpha", 0, 2 * DAY_MS, 2 * DAY_MS),
            ("alpha", 2 * DAY_MS, 5 * DAY_MS, 3 * DAY_MS),
        ],
    )


def test_surge_alerts_match_sequential_reference(spark, landing, path, odd_dump):
    rows = read_rows(odd_dump, "samples")
    names = {row[0]: row[1] for row in read_rows(odd_dump, "communities")}
    histories = collections.defaultdict(list)
    expected = []
    for sample_id, community_id, time, _, accounts, *_ in rows:
        if community_id in names and accounts is not None and accounts >= 0:
            recent = histories[community_id][-12:]
            if len(recent) == 12 and 0 < 3 * sum(recent) <= 12 * accounts:
                expected.append(
                    (sample_id, names[community_id], time, accounts, sum(recent) / 12)
                )
            histories[community_id].append(accounts)

    job = SurgeAlerts(spark, path, read_table(spark, odd_dump, "communities"))
    stream = landing.samples(rows[:900], rows[900:905], rows[905:])
    with failing_writes("recent"):
        job.start(stream).awaitTermination()
    job.start(stream).awaitTermination()
    assert len(expected) > 50
    assert_rows(job.read(), expected)
