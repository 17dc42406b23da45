"""Test tables, the store, scratch space and the landing zone readers."""

from __future__ import annotations

import datetime
import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    failing_writes,
    make_df,
    read_json_documents,
    read_rows,
    get_file_mtimes,
)
from throngmeter import schemas
from throngmeter.schemas import DATE, LONG, TEXT, schema
from throngmeter.sources import files, landing, scratch
from throngmeter.sources.inputs import read_table
from throngmeter.sources.merged import MergedTable
from throngmeter.sources.store import HISTORY, Store
from throngmeter.sources.tables import (
    MERGE_LOADS,
    Table,
    export_json,
    find_retired_folders,
    save,
)

COUNTS_SCHEMA = schema(key=TEXT, count=LONG, day=DATE)
MONDAY = datetime.date(2017, 2, 13)
TUESDAY = datetime.date(2017, 2, 14)


def add_up(rows):
    return rows.groupBy("key", "day").agg(F.sum("count").alias("count"))


def test_missing_store_reads_as_empty_with_schema(spark, tmp_path):
    store = Store(spark, str(tmp_path / "nowhere"))
    assert not store.exists()
    assert store.samples().schema == HISTORY
    assert (
        store.samples().collect()
        == store.communities().collect()
        == store.settings().collect()
        == []
    )
    assert not (tmp_path / "nowhere").exists()


def test_read_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "samples")


def test_append_samples_round_trips_and_is_idempotent(spark, tmp_path, odd_dump):
    rows = read_rows(odd_dump, "samples")
    store = Store(spark, str(tmp_path))
    for label, batch in [
        ("early", rows[:900]),
        ("late", rows[900:]),
        ("early", rows[:900]),
    ]:
        store.append_samples(make_df(spark, batch, schemas.SAMPLES), label)
    expected = [
        (*row, datetime.date(1970, 1, 1) + datetime.timedelta(milliseconds=row[2]))
        for row in rows
    ]
    assert_rows(read_table(spark, str(tmp_path), "samples"), expected)
    assert list(tmp_path.glob("samples/load=*-early~*/day=2017-02-13/*.parquet"))
    assert spark.read.parquet(store.history.path).count() == len(rows)


def test_append_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path / "counts"), COUNTS_SCHEMA)
    df = make_df(spark, [("a", 1, MONDAY)], COUNTS_SCHEMA)
    with failing_writes("counts"):
        table.append(df, "first")
    assert table.append(df.limit(0)) is None
    assert get_file_mtimes(tmp_path) == {}
    table.append(df, "first")
    assert_rows(table.read(), [("a", 1, MONDAY)])


def test_append_rejects_unsafe_labels_and_missing_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    df = make_df(spark, [], COUNTS_SCHEMA)
    with pytest.raises(ValueError, match="label"):
        table.append(df, "../elsewhere")
    with pytest.raises(ValueError, match="count"):
        table.append(df.drop("count"))


def test_save_replaces_result_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    for version in range(3):
        save(make_df(spark, [("a", version)], COUNTS_SCHEMA), str(tmp_path / "result"))
    assert_rows(spark.read.parquet(str(tmp_path / "result")).select("count"), [(2,)])
    (retired_folder,) = find_retired_folders(spark, str(tmp_path))
    assert_rows(spark.read.parquet(f"{retired_folder}/*").select("count"), [(0,), (1,)])
    assert (tmp_path / "notes.txt").exists()


def test_replace_deletes_old_versions_from_current_run_only(spark, tmp_path):
    Table(spark, str(tmp_path), COUNTS_SCHEMA).replace(
        make_df(spark, [], COUNTS_SCHEMA), "earlier-run"
    )
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    for version in range(3):
        table.replace(make_df(spark, [("a", version)], COUNTS_SCHEMA), str(version))
    assert table.labels() == {"2"}
    assert [folder.name for folder in tmp_path.glob("_retired/*")] == [
        "load=000000001-earlier-run"
    ]
    assert_rows(table.latest(), [("a", 2, None)])


def test_compaction_preserves_id_range_and_avoids_duplicates_after_crash(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA, True)
    rows = [("a", i, MONDAY) for i in range(-1, MERGE_LOADS - 1)]
    for row in rows:
        table.merge_small_loads()
        table.append(make_df(spark, [row], COUNTS_SCHEMA), ids="count")
    assert len(table.loads((-5, 0))) == 2
    with mock.patch.object(Table, "retire", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.merge_small_loads()
    assert (
        len(table.loads()) == len(table.loads((-1, -1))) == 1
        and table.loads((MERGE_LOADS, 99)) == []
    )
    assert_rows(table.read(), rows)


def test_export_json_preserves_nulls_and_strings(spark, tmp_path):
    nested_schema = schema(name=TEXT, inner=schema(count=LONG))
    rows = [('\N{HERB} "a"\n', {"count": None}), ("", None)]
    assert_rows(
        export_json(make_df(spark, rows, nested_schema), str(tmp_path)).select("name"),
        [row[:1] for row in rows],
    )
    assert read_json_documents(tmp_path) == [
        dict(zip(nested_schema.names, row)) for row in rows
    ]


@pytest.mark.parametrize(("by_day", "fold_every"), [(True, 1), (True, 2), (False, 2)])
def test_merged_table_content_is_independent_of_compaction_interval(
    spark, tmp_path, by_day, fold_every
):
    table = MergedTable(spark, str(tmp_path), COUNTS_SCHEMA, add_up, by_day, fold_every)
    assert table.read().collect() == []
    batches = {
        "a": [("x", 1, MONDAY), ("x", 2, TUESDAY)],
        "b": [],
        "c": [("x", 4, TUESDAY), ("y", 8, TUESDAY)],
    }
    for label in "abac":
        table.upsert(make_df(spark, batches[label], COUNTS_SCHEMA), label)
    assert_rows(table.read(), [("x", 1, MONDAY), ("x", 6, TUESDAY), ("y", 8, TUESDAY)])
    if by_day:
        assert len(list(tmp_path.glob(f"merged/*/day={MONDAY}"))) == 1


def test_streamed_table_retains_only_current_partitions_and_latest_change(
    spark, tmp_path
):
    for batch_id, days in enumerate([[MONDAY, TUESDAY], [TUESDAY], [], [TUESDAY]]):
        table = MergedTable(
            spark, str(tmp_path), COUNTS_SCHEMA, add_up, by_day=True, streamed=True
        )
        table.upsert(
            make_df(spark, [("x", 1, day) for day in days], COUNTS_SCHEMA),
            str(batch_id),
        )
    assert (table.merged.labels(), table.changes.labels()) == ({"1", "4"}, {"3"})
    assert_rows(table.read(), [("x", 1, MONDAY), ("x", 3, TUESDAY)])
    assert_rows(table.read(since=TUESDAY), [("x", 3, TUESDAY)])
    assert_rows(
        spark.read.parquet(table.merged.path).drop("load"), table.read().collect()
    )


def test_adopting_dump_requires_empty_store(spark, tmp_path, odd_dump, empty_dump):
    store = Store(spark, str(tmp_path)).adopt(odd_dump).adopt(odd_dump)
    assert_rows(
        Store(spark, str(tmp_path)).communities(), read_rows(odd_dump, "communities")
    )
    with pytest.raises(ValueError, match="content already"):
        store.adopt(empty_dump)


def test_lists_folders_with_special_characters(spark, tmp_path):
    folder = tmp_path / "a, b %20"
    names = ["x,y", "z }"]
    for name in names:
        (folder / name).mkdir(parents=True)
    assert files.children(spark, str(folder)) == names
    assert (
        files.children(spark, str(folder / "x,y"))
        == files.children(spark, str(folder / "absent"))
        == []
    )


def test_scratch_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        scratch_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scratch_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
    session.sparkContext.master = "local[2]"
    assert scratch.get_shared_folder(session).startswith("file://")


def test_watchlist_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    lines = [f"name {i}" if i % 7 else "" for i in range(1, 400)]
    (tmp_path / "a.txt").write_bytes(
        "".join(f"{line}\r\n" for line in lines[:300]).encode()
    )
    (tmp_path / "b.txt").write_text("\n".join([*lines[300:], "no line end"]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "256")
    watchlist_df = landing.read_watchlist(session, str(tmp_path))
    # Simulate the change in input splits when executors are added or removed.
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    assert_rows(watchlist_df, enumerate([*lines, "no line end"], 1))


def test_read_responses_flags_malformed_lines(spark, tmp_path):
    valid_response = {"response_id": 1, "name": "a", "received_ms": 5, "status": 200}
    # Synthetic, deliberately malformed lines.
    malformed_lines = [
        '{"response_id": 2, "na',
        '{"response_id":3}',
        json.dumps(valid_response | {"status": "fine"}),
    ]
    (tmp_path / "landed.json").write_text(
        "\n".join([json.dumps(valid_response), *malformed_lines])
    )
    df = landing.read_responses(spark, str(tmp_path)).select(
        "response_id", "damaged_line"
    )
    assert_rows(df, [(1, None), *((None, line) for line in malformed_lines)])


def test_read_saved_responses_returns_one_row_per_file(spark, tmp_path):
    (tmp_path / "12.txt").write_text('{\n  "status": 200\n}')
    assert_rows(
        landing.read_saved_responses(spark, str(tmp_path)),
        [("data/12.txt", '{\n  "status": 200\n}')],
    )
