"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from throngmeter import schemas
from throngmeter.sources import files
from throngmeter.sources.tables import Table

DUCKDB_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def shared_tables_path(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def spark_hypothesis_settings(max_examples: int) -> settings:
    """Return deterministic Hypothesis settings with shrinking disabled, since every example runs Spark jobs."""
    return settings(
        max_examples=max_examples,
        deadline=None,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=HealthCheck,
    )


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write a Parquet dump of all input tables. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_json_documents(table_dir: Path | str) -> list[dict]:
    """Read the documents in the latest version of a JSON Lines table without using Spark."""
    latest_load = max(Path(table_dir).glob("load=*"))
    texts = [
        path.read_text(encoding="utf-8") for path in sorted(latest_load.glob("*.json"))
    ]
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return the modification time of every file under ``directory``, to verify that a job changed nothing."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def capture_spark_events(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` with Spark event logging enabled and return the events. ``log_dir`` must be empty."""
    context, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return [
        json.loads(line)
        for line in (log_dir / "events").read_text(encoding="utf-8").split("\n")
        if line
    ]


def count_scanned_rows(events: list[dict], table: str) -> int:
    """Count the rows that the logged queries read from ``<table>.parquet``."""

    def iter_metric_ids(node: dict) -> Iterator[int]:
        if f"/{table}.parquet" in node["metadata"].get("Location", ""):
            yield from (
                metric["accumulatorId"]
                for metric in node["metrics"]
                if "output rows" in metric["name"]
            )
        for child in node["children"]:
            yield from iter_metric_ids(child)

    metric_ids = {
        metric_id
        for event in events
        if "sparkPlanInfo" in event
        for metric_id in iter_metric_ids(event["sparkPlanInfo"])
    }
    tasks = [
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]
    return sum(
        int(update["Update"])
        for task in tasks
        for update in task["Accumulables"]
        if update["ID"] in metric_ids
    )


@contextmanager
def opened_loads() -> Iterator[list[str]]:
    """Record the load and day partition paths that any table reads inside the ``with`` block."""
    opened_paths, original_read = [], Table.read

    def read_and_record(
        table: Table, folders: Iterable[str] | None = None
    ) -> DataFrame:
        folders = list(table.loads() if folders is None else folders)
        opened_paths.extend(f"{table.path}/{folder}" for folder in folders)
        return original_read(table, folders)

    with mock.patch.object(Table, "read", read_and_record):
        yield opened_paths


@contextmanager
def failing_writes(table: str) -> Iterator[None]:
    """Inject a failure when a load is published to the ``table`` directory, and assert that the block raises it."""
    original_publish = files.publish

    def publish_or_fail(spark: SparkSession, source: str, target: str) -> None:
        if f"/{table}/load=" in target:
            raise OSError("made-up crash")
        original_publish(spark, source, target)

    with mock.patch.object(files, "publish", publish_or_fail), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(sql)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Read the rows of an input table, ordered by ID, without using Spark."""
    return run_sql(data_dir, f"SELECT * FROM {table} ORDER BY 1").fetchall()


@contextmanager
def run_cases_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` to a thread pool for every selected test case that uses the calling fixture.

    Small Spark jobs spend most of their time waiting, so this is several times faster than running them sequentially.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        tuple(item.callspec.params.values())
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(check, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal, comparing floats with a tolerance of 1e-9."""
    actual_rows = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as ``sql`` run on the tables in ``data_dir``."""
    expected = run_sql(data_dir, sql)
    expected_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_rows(actual, expected.fetchall(), ordered)
