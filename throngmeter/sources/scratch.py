"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from throngmeter.sources.files import ManagedFolder

_scratch_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_application_folders: dict[tuple[str, str], ManagedFolder] = {}


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="throngmeter-", ignore_cleanup_errors=True
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that ends with the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return f"file://{_get_local_temp_folder().name}"


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for a job that has no configured table location."""
    return ManagedFolder(spark, get_shared_folder(spark), prefix).path


def _get_application_folder(spark: SparkSession) -> ManagedFolder:
    key = spark.sparkContext.applicationId, get_shared_folder(spark)
    if key not in _application_folders:
        folder = _application_folders[key] = ManagedFolder(
            spark, get_shared_folder(spark), "scratch"
        )
        folder.discard_at_exit()
    return _application_folders[key]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back, so that it is computed only once.

    Unlike caching, this truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    The data is kept until the enclosing :func:`scratch_scope` exits or, outside a scope, until the application ends.
    """
    spark = df.sparkSession
    path = ManagedFolder(
        spark, (_scratch_scope.get() or _get_application_folder(spark)).path, "rows"
    ).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so that long-running jobs do not accumulate scratch files."""
    folder = ManagedFolder(spark, get_shared_folder(spark), "scope")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.discard()
