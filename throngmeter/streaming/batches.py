"""Helpers for starting ``foreachBatch`` queries that write micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from throngmeter.sources import files
from throngmeter.sources.scratch import scratch_scope

# The communities a stream reports on: a static DataFrame, or a callable such as ``Store.communities`` invoked per batch.
Registry = DataFrame | Callable[[], DataFrame]


def current(registry: Registry) -> DataFrame:
    """Resolve ``registry`` to the current communities DataFrame."""
    return registry if isinstance(registry, DataFrame) else registry()


def start(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that checkpoints under ``path`` and calls ``batch_handler(batch_df, label)`` for each micro-batch.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Otherwise it processes all
    available data and terminates. A batch replayed after a failure keeps the same label.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df, f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}/_checkpoint"
    )
    return writer.trigger(**trigger).start()


def _get_checkpoint_query_id(spark: SparkSession, path: str) -> str | None:
    """Return the checkpoint metadata that identifies the query, or None if no batch has started."""
    offset_files = files.children(spark, f"{path}/_checkpoint/offsets")
    return (
        files.read_text(spark, f"{path}/_checkpoint/metadata") if offset_files else None
    )


def for_each_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Wrap :func:`start` for jobs that detect replayed batches by label alone.

    A different checkpoint would reuse the same labels for different rows, which would then be skipped. To prevent this,
    the query id is persisted before the first output, and the job refuses to start if the checkpoint does not match it.
    """
    spark = stream.sparkSession
    query_id_path = f"{path}/_query"
    if files.read_text(spark, query_id_path) not in (
        None,
        _get_checkpoint_query_id(spark, path),
    ):
        raise ValueError(
            f"the tables at {path} belong to a checkpoint that is gone; restore it or use a new folder"
        )

    def save_query_id_and_process(batch_df: DataFrame, label: str) -> None:
        if not files.exists(spark, query_id_path):
            files.write_text_atomic(
                spark, query_id_path, _get_checkpoint_query_id(spark, path)
            )
        batch_handler(batch_df, label)

    return start(stream, save_query_id_and_process, path, interval)
