"""Readers for landing zone files written by users and the poller: the watchlist, responses and saved responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from throngmeter import schemas
from throngmeter.schemas import LONG, TEXT, schema
from throngmeter.sources import files
from throngmeter.sources.literals import create_df_from_rows
from throngmeter.sources.scratch import materialize
from throngmeter.sources.store import Store

# Required fields. A record missing any of them is treated as malformed.
_ENVELOPE_COLUMNS = ["response_id", "name", "received_ms", "status"]


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder's files in name order, as ``line_no`` (1-based) and ``line``.

    The input is read in parallel and materialized once, because its splits depend on the executors available.
    Per-split line counts are then collected, one row per split, to compute each split's first line number.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("tick"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    splits = lines.groupBy("file", "start").agg(F.min("tick"), F.count("*")).collect()
    offsets, next_line_no = [], 1
    for file, start, first_row_id, line_count in sorted(splits):
        offsets.append((file, start, next_line_no - first_row_id))
        next_line_no += line_count
    offsets_df = create_df_from_rows(
        spark, offsets, schema(file=TEXT, start=LONG, shift=LONG)
    )
    return lines.join(F.broadcast(offsets_df), ["file", "start"]).select(
        (F.col("tick") + F.col("shift")).alias("line_no"), "line"
    )


def _load_landed_responses(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    source = reader.format(file_format).schema(
        schema(schemas.RESPONSES, damaged_line=TEXT)
    )
    source = source.options(
        recursiveFileLookup=True, columnNameOfCorruptRecord="damaged_line"
    ).load(path)
    is_valid = F.least(F.isnull("damaged_line"), *map(F.isnotnull, _ENVELOPE_COLUMNS))
    raw_record = F.coalesce(
        "damaged_line", F.to_json(F.struct(*schemas.RESPONSES.names))
    )
    return source.withColumns(
        {
            "response_id": F.when(is_valid, F.col("response_id")),
            "damaged_line": F.when(~is_valid, raw_record),
        }
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_responses(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Recursively read the responses under ``path``, as JSON Lines or ``parquet``.

    A malformed record, such as a truncated line, has a null ``response_id`` and its text in ``damaged_line``.
    """
    return _load_landed_responses(spark.read, path, file_format)


def stream_responses(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream responses, oldest files first, with the same parsing as :func:`read_responses`."""
    return _load_landed_responses(
        _create_stream_reader(spark, files_per_batch), path, file_format
    )


def stream_samples(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream samples from the Parquet files under ``path``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schemas.SAMPLES)
        .parquet(path, recursiveFileLookup=True)
    )


def stream_store_samples(store: Store) -> DataFrame:
    """Stream a store's samples as originally written, from every load and the adopted dump, if any."""
    store.history.create()
    history_stream = stream_samples(store.spark, store.history.path)
    dump_path = store.dump()
    if dump_path is None or not files.exists(
        store.spark, f"{dump_path}/samples.parquet"
    ):
        return history_stream
    # The streaming file source only accepts a single file through a glob pattern.
    return history_stream.union(
        stream_samples(store.spark, f"{dump_path}/{{samples.parquet}}")
    )


def read_saved_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bad responses a poller saved as text files, one row per file, named ``data/<file>``."""
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt").select(
        F.concat(F.lit("data/"), "_metadata.file_name").alias("file_name"),
        F.col("value").alias("file_text"),
    )
