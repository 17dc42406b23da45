"""Parallel reader for a single-machine collector's SQLite database, used to migrate its history to a store."""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from throngmeter.schemas import INPUT_TABLES, METRICS, TEXT

IDS_PER_RANGE = 250_000

# Maps each input table to its SQLite source table and columns. The first column is the row id.
SQLITE_TABLES = {
    "peer_communities": ("subs", ["id", "name", "is_active"]),
    "peer_samples": ("sub_info", ["id", "sub_id", "timestamp", *METRICS.names]),
    "store_settings": ("settings", ["id", "key", "value"]),
}


def read_sqlite_table(
    spark: SparkSession, path: str, table: str, ids_per_range: int = IDS_PER_RANGE
) -> DataFrame:
    """Read one of ``SQLITE_TABLES``. Metrics are read as strings because SQLite does not enforce column types.

    Each task reads its own ranges of row ids. ``path`` must therefore be mounted on every executor, and the
    collector must not be writing to it.
    """
    source_table, columns = SQLITE_TABLES[table]
    schema = INPUT_TABLES[table]
    casts = [
        f"CAST({column} AS {'TEXT' if field.dataType == TEXT else 'INTEGER'})"
        for column, field in zip(columns, schema, strict=True)
    ]
    query = f"SELECT {', '.join(casts)} FROM {source_table} WHERE id >= ? AND id < ?"
    db_uri = f"{Path(path).absolute().as_uri()}?mode=ro&immutable=1"
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(db_uri, uri=True)) as conn:
            for batch in batches:
                for start_id in batch["id"].to_pylist():
                    if rows := conn.execute(
                        query, (start_id, start_id + ids_per_range)
                    ).fetchall():
                        yield pa.record_batch(
                            list(zip(*rows, strict=True)), schema=arrow_schema
                        )

    with closing(sqlite3.connect(db_uri, uri=True)) as conn:
        min_id, max_id = (
            conn.execute(f"SELECT {fn}(id) FROM {source_table}").fetchone()[0] or 0
            for fn in ("min", "max")
        )
    return spark.range(min_id, max_id + 1, ids_per_range).mapInArrow(
        read_ranges, schema
    )
