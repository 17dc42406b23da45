"""Readers for job input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from throngmeter.functions.strict_json import allow_repeated_members
from throngmeter.operators import totals
from throngmeter.schemas import INPUT_TABLES
from throngmeter.sources import files
from throngmeter.sources.scratch import new_work_folder
from throngmeter.sources.store import Store

_STORE_READERS = {
    "communities": Store.communities,
    "samples": Store.samples,
    "store_settings": Store.settings,
}


def _resolve_store(spark: SparkSession, folder: str, table: str) -> Store | None:
    """Return the store to read ``table`` from, or None if ``folder`` should be read as a dump."""
    if table in _STORE_READERS and not files.exists(spark, f"{folder}/{table}.parquet"):
        return store if (store := Store(spark, folder)).exists() else None
    return None


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema. ``folder`` is a store or a dump containing ``<table>.parquet``."""
    if store := _resolve_store(spark, folder, table):
        return _STORE_READERS[table](store)
    return spark.read.schema(INPUT_TABLES[table]).parquet(f"{folder}/{table}.parquet")


def read_table_for_json_parsing(
    spark: SparkSession, folder: str, table: str = "responses"
) -> DataFrame:
    """Configure the session to allow duplicate JSON keys, then call :func:`read_table`."""
    allow_repeated_members(spark)
    return read_table(spark, folder, table)


def read_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the samples and communities tables, the inputs to most reports."""
    return read_table(spark, folder, "samples"), read_table(
        spark, folder, "communities"
    )


def read_lifetime_totals(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-community totals, including days rolled up by retention, and the communities table."""
    store = _resolve_store(spark, folder, "samples")
    lifetime_totals = (
        store.lifetime_totals()
        if store
        else totals.summarise(read_table(spark, folder, "samples"))
    )
    return lifetime_totals, read_table(spark, folder, "communities")


def create_scratch_store(spark: SparkSession, dump_path: str) -> Store:
    """Initialize a store in a work folder from a dump, so that a job can write without modifying the dump."""
    return Store(spark, new_work_folder(spark, "store")).adopt(dump_path)
