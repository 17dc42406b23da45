"""Collector startup: initialize or upgrade the store and refresh the poll queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throngmeter import schemas
from throngmeter.functions.text import parse_integer, strip
from throngmeter.operators.ranking import with_rank
from throngmeter.plans.collector.registry import register_communities
from throngmeter.plans.reports.status import (
    STALENESS_SORT_COLUMNS,
    get_last_sample_times,
)
from throngmeter.sources.landing import read_watchlist
from throngmeter.sources.literals import create_df_from_rows
from throngmeter.sources.scratch import materialize, scratch_scope
from throngmeter.sources.store import Store
from throngmeter.sources.tables import number_of

# Default settings for a new store: the format version, the build and the poller's bookmark.
INITIAL_SETTINGS = [(1, "version", "0.0.2"), (2, "build", "2"), (3, "last_query", "0")]


def start(store: Store, watchlist_path: str) -> DataFrame:
    """Initialize the store and return the poll queue. Idempotent for the same watch list."""
    initialize_store(store, watchlist_path)
    return refresh_poll_queue(store)


def initialize_store(store: Store, watchlist_path: str) -> None:
    """Create the store if needed, register the names in the watch list file and upgrade the settings."""
    with scratch_scope(store.spark):
        lines = read_watchlist(store.spark, watchlist_path)
        store.history.create()
        register_communities(store, lines)
    upgrade_settings(store)


def upgrade_settings(store: Store) -> None:
    """Write the initial settings if the store has none, or migrate them from build 1 to build 2.

    Build 2 added ``last_query``. All other settings, including the version, are unchanged.
    """
    settings, key = store.settings(), F.col("key")
    last_id, build, has_bookmark = settings.agg(
        F.max("id"),
        F.max(F.when(key == "build", parse_integer(strip("value")))),
        F.bool_or(key == "last_query"),
    ).first()
    if last_id is None:
        store.setting_versions.replace(
            create_df_from_rows(store.spark, INITIAL_SETTINGS, schemas.SETTINGS)
        )
    elif build == 1:
        added = create_df_from_rows(
            store.spark,
            [] if has_bookmark else [(last_id + 1, "last_query", "0")],
            schemas.SETTINGS,
        )
        migrated = settings.withColumn(
            "value", F.when(key == "build", "2").otherwise(F.col("value"))
        )
        store.setting_versions.replace(migrated.unionByName(added))


def refresh_poll_queue(store: Store) -> DataFrame:
    """Write and return the queue of active communities, stalest first, with a 1-based ``position``.

    The queue is labelled with the latest load number of each source table and rewritten only when one changes.
    """
    source_tables = (
        store.registry,
        store.deactivations,
        store.history,
        store.moved_samples,
    )
    label = "after-" + ".".join(
        str(max(map(number_of, table.loads()), default=0)) for table in source_tables
    )
    if label not in store.poll_queue.labels():
        with scratch_scope(store.spark):
            last_sample_times = materialize(
                get_last_sample_times(store.lifetime_totals(), store.communities())
            )
            store.poll_queue.replace(
                with_rank(last_sample_times, [], STALENESS_SORT_COLUMNS, "position"),
                label,
            )
    return store.poll_queue.latest()
