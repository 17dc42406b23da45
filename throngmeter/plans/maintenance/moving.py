"""Migrates data to a new store from a single-machine collector's SQLite file or a store with many small loads."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from throngmeter.plans.collector.ingest import CARRIED_OUT, MOVED, apply_pending_load
from throngmeter.plans.maintenance.peers import typed_reading
from throngmeter.session import run_concurrently
from throngmeter.sources import files
from throngmeter.sources.sqlite import read_sqlite_table
from throngmeter.sources.store import Store

# Ledger columns that are only needed until the load has been applied.
_TRANSIENT = (
    "content_type",
    "body",
    "public_traffic",
    "created_utc",
    "quarantine",
    "accounts_active_is_fuzzed",
)


def _migration_label(target: Store, *source_state: object) -> str:
    """Return the migration's load label. ``target`` must be new or hold an earlier attempt with the same source."""
    label = MOVED + hashlib.sha256(repr(source_state).encode()).hexdigest()[:16]
    if target.exists() and label not in target.registry.labels():
        raise ValueError(f"the store at {target.root} has content already")
    return label


def import_sqlite_store(path: str, store: Store) -> None:
    """Import a SQLite file into the new ``store``, preserving all ids so that reports are unchanged.

    Values that do not match their column's type become null. Samples missing a community id or timestamp go to
    the store's ``peer_quarantine``. Responses ingested later must have ids above the imported sample ids.
    """
    db_file = Path(path).resolve()
    label = _migration_label(
        store, str(db_file), db_file.stat().st_size, db_file.stat().st_mtime_ns
    )
    communities = read_sqlite_table(
        store.spark, path, "peer_communities"
    ).withColumnRenamed("peer_id", "community_id")
    store.registry.append(
        communities.withColumn("is_active", F.col("is_active").eqNullSafe(1)), label
    )
    store.setting_versions.append(
        read_sqlite_table(store.spark, path, "store_settings"), label
    )

    raw_samples = read_sqlite_table(store.spark, path, "peer_samples")
    has_keys = F.isnotnull("peer_id") & F.isnotnull("ts_ms")
    store.peer_quarantine.append(
        raw_samples.filter(~has_keys).withColumn("reason", F.lit("unplaced")), label
    )
    samples = raw_samples.filter(has_keys).withColumnsRenamed(
        {"row_id": "sample_id", "peer_id": "community_id"}
    )
    store.append_samples(samples.withColumns(typed_reading()), label)


def consolidate(source: Store, target: Store) -> None:
    """Copy the current content of ``source`` to the new store ``target``, as one load per table.

    This compacts the small files left by streaming, drops expired partitions, persists the current flags and
    canonical community ids, and removes the dependency on an adopted dump. Loads and responses already ingested by
    ``source`` are also skipped by ``target``. The operation is idempotent and safe to retry after an interruption.
    Nothing may write to ``source`` during the copy, and deleting it afterwards is left to its owner.
    """
    if not source.exists():
        raise ValueError(f"there is no store at {source.root}")
    apply_pending_load(source)
    label = _migration_label(
        target, source.root, [table.loads() for table in source.tables()]
    )
    if files.exists(target.spark, success_marker := f"{target.root}/_{label}"):
        return
    target.registry.append(source.communities(), label)
    target.inherit_labels(
        {
            ingested
            for ingested in source.sample_labels()
            if not ingested.startswith(CARRIED_OUT)
        }
    )
    if watermark := source.horizon():
        target.daily_summaries.append(
            source.summaries(), watermark._replace(last_load=0).label()
        )
    ledger = source.ledger.read().withColumns(dict.fromkeys(_TRANSIENT, F.lit(None)))
    run_concurrently(
        target.spark,
        lambda: target.append_samples(source.samples(), label),
        lambda: target.setting_versions.append(source.settings(), label),
        lambda: target.damaged_lines.append(source.damaged_lines.read(), label),
        lambda: target.peer_quarantine.append(source.peer_quarantine.read(), label),
        lambda: target.dead_letters.append(source.dead_letters.read(), label),
        lambda: target.recovered_letters.append(source.recovered_letters.read(), label),
        lambda: target.deactivations.append(source.deactivations.read(), label),
        lambda: target.ledger.append(ledger, label, ids="response_id"),
    )
    files.write_text_atomic(target.spark, success_marker, "")
