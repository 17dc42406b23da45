"""Reprocess dead letters with lenient JSON parsing.

Like any ingest, a replay writes its decisions to the ledger first, so the next writer completes an interrupted
replay and a recovered dead letter is never reprocessed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import utc_day
from throngmeter.functions.strict_json import allow_repeated_members
from throngmeter.operators.arrivals import IngestBatch
from throngmeter.operators.joins import skew_aware_join
from throngmeter.plans.collector.ingest import (
    REPLAYED,
    ingest,
    apply_pending_load,
    mark_already_stored,
)
from throngmeter.plans.collector.responses import (
    NOT_FOUND,
    OK,
    reading_columns,
    with_outcome,
)
from throngmeter.plans.collector.routing import STORED
from throngmeter.schemas import METRICS
from throngmeter.sources.inputs import read_table, create_scratch_store
from throngmeter.sources.scratch import scratch_scope
from throngmeter.sources.store import Store


def _reclassify_dead_letters(dead_letters: DataFrame) -> DataFrame:
    allow_repeated_members(dead_letters.sparkSession)
    return with_outcome(dead_letters, lenient=True).withColumn(
        "day", utc_day("received_ms")
    )


def replay_dead_letters(store: Store) -> None:
    """Reparse each unresolved dead letter independently in lenient mode, even if its community is now inactive.

    An ``ok`` outcome adds a sample unless its id is already stored, and a ``not_found`` outcome deactivates the
    community. Both mark the dead letter as recovered. All other dead letters are left unchanged.
    """
    apply_pending_load(store)
    with scratch_scope(store.spark):
        recovered = _reclassify_dead_letters(store.open_letters()).filter(
            F.col("outcome").isin(OK, NOT_FOUND)
        )
        disposition = (
            F.when(F.col("outcome") == OK, STORED)
            .otherwise(NOT_FOUND)
            .alias("disposition")
        )
        metadata_cols = ["response_id", "name", "received_ms", "status", "day"]
        batch = IngestBatch(
            recovered.select(*metadata_cols, disposition, *reading_columns()),
            "response_id",
        )
        if batch.ids:
            routed = skew_aware_join(
                batch.rows, store.registry.read(), ["name"], "response_id"
            )
            replay_cols = {
                "is_replay": F.lit(True),
                "content_type": F.lit(None),
                "body": F.lit(None),
            }
            ledger_rows = mark_already_stored(store, batch, routed).withColumns(
                replay_cols
            )
            store.ledger.append(
                ledger_rows, f"{REPLAYED}{uuid.uuid4().hex[:8]}", ids=batch.ids
            )
    apply_pending_load(store)


def replay_report(store: Store) -> DataFrame:
    """Return every dead letter, recovered or not, with its lenient ``outcome``, replay ``added`` flag and sample."""
    dead_letters = _reclassify_dead_letters(store.dead_letters.read()).select(
        "response_id", "name", "outcome", "day"
    )
    batch = IngestBatch(dead_letters, "response_id")
    samples = (
        store.samples(batch.ids)
        .withColumnRenamed("sample_id", "response_id")
        .drop("day")
    )
    is_added = F.col("disposition").eqNullSafe(STORED).alias("added")
    return (
        batch.rows.join(store.recovered_letters.read(), "response_id", "left")
        .join(batch.held_in(samples), "response_id", "left")
        .select(
            "response_id",
            "name",
            "outcome",
            is_added,
            "community_id",
            "ts_ms",
            *METRICS.names,
        )
    )


def run_replay_dead_letters(
    spark: SparkSession, folder: str, replays: int = 2
) -> DataFrame:
    """Replay dead letters on a copy of a dump and report the result for each. Replays are idempotent."""
    store = create_scratch_store(spark, folder)
    ingest(store, read_table(spark, folder, "responses"))
    for _ in range(replays):
        replay_dead_letters(store)
    return replay_report(store)
