"""Exactly-once ingestion of responses into a store.

An ingest updates several file-based tables with no transaction across them, so the store's ledger acts as a
write-ahead log. All routing decisions are first written to it as one load. Samples, dead letters and deactivations
are then copied from that load under its label, and the load is marked ``_SETTLED``. The next run completes an
interrupted one from the ledger without rerouting, and a response in the ledger is never ingested twice.

Cost scales with the size of the batch, not of the store: an ingest reads only the loads whose id ranges overlap the
batch, skips empty loads, and compacts small loads in tables that have no streaming consumers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throngmeter.functions.clock import utc_day
from throngmeter.functions.strict_json import allow_repeated_members
from throngmeter.operators import totals
from throngmeter.operators.arrivals import IngestBatch
from throngmeter.plans.collector import routing
from throngmeter.plans.collector.responses import (
    UNUSABLE,
    to_samples,
    reading_columns,
    with_outcome,
)
from throngmeter.schemas import COMMUNITIES, RESPONSES, TEXT
from throngmeter.session import run_concurrently
from throngmeter.sources import files
from throngmeter.sources.scratch import scratch_scope
from throngmeter.sources.store import Store
from throngmeter.sources.tables import (
    MERGED_PREFIX,
    label_of,
    number_of,
    parse_id_range,
)

# Disposition of a valid response whose id is already in the history, e.g. after importing a dump.
ALREADY_STORED = "already_stored"
# Label prefixes for rows copied from a ledger load, ledger loads from a replay, and ledger loads from another store.
CARRIED_OUT = "ledger-"
REPLAYED = "replayed-"
MOVED = "moved-"


def ingest(store: Store, responses: DataFrame) -> DataFrame:
    """Append samples, write dead letters and deactivate missing communities; return the appended samples.

    A response rejected as unregistered is reprocessed once its name has been registered.
    Corrupt input lines that are not responses are quarantined in the store's ``damaged_lines`` table.
    """
    allow_repeated_members(responses.sparkSession)
    sample_loads = [apply_pending_load(store)]
    with scratch_scope(store.spark):
        batch = IngestBatch(_parse_responses(responses), "response_id")
        if batch.without_id:
            corrupt_lines = batch.rows.select("damaged_line").dropna()
            store.damaged_lines.append(
                corrupt_lines.subtract(store.damaged_lines.read())
            )
        if batch.ids and store.ledger.append(
            _build_ledger_rows(store, batch), ids=batch.ids
        ):
            sample_loads.append(apply_pending_load(store))
    run_concurrently(
        store.spark,
        *(
            table.merge_small_loads
            for table in (store.ledger, store.dead_letters, store.damaged_lines)
        ),
        lambda: store.deactivations.merge_small_loads(has_readers=True),
    )
    return store.history.read(filter(None, sample_loads)).drop("day")


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse and deduplicate responses, adding the outcome and metrics. Only unusable responses retain their body."""
    if "damaged_line" not in responses.columns:
        responses = responses.withColumn("damaged_line", F.lit(None).cast(TEXT))
    is_unusable = F.col("outcome").isin(*UNUSABLE)
    return (
        with_outcome(responses)
        .withColumns(
            {
                name: F.when(is_unusable, F.col(name))
                for name in ("content_type", "body")
            }
        )
        .select(
            *RESPONSES.names,
            "damaged_line",
            "outcome",
            utc_day("received_ms").alias("day"),
            *reading_columns(),
        )
        .dropDuplicates(["response_id", "damaged_line"])
    )


def _build_ledger_rows(store: Store, batch: IngestBatch) -> DataFrame:
    """Build ledger rows for the responses in ``batch`` that have not been processed yet."""
    processed = batch.held_in(store.ledger.read(store.ledger.loads(batch.ids))).select(
        F.col("response_id").alias("decided_id"),
        F.col("community_id").alias("decided_for"),
    )
    # Keep the community check out of the join key so that this join and the next share one shuffle by id.
    is_final = F.isnotnull("decided_for") | F.isnull("community_id")
    routed = routing.route(batch.rows.dropna(subset="response_id"), store.standing())
    unprocessed = routed.join(
        processed, (F.col("response_id") == F.col("decided_id")) & is_final, "left_anti"
    )
    return mark_already_stored(store, batch, unprocessed).withColumn(
        "is_replay", F.lit(False)
    )


def mark_already_stored(
    store: Store, batch: IngestBatch, routed: DataFrame
) -> DataFrame:
    """Change ``stored`` to ``already_stored`` for ``routed`` responses whose id matches an existing sample."""
    existing_ids = store.samples(batch.ids).select(
        F.col("sample_id").alias("response_id"), F.lit(True).alias("is_held")
    )
    is_duplicate = (F.col("disposition") == routing.STORED) & F.col("is_held")
    joined = routed.join(batch.held_in(existing_ids), "response_id", "left")
    return joined.withColumn(
        "disposition",
        F.when(is_duplicate, ALREADY_STORED).otherwise(F.col("disposition")),
    )


def apply_pending_load(store: Store) -> str | None:
    """Apply the latest ledger load if it is pending, and return the resulting sample load, if any.

    Every writer does this before appending to the ledger, so no older load can be pending.
    """
    load = next(reversed(store.ledger.loads()), None)
    marker_path = f"{store.ledger.path}/{load}/_SETTLED"
    if (
        load is None
        or label_of(load).startswith((MERGED_PREFIX, MOVED))
        or files.exists(store.spark, marker_path)
    ):
        return None
    routed = store.ledger.read([load])
    label = f"{CARRIED_OUT}{number_of(load)}"
    samples = to_samples(
        routed.filter(F.col("disposition") == routing.STORED)
    ).withColumn("day", utc_day("ts_ms"))
    sample_load, *_ = run_concurrently(
        store.spark,
        lambda: store.history.append(
            samples,
            label,
            ids=parse_id_range(load),
            gather_days=False,
            keep_empty=False,
        ),
        lambda: store.dead_letters.append(
            routing.select_dead_letters(routed), label, keep_empty=False
        ),
        lambda: store.deactivations.append(
            routing.select_deactivations(routed), label, keep_empty=False
        ),
    )
    if label_of(load).startswith(REPLAYED):
        store.recovered_letters.append(routed, label)
    files.write_text_atomic(store.spark, marker_path, "")
    return sample_load


def dispositions(store: Store) -> DataFrame:
    """Return each response's final disposition, with ``subscribers`` and ``accounts_active`` if it was stored.

    The ledger may also contain superseded dispositions from before a name was registered or a dead letter was replayed.
    """
    is_stored = F.col("disposition") == routing.STORED
    counts = [
        F.when(is_stored, F.col(name)).alias(name)
        for name in ("subscribers", "accounts_active")
    ]
    precedence = F.isnotnull("community_id").cast("int") + F.col(
        "is_replay"
    ).eqNullSafe(True).cast("int")
    final_entry = F.max_by(F.struct("community_id", "disposition", *counts), precedence)
    return (
        store.ledger.read()
        .groupBy("response_id")
        .agg(final_entry.alias("final"))
        .select("response_id", "final.*")
    )


def _community_totals(store: Store) -> DataFrame:
    dead_letter_counts = (
        store.open_letters()
        .groupBy("name")
        .agg(F.count("*").alias("dead_letter_count"))
    )
    return (
        store.communities()
        .join(store.lifetime_totals(), "community_id", "left")
        .join(dead_letter_counts, "name", "left")
        .fillna({"sample_count": 0, "dead_letter_count": 0})
    )


def store_overview(store: Store) -> DataFrame:
    """Return each community with its sample count, latest sample timestamp and dead-letter count."""
    return _community_totals(store).select(
        *COMMUNITIES.names, "sample_count", "last_ts_ms", "dead_letter_count"
    )


def store_reconciliation_report(store: Store) -> DataFrame:
    """Return sample counts, dead-letter counts and ranking metrics per community. Maintenance must not change these."""
    return _community_totals(store).select(
        *COMMUNITIES.names,
        "sample_count",
        "dead_letter_count",
        *totals.ranking_metrics(),
    )
