"""Jobs that import, merge and reconcile a peer collector's store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import utc_day
from throngmeter.functions.text import parse_flag, parse_integer
from throngmeter.operators import totals
from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.ordered import next_non_null, max_before, scan
from throngmeter.plans.collector.registry import max_community_id, assign_community_ids
from throngmeter.schemas import BOOLEAN, METRICS
from throngmeter.sources.inputs import read_history, read_table, create_scratch_store
from throngmeter.sources.scratch import materialize, scratch_scope, new_work_folder
from throngmeter.sources.store import Store
from throngmeter.sources.tables import save

# Time needed to poll 500 communities once each.
SWEEP_MS = 550_000


def typed_reading() -> dict[str, Column]:
    """Return expressions that strictly parse a peer sample's six metrics as integers or booleans (null if invalid)."""
    return {
        field.name: (parse_flag if field.dataType == BOOLEAN else parse_integer)(
            field.name
        )
        for field in METRICS
    }


def import_peer_store(
    peer_samples: DataFrame, peer_communities: DataFrame, output: str
) -> DataFrame:
    """Parse a peer's samples, write them to ``samples`` under ``output`` partitioned by UTC day, and return them.

    Invalid values become null and their columns are listed in ``bad_fields``. Rows with an invalid value or unknown
    community also go to ``quarantine`` with their original text. A row count check verifies that no row is dropped.
    """
    typed_cols = typed_reading()
    bad_fields = [
        F.when(F.col(name).isNotNull() & value.isNull(), name)
        for name, value in typed_cols.items()
    ]
    joined = skew_aware_join(
        peer_samples,
        peer_communities.select("peer_id", "name"),
        ["peer_id"],
        "row_id",
        "left",
    )
    validated = joined.withColumn("bad_fields", F.concat_ws(",", *bad_fields))
    save(
        validated.filter((F.col("bad_fields") != "") | F.col("name").isNull()),
        f"{output}/quarantine",
    )

    typed_rows = validated.withColumns(typed_cols).select(
        "row_id", "name", "ts_ms", *typed_cols, "bad_fields"
    )
    written = save(
        typed_rows.withColumn("day", utc_day("ts_ms")), f"{output}/samples", by_day=True
    )
    if (read_count := peer_samples.count()) != (written_count := written.count()):
        raise RuntimeError(
            f"read {read_count} peer samples but wrote {written_count}; is a peer_id listed twice?"
        )
    return written.drop("day")


def merge_peer_store(
    store: Store, peer_samples: DataFrame, peer_communities: DataFrame
) -> DataFrame:
    """Merge a peer's communities into ``store`` by name, and append the samples that are missing locally.

    Returns each community with its existing and added sample counts and its combined activity. Every step inserts
    only missing rows, so the merge is idempotent and safe to retry after an interruption.
    """
    with scratch_scope(store.spark):
        _merge_communities(store, peer_communities)
        load = _merge_samples(store, peer_samples, peer_communities)
    added = (
        store.history.read([load] if load else [])
        .groupBy("community_id")
        .agg(F.count("*").alias("added_samples"))
    )
    return (
        store.communities()
        .join(store.lifetime_totals(), "community_id", "left")
        .join(added, "community_id", "left")
        .fillna({"sample_count": 0, "added_samples": 0})
        .select(
            "name",
            "community_id",
            "is_active",
            (F.col("sample_count") - F.col("added_samples")).alias("own_samples"),
            "added_samples",
            totals.activity().alias("active"),
        )
    )


def _merge_communities(store: Store, peer_communities: DataFrame) -> None:
    """Register the peer's new communities, and deactivate those that the peer has deactivated."""
    local = store.communities()
    peer = peer_communities.withColumn("is_active", F.col("is_active") != 0)
    # New ids must also exceed orphaned ids, or orphaned samples would be attributed to an unrelated community.
    used_ids = [
        table.select("community_id")
        for table in (local, store.samples(), store.daily_summaries.read())
    ]
    max_id = max_community_id(used_ids[0].union(used_ids[1]).union(used_ids[2]))
    store.registry.append(
        assign_community_ids(peer.join(local, "name", "left_anti"), max_id, "peer_id")
    )

    to_deactivate = local.filter("is_active").join(
        peer.filter(~F.col("is_active")), "name", "left_semi"
    )
    store.deactivations.append(
        to_deactivate.withColumns(
            dict.fromkeys(["response_id", "deactivated_ms"], F.lit(None))
        )
    )


def _merge_samples(
    store: Store, peer_samples: DataFrame, peer_communities: DataFrame
) -> str | None:
    """Append the peer's first sample for each missing (community, timestamp); quarantine unmatched or expired rows."""
    id_map = peer_communities.join(store.communities(), "name").select(
        "peer_id", "community_id"
    )
    watermark = store.horizon()
    # Summarised days have no timestamps left to deduplicate against, so adding to them could double-count a sample.
    is_expired = utc_day("ts_ms") < watermark.first_day if watermark else F.lit(False)
    reason = F.when(F.col("community_id").isNull(), "unknown_peer_id").when(
        is_expired, "before_retention_horizon"
    )
    joined = skew_aware_join(
        peer_samples, materialize(id_map), ["peer_id"], "row_id", "left"
    ).withColumn("reason", reason)

    quarantine = store.peer_quarantine
    quarantine.append(
        joined.dropna(subset="reason").to(quarantine.schema).subtract(quarantine.read())
    )

    dedup_key = ["community_id", "ts_ms"]
    deduplicated = (
        joined.filter(F.col("reason").isNull())
        .withColumns(typed_reading())
        .groupBy(*dedup_key)
        .agg(
            F.min("row_id").alias("row_id"),
            *(F.min_by(name, "row_id").alias(name) for name in METRICS.names),
        )
    )
    new_samples = deduplicated.join(
        store.samples().select(*dedup_key).distinct(), dedup_key, "left_anti"
    )
    # Higher ids are reserved for future responses, so merged samples get negative ids below all existing ones.
    min_sample_id = (
        store.samples().agg(F.least(F.min("sample_id"), F.lit(0))).first()[0]
    )
    max_row_id = peer_samples.agg(F.max("row_id")).first()[0] or 0
    return store.append_samples(
        new_samples.withColumn(
            "sample_id", F.col("row_id") - max_row_id + (min_sample_id - 1)
        )
    )


def reconcile_collectors(
    samples: DataFrame,
    communities: DataFrame,
    peer_samples: DataFrame,
    peer_communities: DataFrame,
    tolerance_ms: int = SWEEP_MS,
) -> DataFrame:
    """Compare the peer's active account counts with the nearest local samples in time, for each shared community.

    This is a nearest as-of join: both sides are unioned into one timeline per community, and each peer sample is
    matched to the closer of the previous and next local samples within ``tolerance_ms``. Ties go to the earlier one.
    """
    shared = materialize(
        peer_communities.join(communities, "name").select(
            "name", "peer_id", "community_id"
        )
    )
    local = samples.filter(F.col("accounts_active") >= 0).select(
        "community_id",
        "ts_ms",
        F.col("sample_id").alias("id"),
        F.col("accounts_active").alias("accounts"),
    )
    peer = peer_samples.filter(~F.col("accounts_active").startswith("-")).select(
        "peer_id",
        "ts_ms",
        F.col("row_id").alias("id"),
        parse_integer("accounts_active").alias("accounts"),
    )
    local = skew_aware_join(
        local, shared.select("community_id"), ["community_id"], "id"
    )
    peer = skew_aware_join(peer.dropna(), shared.drop("name"), ["peer_id"], "id")
    timeline = materialize(local.unionByName(peer, allowMissingColumns=True))

    is_local = F.isnull("peer_id")
    # Invert the id so that the maximum preceding struct is the latest local sample, with ties going to the lowest id.
    local_sample = F.when(is_local, F.struct("ts_ms", F.bitwise_not("id"), "accounts"))
    order = ["ts_ms", ~is_local, "id"]
    candidates = scan(
        timeline,
        ["community_id"],
        order,
        before=max_before(local_sample),
        after=next_non_null(local_sample),
    )
    gap_before = F.col("ts_ms") - F.col("before.ts_ms")
    gap_after = F.col("after.ts_ms") - F.col("ts_ms")
    nearest_accounts = F.when(
        gap_before <= F.least(gap_after, F.lit(tolerance_ms)), F.col("before.accounts")
    ).when(gap_after <= tolerance_ms, F.col("after.accounts"))
    abs_diff = F.abs(nearest_accounts - F.col("accounts"))
    match_stats = (
        candidates.filter(~is_local)
        .groupBy("community_id")
        .agg(
            F.count("*").alias("peer_readings"),
            F.count(abs_diff).alias("matched"),
            F.count_if(abs_diff == 0).alias("agreeing"),
            F.avg(abs_diff).alias("mean_abs_diff"),
        )
    )
    report = shared.join(match_stats, "community_id", "left").drop(
        "community_id", "peer_id"
    )
    return report.fillna(0, ["peer_readings", "matched", "agreeing"])


def read_peer(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the samples and communities from a dump of a peer collector's store."""
    return read_table(spark, folder, "peer_samples"), read_table(
        spark, folder, "peer_communities"
    )


def run_import_peer_store(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a peer collector's untyped dump into typed tables, validating every value."""
    return import_peer_store(
        *read_peer(spark, folder), output or new_work_folder(spark, "peer-import")
    )


def run_merge_peer_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a peer collector's store into the local one, skipping samples that already exist."""
    return merge_peer_store(
        create_scratch_store(spark, folder), *read_peer(spark, folder)
    )


def run_reconcile_collectors(
    spark: SparkSession, folder: str, reach_ms: int = SWEEP_MS
) -> DataFrame:
    """Check whether two collectors recorded the same activity."""
    return reconcile_collectors(
        *read_history(spark, folder), *read_peer(spark, folder), reach_ms
    )
