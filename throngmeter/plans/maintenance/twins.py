"""Merges communities whose names differ only in case, so that each is polled and ranked once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.text import ascii_lower
from throngmeter.operators import totals
from throngmeter.operators.joins import skew_aware_join
from throngmeter.plans.collector.ingest import apply_pending_load
from throngmeter.sources.inputs import create_scratch_store
from throngmeter.sources.scratch import materialize, scratch_scope
from throngmeter.sources.store import Store
from throngmeter.sources.tables import number_of


def with_canonical_id(communities: DataFrame) -> DataFrame:
    """Add ``keeper_id``: the lowest id among names that match ignoring ASCII case, preferring active communities."""
    lowercased = communities.withColumn("folded", ascii_lower("name"))
    min_active_id = F.min(F.when(F.col("is_active"), F.col("community_id")))
    canonical = lowercased.groupBy("folded").agg(
        F.coalesce(min_active_id, F.min("community_id")).alias("keeper_id")
    )
    return skew_aware_join(lowercased, canonical, ["folded"], "community_id").drop(
        "folded"
    )


def merge_case_twins(store: Store) -> None:
    """Reassign the samples of case-insensitive duplicates to the canonical community, and deactivate the duplicates.

    Only the duplicates' samples are rewritten, and they keep their sample ids. Committing them atomically hides the
    old rows and reassigns their summaries, so readers never see a sample twice. An interrupted run is safe to
    retry, and a run with nothing to reassign or deactivate writes nothing.
    """
    apply_pending_load(store)
    with scratch_scope(store.spark):
        duplicates = materialize(
            with_canonical_id(store.communities()).filter(
                F.col("community_id") != F.col("keeper_id")
            )
        )
        joined = skew_aware_join(
            store.samples(),
            duplicates.select("community_id", "keeper_id"),
            ["community_id"],
            "sample_id",
        )
        reassigned = materialize(joined.withColumn("community_id", F.col("keeper_id")))
        if not (
            reassigned.isEmpty()
            and store.summaries()
            .join(duplicates, "community_id", "left_semi")
            .isEmpty()
        ):
            label = f"{max(map(number_of, store.history.loads()), default=0)}.{uuid.uuid4().hex[:8]}"
            store.twins.append(duplicates, label)
            store.moved_samples.append(reassigned, label)
        null_cols = dict.fromkeys(["response_id", "deactivated_ms"], F.lit(None))
        store.deactivations.append(
            duplicates.filter("is_active").withColumns(null_cols)
        )


def run_merge_case_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Merge communities that differ only in case on a scratch copy of a dump, and report counts before and after."""
    store = create_scratch_store(spark, folder)
    counts_before = store.lifetime_totals().select(
        "community_id", F.col("sample_count").alias("samples_before")
    )
    merge_case_twins(store)
    metrics_after = [
        F.col("sample_count").alias("samples_after"),
        totals.activity().alias("active"),
    ]
    return (
        with_canonical_id(store.communities())
        .join(counts_before, "community_id", "left")
        .join(
            store.lifetime_totals().select("community_id", *metrics_after),
            "community_id",
            "left",
        )
        .fillna({"samples_before": 0, "samples_after": 0})
        .select(
            "community_id",
            "name",
            "keeper_id",
            "is_active",
            "samples_before",
            "samples_after",
            "active",
        )
    )
