"""Assign each response a disposition based on the registry and earlier responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.sizes import is_broadcastable
from throngmeter.plans.collector.responses import (
    NOT_FOUND,
    OK,
    UNUSABLE,
    classify_responses,
    with_outcome,
)
from throngmeter.schemas import RESPONSES
from throngmeter.sources.inputs import (
    read_table_for_json_parsing,
    read_table,
    create_scratch_store,
)
from throngmeter.sources.scratch import materialize, scratch_scope, new_work_folder
from throngmeter.sources.store import DEAD_LETTERS, Store
from throngmeter.sources.tables import Table

UNREGISTERED = "unregistered"
INACTIVE = "inactive"
SKIPPED = "skipped"
STORED = "stored"


def route(responses: DataFrame, communities: DataFrame) -> DataFrame:
    """Add ``community_id`` and ``disposition`` to materialized, classified responses.

    The first matching rule determines the disposition.

    * ``unregistered``: no community has exactly this name;
    * ``inactive``: the community is inactive and the store has no record of a response that deactivated it;
    * ``skipped``: a response with a lower id reported the community as not found;
    * otherwise the outcome, with ``ok`` mapped to ``stored``.

    If ``communities`` includes the store's optional ``gone_at`` column, the result does not depend on how the
    responses are split into ordered batches.
    """
    if "gone_at" not in communities.columns:
        communities = communities.withColumn("gone_at", F.lit(None).cast("bigint"))
    first_not_found = F.min(F.when(F.col("outcome") == NOT_FOUND, F.col("response_id")))
    polled_names = responses.groupBy("name").agg(first_not_found.alias("not_found_at"))
    lookup = polled_names.join(communities, "name").select(
        "name",
        "community_id",
        (~F.col("is_active") & F.col("gone_at").isNull()).alias("is_closed"),
        F.least("gone_at", "not_found_at").alias("last_id"),
    )
    disposition = (
        F.when(F.col("community_id").isNull(), UNREGISTERED)
        .when(F.col("is_closed"), INACTIVE)
        .when(F.col("response_id") > F.col("last_id"), SKIPPED)
        .when(F.col("outcome") == OK, STORED)
        .otherwise(F.col("outcome"))
    )
    # Materializing the lookup gives Spark its actual size, which can avoid shuffling a large batch by name.
    df = skew_aware_join(
        responses,
        lookup if is_broadcastable(responses) else materialize(lookup),
        ["name"],
        "response_id",
        "left",
    )
    return df.select(
        *responses.columns, "community_id", disposition.alias("disposition")
    )


def select_dead_letters(routed: DataFrame) -> DataFrame:
    """Select the unusable routed responses in full, with the failure reason as ``outcome``."""
    unusable = routed.filter(F.col("disposition").isin(*UNUSABLE))
    return unusable.select(*RESPONSES.names, F.col("disposition").alias("outcome"))


def select_deactivations(routed: DataFrame) -> DataFrame:
    """Return one row for each routed response that deactivates its community."""
    not_found = routed.filter(F.col("disposition") == NOT_FOUND)
    return not_found.select(
        "community_id", "response_id", F.col("received_ms").alias("deactivated_ms")
    )


def drop_deactivated(responses: DataFrame, communities: DataFrame) -> DataFrame:
    """Return the responses of each active community, up to and including its first ``not_found``."""
    routed = route(materialize(classify_responses(responses)), communities)
    accepted = routed.filter(
        ~F.col("disposition").isin(UNREGISTERED, INACTIVE, SKIPPED)
    )
    return accepted.select("response_id", "community_id", "name", "outcome")


def append_dead_letters(
    responses: DataFrame, communities: DataFrame, path: str
) -> DataFrame:
    """Append unusable responses to the dead-letter table at ``path``, skipping duplicates, and return the full table."""
    table = Table(responses.sparkSession, path, DEAD_LETTERS)
    failures = with_outcome(responses).filter(
        F.col("outcome").isin(NOT_FOUND, *UNUSABLE)
    )
    with scratch_scope(table.spark):
        routed = route(
            materialize(failures.select(*DEAD_LETTERS.names).distinct()), communities
        )
        table.append(
            select_dead_letters(routed).join(table.read(), "response_id", "left_anti")
        )
    return table.read()


def deactivate_missing(store: Store, responses: DataFrame) -> DataFrame:
    """Deactivate communities reported as not found, and return the full registry.

    Communities deactivated by this call include the triggering response's id and timestamp, and the number of
    responses skipped after it. Their history is retained, and they are never reactivated.
    """
    routed = route(
        materialize(classify_responses(responses, "received_ms")), store.communities()
    )
    load = store.deactivations.append(select_deactivations(routed))
    skipped_counts = (
        routed.filter(F.col("disposition") == SKIPPED).groupBy("community_id").count()
    )
    deactivations = (
        store.deactivations.read([load] if load else [])
        .join(
            skipped_counts.withColumnRenamed("count", "dropped_after"),
            "community_id",
            "left",
        )
        .fillna({"dropped_after": 0})
    )
    return store.communities().join(deactivations, "community_id", "left")


def run_drop_deactivated(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out responses for unregistered, inactive and already missing communities."""
    return drop_deactivated(
        read_table_for_json_parsing(spark, folder),
        read_table(spark, folder, "communities"),
    )


def run_dead_letters(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store unusable responses in full, with the failure reason, for inspection and replay."""
    responses = read_table_for_json_parsing(spark, folder)
    communities = read_table(spark, folder, "communities")
    return append_dead_letters(
        responses, communities, output or new_work_folder(spark, "dead-letters")
    )


def run_deactivate_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Deactivate communities reported as not found, and show the triggering response for each."""
    return deactivate_missing(
        create_scratch_store(spark, folder), read_table_for_json_parsing(spark, folder)
    )
