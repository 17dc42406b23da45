"""Collection status reports: the last ingested sample, stale communities and store settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import epoch_seconds, local_datetime
from throngmeter.operators import totals
from throngmeter.operators.pairs import pairs_to_map
from throngmeter.sources.inputs import read_lifetime_totals, read_table
from throngmeter.sources.scratch import new_work_folder
from throngmeter.sources.tables import export_json

# Ascending order puts nulls first, so communities that were never sampled sort to the top.
STALENESS_SORT_COLUMNS = ("ts", "id")


def get_last_sample_times(
    community_totals: DataFrame, communities: DataFrame
) -> DataFrame:
    """Return ``id``, ``name`` and ``ts`` for each active community, given one ``last_ts_ms`` per sampled community."""
    joined = communities.filter("is_active").join(
        community_totals, "community_id", "left"
    )
    return joined.select(
        F.col("community_id").alias("id"), "name", F.col("last_ts_ms").alias("ts")
    )


def stale_communities(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Return active communities with their latest sample time, ordered never sampled first, then oldest first."""
    return get_last_sample_times(totals.summarise(samples), communities).orderBy(
        *STALENESS_SORT_COLUMNS
    )


def _last_check_columns(time_zone: str) -> list[Column | str]:
    return [
        local_datetime(epoch_seconds("ts_ms"), time_zone).alias("datetime"),
        "accounts_active",
        "subscribers",
    ]


def build_status_from_totals(
    community_totals: DataFrame, communities: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Build the result of :func:`compute_collection_status` from pre-aggregated totals.

    Expects one row per community with ``sample_count`` and the :func:`totals.last_sample_aggregates` columns.
    """
    with_names = community_totals.join(communities, "community_id", "left")
    ingestion_order = F.when(F.col("name").isNotNull(), F.col("sample_id"))
    return with_names.agg(
        F.coalesce(F.sum("sample_count"), F.lit(0)).alias("total_records"),
        F.max_by(
            F.struct("name", *_last_check_columns(time_zone)), ingestion_order
        ).alias("last_check"),
    )


def compute_collection_status(
    samples: DataFrame, communities: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Return one row with ``total_records`` (including orphans) and a ``last_check`` struct.

    ``last_check`` is the last ingested sample of any registered community. An empty store returns 0 and a null
    ``last_check``.
    """
    return build_status_from_totals(totals.summarise(samples), communities, time_zone)


def community_status(
    community_totals: DataFrame, communities: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Return each community's ``is_active``, ``total_records`` and ``last_check`` struct (null if never sampled)."""
    return communities.join(community_totals, "community_id", "left").select(
        "name",
        "is_active",
        F.coalesce("sample_count", F.lit(0)).alias("total_records"),
        F.when(
            F.col("sample_id").isNotNull(), F.struct(*_last_check_columns(time_zone))
        ).alias("last_check"),
    )


def run_stale_communities(spark: SparkSession, folder: str) -> DataFrame:
    """List the active communities by the time of their last sample, stalest first."""
    return get_last_sample_times(*read_lifetime_totals(spark, folder)).orderBy(
        *STALENESS_SORT_COLUMNS
    )


def run_collection_status(
    spark: SparkSession, folder: str, time_zone: str = "UTC", output: str | None = None
) -> DataFrame:
    """Export the total sample count and the last ingested sample as one JSON document."""
    status = build_status_from_totals(*read_lifetime_totals(spark, folder), time_zone)
    return export_json(status, output or new_work_folder(spark, "status")).select(
        "total_records", "last_check.*"
    )


def run_export_json(
    spark: SparkSession, folder: str, time_zone: str = "UTC", output: str | None = None
) -> DataFrame:
    """Export a JSON status document for every community."""
    documents = community_status(*read_lifetime_totals(spark, folder), time_zone)
    exported = export_json(
        documents, output or new_work_folder(spark, "community-status")
    )
    return exported.select("name", "is_active", "total_records", "last_check.*")


def run_settings_readout(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the store's settings as one JSON object and return them as key-value rows."""
    document = pairs_to_map(read_table(spark, folder, "store_settings"))
    return export_json(document, output or new_work_folder(spark, "settings")).select(
        F.explode("settings")
    )
