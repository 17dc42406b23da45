"""Analysis of failed responses: server error incidents, failure streaks and reactivation candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import floor_div
from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.ordered import next_non_null, max_before, scan
from throngmeter.operators.skew import HotKeys
from throngmeter.plans.collector.responses import (
    DATA,
    NOT_FOUND,
    OK,
    classify_responses,
    is_server_error,
    with_outcome,
)
from throngmeter.plans.monitoring.polling import ERROR_PAUSE_MS, bucket_timestamps
from throngmeter.sources.inputs import read_table_for_json_parsing, read_table
from throngmeter.sources.scratch import materialize


def server_error_incidents(
    responses: DataFrame, pause_ms: int = ERROR_PAUSE_MS
) -> DataFrame:
    """Sessionize server errors into incidents, each ending after ``pause_ms`` without another error.

    Timestamps are bucketed by ``pause_ms``. A response belongs to an incident if it is at or after its bucket's first
    error, or within ``pause_ms`` of the previous bucket's last error, so an equi-join on the bucket is sufficient.
    """
    events = responses.select(
        "response_id", "name", "received_ms", is_server_error().alias("is_error")
    )
    is_incident_start = F.coalesce(
        F.col("first_ms") - F.col("before_ms") >= pause_ms, F.lit(True)
    )
    error_buckets = materialize(
        bucket_timestamps(
            events.filter("is_error"), "received_ms", pause_ms
        ).withColumn("opened_ms", F.when(is_incident_start, F.col("first_ms")))
    )
    error_buckets = scan(
        error_buckets, [], ["span"], earlier_ms=max_before("opened_ms")
    )
    start_ms = F.greatest("opened_ms", "earlier_ms").alias("start_ms")
    incident_lookup = materialize(
        error_buckets.withColumn("step", F.explode(F.lit([0, 1])))
        .groupBy((F.col("span") + F.col("step")).alias("span"))
        .agg(
            F.max(F.when(F.col("step") == 0, F.struct(start_ms, "first_ms"))).alias(
                "own"
            ),
            F.max(F.when(F.col("step") == 1, F.struct(start_ms, "last_ms"))).alias(
                "prior"
            ),
        )
    )

    received_ms = F.col("received_ms")
    is_error = F.col("is_error")
    incident_start = F.when(
        received_ms >= F.col("own.first_ms"), F.col("own.start_ms")
    ).when(received_ms < F.col("prior.last_ms") + pause_ms, F.col("prior.start_ms"))
    events = events.withColumn("span", floor_div(received_ms, pause_ms))
    return (
        skew_aware_join(
            events.distinct(),
            incident_lookup,
            ["span"],
            "response_id",
            hot=HotKeys.probed(events, ["span"]),
        )
        .withColumn("start_ms", incident_start)
        .filter(F.col("start_ms").isNotNull())
        .groupBy("start_ms")
        .agg(
            (F.max(F.when(is_error, received_ms)) + pause_ms).alias("end_ms"),
            F.count_if(is_error).alias("errors"),
            F.count_distinct(F.when(is_error, F.col("name"))).alias("names_hit"),
            F.count_if(~is_error).alias("other_responses"),
        )
    )


def failure_streaks(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least ``min_failures`` consecutive non-``ok`` responses per name, with recovery times."""
    classified = materialize(classify_responses(responses, "received_ms", "status"))
    # The next successful response uniquely identifies a streak, so it serves as the grouping key.
    ok_response = F.when(F.col("outcome") == OK, F.struct("response_id", "received_ms"))
    return (
        scan(classified, ["name"], ["response_id"], recovery=next_non_null(ok_response))
        .filter(F.col("outcome") != OK)
        .groupBy("name", "recovery")
        .agg(
            F.min("response_id").alias("first_response_id"),
            F.max("response_id").alias("last_response_id"),
            F.count("*").alias("failures"),
            F.max_by("outcome", "response_id").alias("last_outcome"),
            F.max_by("status", "response_id").alias("last_status"),
            F.col("recovery.received_ms").alias("recovered_ms"),
        )
        .filter(F.col("failures") >= min_failures)
        .drop("recovery")
    )


def reactivation_candidates(responses: DataFrame, communities: DataFrame) -> DataFrame:
    """Find deactivated communities that have reported a subscriber count since their last ``not_found``.

    Communities are never reactivated automatically; this list is for manual review.
    """
    is_not_found = F.col("outcome") == NOT_FOUND
    has_subscriber_count = (F.col("outcome") == OK) & (
        DATA["subscribers"].type() == "number"
    )
    relevant = with_outcome(responses).filter(is_not_found | has_subscriber_count)
    outcomes = materialize(
        relevant.select("response_id", "name", "received_ms", "outcome").distinct()
    )
    last_not_found = (
        outcomes.filter(is_not_found)
        .groupBy("name")
        .agg(F.max("response_id").alias("last_not_found_id"))
    )
    last_id = F.col("last_not_found_id")
    deactivated = communities.join(last_not_found, "name", "left").filter(
        ~F.col("is_active") | last_id.isNotNull()
    )
    return (
        skew_aware_join(
            outcomes.filter(~is_not_found),
            materialize(deactivated),
            ["name"],
            "response_id",
        )
        .filter(last_id.isNull() | (F.col("response_id") > last_id))
        .groupBy("community_id", "name", "last_not_found_id")
        .agg(
            F.count("*").alias("good_responses"),
            F.max("received_ms").alias("last_good_ms"),
        )
    )


def run_server_error_incidents(
    spark: SparkSession, folder: str, pause_ms: int = ERROR_PAUSE_MS
) -> DataFrame:
    """Group server errors into incidents and count the responses received during each."""
    return server_error_incidents(read_table(spark, folder, "responses"), pause_ms)


def run_failure_streaks(
    spark: SparkSession, folder: str, min_failures: int = 3
) -> DataFrame:
    """Find communities with consecutive failed polls."""
    return failure_streaks(read_table_for_json_parsing(spark, folder), min_failures)


def run_reactivation_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find deactivated communities that have since returned a valid response."""
    return reactivation_candidates(
        read_table_for_json_parsing(spark, folder),
        read_table(spark, folder, "communities"),
    )
