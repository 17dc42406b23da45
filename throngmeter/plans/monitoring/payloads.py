"""Analysis of response payloads: schema drift, text attributes and counts recovered from malformed bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import utc_day
from throngmeter.functions.columns import optimization_barrier
from throngmeter.functions.strict_json import json_type
from throngmeter.operators.pairs import pairs_to_map
from throngmeter.plans.collector.responses import DATA, OK, PARSE_ERROR, with_outcome
from throngmeter.sources.inputs import read_table_for_json_parsing
from throngmeter.sources.scratch import materialize, new_work_folder
from throngmeter.sources.tables import save


def payload_shapes(responses: DataFrame) -> DataFrame:
    """Return each distinct ``ok`` response whose ``data`` is an object, with member names and JSON types as ``shape``.

    Deduplication runs after the projection to avoid shuffling response bodies.
    """
    ok_responses = with_outcome(responses).filter(F.col("outcome") == OK)
    shape = F.map_entries(
        F.transform_values(DATA.members(), lambda _, value: json_type(value))
    )
    return (
        ok_responses.select(
            "response_id", "received_ms", optimization_barrier(shape).alias("shape")
        )
        .dropna()
        .distinct()
    )


def payload_schema_drift(responses: DataFrame) -> DataFrame:
    """Count ``ok`` responses per UTC day, ``data`` member and JSON type, with the time each was first seen.

    This exposes added, removed or retyped members before they cause nulls in the samples.
    """
    entries = payload_shapes(responses).select(
        "received_ms", F.posexplode_outer("shape").alias("position", "entry")
    )
    day = utc_day("received_ms").alias("day")
    # Count each response once: it has exactly one row whose position is 0, or null for an empty object.
    profile = materialize(
        entries.groupBy(
            day,
            F.col("entry.key").alias("member"),
            F.col("entry.value").alias("json_type"),
        ).agg(
            F.count("*").alias("response_count"),
            F.min("received_ms").alias("first_ms"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("firsts"),
        )
    )
    daily_totals = profile.groupBy("day").agg(F.sum("firsts").alias("responses"))
    return (
        profile.filter(F.col("member").isNotNull())
        .join(daily_totals, "day")
        .withColumn("share", F.col("response_count") / F.col("responses"))
        .drop("firsts", "responses")
    )


def text_attributes(responses: DataFrame) -> DataFrame:
    """Build an ``attributes`` map per name with the latest string value of each member of ``data``."""
    ok_responses = with_outcome(responses).filter(F.col("outcome") == OK)
    members = ok_responses.select(
        "name", F.col("response_id").alias("id"), F.explode(DATA.members())
    )
    pairs = members.filter(json_type(F.col("value")) == "string").withColumn(
        "value", F.col("value").cast("string")
    )
    return pairs_to_map(pairs, ["name"], "attributes")


def _first_count(member: str) -> Column:
    """Extract the count after the first occurrence of ``member`` in the body, if a delimiter shows it is complete."""
    whitespace = r"[ \t\n\r]*+"
    digits = F.regexp_extract(
        "body",
        rf'"{member}"(?:{whitespace}:{whitespace}([0-9]{{1,18}}){whitespace}[,}}])?',
        1,
    )
    return digits.try_cast("bigint").alias(member)


def salvage_broken_bodies(responses: DataFrame) -> DataFrame:
    """Recover counts from bodies that fail to parse, such as truncated ones."""
    count_cols = ["subscribers", "accounts_active"]
    malformed = with_outcome(responses).filter(F.col("outcome") == PARSE_ERROR)
    recovered = malformed.select(
        "response_id", "name", "received_ms", *map(_first_count, count_cols)
    )
    return recovered.dropna(how="all", subset=count_cols).distinct()


def run_payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the members and types of the site's payloads by day."""
    return payload_schema_drift(read_table_for_json_parsing(spark, folder))


def run_pairs_to_map(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store each community's latest text attributes as one map, and list the entries."""
    stored = save(
        text_attributes(read_table_for_json_parsing(spark, folder)),
        output or new_work_folder(spark, "attributes"),
    )
    return stored.select(
        "name", F.explode("attributes"), F.size("attributes").alias("map_size")
    )


def run_salvage_broken_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Recover subscriber and active account counts from malformed response bodies."""
    return salvage_broken_bodies(read_table_for_json_parsing(spark, folder))
