"""Classify responses by outcome and extract their metrics.

In a large archive, response bodies are parsed in the scan stage and dropped before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.columns import optimization_barrier
from throngmeter.functions.strict_json import (
    WHITESPACE_PATTERN,
    Json,
    replace_outside_strings,
    with_parsed_json,
)
from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.sizes import repartition_if_small
from throngmeter.operators.skew import HotKeys
from throngmeter.schemas import BOOLEAN, METRICS
from throngmeter.sources.inputs import read_table_for_json_parsing, read_table

OK = "ok"
SERVER_ERROR = "server_error"
PARSE_ERROR = "parse_error"
NOT_FOUND = "not_found"
MISSING_DATA = "missing_data"
OUTCOMES = (OK, SERVER_ERROR, PARSE_ERROR, NOT_FOUND, MISSING_DATA)
# Responses with these outcomes are stored in full as dead letters.
UNUSABLE = (PARSE_ERROR, MISSING_DATA)

PAYLOAD = Json("payload")
DATA = PAYLOAD["data"]


def is_server_error() -> Column:
    """Check for a server error: an HTTP status of 500 or above, or a content type of exactly ``text/html``."""
    return (F.col("status") >= 500) | F.col("content_type").eqNullSafe("text/html")


def _repair_json(body: Column) -> Column:
    """Convert single quotes if the body has no double quotes, replace NaN with null, and drop trailing object commas."""
    quoted = F.when(body.contains('"'), body).otherwise(
        F.replace(body, F.lit("'"), F.lit('"'))
    )
    # Double the comma in "{,}" so that it is still invalid after trailing commas are removed.
    guarded = replace_outside_strings(
        replace_outside_strings(quoted, "NaN", "null"),
        rf"\{{{WHITESPACE_PATTERN},",
        "{,,",
    )
    return replace_outside_strings(guarded, rf",{WHITESPACE_PATTERN}\}}", "}")


def with_outcome(responses: DataFrame, lenient: bool = False) -> DataFrame:
    """Add the parsed ``payload`` and an ``outcome`` determined by the first matching rule.

    * ``server_error``: see :func:`is_server_error`;
    * ``parse_error``: the body is missing or is not exactly one strict JSON value;
    * ``not_found``: the body's ``error`` is 404, as a number or a string; the HTTP status alone is not enough;
    * ``missing_data``: the body's ``data`` is missing or null;
    * ``ok``: anything else, even if ``data`` is empty.

    ``lenient`` parsing also accepts single quotes in a body with no double quotes, ``NaN`` as null, one trailing
    comma in an object, and any text after a complete leading object. A truncated body still fails.
    """
    has_server_error = is_server_error()
    outcome = (
        F.when(has_server_error, SERVER_ERROR)
        .when(~PAYLOAD.is_valid(), PARSE_ERROR)
        .when(PAYLOAD["error"].loose_number() == 404, NOT_FOUND)
        .when(~DATA.has_value(), MISSING_DATA)
        .otherwise(OK)
    )
    df = repartition_if_small(responses)
    body = F.when(~has_server_error, F.col("body"))
    if lenient:
        repaired = df.withColumn("mended", optimization_barrier(_repair_json(body)))
        parsed = with_parsed_json(
            repaired, "mended", PAYLOAD.column, allow_trailing=True
        ).drop("mended")
    else:
        parsed = with_parsed_json(df, body, PAYLOAD.column)
    return parsed.withColumn("outcome", outcome)


def reading_columns() -> list[Column]:
    """Return the six payload metrics as typed columns, with null for missing or invalid fields."""
    return [
        (
            DATA[field.name].flag()
            if field.dataType == BOOLEAN
            else DATA[field.name].count()
        ).alias(field.name)
        for field in METRICS
    ]


def to_samples(responses: DataFrame) -> DataFrame:
    """Project responses that have a ``community_id`` and metric columns onto the sample schema."""
    return responses.select(
        F.col("response_id").alias("sample_id"),
        "community_id",
        F.col("received_ms").alias("ts_ms"),
        *METRICS.names,
    )


def classify_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Classify and deduplicate responses, returning ``response_id``, ``name``, ``outcome`` and any extra ``columns``."""
    return (
        with_outcome(responses)
        .select("response_id", "name", "outcome", *columns)
        .distinct()
    )


def extract_samples(responses: DataFrame, communities: DataFrame) -> DataFrame:
    """Extract a sample from each ``ok`` response of a registered community, active or not, for archive backfills."""
    ok_responses = with_outcome(responses).filter(F.col("outcome") == OK)
    metrics = ok_responses.select(
        "response_id", "name", "received_ms", *reading_columns()
    ).distinct()
    id_lookup = communities.select("name", "community_id")
    return to_samples(
        skew_aware_join(
            metrics,
            id_lookup,
            ["name"],
            "response_id",
            hot=HotKeys.probed(responses, ["name"]),
        )
    )


def run_classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each response by outcome."""
    return classify_responses(read_table_for_json_parsing(spark, folder))


def run_extract_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild typed samples from the response archive."""
    return extract_samples(
        read_table_for_json_parsing(spark, folder),
        read_table(spark, folder, "communities"),
    )
