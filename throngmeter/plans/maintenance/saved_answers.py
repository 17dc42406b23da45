"""Parses a poller's saved failed responses, which contain credentials, into a redacted table that is safe to share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.strict_json import Json, json_type, with_parsed_json
from throngmeter.functions.text import ascii_lower
from throngmeter.plans.collector.responses import MISSING_DATA, PARSE_ERROR, UNUSABLE
from throngmeter.sources.inputs import read_table_for_json_parsing
from throngmeter.sources.scratch import new_work_folder
from throngmeter.sources.tables import save

# Patterns for a saved file's name, a poll's request path, and the bearer prefix of an authorization header.
FILE_NAME = r"\Adata/([0-9]+)\.txt\z"
POLL_PATH = r"(?s)\A/r/(.*)/about\z"
BEARER = r"(?i)\Abearer "

_SAVED = Json("saved")


def _auth_tokens() -> Column:
    """Extract the tokens from the request's authorization headers (matched case-insensitively), longest first."""
    auth_headers = F.map_filter(
        _SAVED["request"]["headers"].members(),
        lambda name, value: (ascii_lower(name) == "authorization")
        & (json_type(value) == "string"),
    )
    tokens = F.transform(
        F.map_values(auth_headers),
        lambda value: F.regexp_replace(value.cast("string"), BEARER, ""),
    )
    distinct_tokens = F.array_except(F.coalesce(tokens, F.array()), F.array(F.lit("")))
    return F.array_sort(
        distinct_tokens, lambda left, right: F.length(right) - F.length(left)
    )


def _redact_tokens(text: Column) -> Column:
    """Redact the request's tokens from ``text``, since an error page may echo the request."""
    return F.aggregate(
        "tokens", text, lambda acc, token: F.replace(acc, token, F.lit("[redacted]"))
    )


def parse_saved_responses(saved_responses: DataFrame) -> DataFrame:
    """Return one row per file with its ``kind`` and, for a failed poll, the community and response.

    For ``unreadable`` and ``login_failure`` files, only the file name and timestamp are kept, since their text may
    contain credentials. Request headers are always dropped, and tokens are redacted from every extracted string.
    """
    kind = (
        F.when(~_SAVED.is_valid() | _SAVED.members().isNull(), "unreadable")
        .when(~_SAVED["request"].is_present(), "login_failure")
        .when(_SAVED["error"].is_present(), PARSE_ERROR)
        .otherwise(MISSING_DATA)
    )
    detail_cols = {
        "name": _redact_tokens(
            F.get(
                F.regexp_extract_all(
                    _SAVED["request"]["path"].string(), F.lit(POLL_PATH)
                ),
                0,
            )
        ),
        "status": _SAVED["status"].plain_int(),
        "content_type": _redact_tokens(_SAVED["headers"]["content-type"].string()),
        "raw_body": _redact_tokens(_SAVED["content"].string()),
    }
    return (
        with_parsed_json(saved_responses, "file_text", _SAVED.column)
        .withColumns({"kind": kind, "tokens": _auth_tokens()})
        .select(
            "file_name",
            F.regexp_extract("file_name", FILE_NAME, 1)
            .try_cast("bigint")
            .alias("saved_ms"),
            "kind",
            *(
                F.when(F.col("kind").isin(*UNUSABLE), value).alias(name)
                for name, value in detail_cols.items()
            ),
        )
    )


def run_import_saved_responses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import the poller's saved failed responses into a dead-letter table with credentials redacted."""
    saved_responses = read_table_for_json_parsing(spark, folder, "saved_responses")
    return save(
        parse_saved_responses(saved_responses),
        output or new_work_folder(spark, "saved-dead-letters"),
    )
