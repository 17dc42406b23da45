"""Explicit schemas for the input tables. The library never infers a schema from data.

Columns ending in ``_ms`` are epoch milliseconds; ``created_utc`` and ``hour`` are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The six community metrics reported by the site and stored with every sample.
METRICS = schema(
    subscribers=LONG,
    accounts_active=LONG,
    public_traffic=BOOLEAN,
    created_utc=LONG,
    quarantine=BOOLEAN,
    accounts_active_is_fuzzed=BOOLEAN,
)

COMMUNITIES = schema(community_id=LONG, name=TEXT, is_active=BOOLEAN)
SAMPLES = schema(schema(sample_id=LONG, community_id=LONG, ts_ms=LONG), METRICS)
RESPONSES = schema(
    response_id=LONG,
    name=TEXT,
    received_ms=LONG,
    status=INT,
    content_type=TEXT,
    body=TEXT,
)
WATCHLIST = schema(line_no=LONG, line=TEXT)
SETTINGS = schema(id=LONG, key=TEXT, value=TEXT)
SAVED_RESPONSES = schema(file_name=TEXT, file_text=TEXT)

# A peer collector's store does not enforce types, so its metrics are read as strings.
PEER_COMMUNITIES = schema(peer_id=LONG, name=TEXT, is_active=INT)
PEER_SAMPLES = schema(
    row_id=LONG, peer_id=LONG, ts_ms=LONG, **dict.fromkeys(METRICS.names, TEXT)
)

INPUT_TABLES = {
    "communities": COMMUNITIES,
    "samples": SAMPLES,
    "responses": RESPONSES,
    "watchlist": WATCHLIST,
    "store_settings": SETTINGS,
    "saved_responses": SAVED_RESPONSES,
    "peer_communities": PEER_COMMUNITIES,
    "peer_samples": PEER_SAMPLES,
}
