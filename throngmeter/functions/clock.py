"""Epoch arithmetic. All expressions are independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from throngmeter.functions.columns import as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
HOUR_S = 3600
DAY_S = 24 * HOUR_S


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for 64-bit values."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def epoch_seconds(ms: Column | str) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(ms, SECOND_MS)


def hour_bucket(ms: Column | str) -> Column:
    """Return the start of the timestamp's UTC hour, in epoch seconds."""
    return floor_div(ms, HOUR_MS) * HOUR_S


def utc_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def slot_of_day(ms: Column | str, hours: int = 1) -> Column:
    """Return the timestamp's zero-based bucket index within the UTC day, for buckets of ``hours`` hours."""
    return (F.pmod(ms, F.lit(DAY_MS)) / (hours * HOUR_MS)).cast("int")


def to_local_seconds(seconds: Column | str, time_zone: str) -> Column:
    """Shift epoch seconds by the UTC offset of ``time_zone`` at that instant."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone))


def local_datetime(seconds: Column | str, time_zone: str = "UTC") -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in ``time_zone``.

    ``date_format`` would convert through the session time zone and shift times that fall in its DST gap,
    so this casts a ``TIMESTAMP_NTZ`` to string instead.
    """
    elapsed = F.expr("INTERVAL 1 SECOND") * to_local_seconds(seconds, time_zone)
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed).cast("string")
