"""Totals of samples that can be merged: any coarser activity figure follows from finer totals exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from throngmeter.functions.activity import percent
from throngmeter.schemas import DOUBLE, LONG, schema

# A long history of a large community overflows a 64-bit sum, so stored sums are decimals.
EXACT_SUM = DecimalType(38, 0)

TOTALS = schema(
    sample_count=LONG,
    accounts_count=LONG,
    accounts_sum=EXACT_SUM,
    accounts_min=LONG,
    accounts_max=LONG,
    subscribers_count=LONG,
    subscribers_sum=EXACT_SUM,
    subscribers_min=LONG,
    subscribers_max=LONG,
)
# The sample that arrived last, which need not be the newest, and the time of the newest.
LAST_SEEN = schema(
    sample_id=LONG, ts_ms=LONG, accounts_active=LONG, subscribers=LONG, last_ts_ms=LONG
)


def sample_aggregates(sum_type: DataType = DOUBLE) -> list[Column]:
    """Aggregates that turn samples into totals. Doubles are faster; totals that are stored use ``EXACT_SUM``."""
    aggregates = [F.count("*").alias("sample_count")]
    for prefix, column in (
        ("accounts", "accounts_active"),
        ("subscribers", "subscribers"),
    ):
        aggregates += [
            F.count(column).alias(f"{prefix}_count"),
            F.sum(F.col(column).cast(sum_type)).alias(f"{prefix}_sum"),
            F.min(column).alias(f"{prefix}_min"),
            F.max(column).alias(f"{prefix}_max"),
        ]
    return aggregates


def merge_aggregates() -> list[Column]:
    """Aggregates that merge totals into coarser ones."""
    merge = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    return [merge[name.rpartition("_")[2]](name).alias(name) for name in TOTALS.names]


def last_sample_aggregates() -> list[Column]:
    """Aggregates: the id, time and counts of the sample that arrived last. They also merge their own results."""
    kept = ("ts_ms", "accounts_active", "subscribers")
    return [
        F.max("sample_id").alias("sample_id"),
        *(F.max_by(name, "sample_id").alias(name) for name in kept),
    ]


def summarise(samples: DataFrame, *keys: str, sum_type: DataType = DOUBLE) -> DataFrame:
    """``TOTALS`` and ``LAST_SEEN`` per ``community_id`` and further ``keys``. Unused ones cost nothing."""
    newest = F.max("ts_ms").alias("last_ts_ms")
    return samples.groupBy("community_id", *keys).agg(
        *sample_aggregates(sum_type), *last_sample_aggregates(), newest
    )


def _mean(prefix: str) -> Column:
    return F.try_divide(F.col(f"{prefix}_sum").cast("double"), f"{prefix}_count")


def activity() -> Column:
    """The relative activity of a row of totals."""
    return percent(_mean("accounts"), _mean("subscribers"))


def activity_over(window: WindowSpec) -> Column:
    """The relative activity of all the rows of totals in ``window`` together."""
    accounts, subscribers = (
        F.try_divide(
            F.sum(f"{prefix}_sum").over(window), F.sum(f"{prefix}_count").over(window)
        )
        for prefix in ("accounts", "subscribers")
    )
    return percent(accounts, subscribers)


def ranking_metrics() -> list[Column]:
    """The five figures of the activity ranking, from a row of totals."""
    return [
        F.col("subscribers_min"),
        F.col("subscribers_max"),
        activity().alias("active"),
        percent("accounts_min", _mean("subscribers")).alias("active_min"),
        percent("accounts_max", _mean("subscribers")).alias("active_max"),
    ]
