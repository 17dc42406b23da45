"""Relative activity: a community's active users as a percentage of its subscribers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from throngmeter.functions.clock import epoch_seconds
from throngmeter.functions.columns import as_column

# Sort keys for a community's history: timestamp, with arrival order breaking ties within a millisecond.
TIME_ORDER = ("ts_ms", "sample_id")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if either is null or ``denominator`` is 0."""
    return F.try_divide(F.lit(100.0) * as_column(numerator), denominator)


def sample_activity() -> Column:
    """Return the relative activity of a single sample."""
    return percent("accounts_active", "subscribers")


def relative_activity(
    aggregate: Callable[[Column], Column] = F.avg, where: Column | None = None
) -> Column:
    """Aggregate a group's active users as a percentage of its mean subscriber count.

    This is a ratio of aggregates, not an aggregate of ratios, and each aggregate ignores nulls independently.
    ``where`` filters the samples used for both the numerator and the denominator.
    """
    accounts = F.col("accounts_active")
    subscribers = F.col("subscribers")
    if where is not None:
        accounts = F.when(where, accounts)
        subscribers = F.when(where, subscribers)
    return percent(aggregate(accounts), F.avg(subscribers))


def latest_subscriber_count() -> Column:
    """Return an aggregate expression for a group's latest positive subscriber count."""
    return F.max_by(
        "subscribers", F.when(F.col("subscribers") > 0, F.struct(*TIME_ORDER))
    )


def has_valid_creation_time() -> Column:
    """Return whether ``created_utc`` is after the Unix epoch and no later than the sample timestamp."""
    return (F.col("created_utc") > 0) & (F.col("created_utc") <= epoch_seconds("ts_ms"))


def ranking_sort_keys(metric: str) -> list[Column]:
    """Return ascending sort keys that rank by ``metric`` descending, with nulls last and ties broken by name."""
    return [F.col(metric).isNull(), -F.col(metric), F.col("name")]
