"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of doubles, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def array_mean(values: Column | str) -> Column:
    """Return the mean of a non-empty array of doubles."""
    return array_sum(values) / F.size(values)


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` so that the optimizer does not inline it into downstream expressions.

    Catalyst inlines projected expressions into filters and join keys. This re-evaluates expensive expressions and
    makes chained ones grow exponentially. Generator output is not inlined.
    """
    return F.explode(F.array(value))
