"""Sliding window sums whose cost is independent of the frame size.

Spark recomputes a sliding frame for every row, but evaluates a cumulative sum incrementally. Sliding sums are
therefore computed as the difference of two cumulative sums.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from throngmeter.functions.columns import as_column

_WORD_RADIX = float(2**32)


def sliding_sum(
    value: Column | str, window: WindowSpec, back: int, ahead: int = 0
) -> Column:
    """Sum ``value`` over the inclusive range frame ``[-back, ahead]`` of a window ordered by an integer.

    Intended for counts and other values of similar magnitude. Returns 0 if the frame has no values.
    """

    def cumulative_sum(end: int) -> Column:
        return F.coalesce(
            F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, end)),
            F.lit(0),
        )

    return cumulative_sum(ahead) - cumulative_sum(-back - 1)


def stable_sliding_sum(
    value: Column | str, window: WindowSpec, back: int, ahead: int = 0
) -> Column:
    """Compute a numerically stable :func:`sliding_sum` for doubles of any magnitude.

    After one very large value, a cumulative sum would lose small values to rounding. Each value is therefore split
    into a high word, a low word and a fraction, which are summed separately. The first two sums are exact.
    """
    value = as_column(value)
    rounded = F.rint(value)
    high = F.rint(value / _WORD_RADIX) * _WORD_RADIX
    return sum(
        sliding_sum(part, window, back, ahead)
        for part in (high, rounded - high, value - rounded)
    )
