"""Join helpers that avoid shuffling the corpus where possible, and salt skewed keys otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.sizes import broadcast_limit, estimated_bytes

#: Maximum size, in Parquet bytes, of a table that is broadcast to avoid shuffling the corpus.
BROADCAST_BYTES = 8 << 20
#: Maximum number of 64-bit rows in a Bloom filter, regardless of how many values are inserted.
BLOOM_FILTER_ROWS = 1 << 20


def _is_broadcastable(table: DataFrame) -> bool:
    return (
        broadcast_limit(table.sparkSession) >= 0
        and estimated_bytes(table) <= BROADCAST_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits in ``BROADCAST_BYTES`` and broadcasting is enabled."""
    return F.broadcast(table) if _is_broadcastable(table) else table


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized ``table``, broadcasting it if small and otherwise salting skewed keys by ``salt_column``."""
    if _is_broadcastable(table):
        return df.join(F.broadcast(table), list(keys), how)
    return skew_aware_join(df, table, keys, salt_column, how)


def with_bloom_filter_flag(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Add a ``sifted`` flag that is true for all rows whose ``column`` is in ``lookup``, plus a few false positives.

    Uses a Bloom filter stored as a table of bounded size, so that rows can be filtered before a shuffle. The false
    positive rate rises as ``lookup`` grows to tens of millions of values, but there are no false negatives.
    """
    value_hash = F.xxhash64(column)
    slot = value_hash.bitwiseAND(BLOOM_FILTER_ROWS - 1)
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(value_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = lookup.groupBy(slot.alias("sieve_slot")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), slot == F.col("sieve_slot"), "left")
    return joined.select(
        *df.columns,
        F.col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask).alias("sifted"),
    )
