"""Many-to-one joins against lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throngmeter.operators import skew
from throngmeter.operators.sizes import is_broadcastable
from throngmeter.schemas import INT, LONG, schema
from throngmeter.sources.literals import create_df_from_rows


def join_community_names(aggregated: DataFrame, communities: DataFrame) -> DataFrame:
    """Add the community name, dropping rows with no matching community.

    Intended for aggregated input with few rows per community. Use :func:`skew_aware_join` for raw rows.
    """
    return aggregated.join(communities.select("community_id", "name"), "community_id")


def replace_id_with_name(aggregated: DataFrame, communities: DataFrame) -> DataFrame:
    """Apply :func:`join_community_names`, put ``name`` first and drop ``community_id``."""
    return join_community_names(aggregated, communities).select(
        "name", *aggregated.drop("community_id").columns
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
    hot: skew.HotKeys | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df`` without sending all rows of a hot key to one task.

    If either side is small, Spark broadcasts it; materialize a computed DataFrame so that its size is known.
    Otherwise, rows with a hot key are salted by ``salt_column``, which should distinguish those rows, and the
    matching row of ``lookup_df`` is replicated for each salt. Hot keys are detected by reading ``df`` unless
    ``hot`` is provided, which may be defined on all or a subset of the join keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    keys = list(keys)
    if is_broadcastable(lookup_df) or is_broadcastable(df):
        return df.join(lookup_df, keys, how)
    hot = hot or skew.HotKeys.probed(df, keys)
    if not hot.slices:
        return df.join(lookup_df, keys, how)

    salt_counts = F.broadcast(
        create_df_from_rows(
            df.sparkSession, hot.slices.items(), schema(_group=LONG, _salts=INT)
        )
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        return side.join(
            salt_counts, skew.group_hash(hot.keys) == F.col("_group"), "left"
        ).fillna({"_salts": 1})

    salt = F.pmod(F.hash(salt_column), F.col("_salts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted = with_salt_count(df).select(*df.columns, salt.alias("_salt"))
    replicated = with_salt_count(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
