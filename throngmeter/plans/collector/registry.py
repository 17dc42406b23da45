"""Sync the community registry with the manually maintained watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.text import is_comment, strip
from throngmeter.operators.ranking import with_rank
from throngmeter.sources.inputs import read_table, create_scratch_store
from throngmeter.sources.scratch import materialize, scratch_scope
from throngmeter.sources.store import Store


def clean_watchlist(lines: DataFrame) -> DataFrame:
    """Return the ``line_no`` and trimmed ``name`` of each line that is neither blank nor a comment.

    An inline ``#`` and internal whitespace are part of the name. Duplicates are preserved.
    """
    names = lines.filter(~is_comment("line")).select(
        "line_no", strip("line").alias("name")
    )
    return names.filter(F.col("name") != "")


def max_community_id(df: DataFrame) -> int:
    """Return the highest ``community_id`` in ``df``, or 0 if there is none."""
    return df.agg(F.coalesce(F.max("community_id"), F.lit(0))).first()[0]


def assign_community_ids(df: DataFrame, last_id: int, order: str) -> DataFrame:
    """Assign consecutive community ids starting after ``last_id``, ordered by the unique column ``order``."""
    ranked = with_rank(materialize(df), [], [order], "community_id")
    return ranked.withColumn("community_id", F.col("community_id") + last_id)


def new_communities(communities: DataFrame, lines: DataFrame) -> DataFrame:
    """Build active registry rows for unregistered watch list names, assigning ids in order of first occurrence.

    Names are matched exactly, without case folding or Unicode normalization.
    """
    names = (
        clean_watchlist(lines).groupBy("name").agg(F.min("line_no").alias("line_no"))
    )
    new_rows = assign_community_ids(
        names.join(communities, "name", "left_anti"),
        max_community_id(communities),
        "line_no",
    )
    return new_rows.select("community_id", "name", F.lit(True).alias("is_active"))


def register_communities(store: Store, lines: DataFrame) -> DataFrame:
    """Register new watch list names and return the full registry with an ``is_new`` flag.

    Existing communities keep their id and active flag whether or not they are listed, so registration is
    idempotent and never reactivates a community.
    """
    existing = store.communities()
    with scratch_scope(store.spark):
        load = store.registry.append(new_communities(existing, lines))
    added = store.registry.read([load] if load else [])
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        added.withColumn("is_new", F.lit(True))
    )


def run_clean_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """List the watch list names, removing comments, blank lines and surrounding whitespace."""
    return clean_watchlist(read_table(spark, folder, "watchlist"))


def run_register_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the watch list into the registry, leaving existing communities unchanged."""
    return register_communities(
        create_scratch_store(spark, folder), read_table(spark, folder, "watchlist")
    )
