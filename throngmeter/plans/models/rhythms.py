"""Similarity search and clustering of communities by daily activity profile, normalized for size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import slot_of_day
from throngmeter.functions.columns import array_sum, optimization_barrier
from throngmeter.operators.clustering import k_means
from throngmeter.operators.joins import replace_id_with_name
from throngmeter.operators.neighbours import nearest_neighbours
from throngmeter.sources.inputs import read_history
from throngmeter.sources.scratch import materialize, new_work_folder
from throngmeter.sources.tables import save

SLOT_HOURS = 3
SLOTS = range(24 // SLOT_HOURS)


def rhythm_profiles(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Return each ``name`` with a ``point`` vector of its audience shares in the eight three-hour UTC slots.

    Communities with an unsampled slot or zero total audience are excluded.
    """
    valid_samples = samples.filter(F.col("accounts_active") >= 0).withColumn(
        "slot", slot_of_day("ts_ms", SLOT_HOURS)
    )
    slot_means = F.array(
        *(
            F.avg(F.when(F.col("slot") == slot, F.col("accounts_active")))
            for slot in SLOTS
        )
    )
    total = F.col("total")
    profiles = (
        valid_samples.groupBy("community_id")
        .agg(slot_means.alias("means"))
        .withColumn("total", optimization_barrier(array_sum("means")))
        .filter(total > 0)
        .select(
            "community_id",
            F.transform("means", lambda mean: mean / total).alias("point"),
        )
    )
    return replace_id_with_name(profiles, communities)


def similar_rhythms(
    samples: DataFrame, communities: DataFrame, k: int = 5
) -> DataFrame:
    """Return each community's exact ``k`` nearest neighbours by daily activity profile."""
    return nearest_neighbours(materialize(rhythm_profiles(samples, communities)), k)


def _distance(left: str, right: str) -> Column:
    return F.sqrt(
        sum(F.pow(F.col(left)[slot] - F.col(right)[slot], 2) for slot in SLOTS)
    )


def rhythm_clusters(
    samples: DataFrame,
    communities: DataFrame,
    centroids_path: str,
    k: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on the profiles and return each community's ``cluster`` and ``distance`` to its centroid.

    Writes the centroids (each cluster's mean profile) to ``centroids_path``, along with the cluster sizes and whether
    the fit ``converged``.
    """
    assignments = k_means(materialize(rhythm_profiles(samples, communities)), k, seed)
    centroid = F.array(*(F.avg(F.col("point")[slot]) for slot in SLOTS))
    clusters = assignments.groupBy("cluster", "converged").agg(
        F.count("*").alias("size"), centroid.alias("centre")
    )
    centroids = save(clusters, centroids_path)
    joined = assignments.join(F.broadcast(centroids), "cluster")
    return joined.select(
        "name", "cluster", _distance("point", "centre").alias("distance")
    )


def run_similar_rhythms(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Find each community's nearest neighbours by daily activity profile."""
    return similar_rhythms(*read_history(spark, folder), k)


def run_rhythm_clusters(
    spark: SparkSession,
    folder: str,
    k: int = 6,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Cluster communities by daily activity profile."""
    return rhythm_clusters(
        *read_history(spark, folder),
        output or new_work_folder(spark, "rhythm-centres"),
        k,
        seed,
    )
