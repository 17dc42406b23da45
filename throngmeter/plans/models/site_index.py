"""A site-wide activity index that controls for which communities were polled in each hour.

Log audience is fitted with a two-way fixed effects model: a community level plus an hour effect. Given the hour
effects, each level is a simple mean, so the levels can be eliminated, leaving a linear system in the hour effects.
It is solved with the conjugate gradient method. Each iteration is one pass over the communities without a wide
shuffle; the driver holds only the effects, one value per calendar hour.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.clock import hour_bucket
from throngmeter.functions.columns import array_mean
from throngmeter.plans.reports.rhythm import audience
from throngmeter.schemas import BOOLEAN, DOUBLE, INT, LONG, schema
from throngmeter.sources.inputs import read_history
from throngmeter.sources.literals import literal_array, create_df_from_rows
from throngmeter.sources.scratch import materialize, new_work_folder
from throngmeter.sources.tables import export_json

logger = logging.getLogger(__name__)

FIT_REPORT = schema(converged=BOOLEAN, steps=INT, largest_error=DOUBLE)


@dataclass(frozen=True)
class IndexFit:
    """The hourly ``index`` and convergence metrics. ``largest_error`` is the maximum absolute hourly mean residual."""

    index: DataFrame
    converged: bool
    steps: int
    largest_error: float

    def report(self) -> DataFrame:
        """Return the convergence metrics as a single-row DataFrame."""
        return create_df_from_rows(
            self.index.sparkSession,
            [(self.converged, self.steps, self.largest_error)],
            FIT_REPORT,
        )


def _reduce_via_communities(
    panel: DataFrame,
    by_hour: np.ndarray,
    community_agg: Callable[[Column], Column],
    hour_agg: Callable[[str], Column],
) -> np.ndarray:
    """Aggregate ``by_hour`` per community with ``community_agg``, then those results per hour with ``hour_agg``.

    Hours with no communities keep their input value.
    """
    values = literal_array(by_hour.tolist(), DOUBLE)
    mapped = panel.withColumn(
        "seen", F.transform("hours", lambda hour_id: values[hour_id])
    )
    exploded = mapped.select(
        "hours", community_agg(F.col("seen")).alias("value")
    ).withColumn("number", F.explode("hours"))
    reduced = by_hour.copy()
    for hour_id, value in exploded.groupBy("number").agg(hour_agg("value")).collect():
        reduced[hour_id] = value
    return reduced


def _connected_components(panel: DataFrame, hour_count: int) -> np.ndarray:
    """Label each hour with the first hour in its connected component, where shared communities link hours."""
    labels = np.arange(hour_count)
    while labels.any():
        min_labels = _reduce_via_communities(panel, labels, F.array_min, F.min)
        if (min_labels == labels).all():
            break
        np.minimum.at(labels, labels.copy(), min_labels)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _solve_conjugate_gradient(
    panel: DataFrame,
    counts: np.ndarray,
    residuals: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, int, float]:
    """Run conjugate gradient, preconditioned by hourly ``counts``. Return the effects, step count and largest error."""
    effects = np.zeros(len(counts))
    errors = residuals / counts
    direction, steps = errors, 0
    while np.abs(errors).max(initial=0) > tolerance and steps < max_steps:
        matvec = counts * direction - _reduce_via_communities(
            panel, direction, array_mean, F.sum
        )
        residual_norm_sq = residuals @ errors
        step_size = residual_norm_sq / (direction @ matvec)
        effects = effects + step_size * direction
        residuals = residuals - step_size * matvec
        errors = residuals / counts
        direction = errors + (residuals @ errors) / residual_norm_sq * direction
        steps = steps + 1
    return effects, steps, float(np.abs(errors).max(initial=0))


def site_activity_index(
    samples: DataFrame,
    communities: DataFrame,
    tolerance: float = 1e-10,
    max_steps: int = 1000,
) -> IndexFit:
    """Fit the index ``100 * e ** effect`` per UTC hour. Effects average 0 within each connected component of hours."""
    spark = samples.sparkSession
    valid_samples = samples.filter(F.col("accounts_active") > 0)
    hour = hour_bucket("ts_ms").alias("hour")
    # Safe to collect: the number of hours is bounded by the date range, regardless of data volume.
    hour_starts = sorted(
        row.hour for row in valid_samples.select(hour).distinct().collect()
    )
    hour_lookup = F.broadcast(
        create_df_from_rows(
            spark, enumerate(hour_starts), schema(number=INT, hour=LONG)
        )
    )
    observations = (
        audience(valid_samples, hour)
        .join(hour_lookup, "hour")
        .withColumn("value", F.log("audience"))
    )
    panel = materialize(
        observations.groupBy("community_id")
        .agg(
            F.collect_list(F.struct("number", "value")).alias("cells"),
            F.avg("value").alias("level"),
        )
        .join(communities, "community_id", "left_semi")
        .select(
            "level",
            F.col("cells.number").alias("hours"),
            F.col("cells.value").alias("values"),
        )
    )
    hourly_stats = (
        panel.select(
            "level", F.inline(F.arrays_zip("hours", "values")).alias("number", "value")
        )
        .groupBy("number")
        .agg(
            F.count("*").alias("community_count"),
            F.sum(F.col("value") - F.col("level")).alias("residual"),
        )
    )
    # Hours with only orphaned samples keep these defaults, so their equations are trivially satisfied.
    counts = np.ones(len(hour_starts))
    residuals = np.zeros(len(hour_starts))
    for hour_id, count, residual in hourly_stats.collect():
        counts[hour_id], residuals[hour_id] = count, residual
    effects, steps, largest_error = _solve_conjugate_gradient(
        panel, counts, residuals, tolerance, max_steps
    )
    if largest_error > tolerance:
        logger.warning(
            "the site activity index is off by up to %g after %d steps",
            largest_error,
            steps,
        )

    components = _connected_components(panel, len(hour_starts))
    effects -= (
        np.bincount(components, effects)[components]
        / np.bincount(components)[components]
    )
    value = 100 * F.exp(literal_array(effects.tolist(), DOUBLE)[F.col("number")])
    index = hourly_stats.join(hour_lookup, "number").select(
        "hour", "community_count", value.alias("activity_index")
    )
    return IndexFit(index, largest_error <= tolerance, steps, largest_error)


def run_site_activity_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build an hourly index of site-wide activity and export its convergence report."""
    fit = site_activity_index(*read_history(spark, folder))
    export_json(fit.report(), output or new_work_folder(spark, "index-fit"))
    return fit.index
