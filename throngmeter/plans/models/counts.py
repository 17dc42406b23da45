"""Imputation of missing active counts and denoising of fuzzed ones.

Both jobs use an expected count computed from a community's *other* samples. On the ``ln(1 + count)`` scale, it is
the sum of the community mean, a time-of-day effect, an effect for the surrounding days and the residual effect of
the sample's own hour. Each term is a mean computed from hourly sums with the sample itself subtracted, so wherever
the count is known, the expectation is a leave-one-out prediction that can be validated against it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.functions.clock import HOUR_S, SECOND_MS, hour_bucket, slot_of_day
from throngmeter.functions.sliding import sliding_sum
from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.skew import HotKeys
from throngmeter.plans.models.forecast import SEASONAL_PRIOR, nearby_hours
from throngmeter.schemas import SAMPLES
from throngmeter.sources.inputs import read_history, read_table
from throngmeter.sources.scratch import materialize, new_work_folder
from throngmeter.sources.tables import save

MIN_KNOWN_COUNTS = 10
NEARBY_RADIUS_S = 60 * HOUR_S
# Shrinkage priors: the number of pseudo-observations with zero deviation.
NEARBY_PRIOR = 6
HOUR_PRIOR = 2
_STAT_SUFFIXES = ("n", "sum")

# Z-score for a two-sided 90% interval of a normal distribution.
Z_SCORE_90 = 1.645
# Residuals beyond this multiple of the median absolute residual are outliers (surges or glitches), not noise.
SURGE_THRESHOLD = 6
# Fit the fuzz variance only on size buckets where fuzzing occurs and is not clipped at 0.
MIN_FIT_SIZE = 2
MIN_FUZZED_SHARE = 0.01


def _hourly_sums(log_samples: DataFrame) -> DataFrame:
    """Materialize the number of ``samples`` and the count and sum of known log counts per community and hour."""
    aggs = [
        F.count("value").alias("n"),
        F.coalesce(F.sum("value"), F.lit(0)).alias("sum"),
    ]
    return materialize(
        log_samples.groupBy("community_id", "hour").agg(
            F.count("*").alias("samples"), *aggs
        )
    )


def _context_sums(hourly_sums: DataFrame) -> DataFrame:
    """Return the count and sum of known log counts in four contexts for each community and hour.

    The contexts are ``own_hour``, the ``nearby`` hours, the same ``time_of_day`` and the community's ``lifetime``.
    """
    slot = slot_of_day(F.col("hour") * SECOND_MS)
    slot_sums = hourly_sums.groupBy("community_id", slot.alias("slot")).agg(
        *(F.sum(stat).alias(stat) for stat in _STAT_SUFFIXES)
    )
    weighted_sums = [
        F.sum(F.col("closeness") * F.col(stat)).alias(stat) for stat in _STAT_SUFFIXES
    ]
    seasonal_sums = (
        slot_sums.repartition("community_id")
        .select("*", nearby_hours())
        .groupBy(
            "community_id",
            F.pmod(F.col("slot") + F.col("shift"), F.lit(24)).alias("slot"),
        )
        .agg(F.struct(*weighted_sums).alias("pooled"))
        .groupBy("community_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "pooled"))).alias(
                "by_slot"
            )
        )
    )
    community_window = Window.partitionBy("community_id")
    sliding_args = community_window.orderBy("hour"), NEARBY_RADIUS_S, NEARBY_RADIUS_S
    return (
        hourly_sums.select(
            "community_id",
            "hour",
            F.struct(*_STAT_SUFFIXES).alias("own_hour"),
            F.struct(
                *(
                    sliding_sum(stat, *sliding_args).alias(stat)
                    for stat in _STAT_SUFFIXES
                )
            ).alias("nearby"),
            F.struct(
                *(
                    F.sum(stat).over(community_window).alias(stat)
                    for stat in _STAT_SUFFIXES
                )
            ).alias("lifetime"),
        )
        .join(seasonal_sums, "community_id")
        .withColumn("time_of_day", F.col("by_slot")[slot])
    )


def _log_expectation(excluded_n: int, excluded_sum: float) -> Column:
    """Return an hour's expected log count, leaving out ``excluded_n`` log counts that total ``excluded_sum``."""

    def deviation(context: str, baseline: Column, prior: float) -> Column:
        remaining_n = F.col(f"{context}.n") - excluded_n
        return F.try_divide(
            F.col(f"{context}.sum") - excluded_sum - remaining_n * baseline,
            remaining_n + prior,
        )

    mean = deviation("lifetime", F.lit(0), 0)
    adjusted_mean = (
        mean
        + deviation("time_of_day", mean, SEASONAL_PRIOR)
        + deviation("nearby", mean, NEARBY_PRIOR)
    )
    return adjusted_mean + deviation("own_hour", adjusted_mean, HOUR_PRIOR)


def with_expected_count(samples: DataFrame, min_known: int = 1) -> DataFrame:
    """Add the community's number of ``known`` counts and the leave-one-out ``expected`` count.

    ``expected`` is null if the community has fewer than ``min_known`` known counts, or none besides the sample's own.
    """
    log_count = F.when(F.col("accounts_active") >= 0, F.log1p("accounts_active"))
    log_samples = samples.withColumns(
        {"hour": hour_bucket("ts_ms"), "value": log_count}
    )
    # The expectation is linear in the excluded value, so three coefficients per hour cover all of its samples.
    intercept = _log_expectation(1, 0)
    hourly_sums = _hourly_sums(log_samples)
    keys = ["community_id", "hour"]
    coeffs = (
        _context_sums(hourly_sums)
        .filter(F.col("lifetime.n") >= min_known)
        .select(
            *keys,
            F.col("lifetime.n").alias("known"),
            _log_expectation(0, 0).alias("with_all"),
            intercept.alias("intercept"),
            (_log_expectation(1, 1) - intercept).alias("slope"),
        )
    )
    estimate = F.expm1(
        F.nvl2(
            "value", F.col("intercept") + F.col("slope") * F.col("value"), "with_all"
        )
    )
    expected = F.when(estimate < 0, 0).otherwise(estimate).alias("expected")
    joined = skew_aware_join(
        log_samples,
        coeffs,
        keys,
        "sample_id",
        "left",
        HotKeys.counted(hourly_sums, keys, "samples"),
    )
    return joined.select(*samples.columns, "known", expected)


def impute_active_counts(samples: DataFrame, output_path: str) -> DataFrame:
    """Return an ``estimate`` for every sample in communities with at least ``MIN_KNOWN_COUNTS`` known counts.

    Null and negative counts are flagged ``is_missing``. All samples are also written to ``output_path``, with missing
    counts replaced by their estimate, where available, and flagged ``is_estimated``. Other counts are unchanged.
    """
    is_missing = ~F.coalesce(F.col("reported") >= 0, F.lit(False))
    imputed = (
        with_expected_count(samples.select(*SAMPLES.names), MIN_KNOWN_COUNTS)
        .withColumnsRenamed({"accounts_active": "reported", "expected": "estimate"})
        .withColumn("is_estimated", is_missing & F.col("estimate").isNotNull())
        .withColumn(
            "accounts_active",
            F.when(
                F.col("is_estimated"), F.rint("estimate").try_cast("bigint")
            ).otherwise(F.col("reported")),
        )
    )
    saved = save(
        imputed.select(*SAMPLES.names, "is_estimated", "reported", "estimate"),
        output_path,
    )
    reported_columns = [
        F.col("reported").alias("accounts_active"),
        is_missing.alias("is_missing"),
    ]
    return saved.dropna(subset="estimate").select(
        "sample_id", "community_id", *reported_columns, "estimate"
    )


def _dispersion_by_size(counts: DataFrame) -> DataFrame:
    """Compute residual statistics per ``size`` bucket, excluding outliers.

    Unfuzzed counts are included: the site fuzzes only small counts, so those alone would understate the variance.
    """
    residual = F.col("accounts_active") - F.col("expected")
    is_fuzzed = F.col("accounts_active_is_fuzzed")
    # Round the log absolute residuals to two decimals so the median has few distinct values to track.
    median_abs_residual = F.expm1(
        F.median(F.rint(100 * F.log1p(F.abs(residual)))) / 100
    ).alias("typical")
    return (
        counts.join(
            F.broadcast(counts.groupBy("size").agg(median_abs_residual)), "size"
        )
        .filter(F.abs(residual) <= SURGE_THRESHOLD * F.col("typical"))
        .groupBy("size")
        .agg(
            F.count("*").alias("counts"),
            F.avg(is_fuzzed.cast("int")).alias("blurred_share"),
            F.avg(F.pow(F.col("expected") + 1, 2)).alias("square"),
            F.var_pop(residual).alias("variance"),
            F.avg(F.when(is_fuzzed, residual)).alias("bias"),
        )
    )


def _decompose_variance(dispersion: DataFrame) -> tuple[float | None, float]:
    """Return the fuzz variance (None if it cannot be estimated) and the natural variance per squared count.

    Fuzz variance is constant, whereas natural variance grows with the count. Weighted least squares over the size
    buckets separates the two, weighting each bucket by the precision of its variance estimate.
    """
    buckets = sorted(
        dispersion.select("square", "blurred_share", "variance", "counts").collect()
    )
    if len(buckets) < 2:
        return None, 0.0
    squares, fuzzed_shares, variances, counts = np.array(buckets).T
    weights = np.sqrt((counts - 1) / 2) / (variances + 1)
    design_pinv = np.linalg.pinv(
        np.column_stack([weights * fuzzed_shares, weights * squares])
    )
    fuzz_var, relative_var = (design_pinv @ (weights * variances)).tolist()
    is_significant = np.linalg.matrix_rank(
        design_pinv
    ) == 2 and fuzz_var > Z_SCORE_90 * np.linalg.norm(design_pinv[0])
    return fuzz_var if is_significant else None, max(relative_var, 0.0)


def defuzz_active_counts(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Return an ``estimate`` of the true value and a 90% interval (``low``, ``high``) for each fuzzed count.

    The estimate is a precision-weighted mean of the reported and expected counts, with both precisions fitted from
    the data. The adjustment is capped at what fuzzing can explain, which preserves real surges. ``known`` is the
    community's number of known counts: fewer counts give the expectation less weight, and a single count is left
    unchanged. If there is too little data to estimate the fuzz variance, no count changes and the interval is null.
    """
    reported = F.col("accounts_active")
    is_fuzzed = F.col("accounts_active_is_fuzzed")
    valid_samples = samples.filter(reported >= 0).select(
        "sample_id", "community_id", "ts_ms", reported, is_fuzzed
    )
    fuzzed_communities = materialize(
        valid_samples.filter(is_fuzzed).select("community_id").distinct()
    )
    histories = materialize(
        skew_aware_join(
            valid_samples, fuzzed_communities, ["community_id"], "sample_id"
        )
    )
    # Four size buckets per doubling gives at most about 250 buckets.
    size_bucket = F.when(
        F.col("expected") >= MIN_FIT_SIZE, F.floor(4 * F.log2("expected"))
    )
    labeled_samples = with_expected_count(histories).filter(is_fuzzed.isNotNull())
    counts = materialize(labeled_samples.withColumn("size", size_bucket))
    dispersion = materialize(
        _dispersion_by_size(counts).filter(F.col("blurred_share") >= MIN_FUZZED_SHARE)
    )
    fitted_fuzz_var, relative_var = _decompose_variance(dispersion)
    fuzz_var = F.lit(fitted_fuzz_var).cast("double")

    expected = F.col("expected") + F.coalesce("bias", F.lit(0))
    prior_var = relative_var * F.pow(expected + 1, 2)
    prior_var += F.try_divide(prior_var + fuzz_var, F.col("known") - 1)
    shrinkage = F.coalesce(fuzz_var / (fuzz_var + prior_var), F.lit(0))
    max_shift = Z_SCORE_90 * F.sqrt(fuzz_var)
    raw_shift = F.coalesce(shrinkage * (expected - reported), F.lit(0))
    shift = F.least(F.greatest(raw_shift, -max_shift), max_shift)
    estimate = F.col("estimate")
    margin = max_shift * F.sqrt(1 - shrinkage)
    return (
        skew_aware_join(
            counts.filter(is_fuzzed),
            communities.select("community_id", "name"),
            ["community_id"],
            "sample_id",
        )
        .join(F.broadcast(dispersion), "size", "left")
        .withColumn("estimate", F.greatest(reported + shift, F.lit(0)))
        .select(
            "sample_id",
            "name",
            "ts_ms",
            "accounts_active",
            "estimate",
            F.when(estimate < margin, 0).otherwise(estimate - margin).alias("low"),
            (estimate + margin).alias("high"),
            "known",
        )
    )


def run_impute_active_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Impute missing active counts, and report the estimate alongside each known count."""
    return impute_active_counts(
        read_table(spark, folder, "samples"),
        output or new_work_folder(spark, "filled-samples"),
    )


def run_defuzz_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the true number of active users, with an interval, for each count that the site fuzzed."""
    return defuzz_active_counts(*read_history(spark, folder))
