"""Models that compare each community with the baseline for its size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.functions.activity import ranking_sort_keys
from throngmeter.functions.clock import DAY_S, SECOND_MS, hour_bucket, slot_of_day
from throngmeter.operators.joins import replace_id_with_name
from throngmeter.operators.ranking import exact_percentiles, with_rank
from throngmeter.plans.reports.comparisons import valid_activity_percentages
from throngmeter.sources.inputs import read_history
from throngmeter.sources.scratch import materialize

# Shrinkage prior: at this many sampled hours, a community's squared z-scores are weighted by 0.5.
PRIOR_HOURS = 12
# Shrinkage prior: at this many members, a peer group's statistics and the global statistics have equal weight.
PRIOR_PEERS = 30
# The traits used for anomaly scoring, each mapped to the minimum spread treated as normal variation.
TRAITS = {
    "subscriber_jump": 0.01,
    "hollow_growth": 0.01,
    "audience_share": 0.25,
    "rhythm_strength": 0.1,
    "irregularity": 0.1,
}
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def size_activity_model(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Fit ``accounts = c * subscribers ** elasticity`` across communities; ``liveliness`` is actual / predicted."""
    means = valid_activity_percentages(samples).groupBy("community_id")
    means = means.agg(
        F.avg("subscribers").alias("mean_subscribers"),
        F.avg("accounts_active").alias("mean_accounts"),
    )
    points = materialize(
        replace_id_with_name(means.filter(F.col("mean_accounts") > 0), communities)
    )
    x = F.log("mean_subscribers")
    y = F.log("mean_accounts")
    slope = F.when(F.min(x) < F.max(x), F.regr_slope(y, x)).otherwise(0.0)
    elasticity, mean_x, mean_y = points.agg(slope, F.avg(x), F.avg(y)).first()
    expected = F.exp((x - F.lit(mean_x)) * elasticity + F.lit(mean_y))
    fitted = points.withColumns(
        {"elasticity": F.lit(elasticity), "expected_accounts": expected}
    )
    return fitted.withColumn("liveliness", F.col("mean_accounts") / expected)


def community_traits(samples: DataFrame) -> DataFrame:
    """Compute the log-scale ``TRAITS`` and the number of ``hours`` with valid counts for each sampled community.

    * ``subscriber_jump``: the largest day-over-day subscriber increase that was never reversed;
    * ``hollow_growth``: weekly subscriber growth in excess of the growth in active accounts;
    * ``audience_share``: the ratio of active accounts to subscribers;
    * ``rhythm_strength``: the amplitude of the daily activity cycle, which bots lack;
    * ``irregularity``: the mean absolute change in active accounts between consecutive sampled hours.

    ``peer_group`` is the order of magnitude of the active accounts, since small counts are noisier. A trait is null
    if it cannot be estimated, e.g. the daily cycle of a community that is never active or only polled at noon.
    """
    is_valid = (F.col("accounts_active") >= 0) & (F.col("subscribers") > 0)
    hourly = samples.groupBy("community_id", hour_bucket("ts_ms").alias("hour")).agg(
        F.avg(F.when(is_valid, F.log1p("accounts_active"))).alias("crowd"),
        F.log(F.max(F.when(is_valid, F.col("subscribers")))).alias("size"),
    )
    asc_window = Window.partitionBy("community_id").orderBy("hour")
    baseline_window = asc_window.rangeBetween(Window.unboundedPreceding, -DAY_S)
    desc_window = Window.partitionBy("community_id").orderBy(F.desc("hour"))
    # Transient spikes and dips are ignored: they neither raise the later minimum nor lower the earlier maximum.
    sustained_increase = F.min("size").over(desc_window) - F.max("size").over(
        baseline_window
    )
    abs_change = F.abs(
        F.col("crowd") - F.expr("lag(crowd) IGNORE NULLS").over(asc_window)
    )
    changes = hourly.withColumns(
        {
            "rise": sustained_increase,
            "step": abs_change,
            "hour": F.when(F.isnotnull("size"), F.col("hour")),
        }
    )

    weeks = F.col("hour") / (7 * DAY_S)
    angle = F.col("hour") * (2 * math.pi / DAY_S)
    fourier_terms = [
        F.covar_pop("crowd", basis(harmonic * angle))
        for harmonic in (1, 2)
        for basis in (F.cos, F.sin)
    ]
    amplitude = 2 * F.sqrt(sum(F.pow(term, 2) for term in fourier_terms))
    excess_growth = F.regr_slope("size", weeks) - F.greatest(
        F.regr_slope("crowd", weeks), F.lit(0)
    )
    # With less than a week of history, use the observed growth instead of extrapolating to a full week.
    week_fraction = F.least(F.max(weeks) - F.min(weeks), F.lit(1))
    slots_covered = F.size(F.collect_set(slot_of_day(F.col("hour") * SECOND_MS, 6)))
    has_activity = F.max("crowd") > 0
    return changes.groupBy("community_id").agg(
        F.count("hour").alias("hours"),
        F.floor(F.coalesce(F.avg("crowd"), F.lit(0)) / math.log(10)).alias(
            "peer_group"
        ),
        F.greatest(F.max("rise"), F.lit(0)).alias("subscriber_jump"),
        F.greatest(week_fraction * excess_growth, F.lit(0)).alias("hollow_growth"),
        F.avg(F.col("crowd") - F.col("size")).alias("audience_share"),
        F.when(has_activity & (slots_covered == 4), F.log(amplitude + 0.01)).alias(
            "rhythm_strength"
        ),
        F.when(has_activity, F.log(F.avg("step") + 0.01)).alias("irregularity"),
    )


def _peer_group_stats(trait_values: DataFrame) -> DataFrame:
    """Compute the median (``middle``) and ``spread`` per peer group and trait, shrunk towards the global values."""
    global_group = F.lit(-1)
    group_size = F.col("group_size")
    pooled = trait_values.withColumn(
        "peer_group", F.explode(F.array("peer_group", global_group))
    )
    percentiles = {"low": 0.25, "middle": 0.5, "high": 0.75}
    quartiles = exact_percentiles(
        pooled, ["peer_group", "trait"], "value", "name", percentiles
    )

    def shrink_to_global(stat: Column) -> Column:
        global_stat = F.max(F.when(F.col("peer_group") == global_group, stat)).over(
            Window.partitionBy("trait")
        )
        return (group_size * stat + PRIOR_PEERS * global_stat) / (
            group_size + PRIOR_PEERS
        )

    min_spread = F.map_from_arrays(F.lit(list(TRAITS)), F.lit(list(TRAITS.values())))[
        F.col("trait")
    ]
    spread = F.greatest(
        shrink_to_global(F.col("high") - F.col("low")) / NORMAL_IQR, min_spread
    )
    return quartiles.select(
        "peer_group",
        "trait",
        shrink_to_global(F.col("middle")).alias("middle"),
        spread.alias("spread"),
    )


def unusual_communities(samples: DataFrame, communities: DataFrame) -> DataFrame:
    """Rank every sampled community by how far its :func:`community_traits` deviate from its peer group.

    Each trait is reported as a robust z-score relative to the peer group median. ``score`` is the Euclidean norm
    of the five z-scores, down-weighted for communities with few ``hours``; ``reason`` names the most extreme trait.
    A high score flags a community for review and is not conclusive on its own.
    """
    traits = materialize(replace_id_with_name(community_traits(samples), communities))
    trait_values = traits.unpivot(
        ["name", "hours", "peer_group"], list(TRAITS), "trait", "value"
    )
    # Safe to broadcast: there are five traits and at most one peer group per digit of a 64-bit count.
    with_stats = trait_values.join(
        F.broadcast(_peer_group_stats(trait_values)), ["peer_group", "trait"], "left"
    )
    z_score = (F.col("value") - F.col("middle")) / F.col("spread")
    weight = F.col("hours") / (F.col("hours") + PRIOR_HOURS)
    scored = materialize(
        with_stats.groupBy("name", "hours").agg(
            F.sqrt(weight * F.sum(F.pow(z_score, 2))).alias("score"),
            F.max_by(
                "trait", F.when(z_score != 0, F.struct(F.abs(z_score), "trait"))
            ).alias("reason"),
            *(
                F.max(F.when(F.col("trait") == trait, z_score)).alias(trait)
                for trait in TRAITS
            ),
        )
    )
    return with_rank(scored, [], ranking_sort_keys("score")).select(
        "rank", "name", "score", "reason", *TRAITS, "hours"
    )


def run_size_activity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model active accounts against subscribers and compare each community with its prediction."""
    return size_activity_model(*read_history(spark, folder))


def run_unusual_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Rank communities by a combined anomaly score for growth, daily cycle and activity."""
    return unusual_communities(*read_history(spark, folder))
