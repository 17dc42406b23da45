"""Forecasts of each community's hourly audience.

On the ``ln(1 + audience)`` scale, a forecast is the community's recent level plus a seasonal effect for the hour of
the day. The model is a table with one row per community, fitted by two aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from throngmeter.functions.clock import (
    HOUR_MS,
    HOUR_S,
    SECOND_MS,
    hour_bucket,
    slot_of_day,
)
from throngmeter.operators.joins import join_community_names
from throngmeter.operators.periods import newest_ms, since_ms
from throngmeter.plans.reports.rhythm import audience
from throngmeter.sources.inputs import read_history
from throngmeter.sources.scratch import new_work_folder
from throngmeter.sources.tables import export_json, save

MIN_HOURS = 24
TEST_HOURS = 48
# Smoothing weights for an hour of the day and its neighbours, keyed by offset in hours.
SEASONAL_KERNEL = {-2: 0.15, -1: 0.6, 0: 1.0, 1: 0.6, 2: 0.15}
# Shrinkage prior for each hour's effect: the number of pseudo-observations with zero deviation.
SEASONAL_PRIOR = 0.5
LEVEL_HALF_LIFE_HOURS = 60


def nearby_hours() -> Column:
    """Explode ``SEASONAL_KERNEL`` into rows of ``shift`` (hour offset) and ``closeness`` (weight)."""
    kernel = F.map_from_arrays(
        F.lit(list(SEASONAL_KERNEL)), F.lit(list(SEASONAL_KERNEL.values()))
    )
    return F.explode(kernel).alias("shift", "closeness")


def _hourly_audience(samples: DataFrame) -> DataFrame:
    return audience(samples, hour_bucket("ts_ms").alias("hour"))


def _hour_of_day() -> Column:
    return slot_of_day(F.col("hour") * SECOND_MS)


def fit_forecast(samples: DataFrame, until_ms: int) -> DataFrame:
    """Fit a model for each community with at least ``MIN_HOURS`` observed hours before ``until_ms``.

    ``baseline`` is the unweighted mean audience, ``level`` the recent level and ``rhythm`` the 24 hourly effects.
    """
    log_audience = F.log1p("audience")
    half_lives = (until_ms / SECOND_MS - F.col("hour")) / (
        LEVEL_HALF_LIFE_HOURS * HOUR_S
    )
    # The epsilon keeps the level defined when a community's history is so old that every weight underflows to 0.
    decay_weight = F.pow(0.5, half_lives) + 1e-300
    slot_sums = (
        _hourly_audience(samples.filter(F.col("ts_ms") < until_ms))
        .groupBy("community_id", _hour_of_day().alias("slot"))
        .agg(
            F.count("*").alias("hours"),
            F.sum("audience").alias("audience"),
            F.sum(log_audience).alias("value"),
            F.sum(decay_weight).alias("recency"),
            F.sum(decay_weight * log_audience).alias("recent_value"),
        )
    )
    kernel_weight = F.col("closeness")
    unsmoothed_aggs = [
        F.sum(F.when(F.col("shift") == 0, F.col(name))).alias(name)
        for name in slot_sums.columns[2:]
    ]
    smoothed = (
        slot_sums.select("*", nearby_hours())
        .repartition("community_id")
        .groupBy(
            "community_id",
            F.pmod(F.col("slot") + F.col("shift"), F.lit(24)).alias("slot"),
        )
        .agg(
            *unsmoothed_aggs,
            F.sum(kernel_weight * F.col("hours")).alias("pooled_hours"),
            F.sum(kernel_weight * F.col("value")).alias("pooled_value"),
        )
    )
    community_window = Window.partitionBy("community_id")
    mean = F.sum("value").over(community_window) / F.sum("hours").over(community_window)
    deviation = (F.col("pooled_value") - F.col("pooled_hours") * mean) / (
        F.col("pooled_hours") + SEASONAL_PRIOR
    )
    model = (
        smoothed.withColumn("deviation", deviation)
        .groupBy("community_id")
        .agg(
            F.sum("hours").alias("hours"),
            (F.sum("audience") / F.sum("hours")).alias("baseline"),
            (
                F.sum(F.col("recent_value") - F.col("recency") * F.col("deviation"))
                / F.sum("recency")
            ).alias("level"),
            F.map_from_entries(F.collect_list(F.struct("slot", "deviation"))).alias(
                "rhythm"
            ),
        )
    )
    return model.filter(F.col("hours") >= MIN_HOURS)


def _predicted() -> Column:
    deviation = F.coalesce(F.try_element_at("rhythm", _hour_of_day()), F.lit(0))
    return F.greatest(F.expm1(F.col("level") + deviation), F.lit(0)).alias("predicted")


def forecast(
    model: DataFrame, first_hour: int, horizon_hours: int = TEST_HOURS
) -> DataFrame:
    """Return each modelled community's ``predicted`` audience for ``horizon_hours`` hours from ``first_hour``."""
    hours = F.sequence(
        F.lit(first_hour).cast("bigint"),
        F.lit(first_hour + (horizon_hours - 1) * HOUR_S),
        F.lit(HOUR_S),
    )
    return model.withColumn("hour", F.explode(hours)).select(
        "community_id", "hour", _predicted()
    )


def log_error(predicted: str, actual: str) -> Column:
    """Return the absolute error on the ``ln(1 + x)`` scale, which weights small and large communities equally."""
    return F.abs(F.log1p(predicted) - F.log1p(actual))


def backtest(samples: DataFrame, communities: DataFrame, output: str) -> DataFrame:
    """Hold out the last ``TEST_HOURS`` hours, fit on the earlier samples and return forecasts alongside actuals.

    Writes the ``model``, the ``forecasts`` made from the saved model and their mean ``errors`` under ``output``.
    """
    test_start = (newest_ms(samples) // HOUR_MS + 1 - TEST_HOURS) * HOUR_MS
    model = save(fit_forecast(samples, test_start), f"{output}/model")
    holdout = _hourly_audience(since_ms(samples, test_start)).join(
        join_community_names(model, communities), "community_id"
    )
    columns = [
        "name",
        "hour",
        F.col("audience").alias("actual"),
        "baseline",
        _predicted(),
    ]
    forecasts = save(holdout.select(*columns), f"{output}/forecasts")
    errors = [
        F.avg(log_error(name, "actual")).alias(f"{name}_error")
        for name in ("predicted", "baseline")
    ]
    export_json(
        forecasts.agg(F.count("*").alias("forecasts"), *errors), f"{output}/errors"
    )
    return forecasts


def run_activity_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backtest a two-day forecast of each community's hourly audience on the latest two days."""
    return backtest(
        *read_history(spark, folder), output or new_work_folder(spark, "forecast")
    )
