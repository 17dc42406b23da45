"""Estimates how sensitive the activity ranking is to the observed days, using a bootstrap over days.

Samples are scanned once and aggregated to four totals per community and day. A resample is a vector of day weights,
so all resamples for a batch of communities take four matrix products. Each batch emits only its top k per resample.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.activity import ranking_sort_keys
from throngmeter.functions.clock import DAY_MS, floor_div
from throngmeter.operators import totals
from throngmeter.operators.joins import join_community_names
from throngmeter.operators.ranking import top_k_per_group
from throngmeter.sources.inputs import read_history
from throngmeter.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gives a standard error of about 0.5 percentile points for the 5th percentile, and at most 0.011 for a probability.
RESAMPLES = 2000
INTERVAL = {"low": 0.05, "high": 0.95}
COMMUNITIES_PER_BATCH = 500
_TOTAL_COLUMNS = (
    "accounts_sum",
    "accounts_count",
    "subscribers_sum",
    "subscribers_count",
)
_BOOTSTRAP_SCHEMA = (
    "community_id bigint, name string, active double, low double, high double,"
    " leads array<struct<resample: bigint, active: double>>"
)


def _resampled_activity(
    history: pa.ListArray, days: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the activity of each community (row) in each resample (column), with NaN where it is undefined."""
    entries, sums = history.flatten(), []
    row_idx = np.repeat(np.arange(len(history)), history.value_lengths().to_numpy())
    day_idx = np.searchsorted(days, entries.field("day").to_numpy())
    for col_name in _TOTAL_COLUMNS:
        daily = np.zeros((len(history), len(days)))
        daily[row_idx, day_idx] = entries.field(col_name).fill_null(0).to_numpy()
        sums.append(daily @ weights)
    with np.errstate(divide="ignore", invalid="ignore"):
        activity = 100 * (sums[0] / sums[1]) / (sums[2] / sums[3])
    return np.where(np.isfinite(activity), activity, np.nan)


def _summarise_resamples(
    communities: pa.RecordBatch, activity: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return each community's confidence interval and the resamples where it is in the batch's top ``k`` (``leads``).

    ``communities`` must be sorted by name, which breaks ties.
    """
    columns = {name: communities[name] for name in ("community_id", "name", "active")}
    is_valid = ~np.isnan(activity)
    sorted_activity = np.sort(activity, axis=1)
    for name, quantile in INTERVAL.items():
        quantile_idx = np.ceil(quantile * is_valid.sum(axis=1)).astype(int) - 1
        columns[name] = pa.array(
            sorted_activity[np.arange(len(activity)), quantile_idx], from_pandas=True
        )
    is_top_k = np.zeros_like(is_valid)
    np.put_along_axis(
        is_top_k, np.argsort(-activity, axis=0, kind="stable")[:k], True, axis=0
    )
    row_idx, resample_idx = np.nonzero(is_top_k & is_valid)
    candidates = pa.StructArray.from_arrays(
        [resample_idx, activity[row_idx, resample_idx]], ["resample", "active"]
    )
    offsets = np.searchsorted(row_idx, np.arange(len(activity) + 1)).astype(np.int32)
    return pa.record_batch(
        columns | {"leads": pa.ListArray.from_arrays(offsets, candidates)}
    )


def ranking_confidence(
    samples: DataFrame,
    communities: DataFrame,
    k: int = 10,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each sampled community's ``active``, 90% confidence interval (``low``, ``high``) and top-k ``chance``.

    Each resample draws n days with replacement from the n UTC days that have a sample of a registered community,
    and all communities share the same draw. Resamples where a community's activity is undefined are excluded from
    its interval. Ties are broken by name.
    """
    daily = samples.groupBy(
        "community_id", floor_div("ts_ms", DAY_MS).alias("day")
    ).agg(*totals.sample_aggregates())
    history = F.collect_list(F.struct("day", *_TOTAL_COLUMNS)).alias("history")
    joined = join_community_names(
        daily.groupBy("community_id").agg(history, *totals.merge_aggregates()),
        communities,
    )
    histories = materialize(
        joined.select(
            "community_id", "name", totals.activity().alias("active"), "history"
        )
    )
    # Safe to collect: the number of distinct days is bounded by the date range, regardless of data volume.
    days = np.sort(
        [
            row.day
            for row in histories.select(F.explode("history.day").alias("day"))
            .distinct()
            .collect()
        ]
    )

    def bootstrap_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.random.default_rng(seed).multinomial(
                len(days), np.full(len(days), 1 / len(days)), resamples
            )
            for start in range(0, len(batch), COMMUNITIES_PER_BATCH):
                chunk = batch.slice(start, COMMUNITIES_PER_BATCH).sort_by("name")
                yield _summarise_resamples(
                    chunk,
                    _resampled_activity(
                        chunk["history"], days, weights.T.astype(float)
                    ),
                    k,
                )

    resampled = materialize(
        histories.mapInArrow(bootstrap_partition, _BOOTSTRAP_SCHEMA)
    )
    candidates = resampled.select("community_id", "name", F.inline("leads"))
    counts = (
        top_k_per_group(candidates, ["resample"], k, ranking_sort_keys("active"))
        .groupBy("community_id")
        .count()
    )
    chance = (F.coalesce("count", F.lit(0)) / resamples).alias("chance")
    return resampled.join(counts, "community_id", "left").select(
        "community_id", "name", "active", *INTERVAL, chance
    )


def run_top_ten_confidence(
    spark: SparkSession, folder: str, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Bootstrap a confidence interval for each community's activity and its probability of ranking in the top ten."""
    confidence = ranking_confidence(*read_history(spark, folder), 10, resamples, seed)
    return confidence.withColumnRenamed("chance", "top_ten_chance")
