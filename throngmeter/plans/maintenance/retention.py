"""Limits store growth by downsampling old raw samples to one summary per community and day."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.operators import totals
from throngmeter.sources.inputs import read_table
from throngmeter.sources.scratch import new_work_folder
from throngmeter.sources.store import RetentionWatermark, Store
from throngmeter.sources.tables import number_of


def downsample_history(store: Store, keep_days: int = 7) -> None:
    """Aggregate raw samples older than the history's last ``keep_days`` UTC days into daily summaries.

    Committing the summaries atomically expires the raw partitions, so readers never see duplicate or missing
    samples. Late-arriving samples for those days stay raw until the next run. A run with nothing to summarise
    is a no-op. The rankings, the poll queue and the status reports are unaffected.
    """
    if keep_days < 1:
        raise ValueError("at least one day of raw samples must be kept")
    last_load = max(map(number_of, store.history.loads()), default=0)
    samples = store.samples()
    min_day, max_day = samples.agg(F.min("day"), F.max("day")).first()
    if max_day is None:
        return
    cutoff_day = max_day - datetime.timedelta(days=keep_days - 1)
    if watermark := store.horizon():
        cutoff_day = max(cutoff_day, watermark.first_day)
    if min_day < cutoff_day:
        summaries = totals.summarise(
            samples.filter(F.col("day") < cutoff_day), "day", sum_type=totals.EXACT_SUM
        )
        store.daily_summaries.append(
            summaries, RetentionWatermark(cutoff_day, last_load).label()
        )


def list_expired_partitions(store: Store) -> list[str]:
    """List the history's day partitions that the store no longer reads and that can be archived or deleted."""
    if not (watermark := store.horizon()):
        return []
    loads = [
        load for load in store.history.loads() if number_of(load) <= watermark.last_load
    ]
    return [
        f"{load}/{day}"
        for load in loads
        for day in store.history.days(load)
        if day < f"day={watermark.first_day}"
    ]


def retention_report(store: Store) -> DataFrame:
    """Return raw and summarised sample counts per ``community_id``, with lifetime metrics across both."""
    raw_totals = (
        store.samples().groupBy("community_id").agg(*totals.sample_aggregates())
    )
    is_summary = F.col("day").isNotNull()
    count = F.col("sample_count")
    return (
        raw_totals.unionByName(store.summaries(), allowMissingColumns=True)
        .groupBy("community_id")
        .agg(
            F.sum(F.when(is_summary, 0).otherwise(count)).alias("raw_kept"),
            F.sum(F.when(is_summary, count).otherwise(0)).alias("raw_replaced"),
            F.count_if(is_summary).alias("summary_rows"),
            *totals.merge_aggregates(),
        )
        .select(
            "community_id",
            "raw_kept",
            "raw_replaced",
            "summary_rows",
            "subscribers_min",
            "subscribers_max",
            totals.activity().alias("active"),
        )
    )


def run_retention_downsample(
    spark: SparkSession, folder: str, keep_days: int = 7, output: str | None = None
) -> DataFrame:
    """Copy the samples to a new store, downsample older days to daily summaries, and return the retention report."""
    store = Store(spark, output or new_work_folder(spark, "retention"))
    if store.exists():
        raise ValueError(f"the store at {store.root} has content already")
    store.append_samples(read_table(spark, folder, "samples"), "copy")
    downsample_history(store, keep_days)
    store.history.retire(list_expired_partitions(store))
    return retention_report(store)
