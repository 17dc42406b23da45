"""Incrementally updated summary tables that let reports avoid scanning the raw history.

Each table records the label of every load it applies. Replayed loads are skipped, an interrupted job resumes
with the missing labels, and the result does not depend on how the samples are split into loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.activity import TIME_ORDER
from throngmeter.functions.clock import hour_bucket, utc_day
from throngmeter.operators import totals
from throngmeter.operators.joins import join_community_names
from throngmeter.operators.sizes import spread
from throngmeter.schemas import DATE, LONG, METRICS, schema
from throngmeter.sources.merged import MergedTable
from throngmeter.sources.store import Store

HOURLY_TOTALS = schema(schema(community_id=LONG, hour=LONG), totals.TOTALS, day=DATE)
# Each value is stored with its sample's timestamp and id, so that a late-arriving sample cannot overwrite a newer one.
TIMESTAMPED_VALUES = schema(
    community_id=LONG,
    first_ts_ms=LONG,
    last_ts_ms=LONG,
    **{
        field.name: schema(ts_ms=LONG, sample_id=LONG, value=field.dataType)
        for field in METRICS
    },
)


class HourlyRollup:
    """Totals per community and UTC hour. A load rewrites only the day partitions that it has samples for."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold_every: int = 1,
        streamed: bool = False,
    ):
        self.table = MergedTable(
            spark,
            path,
            HOURLY_TOTALS,
            self._merge,
            True,
            fold_every,
            streamed,
            gather_days=False,
        )

    @staticmethod
    def _by_hour(df: DataFrame) -> GroupedData:
        """Group by community and hour, range-partitioned by day first so the aggregation and write share a shuffle."""
        keys = ["day", "community_id", "hour"]
        return spread(df, keys, in_ranges=True).groupBy(*keys)

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        return cls._by_hour(df).agg(*totals.merge_aggregates())

    def upsert(self, samples: DataFrame, label: str) -> None:
        """Merge a load of samples into the hourly totals by event time, however late they arrive."""
        grouped = self._by_hour(
            samples.withColumns({"hour": hour_bucket("ts_ms"), "day": utc_day("ts_ms")})
        )
        self.table.upsert(
            grouped.agg(*totals.sample_aggregates(totals.EXACT_SUM)), label
        )

    def totals(self) -> DataFrame:
        """Return the stored totals with sums cast to bigint. Sums that overflow become null."""
        sums = {
            name: F.col(name).try_cast("bigint")
            for name in ("accounts_sum", "subscribers_sum")
        }
        return self.table.read().withColumns(sums).drop("day")

    def activity(self, communities: DataFrame) -> DataFrame:
        """Compute the hourly activity report from the stored totals."""
        with_names = join_community_names(self.table.read(), communities)
        return with_names.select(
            "name", "hour", "sample_count", totals.activity().alias("active")
        )


class LatestSnapshot:
    """The latest non-null value of each metric per community."""

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 1):
        self.table = MergedTable(
            spark, path, TIMESTAMPED_VALUES, self._merge, fold_every=fold_every
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        latest = [F.max(name).alias(name) for name in ["last_ts_ms", *METRICS.names]]
        return df.groupBy("community_id").agg(
            F.min("first_ts_ms").alias("first_ts_ms"), *latest
        )

    @staticmethod
    def _deciding(samples: DataFrame) -> DataFrame:
        """Prefilter samples to each community's first and last timestamps and each metric's last non-null timestamp.

        Spark computes the maximum of a struct by sorting all rows in a task, whereas the maximum timestamp needs only
        one entry per community. The join key is a hash, which is null-safe; a collision only keeps an extra sample.
        """
        last_non_null_ts = [
            F.max(F.when(F.col(name).isNotNull(), F.col("ts_ms")))
            for name in METRICS.names
        ]
        timestamps = F.array_distinct(
            F.array(F.min("ts_ms"), F.max("ts_ms"), *last_non_null_ts)
        ).alias("times")
        key_hash = F.xxhash64("community_id", "ts_ms")
        candidate_keys = (
            samples.groupBy("community_id")
            .agg(timestamps)
            .withColumn("ts_ms", F.explode("times"))
        )
        candidate_hashes = spread(
            candidate_keys.select(key_hash.alias("moment")), ["moment"]
        )
        return samples.join(
            candidate_hashes.hint("shuffle_hash"),
            key_hash == F.col("moment"),
            "left_semi",
        )

    def upsert(self, samples: DataFrame, label: str) -> None:
        """Merge a load of samples into the snapshot. Nulls never overwrite existing values."""
        metric_structs = [
            F.when(
                F.col(name).isNotNull(),
                F.struct(*TIME_ORDER, F.col(name).alias("value")),
            ).alias(name)
            for name in METRICS.names
        ]
        ts_cols = [F.col("ts_ms").alias(name) for name in ("first_ts_ms", "last_ts_ms")]
        self.table.upsert(
            self._merge(
                self._deciding(samples).select(
                    "community_id", *ts_cols, *metric_structs
                )
            ),
            label,
        )

    def current(self, communities: DataFrame) -> DataFrame:
        """Return every registered community with its first and last sample timestamps and its latest values."""
        latest_values = self.table.read().withColumns(
            {name: F.col(name).value for name in METRICS.names}
        )
        return communities.join(latest_values, "community_id", "left")


def refresh_summary(summary: HourlyRollup | LatestSnapshot, store: Store) -> None:
    """Apply unprocessed loads from ``store`` to ``summary``. Call this before deleting expired partitions."""
    loads_by_label = {
        load.removeprefix("load=").partition("~")[0]: load
        for load in store.history.loads()
    }
    applied_labels = summary.table.changes.labels()
    if not applied_labels <= {"adopted", *loads_by_label}:
        raise ValueError(
            f"the summary holds loads that are not from the store at {store.root}"
        )
    if "adopted" not in applied_labels:
        summary.upsert(store.adopted("samples"), "adopted")
    for label, load in loads_by_label.items():
        if label not in applied_labels:
            summary.upsert(store.history.read([load]), label)
