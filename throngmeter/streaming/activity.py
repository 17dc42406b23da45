"""Activity reports computed incrementally from a stream of samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from throngmeter.functions.activity import ranking_sort_keys, relative_activity
from throngmeter.functions.clock import HOUR_MS, HOUR_S
from throngmeter.operators import totals
from throngmeter.operators.joins import join_community_names
from throngmeter.operators.ranking import top_k
from throngmeter.plans.maintenance.summaries import HourlyRollup
from throngmeter.plans.reports.status import build_status_from_totals
from throngmeter.schemas import DOUBLE, INT, LONG, TEXT, schema
from throngmeter.sources.merged import MergedTable
from throngmeter.sources.scratch import materialize
from throngmeter.sources.tables import Table
from throngmeter.streaming.batches import Registry, current, for_each_batch

# A micro-batch is small relative to the day partitions of hourly totals it updates, so several are compacted at once.
BATCHES_PER_COMPACTION = 16
# Spark's watermark starts at the Unix epoch and would drop earlier events, so shift event times forward 100,000 years.
EVENT_TIME_SHIFT_HOURS = 876_000_000

CLOSED_HOURS = schema(name=TEXT, hour=LONG, sample_count=LONG, active=DOUBLE)
COMMUNITY_TOTALS = schema(
    schema(
        community_id=LONG,
        sample_id=LONG,
        ts_ms=LONG,
        accounts_active=LONG,
        subscribers=LONG,
    ),
    totals.TOTALS,
)
LEADERBOARD = schema(
    schema(
        rank=INT,
        name=TEXT,
        active=DOUBLE,
        sample_count=LONG,
        last_ts_ms=LONG,
        last_accounts_active=LONG,
    ),
    total_records=LONG,
)
STATUS = schema(
    total_records=LONG,
    last_check=schema(name=TEXT, datetime=TEXT, accounts_active=LONG, subscribers=LONG),
)


class HourlyActivity:
    """Publishes hourly activity incrementally and updates it whenever a late sample arrives."""

    def __init__(self, spark: SparkSession, path: str, communities: Registry):
        self.path = path
        self.communities = communities
        self.rollup = HourlyRollup(
            spark, f"{path}/hours", BATCHES_PER_COMPACTION, streamed=True
        )

    def start(self, samples: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``samples``."""
        return for_each_batch(samples, self.rollup.upsert, self.path, interval)

    def read(self) -> DataFrame:
        """Return the current metrics for every hour, including the latest."""
        return self.rollup.activity(current(self.communities))


class ClosedHours:
    """Publishes each hour's final activity once, when the maximum event time is ``delay`` past the hour's end.

    Open windows are held in Spark's state store and evicted as they close. Late samples for a window closed by an
    earlier micro-batch are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        communities: Registry,
        delay: str = "2 hours",
    ):
        self.path = path
        self.communities = communities
        self.delay = delay
        self.hours = Table(spark, f"{path}/hours", CLOSED_HOURS)

    def start(self, samples: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``samples``."""
        # Join names after aggregating, so that samples with no matching community still advance the watermark.
        hourly_df = (
            samples.withColumn(
                "time",
                F.timestamp_millis(F.col("ts_ms") + EVENT_TIME_SHIFT_HOURS * HOUR_MS),
            )
            .withWatermark("time", self.delay)
            .groupBy(F.window("time", "1 hour"), "community_id")
            .agg(
                F.count("*").alias("sample_count"), relative_activity().alias("active")
            )
            .withColumn(
                "hour", F.unix_seconds("window.start") - EVENT_TIME_SHIFT_HOURS * HOUR_S
            )
        )
        return for_each_batch(hourly_df, self._publish, self.path, interval)

    def _publish(self, hourly_df: DataFrame, label: str) -> None:
        # The state store only advances when the aggregation is evaluated, so fully materialize even a replayed batch.
        self.hours.append(
            join_community_names(materialize(hourly_df), current(self.communities)),
            label,
            keep_empty=False,
        )

    def read(self) -> DataFrame:
        """Return the hourly windows closed so far."""
        return self.hours.read()


class LiveRanking:
    """Publishes the ``k`` most active communities and the collection status as JSON after every micro-batch.

    Totals are maintained for all communities, so one that leaves the top ``k`` re-enters with its full history.
    """

    def __init__(
        self, spark: SparkSession, path: str, communities: Registry, k: int = 10
    ):
        self.path = path
        self.communities = communities
        self.k = k
        self.standings = MergedTable(
            spark, f"{path}/standings", COMMUNITY_TOTALS, self._merge, streamed=True
        )
        self.leaders = Table(spark, f"{path}/leaders", LEADERBOARD, file_format="json")
        self.status = Table(spark, f"{path}/status", STATUS, file_format="json")

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("community_id").agg(
            *totals.last_sample_aggregates(), *totals.merge_aggregates()
        )

    def start(self, samples: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``samples``."""
        return for_each_batch(samples, self.apply, self.path, interval)

    def apply(self, samples: DataFrame, label: str) -> None:
        """Upsert one micro-batch into the totals, then publish the status and leaderboard."""
        batch_totals = samples.groupBy("community_id").agg(
            *totals.last_sample_aggregates(),
            *totals.sample_aggregates(totals.EXACT_SUM),
        )
        self.standings.upsert(batch_totals, label)
        community_totals = self.standings.read()
        communities = current(self.communities)
        metrics = join_community_names(community_totals, communities).select(
            "name",
            totals.activity().alias("active"),
            "sample_count",
            F.col("ts_ms").alias("last_ts_ms"),
            F.col("accounts_active").alias("last_accounts_active"),
        )
        self.status.replace(
            build_status_from_totals(community_totals, communities), label
        )
        total = F.lit(self.status.latest().first().total_records)
        self.leaders.replace(
            top_k(metrics, self.k, ranking_sort_keys("active")).withColumn(
                "total_records", total
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return the latest published leaderboard. Each row includes ``total_records`` as of the same micro-batch."""
        return self.leaders.latest()
