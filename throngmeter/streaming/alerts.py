"""Alerts raised from a stream of samples."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from throngmeter.functions.clock import DAY_MS, floor_div, utc_day
from throngmeter.operators.joins import skew_aware_join
from throngmeter.operators.ordered import group_size, row_position, scan, trailing_mean
from throngmeter.plans.reports.episodes import SURGE_FACTOR
from throngmeter.schemas import DATE, DOUBLE, LONG, TEXT, schema
from throngmeter.sources.merged import MergedTable
from throngmeter.sources.scratch import materialize
from throngmeter.sources.tables import Table
from throngmeter.streaming.batches import Registry, current, for_each_batch

POLLING_SESSIONS = schema(community_id=LONG, first_ms=LONG, last_ms=LONG)
GAP_KEY_COLUMNS = ["community_id", "last_seen_ms", "resumed_ms"]
# ``standing`` is 1 for a valid gap and 0 once it is retracted. ``day`` is the day the gap ended.
CLOSED_GAPS = schema(**dict.fromkeys(GAP_KEY_COLUMNS, LONG), standing=LONG, day=DATE)
SILENCES = schema(name=TEXT, last_seen_ms=LONG, resumed_ms=LONG, silent_ms=LONG)
RECENT_READINGS = schema(
    community_id=LONG, sample_id=LONG, ts_ms=LONG, accounts_active=LONG
)
SURGES = schema(
    sample_id=LONG, name=TEXT, ts_ms=LONG, accounts_active=LONG, baseline=DOUBLE
)


class SilenceAlerts:
    """Raises an alert whenever an active community has no samples for longer than ``silence_ms``.

    Silences are the gaps between a community's polling sessions, plus the gap from its last sample to the maximum
    event time across all communities. A late sample extends or merges sessions, which shortens, splits or retracts
    an alert. Processing time is never used.

    Closed gaps are partitioned by day, and a micro-batch rewrites only partitions with new or changed gaps. Open
    alerts, whose durations grow with every batch, and first/last timestamps each take at most one row per community.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        communities: Registry,
        silence_ms: int = DAY_MS,
    ):
        self.path = path
        self.communities = communities
        self.silence_ms = silence_ms
        self.seen = Table(spark, f"{path}/seen", POLLING_SESSIONS)
        self.closed = MergedTable(
            spark, f"{path}/closed", CLOSED_GAPS, self._net, by_day=True, streamed=True
        )
        self.alerts = Table(spark, f"{path}/alerts", SILENCES)

    @staticmethod
    def _net(gaps: DataFrame) -> DataFrame:
        return (
            gaps.groupBy(*GAP_KEY_COLUMNS)
            .agg(F.sum("standing").alias("standing"))
            .withColumn("day", utc_day("resumed_ms"))
        )

    def start(self, samples: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``samples``."""
        return for_each_batch(samples, self.apply, self.path, interval)

    def apply(self, samples: DataFrame, label: str) -> None:
        """Process one micro-batch and update the alerts of all communities, including those absent from the batch."""
        # A time bucket of width ``silence_ms`` cannot contain a longer gap, so its samples belong to a single session.
        buckets = samples.groupBy(
            "community_id", floor_div("ts_ms", self.silence_ms).alias("span")
        )
        new_sessions = materialize(
            buckets.agg(
                F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms")
            ).drop("span")
        )
        self.closed.upsert(self._changed_gaps(new_sessions), label)
        by_community = (
            self.seen.latest().unionByName(new_sessions).groupBy("community_id")
        )
        self.seen.replace(
            by_community.agg(
                F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
            ),
            label,
        )
        bounds = self.seen.latest()
        open_gaps = bounds.withColumns(
            {"last_seen_ms": F.col("last_ms"), "resumed_ms": F.lit(None).cast(LONG)}
        )
        self.alerts.replace(
            self._alerts(open_gaps, bounds.agg(F.max("last_ms")).first()[0]), label
        )

    def read(self) -> DataFrame:
        """Return the current alerts. ``resumed_ms`` is null while a gap is still open."""
        return self._alerts(
            self.closed.read().filter(F.col("standing") > 0)
        ).unionByName(self.alerts.latest())

    def _changed_gaps(self, new_sessions: DataFrame) -> DataFrame:
        """Return the gaps that ``new_sessions`` add (1) or retract (-1). Gaps that ended on earlier days are not read."""
        start_day = (
            new_sessions.agg(utc_day(F.min("first_ms"))).first()[0] or datetime.date.max
        )
        existing_gaps = (
            self.closed.read(start_day)
            .filter(F.col("standing") > 0)
            .select(*GAP_KEY_COLUMNS, "standing")
        )
        # Reconstruct sessions as the intervals between a community's existing gaps, bounded by its first and last samples.
        bounds = (
            self.seen.latest()
            .select("community_id", F.expr("stack(2, NULL, first_ms, last_ms, NULL)"))
            .toDF(*GAP_KEY_COLUMNS)
        )
        window = Window.partitionBy("community_id").orderBy("last_seen_ms")
        existing_sessions = (
            existing_gaps.select(*GAP_KEY_COLUMNS)
            .union(bounds)
            .withColumns(
                {
                    "first_ms": F.col("resumed_ms"),
                    "last_ms": F.lead("last_seen_ms").over(window),
                }
            )
            .select(*POLLING_SESSIONS.names)
            .dropna()
        )
        resumed_ms = F.lead("first_ms").over(
            Window.partitionBy("community_id").orderBy("first_ms")
        )
        gaps = self._join_up(existing_sessions.unionByName(new_sessions)).select(
            "community_id", "last_ms", resumed_ms, F.lit(1)
        )
        retractions = existing_gaps.withColumn("standing", -F.col("standing"))
        return self._net(retractions.union(gaps).dropna()).filter(
            F.col("standing") != 0
        )

    def _join_up(self, sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("community_id").orderBy("first_ms", "last_ms")
        max_prior_end_ms = F.max("last_ms").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions.withColumn(
                "follows_silence",
                F.col("first_ms") - max_prior_end_ms > self.silence_ms,
            )
            .withColumn("silences_so_far", F.count_if("follows_silence").over(window))
            .groupBy("community_id", "silences_so_far")
            .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
        )

    def _alerts(self, gaps: DataFrame, max_event_ms: int | None = None) -> DataFrame:
        return (
            gaps.withColumn(
                "silent_ms",
                F.coalesce("resumed_ms", F.lit(max_event_ms)) - F.col("last_seen_ms"),
            )
            .filter(F.col("silent_ms") > self.silence_ms)
            .join(current(self.communities).filter("is_active"), "community_id")
            .select(*SILENCES.names)
        )


class SurgeAlerts:
    """Raises an alert for each new sample whose active user count is at least ``factor`` times the trailing mean.

    The mean and the state cover each community's last ``history`` readings. Batches must arrive in ``sample_id`` order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        communities: Registry,
        history: int = 12,
        factor: float = SURGE_FACTOR,
    ):
        self.path = path
        self.communities = communities
        self.history = history
        self.factor = factor
        self.recent = Table(spark, f"{path}/recent", RECENT_READINGS)
        self.alerts = Table(spark, f"{path}/alerts", SURGES)

    def start(self, samples: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query on ``samples``."""
        return for_each_batch(samples, self.apply, self.path, interval)

    def apply(self, samples: DataFrame, label: str) -> None:
        """Append one micro-batch's alerts before updating the state, so that a replay still has the state it needs."""
        new_readings = samples.filter(F.col("accounts_active") >= 0).select(
            *RECENT_READINGS.names
        )
        new_readings = new_readings.withColumn("is_new", F.lit(True))
        readings = new_readings.unionByName(
            self.recent.latest(), allowMissingColumns=True
        )
        numbered_df = scan(
            readings,
            ["community_id"],
            ["sample_id"],
            position=row_position(),
            readings=group_size(),
        )
        baseline_df = trailing_mean(
            numbered_df, ["community_id"], "accounts_active", self.history, "baseline"
        )
        baseline = F.col("baseline")
        is_surge = (
            F.col("is_new")
            & (baseline > 0)
            & (F.col("accounts_active") >= self.factor * baseline)
        )
        is_recent = F.col("position") >= F.col("readings") - self.history
        surge_or_recent_df = materialize(baseline_df.filter(is_surge | is_recent))
        names = current(self.communities).select("community_id", "name")
        self.alerts.append(
            skew_aware_join(
                surge_or_recent_df.filter(is_surge),
                names,
                ["community_id"],
                "sample_id",
            ),
            label,
        )
        self.recent.replace(surge_or_recent_df.filter(is_recent), label)

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()
