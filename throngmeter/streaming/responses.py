"""Streaming jobs that process landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from throngmeter.functions.clock import utc_day
from throngmeter.functions.strict_json import allow_repeated_members
from throngmeter.operators.arrivals import IngestBatch
from throngmeter.plans.collector.ingest import ingest
from throngmeter.plans.collector.responses import OK, OUTCOMES, with_outcome
from throngmeter.schemas import DATE, LONG, TEXT, schema
from throngmeter.sources.merged import MergedTable
from throngmeter.sources.store import Store
from throngmeter.sources.tables import Table
from throngmeter.streaming.batches import for_each_batch, start

COUNTED_RESPONSES = schema(response_id=LONG, received_ms=LONG, outcome=TEXT, day=DATE)
COUNT_COLUMNS = ["response_count", *OUTCOMES]
WINDOW_COUNTS = schema(start_ms=LONG, **dict.fromkeys(COUNT_COLUMNS, LONG), day=DATE)


def ingest_stream(
    responses: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of responses into ``store``, with the same result as ingesting them in a single batch.

    State is kept in the store's ledger. Ingestion is therefore idempotent across duplicates in later batches, replayed
    batches and even checkpoint loss, and a deactivation applies to all later input.
    """
    return start(
        responses, lambda batch_df, _: ingest(store, batch_df), store.root, interval
    )


class ErrorRates:
    """Counts responses by outcome in ten-minute windows that slide every five minutes.

    Each response is counted exactly once, however late it or a duplicate arrives. A micro-batch is deduplicated only
    against loads whose id ranges overlap its own, and rewrites only the day partitions of the windows it updates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.counted = Table(spark, f"{path}/counted", COUNTED_RESPONSES, by_day=True)
        self.windows = MergedTable(
            spark,
            f"{path}/windows",
            WINDOW_COUNTS,
            self._merge,
            by_day=True,
            streamed=True,
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy("start_ms", "day").agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
        )

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query on ``responses``."""
        allow_repeated_members(responses.sparkSession)
        return for_each_batch(responses, self.apply, self.path, interval)

    def apply(self, responses: DataFrame, label: str) -> None:
        """Deduplicate one micro-batch and upsert its windowed outcome counts."""
        if label not in self.counted.labels():
            self.counted.merge_small_loads()
            outcomes = with_outcome(responses).withColumn("day", utc_day("received_ms"))
            batch = IngestBatch(
                outcomes.select(*COUNTED_RESPONSES.names).dropna().distinct(),
                "response_id",
            )
            if not batch.ids:
                return
            duplicates = batch.held_in(self.counted.read(self.counted.loads(batch.ids)))
            self.counted.append(
                batch.rows.join(duplicates, "response_id", "left_anti"),
                label,
                ids=batch.ids,
            )

        window = F.window(F.timestamp_millis("received_ms"), "10 minutes", "5 minutes")
        counts = [
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ]
        batch_counts = (
            self.counted.labelled(label)
            .groupBy(window)
            .agg(F.count("*").alias("response_count"), *counts)
        )
        start_ms = F.unix_millis("window.start")
        self.windows.upsert(
            batch_counts.withColumns({"start_ms": start_ms, "day": utc_day(start_ms)}),
            label,
        )

    def read(self) -> DataFrame:
        """Return each non-empty window's counts and ``failure_rate``, the fraction of responses that are not ``ok``."""
        total = F.col("response_count")
        return (
            self.windows.read()
            .drop("day")
            .withColumn("failure_rate", (total - F.col(OK)) / total)
        )
