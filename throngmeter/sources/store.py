"""The collector's store: the community registry, sample history and operational tables."""

from __future__ import annotations

import datetime
import functools
import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter import schemas
from throngmeter.functions.clock import utc_day
from throngmeter.operators import totals
from throngmeter.schemas import BOOLEAN, DATE, LONG, TEXT, schema
from throngmeter.sources import files
from throngmeter.sources.literals import create_empty_df
from throngmeter.sources.tables import (
    IdRange,
    Table,
    label_of,
    number_of,
    ranges_may_overlap,
    compute_id_range,
)

HISTORY = schema(schemas.SAMPLES, day=DATE)
DEACTIVATIONS = schema(community_id=LONG, response_id=LONG, deactivated_ms=LONG)
DEAD_LETTERS = schema(schemas.RESPONSES, outcome=TEXT)
LEDGER = schema(
    schemas.RESPONSES,
    schemas.METRICS,
    community_id=LONG,
    disposition=TEXT,
    is_replay=BOOLEAN,
    day=DATE,
)
RECOVERED_DEAD_LETTERS = schema(response_id=LONG, disposition=TEXT)
MALFORMED_LINES = schema(damaged_line=TEXT)
PEER_QUARANTINE = schema(schemas.PEER_SAMPLES, reason=TEXT)
POLL_QUEUE = schema(position=LONG, id=LONG, name=TEXT, ts=LONG)
DAILY_SUMMARIES = schema(
    schema(community_id=LONG, day=DATE), totals.TOTALS, totals.LAST_SEEN
)
DUPLICATE_COMMUNITIES = schema(community_id=LONG, keeper_id=LONG)


class RetentionWatermark(NamedTuple):
    """Retention progress: in loads up to ``last_load``, days before ``first_day`` have been rolled up."""

    first_day: datetime.date
    last_load: int

    def label(self) -> str:
        """Encode the watermark as the summary load's label, so that both are committed atomically."""
        return f"{self.first_day.isoformat()}.{self.last_load}"


class Store:
    """The tables under ``root``. A store that does not exist yet reads as empty, typed tables.

    Tables are append-only. A row in ``deactivations`` deactivates a community, the :class:`RetentionWatermark`
    expires old samples, and ``twins`` and ``moved_samples`` merge duplicate communities. The cost of a change
    therefore scales with the affected rows rather than the table size. The folders hold the rows as originally
    written; this class applies later changes on read, and consolidating a store persists them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.registry = Table(spark, f"{root}/communities", schemas.COMMUNITIES)
        self.deactivations = Table(spark, f"{root}/deactivations", DEACTIVATIONS)
        self.history = Table(spark, f"{root}/samples", HISTORY, by_day=True)
        self.daily_summaries = Table(spark, f"{root}/daily_summaries", DAILY_SUMMARIES)
        self.ledger = Table(spark, f"{root}/ledger", LEDGER, by_day=True)
        self.dead_letters = Table(spark, f"{root}/dead_letters", DEAD_LETTERS)
        self.recovered_letters = Table(
            spark, f"{root}/recovered_letters", RECOVERED_DEAD_LETTERS
        )
        self.twins = Table(spark, f"{root}/twins", DUPLICATE_COMMUNITIES)
        self.moved_samples = Table(spark, f"{root}/moved_samples", HISTORY, by_day=True)
        self.damaged_lines = Table(spark, f"{root}/damaged_lines", MALFORMED_LINES)
        self.peer_quarantine = Table(spark, f"{root}/peer_quarantine", PEER_QUARANTINE)
        self.poll_queue = Table(spark, f"{root}/poll_queue", POLL_QUEUE)
        self.setting_versions = Table(spark, f"{root}/store_settings", schemas.SETTINGS)
        self._dump_note = f"{root}/_adopted_dump"
        self._labels_note = f"{root}/_inherited_labels"

    def tables(self) -> list[Table]:
        """Return all tables in the store."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def exists(self) -> bool:
        """Return whether the store has an adopted dump or any registry or sample loads."""
        return bool(
            files.exists(self.spark, self._dump_note)
            or self.registry.loads()
            or self.history.loads()
        )

    def adopt(self, dump_path: str) -> Store:
        """Initialize a new store from the communities, samples and settings in a dump.

        Only the communities are copied. The other tables are read in place, so the dump must not be moved or deleted.
        """
        dump_path = files.absolute(self.spark, dump_path)
        if self.dump() != dump_path:
            if self.exists():
                raise ValueError(
                    f"the store at {self.root} has content already and cannot adopt {dump_path}"
                )
            if not files.exists(self.spark, f"{dump_path}/communities.parquet"):
                raise FileNotFoundError(f"{dump_path} holds no communities.parquet")
            files.write_text_atomic(self.spark, self._dump_note, dump_path)
        self.registry.append(self.adopted("communities"), "adopted")
        return self

    def standing(self) -> DataFrame:
        """Return the current registry with ``gone_at``, the id of the response that deactivated a community, if any."""
        registered = self.registry.read()
        if not (loads := self.deactivations.loads()):
            return registered.withColumn("gone_at", F.lit(None).cast(LONG))
        deactivated = self.deactivations.read(loads).groupBy("community_id")
        deactivated = deactivated.agg(
            F.min("response_id").alias("gone_at"), F.lit(True).alias("is_gone")
        )
        joined = registered.join(deactivated, "community_id", "left")
        return joined.withColumn(
            "is_active", F.col("is_active") & F.isnull("is_gone")
        ).drop("is_gone")

    def communities(self) -> DataFrame:
        """Return the current registry."""
        return self.standing().drop("gone_at")

    def open_letters(self) -> DataFrame:
        """Return the dead letters that have not been recovered by a replay."""
        return self.dead_letters.read().join(
            self.recovered_letters.read(), "response_id", "left_anti"
        )

    def samples(self, id_range: IdRange | None = None) -> DataFrame:
        """Return the store's raw samples with their UTC ``day``.

        If ``id_range`` is given, loads that cannot overlap it are skipped, so samples outside it may be missing.
        """
        loads = self.history.loads(id_range)
        needs_dump = id_range is None or ranges_may_overlap(
            self._adopted_ids(), id_range
        )
        adopted = (
            self.adopted("samples")
            if needs_dump
            else create_empty_df(self.spark, schemas.SAMPLES)
        )
        df = adopted.withColumn("day", utc_day("ts_ms"))
        for last_load, transform in self._revisions():
            df = transform(
                df.unionByName(
                    self.history.read(
                        load for load in loads if number_of(load) <= last_load
                    )
                )
            )
            loads = [load for load in loads if number_of(load) > last_load]
        return df.unionByName(self.history.read(loads))

    def _revisions(self) -> list[tuple[int, Callable[[DataFrame], DataFrame]]]:
        """Return the history's read-time transforms in order, each with the last load number it applies to."""

        def merge_duplicates(label: str, df: DataFrame) -> DataFrame:
            unaffected_df = df.join(
                self.twins.labelled(label), "community_id", "left_anti"
            )
            return self.moved_samples.labelled(label).unionByName(unaffected_df)

        labels = map(label_of, self.moved_samples.loads())
        revisions = [
            (int(label.partition(".")[0]), functools.partial(merge_duplicates, label))
            for label in labels
        ]
        if watermark := self.horizon():
            revisions.append(
                (
                    watermark.last_load,
                    lambda df: df.filter(F.col("day") >= watermark.first_day),
                )
            )
        return sorted(revisions, key=lambda revision: revision[0])

    def append_samples(
        self, samples: DataFrame, label: str | None = None
    ) -> str | None:
        """Append samples with :meth:`Table.append`, partitioned by UTC day. Identical readings are not deduplicated."""
        if label in self.sample_labels():
            return None
        return self.history.append(
            samples.withColumn("day", utc_day("ts_ms")), label, ids="sample_id"
        )

    def sample_labels(self) -> set[str]:
        """Return the labels of all ingested sample loads, including those inherited through consolidation."""
        return self.history.labels().union(
            (files.read_text(self.spark, self._labels_note) or "").split()
        )

    def inherit_labels(self, labels: set[str]) -> None:
        """Record the source store's :meth:`sample_labels` during consolidation. Later calls have no effect."""
        if not files.exists(self.spark, self._labels_note):
            files.write_text_atomic(
                self.spark, self._labels_note, "\n".join(sorted(labels))
            )

    def summaries(self) -> DataFrame:
        """Return the daily rollups written by retention, with duplicate communities mapped to their canonical id."""
        df = self.daily_summaries.read()
        for load in self.moved_samples.loads():
            df = df.join(self.twins.labelled(label_of(load)), "community_id", "left")
            df = df.withColumn(
                "community_id", F.coalesce("keeper_id", "community_id")
            ).drop("keeper_id")
        return df

    def lifetime_totals(self) -> DataFrame:
        """Compute the totals of :func:`totals.summarise` across both raw samples and daily rollups."""
        raw_totals = totals.summarise(self.samples())
        if self.horizon() is None:
            return raw_totals
        return (
            raw_totals.unionByName(self.summaries().drop("day"))
            .groupBy("community_id")
            .agg(
                *totals.merge_aggregates(),
                *totals.last_sample_aggregates(),
                F.max("last_ts_ms").alias("last_ts_ms"),
            )
        )

    def horizon(self) -> RetentionWatermark | None:
        """Return the retention watermark, or None if no samples have been rolled up."""
        if not (loads := self.daily_summaries.loads()):
            return None
        first_day, last_load = label_of(loads[-1]).split(".")
        return RetentionWatermark(
            datetime.date.fromisoformat(first_day), int(last_load)
        )

    def settings(self) -> DataFrame:
        """Return the store's key/value settings."""
        return (
            self.setting_versions.latest()
            if self.setting_versions.loads()
            else self.adopted("store_settings")
        )

    def dump(self) -> str | None:
        """Return the path of the dump the store was initialized from, or None if there is none."""
        return files.read_text(self.spark, self._dump_note)

    def adopted(self, table: str) -> DataFrame:
        """Read a table from the adopted dump, or return an empty DataFrame if the dump or table is missing."""
        if (dump_path := self.dump()) is None or not files.exists(
            self.spark, f"{dump_path}/{table}.parquet"
        ):
            return create_empty_df(self.spark, schemas.INPUT_TABLES[table])
        return self.spark.read.schema(schemas.INPUT_TABLES[table]).parquet(
            f"{dump_path}/{table}.parquet"
        )

    def _adopted_ids(self) -> IdRange | None:
        """Return the id range of the adopted samples, cached in a file so that the dump is scanned only once."""
        path = f"{self.root}/_adopted_ids"
        if self.dump() and not files.exists(self.spark, path):
            files.write_text_atomic(
                self.spark,
                path,
                json.dumps(compute_id_range(self.adopted("samples"), "sample_id")),
            )
        return json.loads(files.read_text(self.spark, path) or "null")
