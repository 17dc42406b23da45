"""A merge-on-read summary table maintained by upserts."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from throngmeter.sources.tables import Table, label_of, number_of


class MergedTable:
    """A table that combines rows with the same key using ``merge``, which must be associative and commutative.

    Each upsert is appended to ``changes``, where its label tracks progress. After ``fold_every`` upserts the
    changes are compacted into a new version under ``merged``; with ``by_day`` only the affected day partitions are
    rewritten. Reads always include uncompacted changes, so a higher ``fold_every`` trades slower reads for less
    write amplification without affecting results.

    A stream replays at most its last micro-batch, so a ``streamed`` table clears older changes after compaction.
    ``gather_days`` can be disabled if both the upserted rows and the output of ``merge`` have few days per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        by_day: bool = False,
        fold_every: int = 1,
        streamed: bool = False,
        gather_days: bool = True,
    ):
        self.changes = Table(spark, f"{path}/changes", schema, by_day)
        self.merged = Table(spark, f"{path}/merged", schema, by_day)
        self._merge = merge
        self._fold_every = fold_every
        self._streamed = streamed
        self._gather_days = gather_days

    def upsert(self, df: DataFrame, label: str) -> None:
        """Merge ``df`` into the table, unless a batch with this label has already been applied."""
        self.changes.append(df, label, gather_days=self._gather_days)
        if len(self._pending()) >= self._fold_every:
            self.fold()

    def fold(self) -> None:
        """Compact pending changes by rewriting the affected partitions, then retire the superseded data."""
        if not (pending := self._pending()):
            return
        partitions_by_load = self._parts(self.merged, self.merged.loads())
        affected, unaffected = self._split_by(partitions_by_load, pending)
        self.merged.append(
            self._revise(affected, pending),
            str(number_of(pending[-1])),
            gather_days=self._gather_days,
        )
        for load, names in partitions_by_load.items():
            folders = {f"{load}/{name}" for name in names}
            self.merged.retire(
                [load]
                if folders.isdisjoint(unaffected)
                else folders.difference(unaffected)
            )
        if self._streamed:
            self.changes.retire(self.changes.loads()[:-1])

    def read(self, since: datetime.date | None = None) -> DataFrame:
        """Return the current snapshot, with one row per key. Partitions before ``since`` may be pruned."""
        pending = self._pending()
        affected, unaffected = self._split_by(
            self._parts(self.merged, self.merged.loads()), pending
        )
        folders_to_read = [
            folder
            for folder in unaffected
            if not since or folder.partition("/")[2] >= f"day={since}"
        ]
        unaffected_df = self.merged.read(folders_to_read)
        return (
            self._revise(affected, pending).unionByName(unaffected_df)
            if pending
            else unaffected_df
        )

    def _pending(self) -> list[str]:
        last_compacted = max(
            (int(label_of(load)) for load in self.merged.loads()), default=0
        )
        return [
            load for load in self.changes.loads() if number_of(load) > last_compacted
        ]

    @staticmethod
    def _parts(table: Table, loads: list[str]) -> dict[str, list[str]]:
        """Map each load to its day partitions. An unpartitioned load is treated as a single partition."""
        return {load: table.days(load) if table.by_day else [""] for load in loads}

    def _split_by(
        self, partitions_by_load: dict[str, list[str]], pending: list[str]
    ) -> tuple[list[str], list[str]]:
        """Return the latest folder of each partition, split into those affected and unaffected by ``pending``."""
        changed_partitions = set().union(*self._parts(self.changes, pending).values())
        latest_folders = {
            name: f"{load}/{name}"
            for load, names in partitions_by_load.items()
            for name in names
        }
        affected = [
            latest_folders.pop(name)
            for name in sorted(changed_partitions)
            if name in latest_folders
        ]
        return affected, list(latest_folders.values())

    def _revise(self, folders: list[str], pending: list[str]) -> DataFrame:
        df = self.merged.read(folders).unionByName(self.changes.read(pending))
        return self._merge(df).select(*self.merged.schema.names)
