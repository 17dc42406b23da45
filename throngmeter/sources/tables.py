"""Parquet or JSON Lines tables that are written incrementally, one load at a time.

A load is written to a hidden staging folder and then renamed to ``load=<number>-<label>``. Commits are therefore
atomic, a rerun identifies its completed loads by their labels, and nothing is ever overwritten. A folder name may
end in ``~<low>~<high>``, the load's id range, so that id lookups can prune loads that do not overlap. Superseded
loads are moved to ``_retired``, which readers ignore, so any engine can read the table folder without seeing
duplicate rows.

Like a streaming checkpoint, a table requires a file system with atomic renames and a single writer at a time.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from throngmeter.sources import files
from throngmeter.sources.literals import create_empty_df

RETIRED_FOLDER = "_retired"
# Compact the latest MERGE_LOADS loads into one when their total size is at most MERGE_BYTES.
MERGE_LOADS, MERGE_BYTES = 16, 64 << 20
# Label prefix of a compacted load, followed by the number of the first load it replaces.
MERGED_PREFIX = "merged@"

# Inclusive (min, max) id bounds.
IdRange = tuple[int, int]


def label_of(load: str) -> str:
    """Parse the label from a load's folder name."""
    return load.partition("-")[2].partition("~")[0]


def number_of(load: str) -> int:
    """Parse the sequence number from a load's folder name. Numbering starts at 1 in each table."""
    return int(load.partition("-")[0].removeprefix("load="))


def parse_id_range(load: str) -> IdRange | None:
    """Parse the id range from a load's folder name, or return None if it has none."""
    return tuple(map(int, load.split("~")[1:])) or None


def compute_id_range(df: DataFrame, column: str) -> IdRange | None:
    """Return the min and max of an id column, or None if it has no non-null values."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return None if low is None else (low, high)


def ranges_may_overlap(left: IdRange | None, right: IdRange | None) -> bool:
    """Return whether two id ranges may overlap. An unknown range (None) is assumed to overlap any other."""
    return not (left and right) or (left[0] <= right[1] and right[0] <= left[1])


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. With ``by_day``, each load is partitioned by the schema's ``day`` column."""

    spark: SparkSession
    path: str
    schema: StructType
    by_day: bool = False
    file_format: str = "parquet"
    _written: dict[str, files.ManagedFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def loads(self, ids: IdRange | None = None) -> list[str]:
        """List the active loads' folder names, oldest first, optionally pruned to those that may overlap ``ids``."""
        active_loads, merged_from = [], math.inf
        for load in reversed(self._folders()):
            if number_of(load) < merged_from:
                active_loads.append(load)
                if label_of(load).startswith(MERGED_PREFIX):
                    merged_from = int(label_of(load).removeprefix(MERGED_PREFIX))
        return [
            load
            for load in reversed(active_loads)
            if ranges_may_overlap(parse_id_range(load), ids)
        ]

    def days(self, load: str) -> list[str]:
        """List a load's day partitions, such as ``day=2017-02-13``."""
        return [
            name
            for name in files.children(self.spark, f"{self.path}/{load}")
            if name.startswith("day=")
        ]

    def labels(self) -> set[str]:
        """Return the labels of the active loads."""
        return {label_of(load) for load in self.loads()}

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        ids: IdRange | str | None = None,
        gather_days: bool = True,
        keep_empty: bool = True,
    ) -> str | None:
        """Append ``df`` as a new load and return its folder name, or None if the table did not change.

        Labelled appends are idempotent. An empty load is committed only if it has a label and ``keep_empty`` is true.
        ``ids`` is the load's id range, or the column to compute it from. ``gather_days`` rebalances the rows by day,
        which is unnecessary if they were read from day partitions.
        """
        if label is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"a label may hold letters, digits, '_', '.' and '-' only: {label!r}"
            )
        loads = self.loads()
        if label in map(label_of, loads):
            return None
        with self._draft() as staging:
            self._write(df, staging, gather_days)
            if (label and keep_empty) or self._has_rows(staging):
                id_range = (
                    compute_id_range(self._reader().load(staging.path), ids)
                    if isinstance(ids, str)
                    else ids
                )
                return self._publish(staging, loads, label, id_range)
        return None

    def create(self) -> None:
        """Initialise a new table with an empty load, so that any engine can infer its schema."""
        if not self.loads():
            with self._draft() as staging:
                empty_df = create_empty_df(self.spark, self.schema)
                if self.by_day:
                    self._writer(empty_df.drop("day")).save(
                        f"{staging.path}/day=1970-01-01"
                    )
                else:
                    self._writer(empty_df).save(staging.path)
                self._publish(staging, [], "blank")

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with ``df``, even if empty, unless the current version already has this label."""
        self.append(df, label or f"version-{uuid.uuid4().hex[:12]}")
        self.retire(self.loads()[:-1])

    def merge_small_loads(self, has_readers: bool = False) -> None:
        """Compact the latest loads into one once enough small loads accumulate. Their labels are not preserved.

        With ``has_readers``, the old loads stay in place until the next compaction, for concurrent readers in other jobs.
        """
        loads = self.loads()
        older_loads = loads[:-MERGE_LOADS]
        candidates = loads[-MERGE_LOADS:]
        sizes = (files.size(self.spark, f"{self.path}/{load}") for load in candidates)
        if len(candidates) < MERGE_LOADS or sum(sizes) > MERGE_BYTES:
            return
        id_ranges = [parse_id_range(load) for load in candidates]
        ids = (
            (min(low for low, _ in id_ranges), max(high for _, high in id_ranges))
            if all(id_ranges)
            else None
        )
        with self._draft() as staging:
            self._write(self.read(candidates).coalesce(1), staging, gather_days=False)
            self._publish(
                staging,
                loads,
                f"{MERGED_PREFIX}{max(map(number_of, older_loads), default=0) + 1}",
                ids,
            )
        self.retire(
            set(self._folders()).difference(
                self.loads(), candidates if has_readers else []
            )
        )

    def retire(self, folders: Iterable[str]) -> None:
        """Remove superseded loads or day partitions from the table.

        Folders written by this instance are deleted. All others are moved to ``_retired`` and left to their owner.
        """
        for folder in folders:
            load, _, day = folder.partition("/")
            if load in self._written:
                (self._written[load] if day else self._written.pop(load)).discard(day)
            else:
                files.publish(
                    self.spark,
                    f"{self.path}/{folder}",
                    f"{self.path}/{RETIRED_FOLDER}/{folder.replace('/', '.')}",
                )

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read all active loads, or the given loads or day partitions. A table that does not exist yet reads as empty."""
        paths = [
            f"{self.path}/{folder}"
            for folder in (self.loads() if folders is None else folders)
        ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self._reader().option("basePath", self.path).load(paths).to(self.schema)

    def labelled(self, label: str) -> DataFrame:
        """Read the load with the given label."""
        return self.read(load for load in self.loads() if label_of(load) == label)

    def latest(self) -> DataFrame:
        """Read only the latest load, for tables in which each load is a full snapshot."""
        return self.read(self.loads()[-1:])

    def _folders(self) -> list[str]:
        return [
            name
            for name in files.children(self.spark, self.path)
            if name.startswith("load=")
        ]

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).schema(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).option("ignoreNullFields", False)

    def _write(
        self, df: DataFrame, staging: files.ManagedFolder, gather_days: bool
    ) -> None:
        if missing := set(self.schema.names) - set(df.columns):
            raise ValueError(
                f"rows for {self.path} lack the columns {', '.join(sorted(missing))}"
            )
        df = df.to(self.schema)
        if self.by_day and gather_days:
            # Rebalancing keeps the file count per day low while still splitting a skewed day across many tasks.
            df = df.hint("rebalance", "day")
        self._writer(df).partitionBy(["day"] if self.by_day else []).save(staging.path)

    def _has_rows(self, staging: files.ManagedFolder) -> bool:
        if self.by_day:
            return any(
                name.startswith("day=")
                for name in files.children(self.spark, staging.path)
            )
        return not self._reader().load(staging.path).isEmpty()

    @contextmanager
    def _draft(self) -> Iterator[files.ManagedFolder]:
        """Yield a hidden staging folder for a load. It is deleted on exit unless it has been published."""
        staging = files.ManagedFolder(self.spark, f"{self.path}/_drafts", "load")
        try:
            yield staging
        finally:
            if staging not in self._written.values():
                staging.discard()

    def _publish(
        self,
        staging: files.ManagedFolder,
        loads: list[str],
        label: str | None,
        ids: IdRange | None = None,
    ) -> str:
        number = number_of(loads[-1]) + 1 if loads else 1
        load = "~".join(
            [f"load={number:09d}-{label or uuid.uuid4().hex[:8]}", *map(str, ids or ())]
        )
        staging.publish_as(f"{self.path}/{load}")
        self._written[load] = staging
        return load


def save(df: DataFrame, path: str, by_day: bool = False) -> DataFrame:
    """Write ``df`` as the current version of the Parquet table at ``path`` and read it back."""
    table = Table(df.sparkSession, path, df.schema.toNullable(), by_day)
    table.replace(df)
    return table.latest()


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the current version of a UTF-8 JSON Lines table and read it back.

    Each row is one document. Null fields are written as ``null`` rather than omitted.
    """
    table = Table(df.sparkSession, path, df.schema.toNullable(), file_format="json")
    table.replace(df)
    return table.latest()


def find_retired_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the ``_retired`` folders of all tables under ``folder``. They are never read, so their owner may delete them."""
    for name in files.children(spark, folder):
        if name == RETIRED_FOLDER:
            yield f"{folder}/{name}"
        elif not name.startswith(("_", "load=")) and files.is_folder(
            spark, f"{folder}/{name}"
        ):
            yield from find_retired_folders(spark, f"{folder}/{name}")
