"""Detect previously ingested rows without shuffling the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throngmeter.sources.scratch import materialize


class IngestBatch:
    """A materialized batch of ``rows`` with an increasing ID column and a ``day`` column.

    ``ids`` is the batch's (min, max) ID range, or ``None`` if no row has an ID.
    """

    def __init__(self, rows: DataFrame, id_column: str):
        self.rows = materialize(rows)
        self._id = id_column
        self._low, self._high, self._days, self.without_id = self.rows.agg(
            F.min(id_column),
            F.max(id_column),
            F.collect_set("day"),
            F.count_if(F.isnull(id_column)),
        ).first()
        self.ids = None if self._low is None else (self._low, self._high)

    def held_in(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows of ``existing_df`` whose ID appears in this batch.

        Filtering on the ID range lets Parquet skip most files. If ``existing_df`` also has a ``day`` column,
        duplicates are assumed to have the same day as the original, and all other day partitions are pruned.
        """
        existing_df = existing_df.filter(F.col(self._id).between(self._low, self._high))
        if "day" in existing_df.columns:
            existing_df = existing_df.filter(F.col("day").isin(self._days))
        return existing_df.join(
            self.rows.select(self._id).distinct(), self._id, "left_semi"
        )
