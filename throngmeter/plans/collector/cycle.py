"""A full collector cycle: register, ingest and report."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import DataFrame, SparkSession

from throngmeter.functions.activity import ranking_sort_keys
from throngmeter.operators import totals
from throngmeter.plans.collector.ingest import ingest
from throngmeter.plans.collector.startup import initialize_store
from throngmeter.plans.reports.status import build_status_from_totals
from throngmeter.sources.landing import read_responses
from throngmeter.sources.store import Store
from throngmeter.sources.tables import export_json


@dataclasses.dataclass(frozen=True)
class CollectorSettings:
    """Collector configuration, including the store, watch list, landing and report output paths."""

    store: str = ""
    watchlist: str = ""
    landing: str = ""
    output: str = ""
    landing_format: str = "json"
    time_zone: str = "UTC"

    def __post_init__(self):
        if missing := [
            name for name, value in dataclasses.asdict(self).items() if not value
        ]:
            raise ValueError(f"missing settings: {', '.join(missing)}")
        try:
            ZoneInfo(self.time_zone)
        except ZoneInfoNotFoundError:
            raise ValueError(f"unknown time zone: {self.time_zone}") from None

    @classmethod
    def from_mapping(cls, values: Mapping[str, str]) -> CollectorSettings:
        """Build settings from a parsed config file. Raise ``ValueError`` for missing or unknown keys."""
        if unknown := values.keys() - {field.name for field in dataclasses.fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        return cls(**values)


def store_ranking(store: Store) -> DataFrame:
    """Rank communities by activity over the store's full history, including summarised days."""
    community_totals = store.lifetime_totals().join(store.communities(), "community_id")
    ranking = community_totals.select(
        "name", "is_active", "sample_count", *totals.ranking_metrics()
    )
    return ranking.orderBy(*ranking_sort_keys("active"))


def collect_and_report(spark: SparkSession, settings: CollectorSettings) -> DataFrame:
    """Register the watch list, ingest landed responses, and publish the ranking and status reports as JSON.

    Returns the published ranking. Rerunning on the same files leaves the store unchanged.
    """
    store = Store(spark, settings.store)
    responses = read_responses(spark, settings.landing, settings.landing_format)
    initialize_store(store, settings.watchlist)
    ingest(store, responses)
    status = build_status_from_totals(
        store.lifetime_totals(), store.communities(), settings.time_zone
    )
    export_json(status, f"{settings.output}/status")
    return export_json(store_ranking(store), f"{settings.output}/ranking").orderBy(
        *ranking_sort_keys("active")
    )
