"""Command-line interface: ``python -m throngmeter <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from throngmeter import catalog
from throngmeter.plans.collector.cycle import CollectorSettings, collect_and_report
from throngmeter.plans.collector.replay import replay_dead_letters, replay_report
from throngmeter.plans.collector.startup import start
from throngmeter.plans.maintenance.moving import consolidate, import_sqlite_store
from throngmeter.plans.maintenance.peers import merge_peer_store, read_peer
from throngmeter.plans.maintenance.retention import (
    downsample_history,
    list_expired_partitions,
)
from throngmeter.plans.maintenance.summaries import (
    HourlyRollup,
    LatestSnapshot,
    refresh_summary,
)
from throngmeter.plans.maintenance.twins import merge_case_twins
from throngmeter.session import build_session
from throngmeter.sources.landing import stream_store_samples, stream_responses
from throngmeter.sources.scratch import scratch_scope
from throngmeter.sources.store import Store
from throngmeter.sources.tables import find_retired_folders
from throngmeter.streaming.activity import ClosedHours, HourlyActivity, LiveRanking
from throngmeter.streaming.alerts import SilenceAlerts, SurgeAlerts
from throngmeter.streaming.responses import ErrorRates, ingest_stream

SAMPLE_STREAMS = {
    "hourly_activity": HourlyActivity,
    "closed_hours": ClosedHours,
    "live_ranking": LiveRanking,
    "silence_alerts": SilenceAlerts,
    "surge_alerts": SurgeAlerts,
}
# Maps a job parameter's type annotation to its argparse keyword arguments.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "+"},
}


def _load_settings(path: str) -> CollectorSettings:
    try:
        return CollectorSettings.from_mapping(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _open_existing_store(spark: SparkSession, root: str) -> Store:
    store = Store(spark, root)
    if not store.exists():
        raise SystemExit(f"there is no store at {root}; the start command sets one up")
    return store


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name)
        for option in catalog.get_job_options(args.job)
    }
    with scratch_scope(spark):
        result = args.job(spark, args.tables, **options)
        if args.to:
            result.write.format(args.format).options(
                header=True, ignoreNullFields=False
            ).save(args.to)
        else:
            result.show(args.rows, truncate=60)


def _start(spark: SparkSession, args: argparse.Namespace) -> None:
    start(Store(spark, args.settings.store), args.settings.watchlist).orderBy(
        "position"
    ).show()


def _collect(spark: SparkSession, args: argparse.Namespace) -> None:
    collect_and_report(spark, args.settings).show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = args.settings
    store = _open_existing_store(spark, settings.store)
    path = f"{settings.output}/{args.stream}"
    if args.stream in SAMPLE_STREAMS:
        job = SAMPLE_STREAMS[args.stream](spark, path, store.communities)
        query = job.start(stream_store_samples(store), args.every)
    elif args.stream == "ingest":
        query = ingest_stream(
            stream_responses(spark, settings.landing, settings.landing_format),
            store,
            args.every,
        )
    else:
        responses = stream_responses(spark, settings.landing, settings.landing_format)
        query = ErrorRates(spark, path).start(responses, args.every)
    query.awaitTermination()


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    Store(spark, args.store).adopt(args.source)


def _import_sqlite(spark: SparkSession, args: argparse.Namespace) -> None:
    import_sqlite_store(args.source, Store(spark, args.store))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    merge_peer_store(Store(spark, args.store), *read_peer(spark, args.source)).show()


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    consolidate(Store(spark, args.source), Store(spark, args.store))


def _apply_retention(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_existing_store(spark, args.store)
    downsample_history(store, args.days)
    for folder in list_expired_partitions(store):
        print(f"{store.history.path}/{folder}")


def _summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_existing_store(spark, args.store)
    refresh_summary(HourlyRollup(spark, f"{store.root}/hourly_totals"), store)
    refresh_summary(LatestSnapshot(spark, f"{store.root}/latest_values"), store)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_existing_store(spark, args.store)
    replay_dead_letters(store)
    replay_report(store).groupBy("outcome", "added").count().show()


def _merge_case_duplicates(spark: SparkSession, args: argparse.Namespace) -> None:
    merge_case_twins(_open_existing_store(spark, args.store))


def _retired(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in find_retired_folders(spark, args.folder):
        print(folder)


def _add_job_parsers(run_parser: argparse.ArgumentParser) -> None:
    subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in catalog.discover_jobs().items():
        parser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        parser.set_defaults(job=job)
        parser.add_argument(
            "tables", help="a store, or a folder that holds <table>.parquet"
        )
        parser.add_argument(
            "--to", help="write the result to this new folder instead of showing it"
        )
        parser.add_argument(
            "--format", choices=["parquet", "json", "csv"], default="parquet"
        )
        parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        for option in catalog.get_job_options(job):
            type_kwargs = _OPTION_TYPES[option.annotation.removesuffix(" | None")]
            flag = f"--{option.name.replace('_', '-')}"
            parser.add_argument(
                flag, default=option.default, help="default: %(default)s", **type_kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``action`` to a handler that takes ``(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="throngmeter", description="Collect and analyse community activity."
    )
    parser.add_argument(
        "--master", help="the Spark master, if it is not set by spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    _add_job_parsers(add_command("run", _run_job, "Run a report, audit or model."))

    stream_parser = add_command(
        "stream", _stream, "Run a streaming job, resuming where it stopped."
    )
    stream_parser.add_argument(
        "stream", choices=["ingest", "error_rates", *SAMPLE_STREAMS]
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    for collector_parser in (
        stream_parser,
        add_command(
            "start",
            _start,
            "Set up the store, register the watch list and write the poll queue.",
        ),
        add_command(
            "collect",
            _collect,
            "Register the watch list, ingest what has landed and publish the reports.",
        ),
    ):
        collector_parser.add_argument(
            "settings",
            type=_load_settings,
            help="a JSON file with the collector's settings",
        )

    for name, action, summary, source_help in (
        (
            "adopt",
            _adopt,
            "Start a store from a dump, leaving its samples in place.",
            "the dump's folder",
        ),
        (
            "import-sqlite",
            _import_sqlite,
            "Start a store from a single-machine collector.",
            "its SQLite file",
        ),
        (
            "merge",
            _merge,
            "Merge another collector's data into a store.",
            "a folder with its two peer tables",
        ),
        (
            "consolidate",
            _consolidate,
            "Copy a store to a new one with few, large files.",
            "the old store",
        ),
    ):
        migration_parser = add_command(name, action, summary)
        migration_parser.add_argument("source", help=source_help)
        migration_parser.add_argument("store")

    add_command(
        "summarise", _summarise, "Update a store's hourly totals and latest values."
    ).add_argument("store")
    add_command(
        "replay", _replay, "Recover the dead letters that a lenient reading can use."
    ).add_argument("store")
    add_command(
        "merge-twins",
        _merge_case_duplicates,
        "Unite the communities that differ only in case.",
    ).add_argument("store")
    add_command(
        "retired",
        _retired,
        "List the superseded versions under a store or output folder.",
    ).add_argument("folder")

    retain_parser = add_command(
        "retain",
        _apply_retention,
        "Summarise old raw samples and list the folders that are no longer read.",
    )
    retain_parser.add_argument("store")
    retain_parser.add_argument(
        "--days", type=int, default=7, help="how many days of raw samples to keep"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid arguments or settings are reported before Spark starts."""
    args = build_parser().parse_args(argv)
    args.action(SparkSession.getActiveSession() or build_session(args.master), args)
