"""Command-line interface. Run ``python -m playlog <command> --help`` for details on each job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog import schemas
from playlog.functions.times import UTC, utc_now
from playlog.plans import ingest, monthly, publish
from playlog.plans.artist_csv import stage_artist_records
from playlog.plans.audio_features import load_features
from playlog.plans.backfill import backfill
from playlog.plans.catalog import refresh_catalog
from playlog.plans.catch_up import catch_up
from playlog.plans.csv_tables import load_csv
from playlog.plans.exports import import_exports
from playlog.plans.merging import ConstraintError, merge_staged, require_valid
from playlog.plans.purge import purge_inactive
from playlog.plans.quarantine import summarize_quarantine
from playlog.queries.registry import QUERIES
from playlog.session import build_session
from playlog.sources.csv_files import read_csv
from playlog.sources.history import DEFAULT_FORMATS, ExportFormat, read_history_files
from playlog.sources.inputs import shallow_clone_tables, read_input
from playlog.sources.lookups import IndexedLookup, RecordedLookup
from playlog.sources.store import Store
from playlog.streaming import artists, plays, sessions, trending, uploads
from playlog.streaming import monthly as live_monthly
from playlog.streaming.runner import read_landing

log = logging.getLogger("playlog")

_TABLE_SPECS = {spec.name: spec for spec in schemas.STORED_TABLES}

_PUBLISHERS = {
    "play-facts": publish.publish_play_facts,
    "top-artists": publish.publish_top_artists,
    "audience-sketches": publish.publish_audience_sketches,
}

# Maps each streaming job to its start function and source landing table.
_STREAMS = {
    "plays": (plays.start, schemas.PLAY_PAGES),
    "artists": (artists.start, schemas.ARTIST_PAGES),
    "uploads": (uploads.start, schemas.HISTORY_FILES),
    "monthly": (live_monthly.start, schemas.PLAYED),
    "sessions": (sessions.start, schemas.PLAYED),
    "trending": (trending.start, schemas.PLAY_PAGES),
}

# Streaming jobs that can consume changes directly from the store's plays table.
_CHANGE_CONSUMERS = {"monthly": live_monthly.follow, "sessions": sessions.follow}


def _export_format(text: str) -> ExportFormat:
    name, uri_field, uri_prefix = text.split(",", 2)
    return ExportFormat(name, uri_field, uri_prefix)


# A command's options are selected by the parameter names of its function.
_OPTIONS = {
    "store": {"required": True, "help": "folder of the store"},
    "landing": {
        "required": True,
        "help": "folder of landed pages and recorded lookups",
    },
    "data": {
        "required": True,
        "help": "folder with one <table>.parquet per table, or a store",
    },
    "history": {"required": True, "help": "folder of exported history"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time of the run (default: now)",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "skip pages fetched before this ISO time",
    },
    "cutoff": {"required": True, "type": datetime.fromisoformat, "help": "ISO time"},
    "zone": {
        "default": UTC,
        "help": "time zone in which months are cut (default: UTC)",
    },
    "year": {"type": int, "help": "default: the current one"},
    "month": {"type": int, "choices": range(1, 13), "help": "default: the current one"},
    "listener": {"type": int, "help": "id of a single listener"},
    "formats": {
        "type": _export_format,
        "nargs": "+",
        "default": DEFAULT_FORMATS,
        "metavar": "NAME,URI_FIELD,URI_PREFIX",
        "help": "formats of exported history (default: music,track_uri,music:track:)",
    },
    "csv": {"help": "folder of CSV files to take over as the hand-off first"},
    "out": {
        "help": "new folder for the whole result as Parquet (default: show the first rows)"
    },
    "interval": {"help": "keep running, with a batch every '1 hour' or the like"},
    "files_per_batch": {"type": int, "help": "default: all that have landed"},
    "table": {"required": True, "choices": _TABLE_SPECS},
    "product": {"required": True, "choices": _PUBLISHERS},
    "job": {"required": True, "choices": _STREAMS},
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "see list-queries",
    },
}

_COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register ``run_some_job`` as the subcommand ``some-job``."""
    _COMMANDS[function.__name__.removeprefix("run_").replace("_", "-")] = function
    return function


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show(truncate=60)


@command
def run_adopt(spark: SparkSession, data: str, store: str) -> None:
    """Initialise a store from existing Parquet tables without copying the data."""
    shallow_clone_tables(Store(spark, store), data)


@command
def run_ingest(
    spark: SparkSession,
    landing: str,
    store: str,
    run_time: datetime,
    since: datetime | None,
) -> None:
    """Incrementally load landed plays that are newer than the stored ones."""
    while ingest.ingest(spark, landing, store, run_time, since=since).resumed:
        log.info("Finished a stopped load; going on with the new pages.")


@command
def run_ingest_and_rebuild(
    spark: SparkSession,
    landing: str,
    store: str,
    run_time: datetime,
    since: datetime | None,
    zone: str,
) -> None:
    """Load the landed plays and, if that succeeds, rebuild the monthly table."""
    run_ingest(spark, landing, store, run_time, since)
    run_rebuild_monthly(spark, store, run_time, zone)


@command
def run_catch_up(
    spark: SparkSession,
    landing: str,
    store: str,
    run_time: datetime,
    since: datetime | None,
) -> None:
    """Load a backlog of polls with the same result as loading each one separately."""
    catch_up(spark, landing, store, run_time, since=since)


@command
def run_load_handoff(
    spark: SparkSession, landing: str, store: str, run_time: datetime, csv: str | None
) -> None:
    """Load flattened play records handed off by an upstream task."""
    if csv:
        ingest.receive_handoff(
            Store(spark, store), read_csv(spark, schemas.PLAYED_RAW, csv)
        )
    ingest.load_handoff(spark, store, run_time, RecordedLookup(landing))


@command
def run_load_artist_csv(
    spark: SparkSession, landing: str, store: str, run_time: datetime
) -> None:
    """Stage landed artist CSV records and merge them if they pass validation."""
    target_store = Store(spark, store)
    stage_artist_records(
        target_store, read_input(spark, landing, schemas.ARTIST_CSV), run_time
    )
    merge_staged(target_store, schemas.ARTIST, run_time)


@command
def run_load_csv(
    spark: SparkSession, landing: str, store: str, run_time: datetime
) -> None:
    """Load track.csv, played.csv, artist.csv and track_artist.csv, mapping columns by header."""
    load_csv(spark, landing, store, run_time)


@command
def run_backfill(
    spark: SparkSession,
    history: str,
    landing: str,
    store: str,
    run_time: datetime,
    listener: int | None,
    formats: Sequence[ExportFormat],
) -> None:
    """Load exported history files with their tracks and artists."""
    lookup = RecordedLookup(landing)
    backfill(spark, history, store, run_time, lookup, lookup, listener, formats)


@command
def run_import_exports(
    spark: SparkSession, history: str, store: str, formats: Sequence[ExportFormat]
) -> None:
    """Import plays from multiple export formats into one deduplicated table."""
    import_exports(Store(spark, store), read_history_files(spark, history), formats)


@command
def run_refresh_catalog(
    spark: SparkSession, landing: str, store: str, run_time: datetime
) -> None:
    """Refresh the metadata of all stored tracks and their artists."""
    refresh_catalog(
        spark, store, run_time, RecordedLookup(landing), RecordedLookup(landing)
    )


@command
def run_audio_features(
    spark: SparkSession, landing: str, store: str, run_time: datetime
) -> None:
    """Look up and merge the audio features of all stored tracks."""
    load_features(spark, store, run_time, RecordedLookup(landing))


@command
def run_rebuild_monthly(
    spark: SparkSession, store: str, run_time: datetime, zone: str
) -> None:
    """Rebuild the monthly table of listening time per listener and artist."""
    monthly.rebuild_monthly(spark, store, run_time, zone)


@command
def run_refresh_monthly(spark: SparkSession, store: str, run_time: datetime) -> None:
    """Incrementally refresh the monthly table with data loaded since its last update."""
    monthly.refresh_monthly(spark, store, run_time)


@command
def run_top_artist(
    spark: SparkSession,
    store: str,
    year: int | None,
    month: int | None,
    listener: int | None,
    out: str | None,
) -> None:
    """Show the top artist for a month."""
    _write_or_show(monthly.get_top_artist(spark, store, year, month, listener), out)


@command
def run_publish(spark: SparkSession, store: str, product: str) -> None:
    """Overwrite one of the tables published for downstream consumers."""
    _PUBLISHERS[product](Store.existing(spark, store))


@command
def run_stream(
    spark: SparkSession,
    job: str,
    landing: str,
    store: str,
    interval: str | None,
    files_per_batch: int | None,
    formats: Sequence[ExportFormat],
) -> None:
    """Start or resume a streaming job. For monthly and sessions, --landing may be the store."""
    target_store = Store(spark, store)
    if job in _CHANGE_CONSUMERS and Store(spark, landing).folder == target_store.folder:
        _CHANGE_CONSUMERS[job](target_store, interval).awaitTermination()
        return
    start_query, source_spec = _STREAMS[job]
    lookup = IndexedLookup(landing, target_store)
    job_kwargs = {"plays": {"artist_lookup": lookup}, "uploads": {"formats": formats}}
    stream = read_landing(spark, landing, source_spec, files_per_batch)
    start_query(
        stream, target_store, interval=interval, **job_kwargs.get(job, {})
    ).awaitTermination()


@command
def run_check(spark: SparkSession, store: str) -> None:
    """Validate the keys, required values and foreign keys of all stored tables."""
    target_store = Store.existing(spark, store)
    require_valid(
        {spec: target_store.read(spec) for spec in schemas.STORED_TABLES}, target_store
    )
    log.info("All constraints hold in %s.", target_store.folder)


@command
def run_quarantine(spark: SparkSession, store: str, out: str | None) -> None:
    """Count quarantined records by kind and reason."""
    _write_or_show(summarize_quarantine(Store.existing(spark, store)), out)


@command
def run_purge(spark: SparkSession, landing: str, store: str, cutoff: datetime) -> None:
    """Purge listeners with no plays since the cutoff and list the folders left to delete."""
    for folder in purge_inactive(Store.existing(spark, store), landing, cutoff):
        print(folder)


@command
def run_compact(spark: SparkSession, store: str, table: str) -> None:
    """Compact a table's recent small files into fewer, larger files."""
    row_count = Store.existing(spark, store).table(_TABLE_SPECS[table]).compact()
    log.info("Compacted %d rows of %s.", row_count, table)


@command
def run_unused_folders(spark: SparkSession, store: str) -> None:
    """List folders not referenced by any current table. Nothing is deleted."""
    for folder in Store(spark, store).unused_folders():
        print(folder)


@command
def run_query(
    spark: SparkSession,
    name: str,
    data: str,
    out: str | None,
    formats: Sequence[ExportFormat],
) -> None:
    """Run a report or dry-run a job without modifying the data."""
    query = QUERIES[name]
    query_kwargs = (
        {"formats": formats} if "formats" in inspect.signature(query).parameters else {}
    )
    _write_or_show(query(spark, data, **query_kwargs), out)


@command
def run_list_queries() -> None:
    """List the queries and what they return."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="playlog", description="Load and analyse listening history."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for option in inspect.signature(function).parameters:
            if option != "spark":
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    handler = _COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if "run_time" in options:
        options["run_time"] = options["run_time"] or utc_now()
    if "spark" in inspect.signature(handler).parameters:
        options["spark"] = SparkSession.getActiveSession() or build_session()
    try:
        handler(**options)
    except (ConstraintError, FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
