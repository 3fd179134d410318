"""Scheduled ingestion of landed play pages into the track, play, artist and link tables."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.times import UTC
from playlog.operators.cleaning import get_latest_tracks, classify_plays
from playlog.operators.cursors import filter_after_cursor
from playlog.operators.enrichment import Lookup
from playlog.plans.cursors import current_cursors
from playlog.plans.load import (
    Load,
    LoadResult,
    MergeCallback,
    get_load_state,
    initialize_and_recover,
)
from playlog.plans.monthly import rebuild_monthly
from playlog.schemas import NEW_PLAYS, PLAYED_RAW, TableSpec
from playlog.sources.landing import commit_checkpoint, read_new_pages
from playlog.sources.lookups import ARTISTS, IndexedLookup
from playlog.sources.store import Store

log = logging.getLogger(__name__)


def write_new_plays_handoff(
    load: Load, landing: str, since: datetime | None = None
) -> int:
    """Write newly landed plays after each cursor to the hand-off table; return the row count."""
    pages = read_new_pages(load.store, landing, since)
    handoff = load.store.table(NEW_PLAYS)
    if not pages.receipt:
        return 0
    cursors_future = load.start(current_cursors, load.store)
    plays = filter_after_cursor(load.read_pages(pages.rows), cursors_future.result())
    folders, load.counts["plays_after_cursor"] = handoff.write(plays)
    # A restart resumes from the hand-off, so quarantine writes must finish before it is committed.
    load.wait()
    if folders:
        handoff.versions.add(handoff.versions.latest(), folders, receipt=pages.receipt)
    else:
        commit_checkpoint(load.store, pages.receipt)
    return load.counts["plays_after_cursor"]


def _stage_handoff(load: Load, handoff: TableSpec, artist_lookup: Lookup) -> None:
    plays = load.store.read(handoff)
    row_order = ", ".join(handoff.key)
    load.begin_staging(
        handoff, load.store.table(handoff).versions.latest().notes.get("receipt")
    )
    tracks = load.stage_tracks(get_latest_tracks(plays, row_order))
    load.stage_artists_and_links(tracks, artist_lookup)
    load.stage_plays(classify_plays(plays, tracks), row_order)


def ingest(
    spark: SparkSession,
    landing: str,
    store_folder: str,
    run_time: datetime,
    artist_lookup: Lookup | None = None,
    since: datetime | None = None,
    on_merged: MergeCallback | None = None,
) -> LoadResult:
    """Incrementally load plays newer than each listener's cursor from the landing folder.

    Each page, even a late-arriving one, is read by exactly one run and checkpointed once that
    run's load is merged. Pages fetched before ``since`` are deferred to a later run.
    Artist lookups default to the pages recorded in the landing folder.
    If the previous run was interrupted, this resumes its load and ingests no additional plays.
    """
    store = Store(spark, store_folder)
    if recovered := initialize_and_recover(store, on_merged):
        return recovered
    resumed = not store.table(NEW_PLAYS).is_empty()
    with Load(store, "ingest", run_time) as load:
        lookup = artist_lookup or IndexedLookup(landing, store)
        if not resumed:
            if artist_lookup is None:
                load.start(lookup.refresh, ARTISTS, load.keep)
            if not write_new_plays_handoff(load, landing, since):
                return LoadResult(store, counts=load.counts)
        _stage_handoff(load, NEW_PLAYS, lookup)
        return replace(load.merge(on_merged), resumed=resumed)


def ingest_and_rebuild(
    spark: SparkSession,
    landing: str,
    store_folder: str,
    run_time: datetime,
    zone: str = UTC,
    artist_lookup: Lookup | None = None,
    since: datetime | None = None,
) -> LoadResult:
    """Run the scheduled load and, only if it succeeds, rebuild the monthly table."""
    result = ingest(spark, landing, store_folder, run_time, artist_lookup, since)
    rebuild_monthly(spark, store_folder, run_time, zone)
    return result


def receive_handoff(store: Store, plays: DataFrame) -> int:
    """Write an upstream task's flattened plays for :func:`load_handoff`; return the row count."""
    handoff = store.table(PLAYED_RAW)
    if not handoff.is_empty():
        raise FileExistsError(
            f"An earlier hand-off is still waiting in {handoff.folder}."
        )
    return handoff.replace(plays)


def load_handoff(
    spark: SparkSession, store_folder: str, run_time: datetime, artist_lookup: Lookup
) -> LoadResult:
    """Load pending flattened plays from the hand-off table without filtering by cursor.

    If no hand-off is pending, re-merge the staging tables from the previous load.
    """
    store = Store(spark, store_folder)
    if recovered := initialize_and_recover(store):
        return recovered
    with Load(store, "load hand-off", run_time) as load:
        if store.table(PLAYED_RAW).is_empty():
            log.info("No hand-off is waiting in %s.", store.folder)
            return (
                load.merge() if get_load_state(store) == "merged" else LoadResult(store)
            )
        _stage_handoff(load, PLAYED_RAW, artist_lookup)
        return load.merge()
