"""Backfill years of exported listening history, which references tracks by id only."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.cleaning import classify_plays
from playlog.operators.enrichment import Lookup, look_up_ids
from playlog.operators.joins import union_all
from playlog.plans.load import Load, LoadResult, initialize_and_recover
from playlog.plans.quarantine import REJECTED_ENTRIES, REJECTED_FILES
from playlog.plans.run import observe_row_counts, log_counts
from playlog.scratch import materialize
from playlog.sources.history import (
    DEFAULT_FORMATS,
    ENTRY_OUTCOMES,
    ExportFormat,
    parse_history_entries,
    filter_history_plays,
    read_history_files,
)
from playlog.sources.lookups import TRACKS
from playlog.sources.store import Store

log = logging.getLogger(__name__)

_SCAN_COUNTS = {
    "files": "status != 'ignored' and coalesce(entry_index, 0) = 0",
    **ENTRY_OUTCOMES,
}


def _log_error_if_empty(counts: Mapping[str, int], history_folder: str) -> None:
    if not counts["files"]:
        log.error("Found no music history files in %s.", history_folder)


def scan_history(
    spark: SparkSession,
    history_folder: str,
    listener_id: int | None = None,
    formats: Sequence[ExportFormat] = DEFAULT_FORMATS,
) -> DataFrame:
    """Read track plays from a history folder, and log the counts of kept and skipped entries."""
    files_df = read_history_files(spark, history_folder, listener_id)
    entries_df, observation = observe_row_counts(
        parse_history_entries(files_df, formats), **_SCAN_COUNTS
    )
    plays_df = materialize(filter_history_plays(entries_df))
    _log_error_if_empty(observation.get, history_folder)
    log_counts("scan history", observation.get)
    return plays_df


def _get_invalid_entries(entries_df: DataFrame) -> DataFrame:
    """Return unreadable files and invalid entries, with the columns needed for quarantine."""
    quarantine_columns = {
        "status",
        "outcome",
        *REJECTED_FILES.columns,
        *REJECTED_ENTRIES.columns,
    }
    invalid_df = entries_df.filter(
        f"status = 'unreadable' or {ENTRY_OUTCOMES['rejected']}"
    )
    return invalid_df.select(
        *(name for name in entries_df.columns if name in quarantine_columns)
    )


def _validate_history_plays(entries_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Classify each play by outcome. Plays of unknown tracks keep their exported time and URI."""
    plays_df = filter_history_plays(entries_df, "track_uri").withColumnRenamed(
        "track_uri", "exported_uri"
    )
    return classify_plays(
        plays_df, tracks_df, no_track_only=["played_at", "exported_uri"]
    )


def _get_rejected_entries(invalid_df: DataFrame, classified_df: DataFrame) -> DataFrame:
    rejected_df = invalid_df.filter(ENTRY_OUTCOMES["rejected"]).withColumnRenamed(
        "outcome", "reason"
    )
    unmatched_df = classified_df.filter("outcome = 'no_track'").withColumnRenamed(
        "exported_uri", "track_uri"
    )
    return union_all(
        [rejected_df, unmatched_df.selectExpr("*", "'unknown_track' as reason")]
    )


def backfill(
    spark: SparkSession,
    history_folder: str,
    store_folder: str,
    run_time: datetime,
    track_lookup: Lookup,
    artist_lookup: Lookup,
    listener_id: int | None = None,
    formats: Sequence[ExportFormat] = DEFAULT_FORMATS,
) -> LoadResult:
    """Load a history folder with its tracks, artists and links, ignoring incremental cursors.

    See :func:`playlog.sources.history.read_history_files` for the supported folder contents.
    """
    store = Store(spark, store_folder)
    initialize_and_recover(store)
    with Load(store, "backfill", run_time) as load:
        files_df = read_history_files(spark, history_folder, listener_id)
        entries_df = load.keep(parse_history_entries(files_df, formats), **_SCAN_COUNTS)
        _log_error_if_empty(load.counts, history_folder)
        invalid_df = load.keep(_get_invalid_entries(entries_df))
        load.set_aside(
            REJECTED_FILES, invalid_df.filter("status = 'unreadable'"), "unreadable"
        )
        plays_df = filter_history_plays(entries_df)

        load.begin_staging()
        tracks_df = load.stage_tracks(
            look_up_ids(plays_df, "track_id", TRACKS, track_lookup, keep=load.keep)
        )
        load.stage_artists_and_links(tracks_df, artist_lookup)
        classified_df = load.stage_plays(
            _validate_history_plays(entries_df, tracks_df), "file_id, entry_index"
        )
        load.set_aside(
            REJECTED_ENTRIES, _get_rejected_entries(invalid_df, classified_df)
        )
        return load.merge()
