"""Process a backlog of polls in a single load, with the same result as one run per poll."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.cleaning import (
    filter_complete_tracks,
    filter_valid_plays,
    get_latest_tracks,
    classify_plays,
    to_play_rows,
)
from playlog.operators.cursors import apply_incremental_cursor, with_cursor
from playlog.operators.enrichment import Lookup
from playlog.plans.cursors import current_cursors
from playlog.plans.load import PAGE_KEY_COLUMNS, Load, initialize_and_recover
from playlog.scratch import materialize
from playlog.sources.landing import read_new_pages
from playlog.sources.lookups import IndexedLookup
from playlog.sources.store import Store


def catch_up(
    spark: SparkSession,
    landing_folder: str,
    store_folder: str,
    run_time: datetime,
    artist_lookup: Lookup | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Load the plays that one run per unprocessed page would have stored.

    Each page is cleaned independently, and the listener's cursor advances before their next page.
    All runs are merged at once, so a track gets only its last run's values and the audit
    timestamps of a single load.
    Returns the inserted plays with their source ``page_id`` and that run's ``cursor_before``.
    """
    store = Store(spark, store_folder)
    initialize_and_recover(store)
    lookup = artist_lookup or IndexedLookup(landing_folder, store)
    with Load(store, "catch up", run_time) as load:
        cursors_future = load.start(current_cursors, store)
        pages = read_new_pages(store, landing_folder, since)
        items_df = load.read_pages(pages.rows)
        tracks_df = load.keep(
            get_latest_tracks(items_df, "item_index", PAGE_KEY_COLUMNS)
        )
        plays_df = with_cursor(items_df, cursors_future.result()).filter("is_new")
        classified_df = load.keep(
            classify_plays(
                plays_df, filter_complete_tracks(tracks_df), per=PAGE_KEY_COLUMNS
            )
        )
        new_plays_df = materialize(apply_incremental_cursor(classified_df))

        load.begin_staging(receipt=pages.receipt)
        track_keys_df = new_plays_df.selectExpr("page_id", "track_id as id").distinct()
        valid_tracks_df = load.stage_tracks(
            tracks_df.join(track_keys_df, ["page_id", "id"], "left_semi"),
            PAGE_KEY_COLUMNS,
        )
        load.stage_artists_and_links(valid_tracks_df, lookup, PAGE_KEY_COLUMNS)
        load.stage_plays(new_plays_df, "item_index")
        load.merge()
    inserted_df = to_play_rows(
        filter_valid_plays(new_plays_df), "item_index", "page_id", "cursor_before"
    )
    return inserted_df.drop("played_at")
