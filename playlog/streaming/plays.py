"""Streaming ingestion of play pages. A checkpoint replaces the cursor, so late plays load too."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.times import utc_now
from playlog.operators.cleaning import get_latest_tracks, classify_plays
from playlog.operators.enrichment import Lookup
from playlog.plans.load import (
    PAGE_KEY_COLUMNS,
    Load,
    LoadResult,
    initialize_and_recover,
)
from playlog.sources.store import Store
from playlog.streaming.runner import start_job


def load_pages(
    store: Store, play_pages: DataFrame, artist_lookup: Lookup, run_time: datetime
) -> LoadResult:
    """Load a micro-batch. Cleaning is per page, so batch boundaries do not affect the plays."""
    initialize_and_recover(store)
    with Load(store, "load streamed pages", run_time) as load:
        plays = load.read_pages(play_pages)
        load.begin_staging()
        tracks = load.stage_tracks(
            get_latest_tracks(plays, "item_index", PAGE_KEY_COLUMNS), PAGE_KEY_COLUMNS
        )
        load.stage_artists_and_links(tracks, artist_lookup, PAGE_KEY_COLUMNS)
        load.stage_plays(
            classify_plays(plays, tracks, per=PAGE_KEY_COLUMNS), "page_id, item_index"
        )
        return load.merge()


def start(
    play_pages: DataFrame,
    store: Store,
    artist_lookup: Lookup,
    interval: str | None = None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _batch_no: int) -> None:
        load_pages(store, batch_df, artist_lookup, utc_now())

    return start_job(play_pages, store, "plays", process_batch, interval)
