"""Refresh stored tracks and artists that have not been updated by a recent play."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from playlog.operators.enrichment import Lookup, look_up_ids
from playlog.plans.load import Load, LoadResult, initialize_and_recover
from playlog.schemas import PLAYED, TRACK
from playlog.sources.lookups import TRACKS
from playlog.sources.store import Store


def refresh_catalog(
    spark: SparkSession,
    store_folder: str,
    run_time: datetime,
    track_lookup: Lookup,
    artist_lookup: Lookup,
) -> LoadResult:
    """Look up every stored track again, and merge the results, their artists and any new links.

    A track whose response is missing or incomplete keeps its stored values.
    """
    store = Store.existing(spark, store_folder)
    initialize_and_recover(store)
    with Load(store, "refresh catalog", run_time) as load:
        load.begin_staging()
        store.table(PLAYED.staging).clear()
        responses_df = look_up_ids(
            store.read(TRACK), "id", TRACKS, track_lookup, keep=load.keep
        )
        load.stage_artists_and_links(load.stage_tracks(responses_df), artist_lookup)
        return load.merge()
