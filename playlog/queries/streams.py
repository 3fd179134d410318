"""Queries that replay a full table through each streaming job, restarting between micro-batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playlog.plans.load import MERGE_ORDER
from playlog.queries import extraction, preparation
from playlog.queries.monthly import MONTHLY_TOTALS_SQL
from playlog.queries.reports import SESSIONS_SQL
from playlog.queries.trial import create_temp_store
from playlog.schemas import (
    ARTIST,
    ARTIST_PAGES,
    HISTORY_FILES,
    PLAY_PAGES,
    PLAYED,
    TRACK,
    TRACK_ARTIST,
)
from playlog.sources.lookups import IndexedLookup
from playlog.streaming import artists, monthly, plays, sessions, trending, uploads
from playlog.streaming.runner import replay


def stream_ingest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed pages into the store and return the new plays, including late arrivals."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    played_table = store.table(PLAYED)
    start_version = played_table.versions.latest().number
    lookup = IndexedLookup(data_dir, store)
    replay(
        spark,
        data_dir,
        PLAY_PAGES,
        partial(plays.start, store=store, artist_lookup=lookup),
    )
    return played_table.read_appended(
        start_version, played_table.versions.latest().number
    )


# If plays of different tracks share a listener and timestamp, any one of them may be stored.
STREAMED_PLAY_CANDIDATES_SQL = f"""
WITH landed AS MATERIALIZED ({extraction.RECENT_PLAYS_SQL}),
newest AS (
    SELECT *, track_id AS id, track_name AS name, track_uri AS uri FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY page_id, track_id ORDER BY unix_timestamp DESC, item_index) = 1
), usable AS (
    FROM landed
    SEMI JOIN (FROM newest WHERE {preparation.IS_COMPLETE_TRACK_SQL}) USING (page_id, track_id)
)
SELECT DISTINCT listener_id, unix_timestamp,
       epoch_ms(unix_timestamp) AT TIME ZONE 'UTC' AS played_at, track_id
FROM ({preparation.deduplicate_replays_sql("FROM usable", "page_id")})
ANTI JOIN played USING (listener_id, unix_timestamp)
"""


def stream_upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed lookup responses, in any arrival order, and return the artist table."""
    store = create_temp_store(spark, data_dir, ARTIST)
    replay(spark, data_dir, ARTIST_PAGES, partial(artists.start, store=store))
    return artists.get_current_artists(store)


_COMPLETE_ARTISTS_SQL = f"""
FROM ({extraction.ARTIST_ENTRIES_SQL}) WHERE {preparation.IS_COMPLETE_ARTIST_SQL}
"""

CURRENT_ARTISTS_SQL = f"""
WITH newest AS ({preparation.latest_responses_sql(_COMPLETE_ARTISTS_SQL)})
SELECT id, name, followers, genres, popularity, uri, images, fetched_at AS as_of FROM newest
UNION ALL
SELECT id, name, followers, genres, popularity, uri, images, NULL
FROM artist ANTI JOIN newest USING (id)
"""


def stream_history_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uploaded history files and return their deduplicated plays."""
    store = create_temp_store(spark, data_dir)
    replay(spark, data_dir, HISTORY_FILES, partial(uploads.start, store=store))
    return store.read(uploads.UPLOADED_PLAYS)


UPLOADED_PLAYS_SQL = f"""
SELECT DISTINCT listener_id, unix_timestamp, track_id,
       epoch_ms(unix_timestamp) AT TIME ZONE 'UTC' AS played_at
FROM ({extraction.HISTORY_PLAYS_SQL})
"""


def stream_artist_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate monthly plays and seconds listened per listener and artist."""
    store = create_temp_store(spark, data_dir, TRACK, TRACK_ARTIST)
    replay(spark, data_dir, PLAYED, partial(monthly.start, store=store))
    return monthly.get_live_totals(store)


LIVE_MONTHLY_SQL = MONTHLY_TOTALS_SQL


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed plays, extending and merging sessions as plays arrive out of order."""
    store = create_temp_store(spark, data_dir)
    replay(spark, data_dir, PLAYED, partial(sessions.start, store=store))
    return store.read(sessions.LIVE_SESSIONS)


LIVE_SESSIONS_SQL = f"SELECT listener_id, start_ms, end_ms, plays FROM ({SESSIONS_SQL})"


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks per 24-hour window, sliding every six hours."""
    store = create_temp_store(spark, data_dir)
    replay(spark, data_dir, PLAY_PAGES, partial(trending.start, store=store))
    return trending.build_trending_chart(store)


TRENDING_CHART_SQL = f"""
WITH distinct_plays AS (
    SELECT DISTINCT listener_id, epoch_ms(unix_timestamp) AS moment, track_id
    FROM ({extraction.RECENT_PLAYS_SQL}) WHERE track_id <> ''
), windowed AS (
    SELECT track_id,
           time_bucket(INTERVAL 6 HOURS, moment) - to_hours(unnest([0, 6, 12, 18])) AS opens
    FROM distinct_plays
)
SELECT opens AT TIME ZONE 'UTC' AS window_start,
       (row_number() OVER (PARTITION BY opens ORDER BY plays DESC, track_id))::INT AS place,
       track_id, plays
FROM (SELECT opens, track_id, count(*) AS plays FROM windowed GROUP BY ALL)
QUALIFY place <= 10
"""
