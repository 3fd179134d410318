"""Queries that run each table's merge in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playlog.operators.cleaning import deduplicate_links, to_play_rows
from playlog.operators.enrichment import failed_lookups, look_up_ids, split_links
from playlog.plans.audio_features import load_features
from playlog.plans.load import Load
from playlog.plans.merging import stage_and_merge
from playlog.plans.quarantine import REJECTED_ARTISTS, REJECTED_LINKS
from playlog.queries import preparation
from playlog.queries.extraction import FEATURE_ENTRIES_SQL
from playlog.queries.trial import RUN_TIME, RUN_TIME_SQL, create_temp_store
from playlog.schemas import (
    ARTIST,
    AUDIO_FEATURES,
    PLAYED,
    TRACK,
    TRACK_ARTIST,
    TableSpec,
)
from playlog.scratch import materialize
from playlog.sources.lookups import ARTISTS, RecordedLookup


def upsert_sql(table: TableSpec, staged: str) -> str:
    """Build SQL for the full table after an upsert, including each row's merge action."""
    (key,) = table.key
    is_changed = " OR ".join(
        f's."{name}" IS DISTINCT FROM t."{name}"' for name in table.values
    )
    value_exprs = ", ".join(
        f'if(s.{key} IS NULL, t."{c}", s."{c}") AS "{c}"' for c in table.values
    )
    return f"""
    SELECT * REPLACE (if(action = 'inserted', {RUN_TIME_SQL}, created) AS created,
                      if(action = 'updated', {RUN_TIME_SQL}, updated) AS updated)
    FROM (SELECT coalesce(t.{key}, s.{key}) AS {key}, {value_exprs}, t.created, t.updated,
                 CASE WHEN t.{key} IS NULL THEN 'inserted'
                      WHEN s.{key} IS NOT NULL AND ({is_changed}) THEN 'updated'
                      ELSE 'unchanged' END AS action
          FROM {table.name} t FULL JOIN ({staged}) s ON t.{key} = s.{key})"""


def upsert_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the handoff's cleaned tracks and return the track table with merge actions."""
    tracks = preparation.clean_tracks(spark, data_dir)
    store = create_temp_store(spark, data_dir, TRACK)
    return stage_and_merge(store, TRACK, tracks, RUN_TIME).rows_after()


MERGED_TRACKS_SQL = upsert_sql(TRACK, preparation.CLEAN_TRACKS_SQL)


def upsert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the handoff's enriched artists and return the artist table with merge actions."""
    store = create_temp_store(spark, data_dir, ARTIST)
    with Load(store, "upsert artists", RUN_TIME) as load:
        responses = load.keep(preparation.enrich_artists(spark, data_dir))
        load.set_aside(REJECTED_ARTISTS, failed_lookups(responses))
        complete_artists = responses.filter("status = 'complete'")
        return stage_and_merge(store, ARTIST, complete_artists, RUN_TIME).rows_after()


def merged_artists_sql(responses: str) -> str:
    return upsert_sql(ARTIST, f"SELECT * FROM ({responses}) WHERE status = 'complete'")


MERGED_ARTISTS_SQL = merged_artists_sql(preparation.ARTIST_RESPONSES_SQL)


def insert_new_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the handoff's cleaned plays and return the matching rows of the play table."""
    plays = to_play_rows(preparation.clean_plays(spark, data_dir), "row_id")
    store = create_temp_store(spark, data_dir, PLAYED)
    merged = stage_and_merge(store, PLAYED, plays, RUN_TIME).rows_after(
        untouched="ignored"
    )
    return merged.join(store.read(PLAYED.staging), list(PLAYED.key), "left_semi")


def merged_plays_sql(plays: str, order_by: str) -> str:
    return f"""
    SELECT listener_id, unix_timestamp,
           if(p.track_id IS NULL, epoch_ms(unix_timestamp) AT TIME ZONE 'UTC', p.played_at)
               AS played_at,
           coalesce(p.track_id, s.track_id) AS track_id,
           if(p.track_id IS NULL, 'inserted', 'ignored') AS action
    FROM ({plays}) s LEFT JOIN played p USING (listener_id, unix_timestamp)
    QUALIFY row_number() OVER (PARTITION BY listener_id, unix_timestamp ORDER BY {order_by}) = 1"""


MERGED_PLAYS_SQL = merged_plays_sql(preparation.CLEAN_PLAYS_SQL, "row_id")


def insert_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge handoff links, marking each inserted, ignored (exists) or rejected (unknown artist)."""
    store = create_temp_store(spark, data_dir, ARTIST, TRACK_ARTIST)
    links = deduplicate_links(preparation.track_artist_links(spark, data_dir))
    responses = materialize(
        look_up_ids(links, "artist_id", ARTISTS, RecordedLookup(data_dir))
    )
    accepted, rejected = split_links(
        links, responses, store.read(ARTIST), store.read(TRACK_ARTIST)
    )
    with Load(store, "insert links", RUN_TIME) as load:
        load.set_aside(REJECTED_LINKS, rejected, "unknown_artist")
        merge = stage_and_merge(store, TRACK_ARTIST, accepted, RUN_TIME)
    stored = merge.rows_after(untouched="ignored").join(
        links, list(TRACK_ARTIST.key), "left_semi"
    )
    return stored.union(
        TRACK_ARTIST.conform(rejected).withColumn("action", lit("rejected"))
    )


def merged_links_sql(links: str, responses: str) -> str:
    return f"""
    SELECT track_id, artist_id, coalesce(t.artist_position, s.artist_position) AS artist_position,
           CASE WHEN t.artist_position IS NOT NULL THEN 'ignored'
                WHEN artist_id IN (SELECT id FROM artist
                                   UNION SELECT id FROM ({responses}) WHERE status = 'complete')
                THEN 'inserted' ELSE 'rejected' END AS action
    FROM (SELECT track_id, artist_id, min(artist_position) AS artist_position
          FROM ({links}) GROUP BY ALL) s
    LEFT JOIN track_artist t USING (track_id, artist_id)"""


MERGED_LINKS_SQL = merged_links_sql(
    preparation.LINKS_SQL, preparation.ARTIST_RESPONSES_SQL
)


def load_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up audio features for every stored track and return the updated feature table."""
    store = create_temp_store(spark, data_dir, TRACK, AUDIO_FEATURES)
    load_features(spark, store.folder, RUN_TIME, RecordedLookup(data_dir))
    return store.read(AUDIO_FEATURES)


_FEATURE_RESPONSES_SQL = f"""
SELECT * FROM ({preparation.latest_responses_sql(FEATURE_ENTRIES_SQL, "track_id")})
WHERE track_id IN (SELECT id FROM track)
"""

MERGED_FEATURES_SQL = f"""
SELECT * EXCLUDE (action) FROM ({upsert_sql(AUDIO_FEATURES, _FEATURE_RESPONSES_SQL)})
"""
