"""Steps between extraction and merge: cleaning, track-artist links, lookups and CSV handoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import cleaning
from playlog.operators.enrichment import BATCH_SIZE, assign_id_batches, look_up_ids
from playlog.plans.artist_csv import stage_artist_records
from playlog.plans.run import materialize_and_log_counts
from playlog.queries.extraction import (
    ARTIST_ENTRIES_SQL,
    HISTORY_PLAYS_SQL,
    IMAGES_JSON,
    TRACK_ENTRIES_SQL,
    json_list_sql,
)
from playlog.queries.trial import RUN_TIME, create_temp_store
from playlog.schemas import ARTIST_CSV, PLAYED, PLAYED_RAW
from playlog.scratch import create_app_temp_folder
from playlog.sources.csv_files import read_csv, write_csv
from playlog.sources.history import (
    parse_history_entries,
    filter_history_plays,
    read_history_files,
)
from playlog.sources.inputs import read_input
from playlog.sources.lookups import ARTISTS, TRACKS, RecordedLookup


def tracks_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw record per track in the handoff table, taken from its latest play."""
    return cleaning.get_latest_tracks(read_input(spark, data_dir, PLAYED_RAW))


LATEST_TRACKS_SQL = """
SELECT track_id AS id, track_name AS name, popularity, duration_ms, artist_ids, artist_names,
       album_id, album_name, album_images, track_uri AS uri
FROM played_raw
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY unix_timestamp DESC, row_id) = 1
"""


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handoff tracks that have all required values, ready for staging."""
    latest_tracks = tracks_from_plays(spark, data_dir)
    tracks = materialize_and_log_counts(
        "clean tracks", latest_tracks, tracks_removed=~cleaning.is_complete_track()
    )
    return cleaning.to_track_rows(cleaning.filter_complete_tracks(tracks))


IS_COMPLETE_TRACK_SQL = """(id <> '' AND name <> '' AND album_id <> '' AND album_name <> ''
    AND uri <> '' AND popularity IS NOT NULL AND duration_ms IS NOT NULL)"""

CLEAN_TRACKS_SQL = f"""
SELECT id, name, popularity, duration_ms, album_id, album_name,
       {json_list_sql("album_images", "$", IMAGES_JSON)} AS album_images, uri
FROM ({LATEST_TRACKS_SQL})
WHERE {IS_COMPLETE_TRACK_SQL}
"""


def clean_plays(
    spark: SparkSession, data_dir: str, window_ms: int = cleaning.REPLAY_WINDOW_MS
) -> DataFrame:
    """Drop handoff plays that have an incomplete track or are replays within ``window_ms``."""
    tracks = cleaning.filter_complete_tracks(tracks_from_plays(spark, data_dir))
    classified = cleaning.classify_plays(
        read_input(spark, data_dir, PLAYED_RAW), tracks, window_ms
    )
    return cleaning.filter_valid_plays(
        materialize_and_log_counts("clean plays", classified, **cleaning.OUTCOME_COUNTS)
    )


def deduplicate_replays_sql(plays: str, scope: str = "listener_id") -> str:
    """Build SQL that drops replays and any play sharing a replay's ``scope`` and timestamp."""
    return f"""
    SELECT * EXCLUDE (gap)
    FROM (SELECT *, unix_timestamp - lag(unix_timestamp)
                        OVER (PARTITION BY {scope}, track_id ORDER BY unix_timestamp) AS gap
          FROM ({plays}))
    QUALIFY coalesce(min(gap) OVER (PARTITION BY {scope}, unix_timestamp) >= 30000, true)"""


PLAYS_WITH_TRACK_SQL = f"""
SELECT row_id, listener_id, unix_timestamp, played_at, track_id
FROM played_raw
WHERE track_id IN (SELECT id FROM ({CLEAN_TRACKS_SQL}))
"""

CLEAN_PLAYS_SQL = deduplicate_replays_sql(PLAYS_WITH_TRACK_SQL)


def track_artist_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each complete handoff track's artist ids into track-artist links with positions."""
    tracks = cleaning.filter_complete_tracks(tracks_from_plays(spark, data_dir)).select(
        "id", "artist_ids"
    )
    tracks = materialize_and_log_counts(
        "link artists", tracks, tracks_without_artist=cleaning.lacks_artists()
    )
    return cleaning.explode_artist_links(tracks)


def links_sql(tracks: str) -> str:
    """Build SQL that selects the track-artist links of the complete records in ``tracks``."""
    return f"""
    SELECT *
    FROM (SELECT id AS track_id, unnest(artist_ids) AS artist_id,
                 (generate_subscripts(artist_ids, 1) - 1)::INT AS artist_position
          FROM ({tracks}) WHERE {IS_COMPLETE_TRACK_SQL})
    WHERE artist_id <> ''"""


LINKS_SQL = links_sql(LATEST_TRACKS_SQL)


def lookup_id_batches(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Assign the ids of all played tracks to as few lookup batches as possible."""
    return assign_id_batches(read_input(spark, data_dir, PLAYED), "track_id", size)


def enrich_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest details and lookup status of each artist in the handoff table."""
    links = track_artist_links(spark, data_dir)
    return look_up_ids(links, "artist_id", ARTISTS, RecordedLookup(data_dir))


def latest_responses_sql(entries: str, id_column: str = "id") -> str:
    return f"""
    SELECT * FROM ({entries})
    QUALIFY row_number() OVER (
        PARTITION BY {id_column} ORDER BY fetched_at DESC, page_id DESC, item_index) = 1"""


IS_COMPLETE_ARTIST_SQL = """(id <> '' AND name <> '' AND uri <> ''
    AND followers IS NOT NULL AND popularity IS NOT NULL)"""


def artist_responses_sql(links: str) -> str:
    return f"""
    SELECT id,
           CASE WHEN page_id IS NULL THEN 'missing'
                WHEN {IS_COMPLETE_ARTIST_SQL} THEN 'complete' ELSE 'incomplete' END AS status,
           name, followers, genres, popularity, uri, images
    FROM (SELECT DISTINCT artist_id AS id FROM ({links}))
    LEFT JOIN ({latest_responses_sql(ARTIST_ENTRIES_SQL)}) USING (id)"""


ARTIST_RESPONSES_SQL = artist_responses_sql(LINKS_SQL)


def lookup_history_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the details and lookup status of each track played in the history files."""
    plays = filter_history_plays(
        parse_history_entries(read_history_files(spark, data_dir))
    )
    return look_up_ids(plays, "track_id", TRACKS, RecordedLookup(data_dir))


HISTORY_TRACKS_SQL = f"""
SELECT id,
       CASE WHEN page_id IS NULL THEN 'missing'
            WHEN {IS_COMPLETE_TRACK_SQL} THEN 'complete' ELSE 'incomplete' END AS status,
       name, popularity, duration_ms, artist_ids, artist_names, album_id, album_name,
       album_images, uri
FROM (SELECT DISTINCT track_id AS id FROM ({HISTORY_PLAYS_SQL}))
LEFT JOIN ({latest_responses_sql(TRACK_ENTRIES_SQL)}) USING (id)
"""


def handoff_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the handoff table to CSV and read it back as a downstream task would."""
    csv_dir = f"{create_app_temp_folder(spark)}/handoff"
    write_csv(read_input(spark, data_dir, PLAYED_RAW), PLAYED_RAW, csv_dir)
    return read_csv(spark, PLAYED_RAW, csv_dir)


HANDOFF_FROM_CSV_SQL = """
SELECT * REPLACE (
    nullif(played_at, '') AS played_at, nullif(track_id, '') AS track_id,
    nullif(track_name, '') AS track_name, nullif(album_id, '') AS album_id,
    nullif(album_name, '') AS album_name, nullif(album_images, '') AS album_images,
    nullif(track_uri, '') AS track_uri)
FROM played_raw
"""


def stage_artist_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage artist CSV records with the target column types and return each record's status."""
    records = read_input(spark, data_dir, ARTIST_CSV)
    return stage_artist_records(create_temp_store(spark, data_dir), records, RUN_TIME)


_ARTIST_RECORD_PATTERN = ",".join([r'("(?:[^"]|"")*"|[^",\r\n]*)'] * 7)

TYPED_ARTIST_RECORDS_SQL = rf"""
WITH split AS (
    SELECT record_id, regexp_full_match(csv_text, '{_ARTIST_RECORD_PATTERN}') AS whole,
           regexp_extract(csv_text, '^{_ARTIST_RECORD_PATTERN}$', ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS m
    FROM artist_csv
), cells AS (
    SELECT record_id, whole,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN [m.a, m.b, m.c, m.d, m.e, m.f, m.g]] AS c
    FROM split
), checked AS (
    SELECT record_id, c, {json_list_sql("c[7]", "$", IMAGES_JSON)} AS images,
           CASE WHEN whole IS NOT TRUE THEN 'bad_record'
                WHEN list_bool_or([NOT regexp_full_match(x, '-?[0-9]+')
                                   OR TRY_CAST(x AS INT) IS NULL
                                   FOR x IN [c[3], c[5]] IF x IS NOT NULL]) THEN 'bad_number'
                WHEN NOT regexp_full_match(c[4], '\{{("[^"\\]*"(,"[^"\\]*")*)?\}}')
                THEN 'bad_genres'
                WHEN c[7] IS NOT NULL AND images IS NULL THEN 'bad_images'
                ELSE 'ok' END AS status
    FROM cells
), typed AS (
    SELECT record_id, c[1] AS id, c[2] AS name, TRY_CAST(c[3] AS INT) AS followers,
           regexp_extract_all(c[4], '"([^"]*)"', 1) AS genres, TRY_CAST(c[5] AS INT) AS popularity,
           c[6] AS uri, images
    FROM checked WHERE status = 'ok'
)
SELECT * FROM (SELECT record_id, status FROM checked) LEFT JOIN typed USING (record_id)
"""
