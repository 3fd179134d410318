"""Extract typed rows from landed API pages and history export files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playlog.operators.cursors import all_cursors
from playlog.plans.backfill import scan_history
from playlog.plans.ingest import write_new_plays_handoff
from playlog.plans.load import Load
from playlog.plans.quarantine import REJECTED_ITEMS, quarantine
from playlog.queries.trial import RUN_TIME, create_temp_store
from playlog.schemas import (
    ARTIST_PAGES,
    FEATURE_PAGES,
    NEW_PLAYS,
    PLAY_PAGES,
    PLAYED,
    TRACK_PAGES,
)
from playlog.sources import history, pages
from playlog.sources.history import DEFAULT_FORMATS, ExportFormat
from playlog.sources.inputs import read_input, read_inputs

IMAGES_JSON = '[{"height": "INT", "url": "TEXT", "width": "INT"}]'
_TRACK_JSON = f"""{{
    "id": "TEXT", "name": "TEXT", "popularity": "INT", "duration_ms": "INT", "uri": "TEXT",
    "artists": [{{"id": "TEXT", "name": "TEXT"}}],
    "album": {{"id": "TEXT", "name": "TEXT", "images": {IMAGES_JSON}}}}}"""
_PLAY_JSON = f'{{"played_at": "TEXT", "track": {_TRACK_JSON}}}'
_ARTIST_JSON = f"""{{
    "id": "TEXT", "name": "TEXT", "followers": {{"total": "INT"}}, "genres": ["TEXT"],
    "popularity": "INT", "uri": "TEXT", "images": {IMAGES_JSON}}}"""
_FEATURES_JSON = """{
    "id": "TEXT", "danceability": "DOUBLE", "energy": "DOUBLE", "key": "INT", "loudness": "DOUBLE",
    "mode": "INT", "speechiness": "DOUBLE", "acousticness": "DOUBLE", "instrumentalness": "DOUBLE",
    "liveness": "DOUBLE", "valence": "DOUBLE", "tempo": "DOUBLE", "time_signature": "INT",
    "analysis_url": "TEXT"}"""
_HISTORY_JSON = (
    '{"ts": "TEXT", "track_uri": "TEXT", "ms_played": "BIGINT", "skipped": "BOOLEAN"}'
)


def json_list_sql(text: str, path: str, schema: str) -> str:
    """Build SQL that parses the JSON array at ``path`` as a typed list, or NULL if none exists."""
    return f"""CASE WHEN json_valid({text}) THEN
        CASE WHEN json_type({text}, '{path}') = 'ARRAY'
             THEN from_json(json_extract({text}, '{path}'), '{schema}') END END"""


def instant_sql(text: str, digits: int) -> str:
    """Build SQL that parses a valid timestamp string, truncated to ``digits`` fractional digits."""
    regex = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    zoned = rf"""CASE WHEN regexp_full_match({text}, '{regex}') THEN {text} || 'Z'
                      WHEN regexp_full_match({text}, '{regex}(Z|[+-]\d\d:\d\d)') THEN {text} END"""
    return rf"TRY_CAST(regexp_replace({zoned}, '(\.\d{{{digits}}})\d+', '\1') AS TIMESTAMPTZ)"


def _epoch_ms_sql(text: str) -> str:
    return f"epoch_ms({instant_sql(text, 3)})"


def _pages_sql(table: str, path: str, entry_schema: str) -> str:
    entries = json_list_sql("body", path, f"[{entry_schema}]")
    return f"SELECT * EXCLUDE (body), {entries} AS entries FROM (SELECT DISTINCT * FROM {table})"


def _entries_sql(parsed_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (entries), (generate_subscripts(entries, 1) - 1)::INT AS item_index,
           unnest(entries) AS e
    FROM ({parsed_sql})"""


def extract_recent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per landed play with a valid timestamp."""
    return pages.flatten_plays(read_input(spark, data_dir, PLAY_PAGES))


PARSED_PLAY_PAGES_SQL = _pages_sql("play_pages", "$.items", _PLAY_JSON)

_PLAY_ITEMS_SQL = f"""
SELECT *, e.track AS t, {_epoch_ms_sql("e.played_at")} AS unix_timestamp
FROM ({_entries_sql(PARSED_PLAY_PAGES_SQL)})
WHERE e IS NOT NULL
"""

RECENT_PLAYS_SQL = f"""
SELECT page_id, item_index, listener_id, unix_timestamp, e.played_at AS played_at,
       t.id AS track_id, t.name AS track_name, t.popularity AS popularity,
       t.duration_ms AS duration_ms,
       [a.id FOR a IN t.artists] AS artist_ids, [a.name FOR a IN t.artists] AS artist_names,
       t.album.id AS album_id, t.album.name AS album_name, t.album.images AS album_images,
       t.uri AS track_uri
FROM ({_PLAY_ITEMS_SQL})
WHERE unix_timestamp IS NOT NULL
"""


def play_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the landed pages and items that are malformed or incomplete."""
    store = create_temp_store(spark, data_dir)
    items = pages.play_items(read_input(spark, data_dir, PLAY_PAGES))
    quarantine(store, REJECTED_ITEMS, pages.get_rejected_items(items), RUN_TIME)
    return store.read(REJECTED_ITEMS).select(
        "page_id", "item_index", "listener_id", "reason"
    )


PAGE_REJECTS_SQL = f"""
SELECT page_id, -1 AS item_index, listener_id, 'bad_body' AS reason
FROM ({PARSED_PLAY_PAGES_SQL})
WHERE entries IS NULL
UNION ALL
SELECT page_id, item_index, listener_id,
       CASE WHEN unix_timestamp IS NULL THEN 'bad_time'
            WHEN t IS NULL THEN 'no_track'
            WHEN (t.id <> '' AND t.name <> '' AND t.uri <> '' AND t.album.id <> ''
                  AND t.album.name <> '' AND t.popularity IS NOT NULL
                  AND t.duration_ms IS NOT NULL) IS NOT TRUE THEN 'incomplete_track'
            WHEN coalesce(list_min([coalesce(a.id, '') FOR a IN t.artists]), '') = ''
            THEN 'bad_artists'
       END AS reason
FROM ({_PLAY_ITEMS_SQL})
WHERE reason IS NOT NULL
"""


def extract_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track in the recorded lookup responses."""
    return pages.flatten_tracks(read_input(spark, data_dir, TRACK_PAGES))


TRACK_ENTRIES_SQL = f"""
SELECT page_id, item_index, fetched_at, e.id AS id, e.name AS name, e.popularity AS popularity,
       e.duration_ms AS duration_ms,
       [a.id FOR a IN e.artists] AS artist_ids, [a.name FOR a IN e.artists] AS artist_names,
       e.album.id AS album_id, e.album.name AS album_name, e.album.images AS album_images,
       e.uri AS uri
FROM ({_entries_sql(_pages_sql("track_pages", "$.tracks", _TRACK_JSON))})
WHERE e IS NOT NULL
"""


def extract_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist in the recorded lookup responses, with genres as array and text."""
    return pages.with_genres_text(
        pages.flatten_artists(read_input(spark, data_dir, ARTIST_PAGES))
    )


ARTIST_ENTRIES_SQL = f"""
SELECT page_id, item_index, fetched_at, e.id AS id, e.name AS name,
       e.followers.total AS followers, e.genres AS genres,
       CASE WHEN e.genres IS NOT NULL THEN concat(
           '{{', array_to_string(['"' || g || '"' FOR g IN e.genres], ','), '}}')
       END AS genres_text,
       e.popularity AS popularity, e.uri AS uri, e.images AS images
FROM ({_entries_sql(_pages_sql("artist_pages", "$.artists", _ARTIST_JSON))})
WHERE e IS NOT NULL
"""


def extract_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per set of audio features in the recorded lookup responses."""
    return pages.flatten_audio_features(read_input(spark, data_dir, FEATURE_PAGES))


FEATURE_ENTRIES_SQL = f"""
SELECT page_id, item_index, fetched_at, e.id AS track_id, e.* EXCLUDE (id)
FROM ({_entries_sql(_pages_sql("feature_pages", "$", _FEATURES_JSON))})
WHERE e IS NOT NULL
"""


def read_history_plays(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[ExportFormat] = DEFAULT_FORMATS,
) -> DataFrame:
    """Read the track plays from listening history export files."""
    return scan_history(spark, data_dir, formats=formats)


_PARSED_FILES_SQL = f"""
SELECT file_id, listener_id,
       starts_with(file_name, 'Streaming_History_Audio_') AND ends_with(file_name, '.json')
           AND NOT contains(file_name, '/') AS wanted,
       CASE WHEN wanted THEN {json_list_sql("body", "$", f"[{_HISTORY_JSON}]")} END AS entries
FROM history_files
"""

HISTORY_ENTRIES_SQL = f"""
SELECT file_id, item_index AS entry_index, listener_id, e.*,
       {_epoch_ms_sql("e.ts")} AS unix_timestamp, substr(e.track_uri, 13) AS track_id,
       coalesce(e.track_uri LIKE 'music:track:_%', false) AND unix_timestamp IS NOT NULL AS is_play
FROM ({_entries_sql(_PARSED_FILES_SQL)})
"""

HISTORY_PLAYS_SQL = f"""
SELECT file_id, entry_index, listener_id, unix_timestamp, ts AS played_at, track_id
FROM ({HISTORY_ENTRIES_SQL})
WHERE is_play
"""


def history_file_report(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[ExportFormat] = DEFAULT_FORMATS,
) -> DataFrame:
    """Return each export file's read status and its entry counts by outcome."""
    files = history.read_history_files(spark, data_dir)
    return history.build_file_report(history.parse_history_entries(files, formats))


FILE_REPORT_SQL = f"""
SELECT f.file_id, f.listener_id,
       CASE WHEN NOT wanted THEN 'ignored' WHEN f.entries IS NULL THEN 'unreadable' ELSE 'read'
       END AS status,
       count(entry_index) AS entries,
       count(entry_index) FILTER (is_play) AS plays,
       count(entry_index) FILTER (coalesce(track_uri, '') = '') AS missing_uri,
       count(entry_index) FILTER (track_uri <> '' AND NOT is_play) AS rejected
FROM ({_PARSED_FILES_SQL}) f LEFT JOIN ({HISTORY_ENTRIES_SQL}) e ON f.file_id = e.file_id
GROUP BY 1, 2, 3
"""


def listener_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next poll's cursor (latest stored play) for each stored or polled listener."""
    return all_cursors(*read_inputs(spark, data_dir, PLAYED, PLAY_PAGES))


CURSORS_SQL = """
SELECT listener_id, max(unix_timestamp) AS cursor_ms, count(unix_timestamp) AS stored_plays
FROM played FULL JOIN (SELECT DISTINCT listener_id FROM play_pages) USING (listener_id)
GROUP BY ALL
"""


def plays_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next load's handoff: landed plays newer than each listener's cursor."""
    store = create_temp_store(spark, data_dir, PLAYED)
    with Load(store, "extract new plays", RUN_TIME) as load:
        write_new_plays_handoff(load, data_dir)
    return store.read(NEW_PLAYS)


NEW_PLAYS_SQL = f"""
SELECT p.*
FROM ({RECENT_PLAYS_SQL}) p JOIN ({CURSORS_SQL}) c ON p.listener_id = c.listener_id
WHERE cursor_ms IS NULL OR unix_timestamp > cursor_ms
QUALIFY page_id = min(page_id) OVER (PARTITION BY p.listener_id, unix_timestamp, track_id)
"""
