"""Data quality checks and reports for the inputs and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.analytics import audits
from playlog.analytics.credits import lead_conflicts
from playlog.operators import checks, cleaning
from playlog.operators.joins import union_all
from playlog.queries import extraction, preparation
from playlog.schemas import (
    ARTIST,
    ARTIST_CSV,
    ARTIST_PAGES,
    TRACK_TO_PLAY_COLUMNS,
    PLAY_PAGES,
    PLAYED,
    PLAYED_RAW,
    STORED_TABLES,
    TRACK,
    TRACK_ARTIST,
)
from playlog.scratch import materialize
from playlog.sources.csv_files import parse_artist_records
from playlog.sources.history import (
    parse_history_entries,
    filter_history_plays,
    read_history_files,
)
from playlog.sources.inputs import read_input, read_inputs
from playlog.sources.pages import flatten_artists


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find track and artist ids in the store or handoff table that have no stored parent row."""
    stored_tables = {spec: read_input(spark, data_dir, spec) for spec in STORED_TABLES}
    handoff = read_input(spark, data_dir, PLAYED_RAW)
    fk_columns = checks.foreign_key_columns(stored_tables)
    fk_columns[TRACK]["played_raw.track_id"] = handoff.select("track_id")
    fk_columns[ARTIST]["played_raw.artist_ids"] = handoff.selectExpr(
        "explode(array_distinct(artist_ids))"
    )
    return union_all(
        checks.find_orphan_ids(ids, stored_tables[parent])
        for parent, ids in fk_columns.items()
    )


ORPHAN_IDS_SQL = """
WITH track_ids(source_column, missing_id) AS (
    SELECT 'played.track_id', track_id FROM played
    UNION ALL SELECT 'track_artist.track_id', track_id FROM track_artist
    UNION ALL SELECT 'audio_features.track_id', track_id FROM audio_features
    UNION ALL SELECT 'played_raw.track_id', track_id FROM played_raw
), artist_ids(source_column, missing_id) AS (
    SELECT 'track_artist.artist_id', artist_id FROM track_artist
    UNION ALL SELECT 'played_raw.artist_ids', unnest(list_distinct(artist_ids)) FROM played_raw
)
SELECT *, count(*) AS row_count
FROM (FROM track_ids ANTI JOIN track ON id = missing_id
      UNION ALL FROM artist_ids ANTI JOIN artist ON id = missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the merge inputs and report whether their values conflict."""
    handoff, records = read_inputs(spark, data_dir, PLAYED_RAW, ARTIST_CSV)
    links = cleaning.explode_artist_links(
        cleaning.filter_complete_tracks(cleaning.get_latest_tracks(handoff))
    )
    artists = materialize(parse_artist_records(records).drop("csv_text")).filter(
        "id is not null"
    )
    return union_all(
        [
            checks.find_duplicate_keys(handoff, PLAYED, ["track_id"]),
            checks.find_duplicate_keys(links, TRACK_ARTIST, TRACK_ARTIST.values),
            checks.find_duplicate_keys(artists, ARTIST, ARTIST.values),
        ]
    )


DUPLICATE_KEYS_SQL = f"""
WITH counted(table_name, row_key, row_count, variants) AS (
    SELECT 'played', listener_id || ':' || unix_timestamp, count(*), count(DISTINCT [track_id])
    FROM played_raw GROUP BY listener_id, unix_timestamp
    UNION ALL
    SELECT 'track_artist', track_id || ':' || artist_id, count(*), count(DISTINCT artist_position)
    FROM ({preparation.LINKS_SQL}) GROUP BY track_id, artist_id
    UNION ALL
    SELECT 'artist', id, count(*),
           count(DISTINCT (name, followers, genres, popularity, uri, images))
    FROM ({preparation.TYPED_ARTIST_RECORDS_SQL}) WHERE id IS NOT NULL GROUP BY id
)
SELECT * FROM counted WHERE row_count > 1
"""


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty raw values in each required track and artist column."""
    handoff, artist_pages = read_inputs(spark, data_dir, PLAYED_RAW, ARTIST_PAGES)
    tracks = handoff.withColumnsRenamed(
        {old: new for new, old in TRACK_TO_PLAY_COLUMNS.items()}
    )
    artists = flatten_artists(artist_pages)
    return checks.count_missing_values(tracks, TRACK).union(
        checks.count_missing_values(artists, ARTIST)
    )


def _missing_values_sql(table: str, rows: str, columns: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS checked_rows,
                   count(*) - count({source}) AS null_rows,
                   count(*) FILTER ({source}::TEXT = '') AS empty_rows
            FROM {rows}"""
        for name, source in columns.items()
    )


MISSING_VALUES_SQL = f"""
WITH entries AS MATERIALIZED ({extraction.ARTIST_ENTRIES_SQL})
{_missing_values_sql("track", "played_raw", {n: TRACK_TO_PLAY_COLUMNS[n] for n in TRACK.required})}
UNION ALL {_missing_values_sql("artist", "entries", {n: n for n in ARTIST.required})}
"""


def load_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and dropped rows at each step of cleaning the handoff table."""
    return cleaning.cleaning_counts(read_input(spark, data_dir, PLAYED_RAW))


STEP_COUNTS_SQL = f"""
WITH sizes AS (
    SELECT (SELECT count(*) FROM played_raw) AS plays_in,
           (SELECT count(*) FROM ({preparation.LATEST_TRACKS_SQL})) AS tracks_in,
           (SELECT count(*) FROM ({preparation.CLEAN_TRACKS_SQL})) AS tracks_out,
           (SELECT count(*) FROM ({preparation.CLEAN_PLAYS_SQL})) AS plays_out,
           (SELECT count(*) FROM ({preparation.LINKS_SQL})) AS links_out,
           (SELECT count(DISTINCT artist_id) FROM ({preparation.LINKS_SQL})) AS artists_requested,
           count(*) AS plays_with_track, count(*) FILTER (gap < 30000) AS replays_found
    FROM (SELECT unix_timestamp - lag(unix_timestamp)
                     OVER (PARTITION BY listener_id, track_id ORDER BY unix_timestamp) AS gap
          FROM ({preparation.PLAYS_WITH_TRACK_SQL}))
)
SELECT plays_in, tracks_in, tracks_in - tracks_out AS tracks_removed,
       plays_in - plays_with_track AS plays_without_track, replays_found,
       plays_with_track - plays_out AS replays_removed, plays_out, links_out, artists_requested
FROM sizes
"""


def lead_artist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks without exactly one lead artist, which the monthly totals omit or overcount."""
    return lead_conflicts(*read_inputs(spark, data_dir, PLAYED, TRACK, TRACK_ARTIST))


LEAD_CONFLICTS_SQL = """
SELECT * EXCLUDE (duration_ms), plays * duration_ms * (len(lead_artist_ids) - 1) AS miscounted_ms
FROM (SELECT id AS track_id, duration_ms,
             (SELECT coalesce(list(artist_id ORDER BY artist_id), []) FROM track_artist l
              WHERE l.track_id = id AND artist_position = 0) AS lead_artist_ids,
             (SELECT count(played_at) FROM played p WHERE p.track_id = id) AS plays
      FROM track)
WHERE len(lead_artist_ids) <> 1
"""


def reconcile_history_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported plays that polling missed and those that a backfill would duplicate."""
    plays = filter_history_plays(
        parse_history_entries(read_history_files(spark, data_dir))
    )
    return audits.reconcile_history(plays, read_input(spark, data_dir, PLAYED))


RECONCILIATION_SQL = f"""
WITH nearest AS (
    SELECT h.listener_id, h.track_id, epoch_ms(h.unix_timestamp) AS moment,
           coalesce(min(abs(h.unix_timestamp - p.unix_timestamp)), 30000) AS distance
    FROM ({extraction.HISTORY_PLAYS_SQL}) h
    LEFT JOIN played p ON p.listener_id = h.listener_id AND p.track_id = h.track_id
    GROUP BY ALL
)
SELECT listener_id, year(moment)::INT AS year, month(moment)::INT AS month,
       count(*) AS history_plays, count(*) FILTER (distance = 0) AS exact_plays,
       count(*) FILTER (distance BETWEEN 1 AND 29999) AS near_plays,
       count(*) FILTER (distance >= 30000) AS missing_plays
FROM nearest GROUP BY ALL
"""


def credited_vs_heard_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each artist's credited time (full track durations) with the time actually played."""
    plays = filter_history_plays(
        parse_history_entries(read_history_files(spark, data_dir)), "ms_played"
    )
    return audits.credited_vs_played_time(
        plays, *read_inputs(spark, data_dir, TRACK, TRACK_ARTIST)
    )


LISTENING_TIME_SQL = f"""
SELECT artist_id, count(*) AS plays, (sum(duration_ms) // 1000)::BIGINT AS sec_credited,
       (sum(ms_played) // 1000)::BIGINT AS sec_heard,
       sum(ms_played) / nullif(sum(duration_ms), 0) AS heard_ratio
FROM (SELECT listener_id, unix_timestamp, track_id, max(ms_played) AS ms_played
      FROM ({extraction.HISTORY_ENTRIES_SQL}) WHERE is_play AND ms_played >= 0 GROUP BY ALL)
JOIN track_artist USING (track_id)
JOIN track ON id = track_id
WHERE artist_position = 0
GROUP BY ALL
"""


def poll_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listener's polls that failed or hit the page limit, as both can lose plays."""
    return audits.poll_health(read_input(spark, data_dir, PLAY_PAGES))


POLL_HEALTH_SQL = f"""
SELECT listener_id, count(*) AS polls, count(*) - count(entries) AS failed_polls,
       count(*) FILTER (len(entries) = 0) AS empty_polls,
       count(*) FILTER (len(entries) >= 50) AS full_polls,
       max(fetched_at) FILTER (entries IS NOT NULL) AS last_success,
       max(gap) FILTER (entries IS NOT NULL) // 1000000 AS longest_gap_sec
FROM (SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at))
                    OVER (PARTITION BY listener_id, entries IS NULL ORDER BY fetched_at) AS gap
      FROM ({extraction.PARSED_PLAY_PAGES_SQL}))
GROUP BY listener_id
"""
