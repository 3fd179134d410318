"""Reporting queries for charts, listening habits and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.analytics import charts, habits
from playlog.analytics.artist_history import popularity_when_played
from playlog.analytics.credits import time_by_role
from playlog.plans.publish import publish_artist_versions, publish_play_facts
from playlog.queries.extraction import ARTIST_ENTRIES_SQL
from playlog.queries.monthly import credited_plays_sql, dated_plays_sql
from playlog.queries.trial import LOCAL_ZONE, create_temp_store
from playlog.schemas import (
    ARTIST,
    ARTIST_PAGES,
    AUDIO_FEATURES,
    PLAYED,
    STORED_TABLES,
    TRACK,
    TRACK_ARTIST,
)
from playlog.sources.inputs import read_input, read_inputs


def export_play_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a denormalized fact table for reporting tools, with one row per play."""
    return publish_play_facts(create_temp_store(spark, data_dir, *STORED_TABLES))


PLAY_FACTS_SQL = """
SELECT listener_id, unix_timestamp, track_id,
       year(played_at AT TIME ZONE 'UTC')::INT AS year_played,
       month(played_at AT TIME ZONE 'UTC')::INT AS month_played,
       name AS track_name, album_name, duration_ms, coalesce(names, []) AS artist_names,
       energy, valence, tempo
FROM played
LEFT JOIN audio_features USING (track_id)
LEFT JOIN (SELECT track_id, list(name ORDER BY artist_position, artist_id) AS names
           FROM track_artist JOIN artist ON id = artist_id GROUP BY track_id) USING (track_id)
LEFT JOIN track ON id = track_id
"""


def artist_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of artist name, followers and popularity from lookups."""
    artist_pages = read_input(spark, data_dir, ARTIST_PAGES)
    return publish_artist_versions(create_temp_store(spark, data_dir), artist_pages)


def _observations_sql(predicate: str) -> str:
    return f"""
    SELECT id AS artist_id, fetched_at, name, followers, popularity
    FROM ({ARTIST_ENTRIES_SQL})
    WHERE {predicate}
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY page_id DESC, item_index) = 1"""


ARTIST_VERSIONS_SQL = f"""
SELECT artist_id, (row_number() OVER versions)::INT AS version_no, name, followers, popularity,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM (FROM ({_observations_sql("id <> ''")})
      QUALIFY (name, followers, popularity) IS DISTINCT FROM
          lag((name, followers, popularity)) OVER (PARTITION BY artist_id ORDER BY fetched_at))
WINDOW versions AS (PARTITION BY artist_id ORDER BY fetched_at)
"""


def popularity_at_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average lead artist popularity as of play time, per listener and month."""
    return popularity_when_played(
        *read_inputs(spark, data_dir, PLAYED, TRACK_ARTIST, ARTIST_PAGES)
    )


LEAD_PLAYS_SQL = f"""
SELECT * FROM ({dated_plays_sql()}) JOIN track_artist USING (track_id) WHERE artist_position = 0
"""

PLAY_TIME_POPULARITY_SQL = f"""
SELECT listener_id, year, month, count(*) AS lead_plays, count(popularity) AS known_plays,
       avg(popularity) AS avg_popularity
FROM ({LEAD_PLAYS_SQL}) p
ASOF LEFT JOIN ({_observations_sql("id IS NOT NULL AND popularity IS NOT NULL")}) o
    ON p.artist_id = o.artist_id AND p.played_at >= o.fetched_at
GROUP BY ALL
"""


def monthly_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten artists by listening time, with their previous month's rank."""
    return charts.artist_chart(
        *read_inputs(spark, data_dir, PLAYED, TRACK, ARTIST, TRACK_ARTIST)
    )


ARTIST_CHART_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY sec DESC, artist_id) AS place
    FROM (SELECT year, month, artist_id, (sum(duration_ms) // 1000)::BIGINT AS sec,
                 count(DISTINCT listener_id) AS listeners
          FROM ({credited_plays_sql()}) GROUP BY ALL)
)
SELECT r.year, r.month, r.place::INT AS place, r.artist_id, name, r.sec AS sec_listened,
       r.listeners, earlier.place AS previous_place
FROM ranked r
LEFT JOIN artist ON id = r.artist_id
LEFT JOIN ranked earlier ON earlier.artist_id = r.artist_id
    AND earlier.year * 12 + earlier.month + 1 = r.year * 12 + r.month
WHERE r.place <= 10
"""


def yearly_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played tracks per listener and year."""
    return charts.top_tracks_per_year(*read_inputs(spark, data_dir, PLAYED, TRACK))


TOP_TRACKS_SQL = f"""
SELECT listener_id, year,
       (row_number() OVER (PARTITION BY listener_id, year ORDER BY plays DESC, id))::INT AS place,
       track_id, name, album_name, plays, plays * duration_ms // 60000 AS min_listened
FROM (SELECT listener_id, year, track_id, count(*) AS plays FROM ({dated_plays_sql()}) GROUP BY ALL)
JOIN track ON id = track_id
QUALIFY place <= 5
"""


def album_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening totals per album, including how many listeners played all its tracks."""
    return charts.album_totals(*read_inputs(spark, data_dir, PLAYED, TRACK))


ALBUM_TOTALS_SQL = """
SELECT album_id, album_name, tracks, coalesce(sum(plays), 0)::BIGINT AS plays,
       (coalesce(sum(ms), 0) // 1000)::BIGINT AS sec_listened, count(listener_id) AS listeners,
       count(*) FILTER (heard = tracks) AS full_listeners
FROM (SELECT album_id, min(album_name) AS album_name, count(*) AS tracks FROM track GROUP BY ALL)
LEFT JOIN (SELECT album_id, listener_id, count(*) AS plays, sum(duration_ms) AS ms,
                  count(DISTINCT id) AS heard
           FROM played JOIN track ON id = track_id GROUP BY ALL) USING (album_id)
GROUP BY ALL
"""


def genre_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of monthly listening time."""
    return charts.genre_shares(
        *read_inputs(spark, data_dir, PLAYED, TRACK, ARTIST, TRACK_ARTIST)
    )


GENRE_SHARES_SQL = f"""
SELECT year, month, genre, count(*) AS plays, (sum(duration_ms) // 1000)::BIGINT AS sec_listened,
       sum(duration_ms) / nullif(any_value(month_ms), 0) AS share
FROM (SELECT *, sum(duration_ms) OVER (PARTITION BY year, month) AS month_ms
      FROM ({dated_plays_sql()}) JOIN track ON id = track_id)
JOIN (SELECT DISTINCT track_id, unnest(genres) AS genre
      FROM track_artist JOIN artist ON id = artist_id WHERE artist_position = 0) USING (track_id)
WHERE genre IS NOT NULL
GROUP BY ALL
"""


def artist_role_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's listening time, split by lead and guest role."""
    return time_by_role(*read_inputs(spark, data_dir, PLAYED, TRACK, TRACK_ARTIST))


ROLE_TIME_SQL = """
SELECT artist_id, count(*) FILTER (leads) AS lead_plays, count(*) FILTER (NOT leads) AS guest_plays,
       (sum(if(leads, duration_ms, 0)) // 1000)::BIGINT AS lead_sec,
       (sum(if(leads, 0, duration_ms)) // 1000)::BIGINT AS guest_sec,
       count(DISTINCT listener_id) - count(DISTINCT listener_id) FILTER (leads)
           AS guest_only_listeners
FROM played
JOIN (SELECT *, artist_position = 0 AS leads FROM track_artist) USING (track_id)
JOIN track ON id = track_id
GROUP BY ALL
"""


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays, splitting on gaps of more than 30 minutes."""
    return habits.session_summaries(*read_inputs(spark, data_dir, PLAYED, TRACK))


PLAYS_IN_ORDER_SQL = """
SELECT *, lag(track_id) OVER timeline AS previous_track_id,
       unix_timestamp - lag(unix_timestamp) OVER timeline AS gap
FROM played
WINDOW timeline AS (PARTITION BY listener_id ORDER BY unix_timestamp)
"""

SESSIONS_SQL = f"""
SELECT listener_id, session_no, min(unix_timestamp) AS start_ms, max(unix_timestamp) AS end_ms,
       count(*) AS plays, count(DISTINCT track_id) AS tracks,
       (coalesce(sum(duration_ms), 0) // 1000)::BIGINT AS sec_listened
FROM (SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000)
                    OVER (PARTITION BY listener_id ORDER BY unix_timestamp) AS session_no
      FROM ({PLAYS_IN_ORDER_SQL}))
LEFT JOIN track ON id = track_id
GROUP BY ALL
"""


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's longest streak of consecutive active days."""
    return habits.longest_streaks(read_input(spark, data_dir, PLAYED))


STREAKS_SQL = f"""
WITH days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY listener_id ORDER BY day))::INT AS streak
    FROM (SELECT DISTINCT listener_id, local_time::DATE AS day FROM ({dated_plays_sql()}))
)
SELECT listener_id, sum(length)::BIGINT AS active_days, count(*) AS streaks,
       max(length) AS longest_days, first(since ORDER BY length DESC, since) AS longest_start,
       first(till ORDER BY length DESC, since) AS longest_end
FROM (SELECT listener_id, streak, count(*) AS length, min(day) AS since, max(day) AS till
      FROM days GROUP BY ALL)
GROUP BY ALL
"""


def listening_clock(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate each listener's plays by weekday and hour in the given time zone."""
    return habits.weekly_clock(*read_inputs(spark, data_dir, PLAYED, TRACK), zone)


LISTENING_CLOCK_SQL = f"""
SELECT *, plays / sum(plays) OVER (PARTITION BY listener_id) AS share
FROM (SELECT listener_id, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS hour,
             count(*) AS plays, (coalesce(sum(duration_ms), 0) // 1000)::BIGINT AS sec_listened
      FROM ({dated_plays_sql(zone=LOCAL_ZONE)}) LEFT JOIN track ON id = track_id
      GROUP BY ALL)
"""


def artist_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and returning artists per listener and month."""
    return habits.monthly_discoveries(
        *read_inputs(spark, data_dir, PLAYED, TRACK_ARTIST)
    )


DISCOVERIES_SQL = f"""
WITH heard AS (
    SELECT DISTINCT listener_id, artist_id, year, month, year * 12 + month AS period
    FROM ({LEAD_PLAYS_SQL})
)
SELECT listener_id, year, month, count(*) AS artists,
       count(*) FILTER (latest IS NULL) AS new_artists,
       count(*) FILTER (latest = period - 1) AS kept_artists,
       count(*) FILTER (latest < period - 1) AS returned_artists
FROM (SELECT *, (SELECT max(e.period) FROM heard e
                 WHERE e.listener_id = h.listener_id AND e.artist_id = h.artist_id
                   AND e.period < h.period) AS latest
      FROM heard h)
GROUP BY ALL
"""


def monthly_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average audio features per listener and month."""
    return habits.monthly_sound(*read_inputs(spark, data_dir, PLAYED, AUDIO_FEATURES))


MONTHLY_SOUND_SQL = f"""
SELECT listener_id, year, month, count(*) AS plays, count(f.track_id) AS plays_with_features,
       {", ".join(f"avg({m}) FILTER (isfinite({m})) AS avg_{m}" for m in habits.PROFILE_MEASURES)},
       avg((mode = 1)::INT) AS major_share
FROM ({dated_plays_sql()}) p LEFT JOIN audio_features f ON f.track_id = p.track_id
GROUP BY ALL
"""


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent next tracks for each track."""
    return charts.top_track_transitions(read_input(spark, data_dir, PLAYED))


NEXT_TRACKS_SQL = f"""
SELECT track_id,
       (row_number() OVER (leaving ORDER BY transitions DESC, next_track_id))::INT AS place,
       next_track_id, transitions, transitions / sum(transitions) OVER leaving AS probability
FROM (SELECT previous_track_id AS track_id, p.track_id AS next_track_id, count(*) AS transitions
      FROM ({PLAYS_IN_ORDER_SQL}) p
      WHERE gap <= 1800000 AND previous_track_id <> p.track_id
      GROUP BY ALL)
WINDOW leaving AS (PARTITION BY track_id)
QUALIFY place <= 5
"""
