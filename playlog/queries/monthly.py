"""Monthly listening time per artist, and the top artists derived from it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from playlog.analytics.credits import MONTHLY_KEY, artist_months_in_zone
from playlog.plans.ingest import ingest_and_rebuild, load_handoff
from playlog.plans.load import MERGE_ORDER
from playlog.plans.monthly import (
    ARTIST_MONTHLY,
    rebuild_monthly,
    refresh_monthly,
    get_top_artist,
)
from playlog.plans.publish import publish_top_artists
from playlog.queries.loads import HANDOFF_LOAD_SQL, SCHEDULED_LOAD_SQL
from playlog.queries.trial import LOCAL_ZONE, RUN_TIME, create_temp_store
from playlog.schemas import PLAYED, PLAYED_RAW, TRACK, TRACK_ARTIST
from playlog.sources.inputs import read_inputs
from playlog.sources.lookups import RecordedLookup


def dated_plays_sql(played: str = "played", zone: str = "UTC") -> str:
    """Build SQL for plays with a non-null timestamp, adding local time, year and month."""
    return f"""
    SELECT *, played_at AT TIME ZONE '{zone}' AS local_time,
           year(local_time)::INT AS year, month(local_time)::INT AS month
    FROM {played} WHERE played_at IS NOT NULL"""


def credited_plays_sql(prefix: str = "", zone: str = "UTC") -> str:
    """Build SQL for one row per dated play and lead artist; ``prefix`` is the table name prefix."""
    return f"""
    SELECT p.*, l.artist_id, t.duration_ms
    FROM ({dated_plays_sql(f"{prefix}played", zone)}) p
    JOIN {prefix}track t ON t.id = p.track_id
    JOIN {prefix}track_artist l ON l.track_id = p.track_id AND l.artist_position = 0"""


def _monthly_sql(prefix: str = "") -> str:
    return f"""
    SELECT listener_id, year AS year_played, month AS month_played, artist_id, count(*) AS plays,
           (sum(duration_ms) // 1000)::BIGINT AS sec_listened
    FROM ({credited_plays_sql(prefix)})
    GROUP BY ALL"""


def rebuild_artist_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds listened per listener, lead artist and UTC month."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    return rebuild_monthly(spark, store.folder, RUN_TIME).select(
        *MONTHLY_KEY, "sec_listened"
    )


MONTHLY_TOTALS_SQL = _monthly_sql()
MONTHLY_SECONDS_SQL = f"SELECT * EXCLUDE (plays) FROM ({MONTHLY_TOTALS_SQL})"


def top_artist_every_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the serving table of each listener's top artist per month."""
    return publish_top_artists(create_temp_store(spark, data_dir, *MERGE_ORDER))


TOP_ARTISTS_SQL = f"""
SELECT listener_id, year_played AS year, month_played AS month, artist_id, name,
       images[2].url AS image, sec_listened // 60 AS min_listened
FROM ({MONTHLY_TOTALS_SQL}) JOIN artist ON id = artist_id
QUALIFY row_number() OVER (
    PARTITION BY listener_id, year_played, month_played ORDER BY sec_listened DESC, artist_id) = 1
"""


def top_artist_of_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 11
) -> DataFrame:
    """Return each listener's top artist for the given month, read from the monthly table."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    rebuild_monthly(spark, store.folder, RUN_TIME)
    return get_top_artist(spark, store.folder, year, month)


TOP_ARTISTS_OF_MONTH_SQL = (
    f"SELECT * FROM ({TOP_ARTISTS_SQL}) WHERE year = 2024 AND month = 11"
)


def ingest_then_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load, then rebuild and return the monthly table."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    ingest_and_rebuild(spark, data_dir, store.folder, RUN_TIME)
    return store.read(ARTIST_MONTHLY).select(*MONTHLY_KEY, "sec_listened")


MONTHLY_AFTER_LOAD_SQL = f"""
WITH {SCHEDULED_LOAD_SQL}
SELECT * EXCLUDE (plays) FROM ({_monthly_sql("final_")})
"""


def refresh_artist_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the handoff, refresh the monthly table incrementally and return new or updated rows."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER, PLAYED_RAW)
    rebuild_monthly(spark, store.folder, RUN_TIME - timedelta(hours=1))
    load_handoff(spark, store.folder, RUN_TIME, RecordedLookup(data_dir))
    return refresh_monthly(spark, store.folder, RUN_TIME)


MONTHLY_CHANGES_SQL = f"""
WITH {HANDOFF_LOAD_SQL}
SELECT listener_id, year_played, month_played, artist_id,
       earlier.sec_listened AS sec_before, later.sec_listened
FROM ({_monthly_sql("final_")}) later
LEFT JOIN ({MONTHLY_TOTALS_SQL}) earlier USING (listener_id, year_played, month_played, artist_id)
WHERE earlier.sec_listened IS DISTINCT FROM later.sec_listened
"""


def artist_monthly_local_time(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each artist's listening time across all listeners, by calendar month in ``zone``."""
    return artist_months_in_zone(
        *read_inputs(spark, data_dir, PLAYED, TRACK, TRACK_ARTIST), zone
    )


LOCAL_MONTHS_SQL = f"""
SELECT year AS year_played, month AS month_played, artist_id,
       (sum(duration_ms) // 1000)::BIGINT AS sec_listened, count(*) AS plays,
       count(*) FILTER (month <> month(played_at AT TIME ZONE 'UTC')) AS shifted_plays
FROM ({credited_plays_sql(zone=LOCAL_ZONE)})
GROUP BY ALL
"""
