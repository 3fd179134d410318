"""End-to-end loads from raw input into the four target tables."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playlog.analytics.credits import count_plays
from playlog.functions.times import local_date
from playlog.operators.joins import salted_join, skew_join, union_all
from playlog.plans.backfill import backfill
from playlog.plans.catalog import refresh_catalog
from playlog.plans.catch_up import catch_up
from playlog.plans.ingest import ingest, load_handoff
from playlog.plans.load import MERGE_ORDER
from playlog.plans.merging import Merge
from playlog.plans.quarantine import summarize_quarantine
from playlog.queries import merges, preparation
from playlog.queries.extraction import (
    HISTORY_PLAYS_SQL,
    NEW_PLAYS_SQL,
    PAGE_REJECTS_SQL,
    TRACK_ENTRIES_SQL,
)
from playlog.queries.trial import RUN_TIME, RUN_TIME_SQL, create_temp_store
from playlog.schemas import PLAY_PAGES, PLAYED, PLAYED_RAW, TRACK
from playlog.sources.inputs import get_input_path, read_input
from playlog.sources.landing import CONSUMED_PAGES
from playlog.sources.lookups import IndexedLookup, RecordedLookup


def _load_sql(tracks: str, plays: str, order_by: str, links: str) -> str:
    """Build a load's CTEs: ``merged_<table>`` (merge rows) and ``final_<table>`` (full table)."""
    return f"""
    staged_links AS MATERIALIZED ({links}),
    answers AS MATERIALIZED ({preparation.artist_responses_sql("FROM staged_links")}),
    final_track AS ({merges.upsert_sql(TRACK, tracks)}),
    final_artist AS ({merges.merged_artists_sql("FROM answers")}),
    merged_plays AS ({merges.merged_plays_sql(plays, order_by)}),
    merged_links AS ({merges.merged_links_sql("FROM staged_links", "FROM answers")}),
    final_played AS (
        SELECT *, 'unchanged' AS action FROM played
        UNION ALL FROM merged_plays WHERE action = 'inserted'),
    final_track_artist AS (
        SELECT *, 'unchanged' AS action FROM track_artist
        UNION ALL FROM merged_links WHERE action = 'inserted'),
    final_rows(table_name, row_key, action, detail) AS (
        SELECT 'track', id, action, popularity::TEXT FROM final_track
        UNION ALL SELECT 'artist', id, action, followers::TEXT FROM final_artist
        UNION ALL SELECT 'played', listener_id || ':' || unix_timestamp, action, track_id
                  FROM final_played
        UNION ALL SELECT 'track_artist', track_id || ':' || artist_id, action, artist_position::TEXT
                  FROM final_track_artist)"""


HANDOFF_LOAD_SQL = _load_sql(
    preparation.CLEAN_TRACKS_SQL,
    preparation.CLEAN_PLAYS_SQL,
    "row_id",
    preparation.LINKS_SQL,
)

SCHEDULED_LOAD_SQL = f"""
played_raw AS MATERIALIZED (
    SELECT * REPLACE (to_json(album_images)::TEXT AS album_images),
           row_number() OVER (ORDER BY page_id, item_index) AS row_id
    FROM ({NEW_PLAYS_SQL})),
{HANDOFF_LOAD_SQL}
"""


def ingest_recent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load and return the inserted and updated rows."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    return ingest(spark, data_dir, store.folder, RUN_TIME).changes()


INGEST_CHANGES_SQL = (
    f"WITH {SCHEDULED_LOAD_SQL} FROM final_rows WHERE action <> 'unchanged'"
)


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load on an empty store and return plays with track and artist details."""
    store = create_temp_store(spark, data_dir)
    ingest(spark, data_dir, store.folder, RUN_TIME)
    tracks, played, artists, links = map(store.read, MERGE_ORDER)
    track_credits = links.groupBy("track_id").agg(
        expr("min(if(artist_position = 0, artist_id, null)) as lead_artist_id"),
        expr("count(*) as artist_count"),
    )
    artist_names = artists.selectExpr(
        "id as lead_artist_id", "name as lead_artist_name"
    )
    track_details = tracks.selectExpr(
        "id as track_id", "name as track_name", "duration_ms"
    ).join(
        skew_join(track_credits, artist_names, "lead_artist_id", "left"),
        "track_id",
        "left",
    )
    return salted_join(played, track_details, "track_id", "left").selectExpr(
        *played.columns,
        "track_name",
        "duration_ms",
        "lead_artist_id",
        "lead_artist_name",
        "coalesce(artist_count, 0) as artist_count",
    )


FIRST_LOAD_SQL = f"""
WITH {", ".join(f"{t.name} AS (FROM main.{t.name} WHERE false)" for t in MERGE_ORDER)},
{SCHEDULED_LOAD_SQL}
SELECT p.listener_id, p.unix_timestamp, p.played_at, p.track_id, t.name AS track_name,
       t.duration_ms, l.artist_id AS lead_artist_id, a.name AS lead_artist_name,
       (SELECT count(*) FROM final_track_artist c WHERE c.track_id = p.track_id) AS artist_count
FROM final_played p
LEFT JOIN final_track t ON t.id = p.track_id
LEFT JOIN final_track_artist l ON l.track_id = p.track_id AND l.artist_position = 0
LEFT JOIN final_artist a ON a.id = l.artist_id
"""


class _SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a load."""


def _crash_after_plays_merge(merge: Merge) -> None:
    if merge.table.spec is PLAYED:
        raise _SimulatedCrash


def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between two merges, rerun the load and return the track-artist links."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    with suppress(_SimulatedCrash):
        ingest(
            spark, data_dir, store.folder, RUN_TIME, on_merged=_crash_after_plays_merge
        )
    ingest(spark, data_dir, store.folder, RUN_TIME + timedelta(hours=1))
    tracks, played, artists, links = map(store.read, MERGE_ORDER)
    track_stats = tracks.selectExpr("id as track_id", "popularity").join(
        count_plays(played), "track_id", "full"
    )
    artist_stats = artists.selectExpr("id as artist_id", "followers", "updated")
    enriched_links = skew_join(links, track_stats, "track_id", "left")
    return skew_join(enriched_links, artist_stats, "artist_id", "left").selectExpr(
        *links.columns,
        "popularity as track_popularity",
        "followers as artist_followers",
        "updated as artist_updated",
        "coalesce(plays, 0) as plays",
    )


LINKS_AFTER_LOAD_SQL = f"""
WITH {SCHEDULED_LOAD_SQL}
SELECT l.track_id, l.artist_id, l.artist_position, t.popularity AS track_popularity,
       a.followers AS artist_followers, a.updated AS artist_updated,
       (SELECT count(*) FROM final_played p WHERE p.track_id = l.track_id) AS plays
FROM final_track_artist l
LEFT JOIN final_track t ON t.id = l.track_id
LEFT JOIN final_artist a ON a.id = l.artist_id
"""


def ingest_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads and return each run's changed rows and consumed pages.

    Pages fetched through 2024 land first, except for one day's pages, which arrive late with the
    second batch. No new pages land before the third run.
    """
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    landing_dir = f"{store.folder}/landing"
    consumed = store.table(CONSUMED_PAGES)
    pages = read_input(spark, data_dir, PLAY_PAGES)
    fetch_date = local_date("fetched_at")
    is_on_time = (fetch_date < "2025-01-01") & (fetch_date != "2024-12-30")
    lookup = IndexedLookup(data_dir, store)
    reports = []
    for hour, predicate in enumerate([is_on_time, ~is_on_time, None]):
        if predicate is not None:
            pages.filter(predicate).write.mode("append").parquet(
                get_input_path(landing_dir, PLAY_PAGES)
            )
        prev_version = consumed.versions.latest().number
        result = ingest(
            spark, landing_dir, store.folder, RUN_TIME + timedelta(hours=hour), lookup
        )
        new_pages = consumed.read_appended(
            prev_version, consumed.versions.latest().number
        ).selectExpr(
            f"'{PLAY_PAGES.name}' as table_name",
            "string(page_id) as row_key",
            "'consumed' action",
        )
        reports.append(
            union_all([result.changes(), new_pages]).selectExpr(
                f"{hour + 1} run_no", "*"
            )
        )
    return union_all(reports)


def ingest_hourly_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays inserted by one run per landed page, with their page and run cursor."""
    return catch_up(
        spark,
        data_dir,
        create_temp_store(spark, data_dir, *MERGE_ORDER).folder,
        RUN_TIME,
    )


def _summarize_merge(run_no: int, merge: Merge) -> DataFrame:
    """Return partial report rows with a merge's insert, update and before/after row counts."""
    row_counts = [
        merge.rows_before().selectExpr("count(*) as rows_before"),
        merge.rows_after().selectExpr("count(*) as rows_after"),
    ]
    return union_all(row_counts).selectExpr(
        "*",
        f"{run_no} as run_no",
        f"'{merge.table.spec.name}' as table_name",
        f"{merge.inserted}L as inserted",
        f"{merge.updated}L as updated",
    )


def load_pending_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the handoff, rerun an hour later with none pending, and count each run's changes."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER, PLAYED_RAW)
    lookup = RecordedLookup(data_dir)
    summaries = [
        _summarize_merge(run_no, merge)
        for run_no, run_time in enumerate(
            [RUN_TIME, RUN_TIME + timedelta(hours=1)], start=1
        )
        for merge in load_handoff(spark, store.folder, run_time, lookup).merges
    ]
    agg_exprs = [
        F.max(c).alias(c) for c in ("rows_before", "inserted", "updated", "rows_after")
    ]
    return union_all(summaries).groupBy("run_no", "table_name").agg(*agg_exprs)


HANDOFF_TOTALS_SQL = f"""
WITH {HANDOFF_LOAD_SQL},
totals AS (
    SELECT table_name,
           count(action) FILTER (action <> 'inserted') AS rows_before,
           count(action) FILTER (action = 'inserted') AS inserted,
           count(action) FILTER (action = 'updated') AS updated,
           count(action) AS rows_after
    FROM (SELECT unnest(['track', 'played', 'artist', 'track_artist']) AS table_name)
    LEFT JOIN final_rows USING (table_name)
    GROUP BY ALL)
SELECT 1 AS run_no, * FROM totals
UNION ALL SELECT 2, table_name, rows_after, 0, 0, rows_after FROM totals
"""


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all exported history and return the inserted and updated rows."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    lookup = RecordedLookup(data_dir)
    return backfill(spark, data_dir, store.folder, RUN_TIME, lookup, lookup).changes()


_BACKFILLED_PLAYS_SQL = preparation.deduplicate_replays_sql(
    f"FROM ({HISTORY_PLAYS_SQL}) WHERE track_id IN (SELECT id FROM found)"
)
_BACKFILL_LOAD_SQL = _load_sql(
    "FROM found",
    _BACKFILLED_PLAYS_SQL,
    "file_id, entry_index",
    preparation.links_sql("FROM found"),
)

BACKFILL_CHANGES_SQL = f"""
WITH found AS MATERIALIZED (FROM ({preparation.HISTORY_TRACKS_SQL}) WHERE status = 'complete'),
{_BACKFILL_LOAD_SQL}
FROM final_rows WHERE action <> 'unchanged'
"""


def refresh_stored_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all stored tracks again and return the inserted and updated rows."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    lookup = RecordedLookup(data_dir)
    return refresh_catalog(spark, store.folder, RUN_TIME, lookup, lookup).changes()


CATALOG_CHANGES_SQL = f"""
WITH found AS MATERIALIZED (
    FROM ({preparation.latest_responses_sql(TRACK_ENTRIES_SQL)})
    WHERE id IN (SELECT id FROM track) AND {preparation.IS_COMPLETE_TRACK_SQL}),
{_load_sql("FROM found", "FROM played LIMIT 0", "s.track_id", preparation.links_sql("FROM found"))}
FROM final_rows WHERE action <> 'unchanged'
"""


def load_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load and count quarantined rows by kind and reason."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER)
    ingest(spark, data_dir, store.folder, RUN_TIME)
    return summarize_quarantine(store)


QUARANTINE_COUNTS_SQL = f"""
WITH {SCHEDULED_LOAD_SQL},
rejects(kind, reason) AS (
    SELECT 'play_items', reason FROM ({PAGE_REJECTS_SQL})
    UNION ALL SELECT 'artists', status FROM answers WHERE status <> 'complete'
    UNION ALL SELECT 'links', 'unknown_artist' FROM merged_links WHERE action = 'rejected'
    UNION ALL SELECT 'tracks', 'incomplete' FROM ({preparation.LATEST_TRACKS_SQL})
              WHERE {preparation.IS_COMPLETE_TRACK_SQL} IS NOT TRUE GROUP BY coalesce(id, ''))
SELECT *, count(*) AS row_count, {RUN_TIME_SQL} AS last_rejected FROM rejects GROUP BY kind, reason
"""
