"""End-to-end tests of every query against its reference SQL, if any, and on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from playlog.queries import (
    discovery,
    extraction,
    loads,
    merges,
    monthly,
    preparation,
    quality,
    reports,
    retention,
    streams,
)
from playlog.queries.registry import QUERIES
from tests.helpers import assert_same_rows, run_sql, write_tables

SQL_BY_QUERY = {
    loads.ingest_recent_plays: loads.INGEST_CHANGES_SQL,
    loads.ingest_first_load: loads.FIRST_LOAD_SQL,
    loads.ingest_restart_after_stop: loads.LINKS_AFTER_LOAD_SQL,
    loads.load_pending_handoff: loads.HANDOFF_TOTALS_SQL,
    loads.backfill_history: loads.BACKFILL_CHANGES_SQL,
    loads.refresh_stored_catalog: loads.CATALOG_CHANGES_SQL,
    loads.load_quarantine_report: loads.QUARANTINE_COUNTS_SQL,
    monthly.rebuild_artist_monthly: monthly.MONTHLY_SECONDS_SQL,
    monthly.top_artist_of_month: monthly.TOP_ARTISTS_OF_MONTH_SQL,
    monthly.ingest_then_analytics: monthly.MONTHLY_AFTER_LOAD_SQL,
    monthly.refresh_artist_monthly: monthly.MONTHLY_CHANGES_SQL,
    monthly.artist_monthly_local_time: monthly.LOCAL_MONTHS_SQL,
    monthly.top_artist_every_month: monthly.TOP_ARTISTS_SQL,
    extraction.extract_recent_plays: extraction.RECENT_PLAYS_SQL,
    extraction.extract_tracks: extraction.TRACK_ENTRIES_SQL,
    extraction.extract_artists: extraction.ARTIST_ENTRIES_SQL,
    extraction.extract_audio_features: extraction.FEATURE_ENTRIES_SQL,
    extraction.read_history_plays: extraction.HISTORY_PLAYS_SQL,
    extraction.history_file_report: extraction.FILE_REPORT_SQL,
    extraction.play_page_rejects: extraction.PAGE_REJECTS_SQL,
    extraction.listener_cursors: extraction.CURSORS_SQL,
    extraction.plays_after_cursor: extraction.NEW_PLAYS_SQL,
    preparation.tracks_from_plays: preparation.LATEST_TRACKS_SQL,
    preparation.clean_tracks: preparation.CLEAN_TRACKS_SQL,
    preparation.clean_plays: preparation.CLEAN_PLAYS_SQL,
    preparation.track_artist_links: preparation.LINKS_SQL,
    preparation.enrich_artists: preparation.ARTIST_RESPONSES_SQL,
    preparation.lookup_history_tracks: preparation.HISTORY_TRACKS_SQL,
    preparation.handoff_csv_round_trip: preparation.HANDOFF_FROM_CSV_SQL,
    preparation.stage_artist_csv: preparation.TYPED_ARTIST_RECORDS_SQL,
    merges.upsert_tracks: merges.MERGED_TRACKS_SQL,
    merges.upsert_artists: merges.MERGED_ARTISTS_SQL,
    merges.insert_new_plays: merges.MERGED_PLAYS_SQL,
    merges.insert_new_links: merges.MERGED_LINKS_SQL,
    merges.load_audio_features: merges.MERGED_FEATURES_SQL,
    quality.check_foreign_keys: quality.ORPHAN_IDS_SQL,
    quality.check_primary_keys: quality.DUPLICATE_KEYS_SQL,
    quality.check_required_values: quality.MISSING_VALUES_SQL,
    quality.load_step_counts: quality.STEP_COUNTS_SQL,
    quality.lead_artist_conflicts: quality.LEAD_CONFLICTS_SQL,
    quality.reconcile_history_with_store: quality.RECONCILIATION_SQL,
    quality.credited_vs_heard_time: quality.LISTENING_TIME_SQL,
    quality.poll_health_report: quality.POLL_HEALTH_SQL,
    reports.export_play_facts: reports.PLAY_FACTS_SQL,
    reports.artist_change_history: reports.ARTIST_VERSIONS_SQL,
    reports.popularity_at_play_time: reports.PLAY_TIME_POPULARITY_SQL,
    reports.monthly_artist_chart: reports.ARTIST_CHART_SQL,
    reports.yearly_top_tracks: reports.TOP_TRACKS_SQL,
    reports.album_listening: reports.ALBUM_TOTALS_SQL,
    reports.genre_monthly_share: reports.GENRE_SHARES_SQL,
    reports.artist_role_time: reports.ROLE_TIME_SQL,
    reports.listening_sessions: reports.SESSIONS_SQL,
    reports.listening_streaks: reports.STREAKS_SQL,
    reports.listening_clock: reports.LISTENING_CLOCK_SQL,
    reports.artist_discovery: reports.DISCOVERIES_SQL,
    reports.monthly_audio_profile: reports.MONTHLY_SOUND_SQL,
    reports.track_transitions: reports.NEXT_TRACKS_SQL,
    retention.purge_inactive_listeners: retention.PURGED_ROWS_SQL,
    streams.stream_upsert_artists: streams.CURRENT_ARTISTS_SQL,
    streams.stream_history_uploads: streams.UPLOADED_PLAYS_SQL,
    streams.stream_artist_monthly: streams.LIVE_MONTHLY_SQL,
    streams.stream_listening_sessions: streams.LIVE_SESSIONS_SQL,
    streams.stream_trending_tracks: streams.TRENDING_CHART_SQL,
    discovery.similar_artists: discovery.SIMILAR_ARTISTS_SQL,
    discovery.similar_listeners: discovery.SIMILAR_LISTENERS_SQL,
    discovery.frequent_artist_sets: discovery.ARTIST_SETS_SQL,
    discovery.artist_collaboration_groups: discovery.COLLABORATION_GROUPS_SQL,
}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected cases concurrently, since one small Spark job leaves most cores idle."""

    def run_query(query, dataset):
        return query(spark, folders[dataset]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, folders, query, tables):
    actual = results[query, tables].result()
    expected = run_sql(folders[tables], SQL_BY_QUERY[query])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert actual.num_rows or tables != "sample"


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize(
    "query", [query for query in QUERIES.values() if query not in SQL_BY_QUERY]
)
def test_query_without_reference_sql_is_empty_only_for_empty_input(
    results, query, tables
):
    assert (results[query, tables].result().num_rows == 0) == (tables == "empty")
