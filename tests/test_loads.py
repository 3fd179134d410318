from __future__ import annotations

import json
import os
from pathlib import Path

import pytest

from playlog.plans import quarantine
from playlog.plans.audio_features import UNANSWERED_TRACKS, load_features
from playlog.plans.backfill import backfill
from playlog.plans.cursors import current_cursors
from playlog.plans.ingest import (
    ingest,
    ingest_and_rebuild,
    load_handoff,
    receive_handoff,
)
from playlog.plans.load import MERGE_ORDER
from playlog.plans.monthly import ARTIST_MONTHLY
from playlog.plans.poll import poll
from playlog.queries.loads import SCHEDULED_LOAD_SQL, ingest_new_pages
from playlog.schemas import (
    ARTIST,
    ARTIST_PAGES,
    AUDIO_FEATURES,
    NEW_PLAYS,
    PLAY_PAGES,
    PLAYED,
    PLAYED_RAW,
    STORED_TABLES,
    TRACK,
    TRACK_ARTIST,
)
from playlog.sources.inputs import shallow_clone_tables, read_input
from playlog.sources.landing import CONSUMED_PAGES
from playlog.sources.lookups import RecordedLookup
from playlog.sources.store import Store
from tests.helpers import (
    EPOCH,
    MONDAY,
    TUESDAY,
    make_artist_json,
    assert_same_rows,
    overwrite_table,
    make_df,
    make_history_body,
    write_landing_file,
    make_lookup_page,
    make_play_page,
    raw_play,
    run_sql,
    make_artist_row,
    make_play_row,
    make_track_row,
    make_track_json,
    to_sorted_tuples,
    values,
    write_tables,
)
from tests.traffic import traffic

AUDIO_HISTORY_FILE = "Streaming_History_Audio_0.json"

EXPECTED_CHANGES = [
    ("artist", "a1", "updated", "2000"),
    ("artist", "a2", "inserted", "1000"),
    ("played", "1:200000", "inserted", "t1"),
    ("played", "1:400000", "inserted", "t2"),
    ("track", "t1", "updated", "51"),
    ("track", "t2", "inserted", "50"),
    ("track_artist", "t2:a2", "inserted", "0"),
]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> str:
    """Write seed tables with one play, plus pages covering inserts, updates and rejects."""
    updated_track = make_track_json("t1", popularity=51)
    new_track = make_track_json("t2", ["a2", "nameless", "unknown"])
    untitled_track = make_track_json("t3", name="")
    plays = [
        (500_000, untitled_track),
        (410_000, new_track),
        (400_000, new_track),
        (200_000, updated_track),
    ]
    artists = [
        make_artist_json("a1", followers={"total": 2000}),
        make_artist_json("a2"),
        make_artist_json("nameless", name=None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("landing"),
        played=[make_play_row(1, 100_000, "t1")],
        track=[make_track_row("t1")],
        artist=[make_artist_row("a1")],
        track_artist=[("t1", "a1", 0)],
        play_pages=[
            make_play_page(1, 1, [*plays, (50, "late")]),
            (2, 1, MONDAY, "<html>"),
        ],
        artist_pages=[make_lookup_page(1, "artists", artists)],
        track_pages=[make_lookup_page(1, "tracks", [new_track])],
        history_files=[
            (
                1,
                1,
                AUDIO_HISTORY_FILE,
                make_history_body(
                    [(1000, "t2"), (90_000, "t2"), (5000, "gone"), (6000, "")]
                ),
            ),
            (2, 1, AUDIO_HISTORY_FILE, make_history_body([(90_000, "t2")])),
            (3, 1, AUDIO_HISTORY_FILE, "[{"),
        ],
    )


def make_seeded_store(spark, landing, store_dir) -> Store:
    store = Store(spark, str(store_dir))
    shallow_clone_tables(store, landing)
    return store


def versions(store) -> list:
    return [store.table(spec).versions.latest() for spec in STORED_TABLES]


@pytest.fixture(scope="module")
def unbroken(spark, landing, tmp_path_factory):
    store = make_seeded_store(spark, landing, tmp_path_factory.mktemp("unbroken"))
    return ingest(spark, landing, store.folder, MONDAY)


def test_ingest_merges_all_four_tables_and_clears_handoff(unbroken):
    assert to_sorted_tuples(unbroken.changes()) == EXPECTED_CHANGES
    assert [merge.table.spec for merge in unbroken.merges] == [
        TRACK,
        PLAYED,
        ARTIST,
        TRACK_ARTIST,
    ]
    assert unbroken.store.table(NEW_PLAYS).is_empty()
    assert not [
        folder for folder in unbroken.store.unused_folders() if "handoff" in folder
    ]


def test_ingest_reports_row_counts_per_step(unbroken):
    expected = {
        "plays_landed": 5,
        "plays_after_cursor": 4,
        "tracks_removed": 1,
        "plays_without_track": 1,
        "replays_removed": 1,
        "staged_played": 2,
        "artists_requested": 4,
        "quarantined_links": 2,
        "updated_track": 1,
    }
    assert {name: unbroken.counts[name] for name in expected} == expected


def test_ingest_quarantines_invalid_records(unbroken):
    read = unbroken.store.read
    assert values(read(quarantine.REJECTED_ITEMS), "reason") == [
        "bad_body",
        "incomplete_track",
    ]
    assert values(read(quarantine.REJECTED_TRACKS), "id") == ["t3"]
    assert values(read(quarantine.REJECTED_LINKS), "artist_id") == [
        "nameless",
        "unknown",
    ]
    assert to_sorted_tuples(read(quarantine.REJECTED_ARTISTS), "id", "reason") == [
        ("nameless", "incomplete"),
        ("unknown", "missing"),
    ]


def test_ingest_without_new_plays_leaves_store_unchanged(spark, store, tmp_path):
    landing = write_tables(
        tmp_path / "landing",
        play_pages=[make_play_page(1, 1, [(5, "t1")]), (2, 1, MONDAY, None)],
    )
    ingest(spark, landing, store.folder, MONDAY)
    versions_before = versions(store)
    assert ingest(spark, landing, store.folder, TUESDAY).changes().isEmpty()
    assert versions(store) == versions_before
    assert values(store.read(quarantine.REJECTED_ITEMS), "rejected_at") == [MONDAY]


def corrupt_file(file: Path) -> None:
    """Deliberately corrupt a test file so reads fail, preserving its size and timestamps."""
    original_stat = file.stat()
    file.write_bytes(b"x" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_ingest_reads_late_and_duplicate_pages_exactly_once(spark, store, tmp_path):
    def run_ingest():
        return to_sorted_tuples(
            ingest(spark, str(tmp_path), store.folder, MONDAY).changes()
        )

    page_with_replay = make_play_page(1, 1, [(110_000, "t1"), (100_000, "t1")])
    artist_page = make_lookup_page(
        1, "artists", [make_artist_json("a1"), make_artist_json("a2")], TUESDAY
    )
    files = [
        write_landing_file(tmp_path, PLAY_PAGES, [page_with_replay]),
        write_landing_file(tmp_path, ARTIST_PAGES, [artist_page]),
    ]
    assert ("played", "1:100000", "inserted", "t1") in run_ingest()
    versions_before = versions(store)
    for file in files:
        corrupt_file(file)
    assert run_ingest() == [] and versions(store) == versions_before

    late_page = make_play_page(
        0, 2, [(5, make_track_json("t1", ["a1", "a2"]))], fetched_at=EPOCH
    )
    newer_artist_page = make_lookup_page(
        2, "artists", [make_artist_json("a1", followers={"total": 7})], TUESDAY
    )
    older_artist_page = make_lookup_page(
        3, "artists", [make_artist_json("a2", followers={"total": 8})], MONDAY
    )
    write_landing_file(tmp_path, PLAY_PAGES, [page_with_replay, late_page])
    write_landing_file(tmp_path, ARTIST_PAGES, [newer_artist_page, older_artist_page])
    assert run_ingest() == [
        ("artist", "a1", "updated", "7"),
        ("artist", "a2", "inserted", "1000"),
        ("played", "2:5", "inserted", "t1"),
        ("track_artist", "t1:a2", "inserted", "1"),
    ]
    assert values(store.read(CONSUMED_PAGES), "page_id") == [0, 1]


def test_incremental_runs_match_batch_loads_of_new_pages(spark, sample_dir):
    actual = ingest_new_pages(spark, sample_dir).toArrow()
    fetch_date = "(fetched_at AT TIME ZONE 'UTC')::DATE"
    on_time_filter = (
        f"({fetch_date} < DATE '2025-01-01' AND {fetch_date} <> DATE '2024-12-30')"
    )

    def build_load_sql(page_filter: str, result_sql: str) -> str:
        pages_cte = f"play_pages AS (FROM main.play_pages WHERE {page_filter})"
        return f"WITH {pages_cte}, {SCHEDULED_LOAD_SQL} {result_sql}"

    report_sql = """FROM final_rows WHERE action <> 'unchanged'
                UNION SELECT 'play_pages', page_id::TEXT, 'consumed', NULL FROM play_pages"""
    merged_ctes = ", ".join(
        f"{spec.name} AS (SELECT {', '.join(spec.columns)} FROM final_{spec.name})"
        for spec in MERGE_ORDER
    )
    second_run_sql = f"FROM (WITH {merged_ctes} FROM ({build_load_sql(f'NOT {on_time_filter}', report_sql)}))"
    assert to_sorted_tuples(actual) == [
        (run_no, *row)
        for run_no, result_sql in enumerate([report_sql, second_run_sql], start=1)
        for row in to_sorted_tuples(
            run_sql(sample_dir, build_load_sql(on_time_filter, result_sql))
        )
    ]


@pytest.mark.parametrize(
    "last_merged", [TRACK, PLAYED, TRACK_ARTIST], ids=lambda spec: spec.name
)
def test_interrupted_ingest_resumes_from_staging(
    spark, landing, unbroken, tmp_path, last_merged
):
    def fail_after_merge(merge):
        if merge.table.spec is last_merged:
            raise ConnectionError

    store = make_seeded_store(spark, landing, tmp_path)
    with pytest.raises(ConnectionError):
        ingest(spark, landing, store.folder, MONDAY, on_merged=fail_after_merge)
    assert (
        not store.table(NEW_PLAYS).is_empty() and store.table(CONSUMED_PAGES).is_empty()
    )
    assert store.read(ARTIST).count() == (2 if last_merged is TRACK_ARTIST else 1)

    assert ingest(spark, str(tmp_path / "no pages"), store.folder, TUESDAY).resumed
    assert store.table(NEW_PLAYS).is_empty()
    assert values(store.read(CONSUMED_PAGES), "page_id") == [1, 2]
    for spec in MERGE_ORDER:
        assert_same_rows(store.read(spec), unbroken.store.read(spec))


class UnreachableLookup:
    def answer(self, calls, subject, keep):
        raise ConnectionError


def test_ingest_resumes_from_handoff_after_staging_failure(spark, landing, tmp_path):
    store = make_seeded_store(spark, landing, tmp_path)
    versions_before = versions(store)
    with pytest.raises(ConnectionError):
        ingest_and_rebuild(
            spark, landing, store.folder, MONDAY, artist_lookup=UnreachableLookup()
        )
    assert not load_handoff(spark, store.folder, MONDAY, UnreachableLookup()).merges
    assert versions(store) == versions_before
    assert not store.table(ARTIST_MONTHLY).exists()
    retry_result = ingest(
        spark, str(tmp_path / "no pages"), store.folder, MONDAY, RecordedLookup(landing)
    )
    assert (
        retry_result.resumed
        and to_sorted_tuples(retry_result.changes()) == EXPECTED_CHANGES
    )


def test_new_lead_artist_is_added_alongside_existing_lead(spark, landing, tmp_path):
    store = make_seeded_store(spark, landing, tmp_path)
    plays_df = make_df(
        spark, PLAYED_RAW, [raw_play(1, 1, 7, "t1", artist_ids=["a2", "a1"])]
    )
    receive_handoff(store, plays_df)
    with pytest.raises(FileExistsError):
        receive_handoff(store, plays_df)
    load_handoff(spark, store.folder, MONDAY, RecordedLookup(landing))
    assert to_sorted_tuples(store.read(TRACK_ARTIST)) == [
        ("t1", "a1", 0),
        ("t1", "a2", 0),
    ]
    assert values(store.read(PLAYED), "unix_timestamp") == [7, 100_000]
    assert store.table(PLAYED_RAW).is_empty()


def test_backfill_is_idempotent_and_quarantines_invalid_records(
    spark, landing, tmp_path
):
    store = make_seeded_store(spark, landing, tmp_path)
    lookup = RecordedLookup(landing)
    backfill(spark, landing, store.folder, MONDAY, lookup, lookup)
    assert values(store.read(PLAYED), "unix_timestamp") == [1000, 100_000]
    versions_before = versions(store)
    assert (
        backfill(spark, landing, store.folder, TUESDAY, lookup, lookup)
        .changes()
        .isEmpty()
    )
    assert versions(store) == versions_before
    assert to_sorted_tuples(
        store.read(quarantine.REJECTED_FILES), "file_id", "body"
    ) == [(3, "[{")]
    assert to_sorted_tuples(
        store.read(quarantine.REJECTED_ENTRIES), "entry_index", "reason"
    ) == [
        (2, "unknown_track"),
        (3, "bad_uri"),
    ]
    assert to_sorted_tuples(store.read(quarantine.REJECTED_TRACKS), "id", "reason") == [
        ("gone", "missing")
    ]


def backfill_files(store, tmp_path, files):
    """Backfill history files using a lookup that resolves only track ``t1``."""
    landing = write_tables(
        tmp_path / "landing",
        history_files=files,
        track_pages=[make_lookup_page(1, "tracks", [make_track_json("t1")])],
        artist_pages=[make_lookup_page(1, "artists", [make_artist_json("a1")])],
    )
    lookup = RecordedLookup(landing)
    return backfill(store.spark, landing, store.folder, MONDAY, lookup, lookup)


def test_backfill_quarantine_avoids_redundant_scans(spark, store, tmp_path):
    entry_count = 3000
    unknown_plays = [(minute * 60_000, "gone") for minute in range(entry_count)]
    # Add a valid play and two synthetic bad records so Parquet data skipping cannot hide a scan.
    files = [
        (
            1,
            1,
            AUDIO_HISTORY_FILE,
            make_history_body([*unknown_plays, (1, "t1"), (2, "")]),
        ),
        (2, 1, AUDIO_HISTORY_FILE, "[{"),
    ]
    with traffic(spark, tmp_path / "log") as io_metrics:
        result = backfill_files(store, tmp_path, files)
    assert result.counts["quarantined_history_entries"] == entry_count + 1
    # One scan each for rejects, IDs, hot tracks, matching, replays, staging and unknown tracks.
    assert io_metrics["read_rows"] < 7.5 * entry_count


def test_backfill_quarantines_invalid_entries_once_with_raw_values(store, tmp_path):
    # These malformed entries and files are synthetic test data.
    noon = "2024-05-15 12:00:00+02:00"
    entries = [
        {"ts": noon, "track_uri": "music:track:t1"},
        {"ts": noon, "track_uri": "music:track:gone"},
        {"ts": noon, "track_uri": "music:track:gone"},
        {"ts": None, "track_uri": "music:track:t1"},
        {"ts": noon, "track_uri": "music:track:"},
        {"ts": noon, "track_uri": None},
        None,
    ]
    edge_case_files = [
        (2, 1, AUDIO_HISTORY_FILE, None),
        (3, 1, AUDIO_HISTORY_FILE, "[]"),
        (4, 1, None, "[]"),
    ]
    duplicate_file = (1, 1, AUDIO_HISTORY_FILE, json.dumps(entries))
    valid_file = (5, 1, AUDIO_HISTORY_FILE, make_history_body([(7, "t1")]))
    backfill_files(
        store, tmp_path, [duplicate_file, duplicate_file, valid_file, *edge_case_files]
    )
    assert to_sorted_tuples(store.read(PLAYED)) == [make_play_row(1, 7, "t1")]
    assert to_sorted_tuples(store.read(quarantine.REJECTED_FILES)) == [
        (*edge_case_files[0], "unreadable", MONDAY)
    ]
    assert to_sorted_tuples(store.read(quarantine.REJECTED_ENTRIES)) == [
        (1, 1, 1, noon, "music:track:gone", "unknown_track", MONDAY),
        (1, 2, 1, noon, "music:track:gone", "unknown_track", MONDAY),
        (1, 3, 1, None, "music:track:t1", "bad_time", MONDAY),
        (1, 4, 1, noon, "music:track:", "bad_uri", MONDAY),
    ]


def test_tracks_without_audio_features_are_reported(spark, store, tmp_path):
    feature_entries = [
        {"id": "t1", "tempo": 99},
        None,
        {"id": "not stored", "tempo": 1},
    ]
    landing = write_tables(
        tmp_path / "landing", feature_pages=[make_lookup_page(1, None, feature_entries)]
    )
    overwrite_table(store, TRACK, [make_track_row("t1"), make_track_row("t2")])
    for run_time in (MONDAY, TUESDAY):
        load_features(spark, store.folder, run_time, RecordedLookup(landing))
    features_df = store.read(AUDIO_FEATURES)
    assert to_sorted_tuples(features_df, "track_id", "tempo", "created", "updated") == [
        ("t1", 99, MONDAY, None)
    ]
    assert values(store.read(UNANSWERED_TRACKS), "track_id") == ["t2"]


def test_poll_requests_plays_after_each_cursor_and_lands_all_responses(
    spark, store, tmp_path
):
    def fetch(request):
        if request["listener_id"] == 2:
            return None
        return json.dumps([request["after"], request["limit"], request.get("region")])

    landing = str(tmp_path / "landing")
    overwrite_table(
        store,
        PLAYED,
        [make_play_row(1, 5, "t"), make_play_row(1, 9, "t"), make_play_row(2, 7, "t")],
    )
    poll(spark, landing, store.folder, fetch)
    new_account_df = make_df(spark, "listener_id bigint, region string", [(3, "north")])
    poll(spark, landing, store.folder, fetch, accounts=new_account_df)
    landed_df = read_input(spark, landing, PLAY_PAGES)
    assert values(landed_df, "page_id") == [1, 2, 3]
    assert to_sorted_tuples(landed_df, "listener_id", "body") == [
        (1, "[9, 50, null]"),
        (2, None),
        (3, '[null, 50, "north"]'),
    ]


def test_saved_cursors_reflect_appends_and_overwrites(spark, store):
    overwrite_table(
        store, PLAYED, [make_play_row(1, 50, "t"), make_play_row(2, 70, "t")]
    )
    assert to_sorted_tuples(current_cursors(store)) == [(1, 50), (2, 70)]
    appended_df = make_df(
        spark, PLAYED, [make_play_row(1, 5, "t"), make_play_row(2, 90, "t")]
    )
    store.table(PLAYED).replace(appended_df, only=[])
    assert to_sorted_tuples(current_cursors(store)) == [(1, 50), (2, 90)]
    overwrite_table(store, PLAYED, [make_play_row(1, 5, "t")])
    assert to_sorted_tuples(current_cursors(store)) == [(1, 5)]


def test_ingest_with_saved_cursors_does_not_scan_stored_plays(spark, tmp_path):
    pages = [make_play_page(1, 1, [(9, "t1"), (5, "t0")])]
    landing = write_tables(
        tmp_path, played=[make_play_row(1, 5, "t0")], play_pages=pages
    )
    store = make_seeded_store(spark, landing, tmp_path / "store")
    current_cursors(store)
    # Deliberately corrupt the file so any read of the stored plays fails the test.
    (tmp_path / "played.parquet").write_text("not Parquet")
    assert ingest(spark, landing, store.folder, MONDAY).counts["inserted_played"] == 1
