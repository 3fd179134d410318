from __future__ import annotations

from shutil import copyfile
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from playlog.plans import merging
from playlog.plans.ingest import ingest
from playlog.plans.load import MERGE_ORDER
from playlog.plans.monthly import rebuild_monthly
from playlog.plans.quarantine import REJECTED_ARTIST_ENTRIES, REJECTED_FILES
from playlog.queries.streams import STREAMED_PLAY_CANDIDATES_SQL, stream_ingest_plays
from playlog.schemas import (
    ARTIST_PAGES,
    HISTORY_FILES,
    PLAY_PAGES,
    PLAYED,
    TRACK,
    TRACK_ARTIST,
)
from playlog.sources.lookups import RecordedLookup
from playlog.streaming import artists, monthly, plays, sessions, trending, uploads
from playlog.streaming.runner import read_landing, start_job
from tests.helpers import (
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
    run_sql,
    make_play_row,
    make_track_row,
    to_sorted_tuples,
    values,
    write_tables,
)

MINUTE_MS = 60_000


def test_stream_ingest_inserts_one_valid_play_per_listener_and_timestamp(
    spark, data_dir
):
    inserted_rows = to_sorted_tuples(stream_ingest_plays(spark, data_dir))
    candidate_rows = to_sorted_tuples(run_sql(data_dir, STREAMED_PLAY_CANDIDATES_SQL))
    assert set(inserted_rows) <= set(candidate_rows)
    assert [play[:2] for play in inserted_rows] == sorted(
        {play[:2] for play in candidate_rows}
    )


def test_load_pages_is_idempotent_and_accepts_late_plays(spark, store, tmp_path):
    artist_pages = [make_lookup_page(1, "artists", [make_artist_json("a1")])]
    lookup = RecordedLookup(
        write_tables(tmp_path / "landing", artist_pages=artist_pages)
    )
    overwrite_table(store, PLAYED, [make_play_row(1, 900, "t0")])
    batch_df = make_df(
        spark,
        PLAY_PAGES,
        [make_play_page(1, 1, [(5, "t1")]), make_play_page(2, 1, [(6, "t1")])],
    )
    with patch("playlog.scratch.shared_folder", return_value=str(tmp_path / "shared")):
        plays.load_pages(store, batch_df, lookup, MONDAY)
    assert not list((tmp_path / "shared").iterdir())
    assert [store.read(spec).count() for spec in MERGE_ORDER] == [1, 3, 1, 1]
    assert plays.load_pages(store, batch_df, lookup, TUESDAY).changes().isEmpty()


def test_restart_after_batch_write_does_not_double_count_plays(spark, store, tmp_path):
    overwrite_table(store, TRACK, [make_track_row("t1", duration_ms=1999)])
    overwrite_table(store, TRACK_ARTIST, [("t1", "a1", 0)])
    plays_dir = tmp_path / "landing" / "played.parquet"
    plays_dir.mkdir(parents=True)
    for millis in range(3):
        source_dir = write_tables(
            tmp_path / "made", played=[make_play_row(1, millis, "t1")]
        )
        copyfile(f"{source_dir}/played.parquet", plays_dir / f"{millis}.parquet")
    stream_df = read_landing(spark, str(plays_dir.parent), PLAYED, files_per_batch=1)

    def write_batch_then_fail(batch_df, batch_id):
        monthly.add_plays(store, batch_df, batch_id)
        if batch_id == 1:
            raise ConnectionError

    with pytest.raises(StreamingQueryException):
        start_job(stream_df, store, "monthly", write_batch_then_fail).awaitTermination()
    assert to_sorted_tuples(
        monthly.get_live_totals(store), "plays", "sec_listened"
    ) == [(2, 3)]
    monthly.start(stream_df, store).awaitTermination()
    assert to_sorted_tuples(
        monthly.get_live_totals(store), "plays", "sec_listened"
    ) == [(3, 5)]


def test_late_play_merges_two_sessions_across_month_boundary(spark, store):
    def process_batch(batch_id, *minutes):
        batch_df = make_df(
            spark,
            PLAYED,
            [make_play_row(1, minute * MINUTE_MS, "t") for minute in minutes],
        )
        sessions.add_plays(store, batch_df, batch_id)
        return to_sorted_tuples(
            store.read(sessions.LIVE_SESSIONS), "start_ms", "end_ms", "plays"
        )

    assert process_batch(0, -20, 40, 50) == [
        (-20 * MINUTE_MS, -20 * MINUTE_MS, 1),
        (40 * MINUTE_MS, 50 * MINUTE_MS, 2),
    ]
    assert process_batch(1, 10) == [(-20 * MINUTE_MS, 50 * MINUTE_MS, 4)]
    assert process_batch(1, 10) == [(-20 * MINUTE_MS, 50 * MINUTE_MS, 4)]
    assert process_batch(2, -19, 45) == [(-20 * MINUTE_MS, 50 * MINUTE_MS, 6)]


def test_streaming_from_store_matches_full_rebuild_after_each_load(
    spark, store, tmp_path
):
    def load_and_verify(page):
        write_landing_file(tmp_path, PLAY_PAGES, [page])
        ingest(spark, str(tmp_path), store.folder, MONDAY)
        for job in (monthly, sessions):
            job.follow(store).awaitTermination()
        live_df = monthly.get_live_totals(store)
        assert_same_rows(
            live_df,
            rebuild_monthly(spark, store.folder, MONDAY).select(live_df.columns),
        )
        return to_sorted_tuples(store.read(sessions.LIVE_SESSIONS))

    write_landing_file(
        tmp_path,
        ARTIST_PAGES,
        [make_lookup_page(1, "artists", [make_artist_json("a1")])],
    )
    assert load_and_verify(make_play_page(1, 1, [(0, "t1"), (MINUTE_MS, "t2")])) == [
        (1, 0, MINUTE_MS, 2)
    ]
    store.table(PLAYED).compact()
    assert load_and_verify(make_play_page(2, 1, [(2 * MINUTE_MS, "t1")])) == [
        (1, 0, 2 * MINUTE_MS, 3)
    ]
    assert len(store.table(monthly.LIVE_MONTHLY).paths()) == 2
    overwrite_table(store, PLAYED, [])
    assert load_and_verify(make_play_page(3, 2, [(5, "t1")])) == [(2, 5, 5, 1)]


@pytest.mark.parametrize(
    "job, spec", [(monthly, monthly.LIVE_MONTHLY), (sessions, sessions.LIVE_SESSIONS)]
)
def test_single_play_batch_appends_one_row_until_compaction(
    spark, store, monkeypatch, job, spec
):
    monkeypatch.setattr("playlog.sources.store.WRITES_PER_COMPACTION", 3)
    overwrite_table(store, TRACK, [make_track_row("t1")])
    overwrite_table(store, TRACK_ARTIST, [("t1", "a1", 0)])
    table = store.table(spec)
    job.add_plays(
        store, make_df(spark, PLAYED, [make_play_row(n, 0, "t1") for n in range(9)]), 0
    )
    job.add_plays(store, make_df(spark, PLAYED, [make_play_row(1, 5, "t1")]), 1)
    assert [spark.read.parquet(path).count() for path in table.paths()] == [9, 1]
    job.add_plays(store, make_df(spark, PLAYED, [make_play_row(1, 6, "t1")]), 2)
    assert len(table.paths()) == 1 and values(table.read(), "plays") == [1] * 8 + [3]


def test_artist_upsert_ignores_stale_and_incomplete_responses(spark, store):
    pages = [
        make_lookup_page(
            1, "artists", [make_artist_json("a1", name="newest", genres=None)], TUESDAY
        ),
        make_lookup_page(2, "artists", [make_artist_json("a1", name="older")], MONDAY),
        make_lookup_page(3, "artists", [make_artist_json("a1", name="")], TUESDAY),
    ]
    for page in pages:
        artists.upsert_artist_responses(
            store, make_df(spark, ARTIST_PAGES, [page]), TUESDAY
        )
    current_df = artists.get_current_artists(store)
    assert to_sorted_tuples(current_df, "name", "genres", "as_of") == [
        ("newest", None, TUESDAY)
    ]
    assert values(store.read(REJECTED_ARTIST_ENTRIES), "page_id") == [3]


def test_reuploaded_plays_are_deduplicated(spark, store):
    file_name = "Streaming_History_Audio_0.json"
    bodies = [
        make_history_body([(1000, "t1")] * 2),
        "[",
        make_history_body([(1000, "t1"), (0, "t1")]),
    ]
    for file_id, body in enumerate(bodies):
        uploads.import_files(
            store,
            make_df(spark, HISTORY_FILES, [(file_id, 1, file_name, body)]),
            MONDAY,
        )
    assert values(store.read(uploads.UPLOADED_PLAYS), "unix_timestamp") == [0, 1000]
    assert values(store.read(REJECTED_FILES), "file_id") == [1]


def test_trending_counts_recover_from_failure_between_writes(spark, store, monkeypatch):
    def fail_publish(merge):
        raise ConnectionError

    batch_df = make_df(spark, PLAY_PAGES, [make_play_page(1, 1, [(0, "t1")])])
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(merging.Merge, "publish", fail_publish)
        trending.count_pages(store, batch_df, 0)
    trending.count_pages(store, batch_df, 0)
    overlapping_df = make_df(
        spark, PLAY_PAGES, [make_play_page(2, 1, [(0, "t1"), (1, "t1")])]
    )
    trending.count_pages(store, overlapping_df, 1)
    assert values(trending.build_trending_chart(store), "plays") == [2, 2, 2, 2]
