from __future__ import annotations

from shutil import rmtree

import pytest

from playlog.functions.times import utc_now
from playlog.plans.merging import stage_and_merge
from playlog.plans.monthly import (
    ARTIST_MONTHLY,
    UNKNOWN_ARTISTS,
    rebuild_monthly,
    refresh_monthly,
    get_top_artist,
)
from playlog.plans.publish import publish_play_facts
from playlog.schemas import ARTIST, PLAYED, TRACK, TRACK_ARTIST
from tests.helpers import (
    MONDAY,
    TUESDAY,
    overwrite_table,
    make_df,
    make_images,
    iso_to_millis,
    make_artist_row,
    make_play_row,
    make_track_row,
    to_sorted_tuples,
    values,
)
from tests.traffic import traffic

JANUARY_MS = iso_to_millis("2024-01-31T23:30:00Z")
MARCH_MS = iso_to_millis("2024-03-15T12:00:00Z")
MAY_MS = iso_to_millis("2024-05-15T12:00:00Z")

LISTENING_TIME_COLUMNS = ("month_played", "artist_id", "sec_listened")


@pytest.fixture
def small_store(store):
    overwrite_table(
        store,
        TRACK,
        [make_track_row("t1", duration_ms=1999), make_track_row("t2", duration_ms=100)],
    )
    overwrite_table(store, ARTIST, [make_artist_row("a1")])
    overwrite_table(
        store, TRACK_ARTIST, [("t1", "a1", 0), ("t1", "guest", 1), ("t2", "a2", 0)]
    )
    plays = [
        (JANUARY_MS, "t1"),
        (JANUARY_MS + 1, "t1"),
        (MARCH_MS, "t2"),
        (MAY_MS, "t2"),
    ]
    overwrite_table(
        store,
        PLAYED,
        [(1, 0, None, "t1"), *[make_play_row(1, *play) for play in plays]],
    )
    return store


def test_rebuild_credits_only_lead_artists_and_truncates_seconds_after_summing(
    spark, small_store
):
    monthly_df = rebuild_monthly(spark, small_store.folder, MONDAY)
    assert to_sorted_tuples(monthly_df, *LISTENING_TIME_COLUMNS) == [
        (1, "a1", 3),
        (3, "a2", 0),
        (5, "a2", 0),
    ]
    assert set(to_sorted_tuples(monthly_df, "created", "updated")) == {(MONDAY, MONDAY)}
    assert to_sorted_tuples(small_store.read(UNKNOWN_ARTISTS)) == [("a2", 2)]


def test_rebuild_in_different_time_zone_overwrites_previous_result(spark, small_store):
    rebuild_monthly(spark, small_store.folder, MONDAY)
    rebuild_monthly(spark, small_store.folder, TUESDAY, "Europe/Berlin")
    assert values(small_store.read(ARTIST_MONTHLY), "month_played") == [2, 3, 5]
    assert refresh_monthly(spark, small_store.folder, TUESDAY).isEmpty()


@pytest.mark.parametrize("upkeep", ["none", "compacted", "expired"])
def test_refresh_applies_late_plays_duration_updates_and_new_lead_artists(
    spark, small_store, upkeep
):
    table = small_store.table(ARTIST_MONTHLY)
    rebuild_monthly(spark, small_store.folder, MONDAY)
    initial_version = table.versions.latest()
    rows_by_table = {
        PLAYED: [
            make_play_row(1, MARCH_MS + 1, "t2"),
            make_play_row(1, JANUARY_MS + 2, "t1"),
        ],
        TRACK: [make_track_row("t1", duration_ms=2500)],
        TRACK_ARTIST: [("t1", "a3", 0)],
    }
    for spec, rows in rows_by_table.items():
        stage_and_merge(small_store, spec, make_df(spark, spec, rows), TUESDAY)
    if upkeep != "none":
        small_store.table(PLAYED).compact()
    if upkeep == "expired":
        for folder in small_store.unused_folders():
            rmtree(folder.removeprefix("file:"))

    changes_df = refresh_monthly(spark, small_store.folder, TUESDAY)

    assert to_sorted_tuples(changes_df, *LISTENING_TIME_COLUMNS, "sec_before") == [
        (1, "a1", 7, 3),
        (1, "a3", 7, None),
    ]
    assert to_sorted_tuples(
        table.read(), *LISTENING_TIME_COLUMNS, "ms_listened", "created", "updated"
    ) == [
        (1, "a1", 7, 7500, MONDAY, TUESDAY),
        (1, "a3", 7, 7500, TUESDAY, TUESDAY),
        (3, "a2", 0, 200, MONDAY, MONDAY),
        (5, "a2", 0, 100, MONDAY, MONDAY),
    ]
    assert len(table.versions.latest().folders_not_in(initial_version)) == 2
    assert refresh_monthly(spark, small_store.folder, TUESDAY).isEmpty()


def test_refresh_after_duration_update_scans_plays_at_most_twice(
    spark, small_store, tmp_path
):
    play_count = 5000
    overwrite_table(
        small_store,
        PLAYED,
        [make_play_row(1, MARCH_MS + offset, "t1") for offset in range(play_count)],
    )
    rebuild_monthly(spark, small_store.folder, MONDAY)
    updated_track_df = make_df(spark, TRACK, [make_track_row("t1", duration_ms=3000)])
    stage_and_merge(small_store, TRACK, updated_track_df, TUESDAY)
    with traffic(spark, tmp_path / "log") as io_metrics:
        changes_df = refresh_monthly(spark, small_store.folder, TUESDAY)
    assert to_sorted_tuples(changes_df, *LISTENING_TIME_COLUMNS, "sec_before") == [
        (3, "a1", 15_000, 9995)
    ]
    assert io_metrics["read_rows"] < 2.5 * play_count


def test_refresh_output_does_not_rescan_monthly_table(spark, small_store):
    rebuild_monthly(spark, small_store.folder, MONDAY)
    late_play_df = make_df(spark, PLAYED, [make_play_row(1, JANUARY_MS + 2, "t1")])
    stage_and_merge(small_store, PLAYED, late_play_df, TUESDAY)
    changes_df = refresh_monthly(spark, small_store.folder, TUESDAY)
    assert to_sorted_tuples(changes_df, *LISTENING_TIME_COLUMNS, "sec_before") == [
        (1, "a1", 5, 3)
    ]
    assert not any(
        f"/{ARTIST_MONTHLY.name}/" in path for path in changes_df.inputFiles()
    )


def test_refresh_handles_duplicate_plays_null_dates_and_removed_credits(
    spark, small_store
):
    edge_case_plays = [
        (1, 0, None, "t1"),
        make_play_row(1, 1, None),
        *[make_play_row(1, MARCH_MS, "t1")] * 2,
    ]
    overwrite_table(small_store, PLAYED, edge_case_plays)
    rebuild_monthly(spark, small_store.folder, MONDAY)
    overwrite_table(small_store, TRACK_ARTIST, [("t1", "a3", 0), (None, "a3", 0)])
    changes_df = refresh_monthly(spark, small_store.folder, TUESDAY)
    assert to_sorted_tuples(changes_df, *LISTENING_TIME_COLUMNS, "sec_before") == [
        (3, "a1", 0, 3),
        (3, "a3", 3, None),
    ]
    assert to_sorted_tuples(
        small_store.read(ARTIST_MONTHLY), *LISTENING_TIME_COLUMNS, "plays"
    ) == [(3, "a3", 3, 2)]


def test_returns_monthly_top_artist_per_listener(spark, store):
    images_by_artist = {
        "a1": make_images("large", "medium", "small"),
        "a2": make_images("large"),
        "a3": None,
    }
    overwrite_table(
        store,
        ARTIST,
        [
            make_artist_row(artist_id, images=images)
            for artist_id, images in images_by_artist.items()
        ],
    )
    overwrite_table(
        store, TRACK, [make_track_row(f"t{n}", duration_ms=119_999) for n in range(4)]
    )
    overwrite_table(store, TRACK_ARTIST, [(f"t{n}", f"a{n}", 0) for n in range(4)])
    tracks_by_listener = {1: ["t0", "t0", "t2", "t1"], 2: ["t1", "t2", "t2"]}
    plays = [
        make_play_row(listener, MARCH_MS + offset, track)
        for listener, tracks in tracks_by_listener.items()
        for offset, track in enumerate(tracks)
    ]
    overwrite_table(
        store,
        PLAYED,
        [*plays, make_play_row(1, iso_to_millis(utc_now().isoformat()), "t3")],
    )
    with pytest.raises(FileNotFoundError):
        get_top_artist(spark, store.folder)
    rebuild_monthly(spark, store.folder, MONDAY)

    assert to_sorted_tuples(get_top_artist(spark, store.folder, 2024, 3)) == [
        (1, 2024, 3, "a1", "Band a1", "medium", 1),
        (2, 2024, 3, "a2", "Band a2", None, 3),
    ]
    assert values(
        get_top_artist(spark, store.folder, 2024, 3, listener_id=2), "artist_id"
    ) == ["a2"]
    assert to_sorted_tuples(
        get_top_artist(spark, store.folder), "artist_id", "image"
    ) == [("a3", None)]
    assert get_top_artist(spark, store.folder, 2024, 4).isEmpty()


def test_export_partitions_by_month_and_overwrites_previous_export(small_store):
    assert publish_play_facts(small_store).count() == 5
    overwrite_table(small_store, PLAYED, [make_play_row(1, MAY_MS, "t1")])
    facts_df = publish_play_facts(small_store)
    assert to_sorted_tuples(facts_df, "track_name", "artist_names") == [
        ("Song t1", ["Band a1"])
    ]
    assert all(
        "/year_played=2024/month_played=5/" in path for path in facts_df.inputFiles()
    )
