from __future__ import annotations

import pytest

from playlog.operators import cleaning
from playlog.operators.cursors import filter_after_cursor, stored_cursors
from playlog.operators.timeline import SLICE_MS
from playlog.schemas import PLAY_PAGES, PLAYED, PLAYED_RAW
from playlog.sources.pages import flatten_plays
from tests.helpers import (
    make_df,
    make_play_page,
    raw_play,
    to_records,
    make_play_row,
    to_sorted_tuples,
    values,
)

# Each case holds input plays as (listener, track, timestamp_ms) and the indices of the retained rows.
REPLAY_CASES = {
    "a gap of exactly the window stays": (
        [(1, "a", 0), (1, "a", 29_999), (1, "a", 59_999), (1, "a", 90_000)],
        [0, 2, 3],
    ),
    "quick restarts go and a later play stays": (
        [
            (1, "a", 0),
            (1, "a", 10_000),
            (1, "a", 15_000),
            (1, "b", 20_000),
            (1, "b", 55_000),
        ],
        [0, 3, 4],
    ),
    "a removed play still counts": (
        [(1, "a", 0), (1, "a", 20_000), (1, "a", 40_000)],
        [0],
    ),
    "two equal plays both go": ([(1, "a", 5000), (1, "a", 5000)], []),
    "the whole millisecond goes": ([(1, "a", 0), (1, "a", 1000), (1, "b", 1000)], [0]),
    "two tracks may share a millisecond": ([(1, "a", 0), (1, "b", 0)], [0, 1]),
    "listeners are independent": (
        [(1, "a", 0), (1, "a", 1000), (2, "a", 1000)],
        [0, 2],
    ),
    "unknown tracks mark nothing": ([(1, "x", 0), (1, "x", 1000), (1, "a", 1000)], [2]),
    "across the edge of a slice": (
        [(1, "a", SLICE_MS - 29_999), (1, "a", SLICE_MS)],
        [0],
    ),
}


def get_retained_row_ids(spark, plays, **options) -> list[int]:
    rows = [
        raw_play(row_id, listener, ms, track)
        for row_id, (listener, track, ms) in enumerate(plays)
    ]
    tracks_df = make_df(spark, "id string", [("a",), ("b",)])
    classified_df = cleaning.classify_plays(
        make_df(spark, PLAYED_RAW, rows), tracks_df, **options
    )
    return values(cleaning.filter_valid_plays(classified_df), "row_id")


@pytest.mark.parametrize(
    "plays, expected", REPLAY_CASES.values(), ids=list(REPLAY_CASES)
)
def test_removes_replays(spark, plays, expected):
    assert get_retained_row_ids(spark, plays) == expected


@pytest.mark.parametrize(
    "window_ms, expected", [(0, [0, 1, 2, 3]), (10, [0, 1]), (11, [0])]
)
def test_replay_window_is_configurable(spark, window_ms, expected):
    plays = [(1, "a", 0), (1, "a", 10), (1, "b", 99), (1, "b", 99)]
    assert get_retained_row_ids(spark, plays, window_ms=window_ms) == expected


def test_all_track_columns_come_from_latest_play(spark):
    plays = [
        raw_play(1, 1, 100, "t", popularity=1),
        raw_play(3, 2, 200, "t", popularity=3),
        raw_play(2, 3, 200, "t", popularity=2, track_name=None),
        raw_play(4, 1, 100, None),
        raw_play(5, 1, 100, ""),
    ]
    tracks_df = cleaning.get_latest_tracks(make_df(spark, PLAYED_RAW, plays))
    assert to_sorted_tuples(tracks_df, "id", "name", "popularity") == [
        (None, "Song None", 50),
        ("", "Song ", 50),
        ("t", None, 2),
    ]
    assert cleaning.filter_complete_tracks(tracks_df).isEmpty()


def test_keeps_tracks_with_unusual_titles_and_no_artists_or_images(spark):
    titles = [" ", "007", "NA", "None"]
    plays = [
        raw_play(
            row_id,
            1,
            0,
            f"t{row_id}",
            track_name=title,
            artist_ids=None,
            album_images="null",
        )
        for row_id, title in enumerate(titles)
    ]
    tracks_df = cleaning.filter_complete_tracks(
        cleaning.get_latest_tracks(make_df(spark, PLAYED_RAW, plays))
    )
    result_df = cleaning.to_track_rows(tracks_df)
    assert to_sorted_tuples(result_df, "name", "album_images") == [
        (title, None) for title in titles
    ]


def test_artist_links_preserve_positions_and_deduplicate_to_lowest(spark):
    rows = [
        ("t1", [None, "a1", "", "a2", "a1"]),
        ("t2", []),
        ("t3", None),
        ("t4", [None, ""]),
    ]
    tracks_df = make_df(spark, "id string, artist_ids array<string>", rows)
    links_df = cleaning.explode_artist_links(tracks_df)
    assert to_sorted_tuples(links_df) == [
        ("t1", "a1", 1),
        ("t1", "a1", 4),
        ("t1", "a2", 3),
    ]
    assert to_sorted_tuples(cleaning.deduplicate_links(links_df)) == [
        ("t1", "a1", 1),
        ("t1", "a2", 3),
    ]
    assert values(tracks_df.filter(cleaning.lacks_artists()), "id") == [
        "t2",
        "t3",
        "t4",
    ]


def test_one_replay_can_remove_several_plays(spark):
    plays = [
        raw_play(row_id, 1, 0, track)
        for row_id, track in enumerate(["a", "a", "b", None])
    ]
    (counts,) = to_records(cleaning.cleaning_counts(make_df(spark, PLAYED_RAW, plays)))
    assert (counts["replays_found"], counts["replays_removed"]) == (1, 3)
    assert (counts["plays_without_track"], counts["plays_out"]) == (1, 0)


def test_cursor_filter_keeps_only_new_plays_from_their_first_page(spark):
    pages = [
        make_play_page(1, 1, [(999, "a"), (1000, "a"), (1001, "a"), (1001, "a")]),
        make_play_page(2, 1, [(1001, "a"), (1001, "b")]),
        make_play_page(3, 2, [(5, "a")]),
    ]
    played_df = make_df(
        spark, PLAYED, [make_play_row(1, 1000, "x"), make_play_row(3, 9999, "x")]
    )
    new_plays_df = filter_after_cursor(
        flatten_plays(make_df(spark, PLAY_PAGES, pages)), stored_cursors(played_df)
    )
    assert to_sorted_tuples(new_plays_df, "page_id", "item_index") == [
        (1, 2),
        (1, 3),
        (2, 1),
        (3, 0),
    ]
