"""Example-based tests for the reports' business rules."""

from __future__ import annotations

from datetime import date

from playlog.analytics import artist_history, audits, charts, credits, habits
from playlog.functions.times import DAY_MS
from playlog.schemas import (
    ARTIST,
    ARTIST_PAGES,
    PLAY_PAGES,
    PLAYED,
    TRACK,
    TRACK_ARTIST,
)
from tests.helpers import (
    make_artist_json,
    make_df,
    millis_to_datetime,
    make_lookup_page,
    iso_to_millis,
    make_play_page,
    make_artist_row,
    make_play_row,
    make_track_row,
    to_sorted_tuples,
)


def make_plays_df(spark, *rows):
    """Build a plays DataFrame for listener 1 from (epoch milliseconds, track id) tuples."""
    return make_df(spark, PLAYED, [make_play_row(1, *row) for row in rows])


def make_tracks_df(spark, track_ids):
    return make_df(
        spark,
        TRACK,
        [make_track_row(track_id, duration_ms=1500) for track_id in track_ids],
    )


def test_gap_of_exactly_30_minutes_continues_session(spark):
    plays_df = make_plays_df(
        spark, (0, "a"), (1_800_000, "a"), (1_800_001, "unknown"), (3_600_002, "a")
    )
    assert to_sorted_tuples(
        habits.session_summaries(plays_df, make_tracks_df(spark, "a"))
    ) == [
        (1, 1, 0, 1_800_001, 3, 2, 3),
        (1, 2, 3_600_002, 3_600_002, 1, 1, 1),
    ]


def test_longest_streaks_breaks_ties_by_earliest_start(spark):
    plays_df = make_plays_df(
        spark, *[(day * DAY_MS, "a") for day in (0, 2, 3, 5, 6)], (2 * DAY_MS + 1, "a")
    )
    assert to_sorted_tuples(habits.longest_streaks(plays_df)) == [
        (1, 5, 3, 2, date(1970, 1, 3), date(1970, 1, 4))
    ]


def test_weekly_clock_groups_repeated_dst_hour_into_one_bucket(spark):
    plays_df = make_plays_df(
        spark, *[(iso_to_millis(f"2024-10-27T0{hour}:30:00Z"), "a") for hour in (0, 1)]
    )
    hourly_df = habits.weekly_clock(
        plays_df, make_tracks_df(spark, "a"), "Europe/Berlin"
    )
    assert to_sorted_tuples(hourly_df) == [(1, 7, 2, 2, 3, 1.0)]


def test_previous_rank_can_exceed_chart_limit_but_must_be_from_prior_month(spark):
    december_plays = [(-1, "c"), (-2, "b"), (-3, "a")]
    plays_df = make_plays_df(spark, *december_plays, (0, "c"), (60 * DAY_MS, "c"))
    track_artists_df = make_df(spark, TRACK_ARTIST, [(name, name, 0) for name in "abc"])
    chart_df = charts.artist_chart(
        plays_df,
        make_tracks_df(spark, "abc"),
        ARTIST.empty(spark),
        track_artists_df,
        places=1,
    )
    assert to_sorted_tuples(
        chart_df, "year", "month", "artist_id", "previous_place"
    ) == [
        (1969, 12, "a", None),
        (1970, 1, "c", 3),
        (1970, 3, "c", None),
    ]


def test_genre_shared_by_two_lead_artists_counts_once(spark):
    artists = [
        make_artist_row("x", genres=["pop", "pop"]),
        make_artist_row("y", genres=["pop", "Pop"]),
    ]
    shares_df = charts.genre_shares(
        make_plays_df(spark, (0, "a"), (1, "b")),
        make_tracks_df(spark, "ab"),
        make_df(spark, ARTIST, artists),
        make_df(spark, TRACK_ARTIST, [("a", "x", 0), ("a", "y", 0), ("b", "x", 1)]),
    )
    assert to_sorted_tuples(shares_df, "genre", "plays", "share") == [
        ("Pop", 1, 0.5),
        ("pop", 1, 0.5),
    ]


def test_lead_conflicts_reports_uncredited_and_double_counted_time(spark):
    track_artists_df = make_df(
        spark,
        TRACK_ARTIST,
        [("a", "y", 0), ("a", "x", 0), ("b", "x", 1), ("c", "x", 0)],
    )
    plays_df = make_plays_df(spark, (0, "a"), (1, "b"), (2, "b"), (3, "c"))
    assert to_sorted_tuples(
        credits.lead_conflicts(plays_df, make_tracks_df(spark, "abc"), track_artists_df)
    ) == [
        ("a", ["x", "y"], 1, 1500),
        ("b", [], 2, -3000),
    ]


def test_stored_play_matches_exported_plays_across_year_boundary(spark):
    exported_df = make_plays_df(
        spark, *[(millis, "a") for millis in (-29_999, 0, 0, 30_000)], (0, "b")
    )
    assert to_sorted_tuples(
        audits.reconcile_history(exported_df, make_plays_df(spark, (0, "a")))
    ) == [
        (1, 1969, 12, 1, 0, 1, 0),
        (1, 1970, 1, 3, 1, 0, 2),
    ]


def test_failed_poll_does_not_shorten_gap_between_successful_polls(spark):
    pages = [
        make_play_page(1, 1, [], millis_to_datetime(0)),
        (2, 1, millis_to_datetime(DAY_MS), None),
        make_play_page(3, 1, [(0, "a")] * 50, millis_to_datetime(2 * DAY_MS + 999)),
    ]
    health_df = audits.poll_health(make_df(spark, PLAY_PAGES, pages + pages))
    assert to_sorted_tuples(health_df) == [
        (1, 3, 1, 1, 1, millis_to_datetime(2 * DAY_MS + 999), 172_800)
    ]


def test_reverting_to_previous_artist_name_creates_new_version(spark):
    pages = [
        make_lookup_page(
            day,
            "artists",
            [make_artist_json("a1", name=name)],
            millis_to_datetime(day * DAY_MS),
        )
        for day, name in enumerate(["Old", "Old", None, "Old"])
    ]
    versions_df = artist_history.artist_versions(make_df(spark, ARTIST_PAGES, pages))
    assert to_sorted_tuples(
        versions_df, "version_no", "name", "valid_from", "valid_to"
    ) == [
        (1, "Old", millis_to_datetime(0), millis_to_datetime(2 * DAY_MS)),
        (2, None, millis_to_datetime(2 * DAY_MS), millis_to_datetime(3 * DAY_MS)),
        (3, "Old", millis_to_datetime(3 * DAY_MS), None),
    ]
