"""End-to-end query tests on small inputs, with hand-computed results for ties, nulls and boundaries."""

from __future__ import annotations

import json

from playlog.queries import loads, monthly, quality, reports
from playlog.queries.trial import RUN_TIME
from tests.helpers import (
    MONDAY,
    make_artist_json,
    make_images,
    millis_to_datetime,
    make_lookup_page,
    iso_to_millis,
    make_play_page,
    raw_play,
    make_artist_row,
    make_play_row,
    make_track_row,
    make_track_json,
    to_sorted_tuples,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, APRIL = (
    iso_to_millis(f"2024-0{n}-01T00:00Z") for n in range(1, 5)
)


def make_consecutive_plays(listener_id: int, start_ms: int, track_ids) -> list[tuple]:
    return [
        make_play_row(listener_id, start_ms + offset, track_id)
        for offset, track_id in enumerate(track_ids)
    ]


def make_undated_play(listener_id: int, track_id: str) -> tuple:
    return listener_id, 7, None, track_id


def test_yearly_top_tracks(spark, tmp_path):
    plays = [
        *make_consecutive_plays(1, JANUARY - 1, "afffedcba"),
        *make_consecutive_plays(1, MARCH, "????"),
        make_undated_play(1, "e"),
    ]
    tracks = [
        make_track_row(track_id, name="Same", duration_ms=39_999)
        for track_id in "abcdef"
    ]
    result_df = reports.yearly_top_tracks(
        spark, write_tables(tmp_path, played=plays, track=tracks)
    )
    assert to_sorted_tuples(result_df) == [
        (1, 2023, 1, "a", "Same", "Album", 1, 0),
        (1, 2024, 1, "f", "Same", "Album", 3, 1),
        (1, 2024, 2, "a", "Same", "Album", 1, 0),
        (1, 2024, 3, "b", "Same", "Album", 1, 0),
        (1, 2024, 4, "c", "Same", "Album", 1, 0),
        (1, 2024, 5, "d", "Same", "Album", 1, 0),
    ]


def test_album_listening(spark, tmp_path):
    tracks = [
        make_track_row("a", album_id="x", album_name="alpha", duration_ms=700),
        make_track_row("b", album_id="x", album_name="Zeta", duration_ms=899),
        make_track_row("c", album_id="X", album_name="Unheard"),
    ]
    plays = [
        *make_consecutive_plays(1, JANUARY, "a?"),
        make_undated_play(1, "b"),
        *make_consecutive_plays(2, JANUARY, "aa"),
    ]
    result_df = reports.album_listening(
        spark, write_tables(tmp_path, played=plays, track=tracks)
    )
    assert to_sorted_tuples(result_df) == [
        ("X", "Unheard", 1, 0, 0, 0, 0),
        ("x", "Zeta", 2, 4, 2, 2, 1),
    ]


def test_artist_role_time(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        played=[*make_consecutive_plays(1, JANUARY, "ab?"), make_undated_play(2, "a")],
        track=[
            make_track_row("a", duration_ms=1999),
            make_track_row("b", duration_ms=999),
        ],
        track_artist=[
            ("a", "lead", 0),
            ("a", "both", 3),
            ("b", "both", 0),
            ("?", "unheard", 0),
        ],
    )
    result_df = reports.artist_role_time(spark, data_dir)
    assert to_sorted_tuples(result_df) == [
        ("both", 1, 2, 0, 3, 1),
        ("lead", 2, 0, 3, 0, 0),
    ]


def test_artist_discovery(spark, tmp_path):
    plays = [
        *make_consecutive_plays(1, JANUARY - 1, "aaab"),
        *make_consecutive_plays(1, MARCH, "ac"),
        make_undated_play(1, "c"),
    ]
    track_artists = [("a", "A", 0), ("a", "guest", 1), ("b", "B", 0), ("c", "C", 0)]
    plays.append(make_play_row(2, MARCH, "a"))
    data_dir = write_tables(tmp_path, played=plays, track_artist=track_artists)
    assert to_sorted_tuples(reports.artist_discovery(spark, data_dir)) == [
        (1, 2023, 12, 1, 1, 0, 0),
        (1, 2024, 1, 2, 1, 1, 0),
        (1, 2024, 3, 2, 1, 0, 1),
        (2, 2024, 3, 1, 1, 0, 0),
    ]


def test_monthly_audio_profile(spark, tmp_path):
    features = [
        {
            "track_id": "a",
            "danceability": 1.0,
            "energy": 0.5,
            "tempo": float("inf"),
            "mode": 1,
        },
        {
            "track_id": "b",
            "danceability": 0.0,
            "energy": float("nan"),
            "tempo": 90.0,
            "mode": 0,
        },
        {"track_id": "c"},
    ]
    plays = [
        *make_consecutive_plays(1, FEBRUARY - 6, "aaabc??"),
        make_undated_play(1, "a"),
    ]
    data_dir = write_tables(tmp_path, played=plays, audio_features=features)
    assert to_sorted_tuples(reports.monthly_audio_profile(spark, data_dir)) == [
        (1, 2024, 1, 6, 5, 0.75, 0.5, None, None, 90.0, 0.75),
        (1, 2024, 2, 1, 0, None, None, None, None, None, None),
    ]


def test_track_transitions(spark, tmp_path):
    plays = [
        row
        for n, next_track in enumerate("gfedcbg")
        for row in make_consecutive_plays(n, JANUARY, f"aa{next_track}")
    ]
    boundary_plays = [
        (8, 0, None, "a"),
        (8, 1_800_000, None, "g"),
        (8, 3_600_001, None, "a"),
    ]
    result_df = reports.track_transitions(
        spark, write_tables(tmp_path, played=plays + boundary_plays)
    )
    assert to_sorted_tuples(result_df) == [
        ("a", 1, "g", 3, 0.375),
        ("a", 2, "b", 1, 0.125),
        ("a", 3, "c", 1, 0.125),
        ("a", 4, "d", 1, 0.125),
        ("a", 5, "e", 1, 0.125),
    ]


def test_credited_vs_heard_time(spark, tmp_path):
    plays = [
        (1, "a", 100),
        (1, "a", 3750),
        (2, "a", 0),
        (3, "a", -1),
        (4, "a", None),
        (5, "z", 9),
    ]
    entries = [
        {
            "ts": f"2024-01-01T00:00:0{second}Z",
            "track_uri": f"music:track:{track_id}",
            "ms_played": ms_played,
        }
        for second, track_id, ms_played in plays
    ]
    data_dir = write_tables(
        tmp_path,
        history_files=[(1, 1, "Streaming_History_Audio_0.json", json.dumps(entries))],
        track=[
            make_track_row("a", duration_ms=1250),
            make_track_row("z", duration_ms=0),
        ],
        track_artist=[("a", "A", 0), ("a", "guest", 1), ("z", "Z", 0)],
    )
    result_df = quality.credited_vs_heard_time(spark, data_dir)
    assert to_sorted_tuples(result_df) == [("A", 2, 2, 3, 1.5), ("Z", 1, 0, 0, None)]


def test_artist_monthly_local_time(spark, tmp_path):
    winter_midnight = JANUARY - 3_600_000
    summer_midnight = APRIL - 7_200_000
    plays = [
        *make_consecutive_plays(1, winter_midnight - 1, "aa"),
        *make_consecutive_plays(2, summer_midnight - 1, "aa"),
    ]
    data_dir = write_tables(
        tmp_path,
        played=[*plays, make_play_row(3, APRIL, "a"), make_undated_play(1, "a")],
        track=[make_track_row("a", duration_ms=1999)],
        track_artist=[("a", "A", 0)],
    )
    assert to_sorted_tuples(monthly.artist_monthly_local_time(spark, data_dir)) == [
        (2023, 12, "A", 1, 1, 0),
        (2024, 1, "A", 1, 1, 1),
        (2024, 3, "A", 1, 1, 0),
        (2024, 4, "A", 3, 2, 1),
    ]


def test_popularity_at_play_time(spark, tmp_path):
    def make_artist_page(page_id, millis, *popularities):
        entries = [make_artist_json("A", popularity=value) for value in popularities]
        return make_lookup_page(page_id, "artists", entries, millis_to_datetime(millis))

    pages = [
        make_artist_page(1, JANUARY, 99),
        make_artist_page(2, JANUARY, 10, 99),
        make_artist_page(3, JANUARY + 1, None),
    ]
    data_dir = write_tables(
        tmp_path,
        artist_pages=[
            *pages,
            make_artist_page(4, JANUARY + 2, 40),
            make_artist_page(5, JANUARY + 3, 99),
        ],
        played=[
            *make_consecutive_plays(1, JANUARY - 1, "aaaa"),
            make_undated_play(1, "a"),
        ],
        track_artist=[("a", "A", 0), ("a", "never looked up", 0)],
    )
    result_df = reports.popularity_at_play_time(spark, data_dir)
    assert to_sorted_tuples(result_df) == [
        (1, 2023, 12, 2, 0, None),
        (1, 2024, 1, 6, 3, 20.0),
    ]


def test_top_artist_every_month(spark, tmp_path):
    durations_ms = {"a": 119_000, "b": 119_999, "c": 999_000}
    data_dir = write_tables(
        tmp_path,
        played=[
            *make_consecutive_plays(1, FEBRUARY - 3, "cbab"),
            make_undated_play(1, "b"),
            make_play_row(2, MARCH, "c"),
        ],
        track=[
            make_track_row(track_id, duration_ms=ms)
            for track_id, ms in durations_ms.items()
        ],
        artist=[
            make_artist_row("A"),
            make_artist_row("B", images=make_images("large")),
        ],
        track_artist=[("a", "A", 0), ("b", "B", 0), ("c", "not stored", 0)],
    )
    assert to_sorted_tuples(monthly.top_artist_every_month(spark, data_dir)) == [
        (1, 2024, 1, "A", "Band A", "medium", 1),
        (1, 2024, 2, "B", "Band B", None, 1),
    ]


def test_check_primary_keys(spark, tmp_path):
    plays = [
        raw_play(1, 1, 5, "a", artist_ids=["A", "B", "A"]),
        raw_play(2, 1, 5, None),
    ]
    plays += [raw_play(3, 1, 5, None), raw_play(4, 2, 5, "b")]
    csv_records = ["x,N,1,{},1,u,[]"] * 2 + [
        "y,N,1,{},1,u,[]",
        "y,n,1,{},1,u,[]",
        "y,N,?,{},1,u,[]",
    ]
    csv_records += [",N,1,{},1,u,[]"] * 2
    data_dir = write_tables(
        tmp_path, played_raw=plays, artist_csv=list(enumerate(csv_records))
    )
    assert to_sorted_tuples(quality.check_primary_keys(spark, data_dir)) == [
        ("artist", "x", 2, 1),
        ("artist", "y", 2, 2),
        ("played", "1:5", 3, 2),
        ("track_artist", "a:A", 2, 2),
    ]


def test_check_required_values(spark, tmp_path):
    plays = [
        raw_play(1, 1, 1, None, track_name="", popularity=None, album_id=" "),
        raw_play(2, 1, 2, "", track_name="None", popularity=0, track_uri=None),
    ]
    result_df = quality.check_required_values(
        spark, write_tables(tmp_path, played_raw=plays)
    )
    assert to_sorted_tuples(result_df) == [
        *[
            ("artist", name, 0, 0, 0)
            for name in ("followers", "id", "name", "popularity", "uri")
        ],
        ("track", "album_id", 2, 0, 0),
        ("track", "album_name", 2, 0, 0),
        ("track", "duration_ms", 2, 0, 0),
        ("track", "id", 2, 1, 1),
        ("track", "name", 2, 0, 1),
        ("track", "popularity", 2, 1, 0),
        ("track", "uri", 2, 1, 0),
    ]


def test_check_foreign_keys(spark, tmp_path):
    raw_plays = [raw_play(1, 1, 1, "", artist_ids=["x", "x", None, "A"])]
    data_dir = write_tables(
        tmp_path,
        track=[make_track_row("a")],
        artist=[make_artist_row("A")],
        played=make_consecutive_plays(1, 0, "aAA"),
        track_artist=[("a", "a", 0), ("gone", "A", 0)],
        audio_features=[("a",), ("a ",)],
        played_raw=[*raw_plays, raw_play(2, 1, 2, None, artist_ids=None)],
    )
    assert to_sorted_tuples(quality.check_foreign_keys(spark, data_dir)) == [
        ("audio_features.track_id", "a ", 1),
        ("played.track_id", "A", 2),
        ("played_raw.artist_ids", "x", 1),
        ("played_raw.track_id", "", 1),
        ("track_artist.artist_id", "a", 1),
        ("track_artist.track_id", "gone", 1),
    ]


def test_refresh_stored_catalog(spark, tmp_path):
    track_responses = [
        make_track_json("changed", ["a1", "a2", "unknown"], popularity=51),
        make_track_json("same"),
        make_track_json("untitled", name="", popularity=51),
        make_track_json("not stored"),
    ]
    data_dir = write_tables(
        tmp_path,
        track=[
            make_track_row(track_id)
            for track_id in ("changed", "same", "untitled", "unanswered")
        ],
        artist=[make_artist_row("a1")],
        track_artist=[("changed", "a1", 5), ("same", "a1", 0)],
        track_pages=[make_lookup_page(1, "tracks", track_responses)],
        artist_pages=[
            make_lookup_page(
                1, "artists", [make_artist_json("a1"), make_artist_json("a2")]
            )
        ],
    )
    assert to_sorted_tuples(loads.refresh_stored_catalog(spark, data_dir)) == [
        ("artist", "a2", "inserted", "1000"),
        ("track", "changed", "updated", "51"),
        ("track_artist", "changed:a2", "inserted", "1"),
    ]


def test_load_quarantine_report(spark, tmp_path):
    untitled_track = make_track_json("t1", name="")
    invalid_artists_track = make_track_json("t2", ["nameless", "unknown"])
    page = make_play_page(
        1,
        1,
        [
            (0, untitled_track),
            (60_000, untitled_track),
            (120_000, invalid_artists_track),
        ],
    )
    data_dir = write_tables(
        tmp_path,
        play_pages=[page, page, (2, 1, MONDAY, None)],
        artist_pages=[
            make_lookup_page(1, "artists", [make_artist_json("nameless", name=None)])
        ],
    )
    assert to_sorted_tuples(loads.load_quarantine_report(spark, data_dir)) == [
        ("artists", "incomplete", 1, RUN_TIME),
        ("artists", "missing", 1, RUN_TIME),
        ("links", "unknown_artist", 2, RUN_TIME),
        ("play_items", "bad_body", 1, RUN_TIME),
        ("play_items", "incomplete_track", 2, RUN_TIME),
        ("tracks", "incomplete", 1, RUN_TIME),
    ]
