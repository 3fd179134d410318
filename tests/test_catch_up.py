from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from playlog.plans.catch_up import catch_up
from playlog.plans.ingest import ingest
from playlog.plans.load import MERGE_ORDER
from playlog.queries.extraction import CURSORS_SQL, RECENT_PLAYS_SQL
from playlog.schemas import TRACK_TO_PLAY_COLUMNS, PLAYED, TRACK
from playlog.sources.inputs import shallow_clone_tables
from playlog.sources.store import Store
from tests.helpers import (
    MONDAY,
    make_artist_json,
    assert_same_rows,
    millis_to_datetime,
    make_lookup_page,
    make_play_page,
    to_records,
    run_sql,
    make_play_row,
    make_track_json,
    to_sorted_tuples,
    values,
    write_tables,
)


def simulate_run(plays: list[dict]) -> dict[int, str]:
    """Return the track ID that one run stores for each timestamp, given plays in page order."""
    plays_by_track = defaultdict(list)
    for play in plays:
        plays_by_track[play["track_id"]].append(play)
    valid_track_ids, replay_timestamps = set(), set()
    for track_id, track_plays in plays_by_track.items():
        latest_play = max(track_plays, key=lambda play: play["unix_timestamp"])
        if all(
            latest_play[TRACK_TO_PLAY_COLUMNS[name]] not in (None, "")
            for name in TRACK.required
        ):
            valid_track_ids.add(track_id)
            timestamps = sorted(play["unix_timestamp"] for play in track_plays)
            replay_timestamps |= {
                later
                for earlier, later in pairwise(timestamps)
                if later - earlier < 30_000
            }
    return {
        play["unix_timestamp"]: play["track_id"]
        for play in reversed(plays)
        if play["track_id"] in valid_track_ids
        and play["unix_timestamp"] not in replay_timestamps
    }


def simulate_run_per_page(data_dir: str) -> list[tuple]:
    cursors = dict(
        to_sorted_tuples(run_sql(data_dir, CURSORS_SQL), "listener_id", "cursor_ms")
    )
    fetch_times = dict(
        to_sorted_tuples(
            run_sql(data_dir, "SELECT page_id, fetched_at FROM play_pages")
        )
    )
    pages = defaultdict(list)
    for play in to_records(
        run_sql(data_dir, f"{RECENT_PLAYS_SQL} ORDER BY item_index")
    ):
        pages[
            fetch_times[play["page_id"]], play["page_id"], play["listener_id"]
        ].append(play)
    inserted_rows = []
    for (_, page_id, listener), plays in sorted(pages.items()):
        cursor = cursors[listener]
        stored = simulate_run(
            [p for p in plays if cursor is None or p["unix_timestamp"] > cursor]
        )
        inserted_rows += [
            (listener, millis, track, page_id, cursor)
            for millis, track in stored.items()
        ]
        cursors[listener] = max(stored, default=cursor)
    return sorted(inserted_rows)


@pytest.fixture(scope="module")
def restless_dir(spark, tmp_path_factory) -> str:
    """Write a dataset with frequent replays in heavily overlapping pages that share fetch times."""
    rng, pages = Random(5), []
    for listener in range(20):
        plays, millis = [], 0
        for _ in range(40):
            millis += rng.choice([0, 9_000, 20_000, 20_000, 29_999, 30_000])
            plays.append(
                (millis, rng.choice(["a"] * 8 + ["b", make_track_json("c", name=None)]))
            )
        for end in range(2, 50, 2):
            window = plays[max(0, end - rng.randrange(4, 30)) : end]
            fetched_at = millis_to_datetime((end + rng.randrange(4)) // 3 * 7_200_000)
            pages.append(
                make_play_page(len(pages), listener, reversed(window), fetched_at)
            )
    played = [make_play_row(listener, 40_000, "a") for listener in range(10)]
    return write_tables(
        tmp_path_factory.mktemp("restless"), play_pages=pages, played=played
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "restless_dir"])
def test_catch_up_matches_one_run_per_page(spark, store, request, tables):
    data_dir = request.getfixturevalue(tables)
    shallow_clone_tables(store, data_dir)
    before_df = store.read(PLAYED)
    expected = simulate_run_per_page(data_dir)
    assert to_sorted_tuples(catch_up(spark, data_dir, store.folder, MONDAY)) == expected
    inserted_rows = to_sorted_tuples(
        store.read(PLAYED).exceptAll(before_df).drop("played_at")
    )
    assert inserted_rows == [play[:3] for play in expected]
    assert {play[2] for play in expected} <= set(values(store.read(TRACK), "id"))


def test_catch_up_matches_incremental_loads_for_all_tables(spark, store, tmp_path):
    track_v1 = make_track_json("t", ["a1", "a2"])
    track_v2 = make_track_json("t", ["a2", "a3"], popularity=9)
    pages = [
        make_play_page(1, 1, [(120_000, track_v1), (100_000, track_v1)]),
        make_play_page(2, 1, [(120_000, track_v2), (100_000, track_v2), (5, "late")]),
    ]
    artist_pages = [
        make_lookup_page(
            1, "artists", [make_artist_json(name) for name in ("a1", "a2", "a3")]
        )
    ]
    for page in pages:
        landing_dir = write_tables(
            tmp_path / str(page[0]), play_pages=[page], artist_pages=artist_pages
        )
        ingest(spark, landing_dir, store.folder, MONDAY)

    catch_up_store = Store(spark, str(tmp_path / "caught up"))
    backlog_dir = write_tables(
        tmp_path / "backlog", play_pages=pages, artist_pages=artist_pages
    )
    catch_up(spark, backlog_dir, catch_up_store.folder, MONDAY)

    assert values(catch_up_store.read(PLAYED), "unix_timestamp") == [100_000, 120_000]
    for spec in MERGE_ORDER:
        assert_same_rows(
            catch_up_store.read(spec).drop("updated"), store.read(spec).drop("updated")
        )
    # One load inserts the track with its final values, whereas two loads insert and then update it.
    assert values(catch_up_store.read(TRACK), "updated") == [None]
    assert values(store.read(TRACK), "updated") == [MONDAY]
