from __future__ import annotations

import pytest

from playlog.operators.cleaning import to_track_rows, get_latest_tracks
from playlog.plans.merging import (
    ConstraintError,
    prepare_merge,
    require_valid,
    stage_and_merge,
)
from playlog.schemas import ARTIST, PLAYED, PLAYED_RAW, TRACK, TRACK_ARTIST
from tests.helpers import (
    EPOCH,
    MONDAY,
    TUESDAY,
    assert_same_rows,
    overwrite_table,
    make_df,
    raw_play,
    make_artist_row,
    make_play_row,
    make_track_row,
    to_sorted_tuples,
    values,
)


def merge(store, spec, rows, run_time=MONDAY):
    return stage_and_merge(store, spec, make_df(store.spark, spec, rows), run_time)


def test_upsert_updates_only_changed_rows(spark, store):
    old_timestamps = {"created": EPOCH, "updated": EPOCH}
    changes = {
        "case": ({"name": "abc"}, {"name": "ABC"}),
        "null to value": ({"genres": None}, {"genres": []}),
        "order": ({"genres": ["a", "b"]}, {"genres": ["b", "a"]}),
        "value to null": ({}, {"images": None}),
    }
    identical_row = make_artist_row("same", genres=[None], images=None)
    unchanged_rows = [
        identical_row | old_timestamps,
        make_artist_row("not staged", **old_timestamps),
    ]
    stored_rows = [
        make_artist_row(key, **before, **old_timestamps)
        for key, (before, _) in changes.items()
    ]
    staged_rows = [make_artist_row(key, **after) for key, (_, after) in changes.items()]
    overwrite_table(store, ARTIST, stored_rows + unchanged_rows)

    result = merge(store, ARTIST, [*staged_rows, identical_row, make_artist_row("new")])

    updated_rows = [row | {"created": EPOCH, "updated": MONDAY} for row in staged_rows]
    expected = [*updated_rows, *unchanged_rows, make_artist_row("new", created=MONDAY)]
    assert_same_rows(store.read(ARTIST), make_df(spark, ARTIST, expected))
    assert (result.inserted, result.updated) == (1, 4)


def test_upsert_does_not_rewrite_unchanged_tracks_until_compaction(spark, store):
    table = store.table(TRACK)
    overwrite_table(store, TRACK, [make_track_row(f"t{n}") for n in range(9)])
    initial_version = table.versions.latest()
    for popularity in (60, 70):
        merge(
            store,
            TRACK,
            [make_track_row("t0", popularity=popularity), make_track_row("t1")],
        )
    latest_version = table.versions.latest()
    assert not initial_version.folders_not_in(latest_version)
    assert (
        spark.read.parquet(
            *table.paths(latest_version.folders_not_in(initial_version))
        ).count()
        == 2
    )
    assert values(table.read(), "popularity") == [50] * 8 + [70]
    assert table.compact() == 9 and len(table.paths()) == 1
    assert values(table.read(), "popularity") == [50] * 8 + [70]


def test_merging_identical_rows_creates_no_new_version(store):
    merge(store, TRACK, [make_track_row("t1")])
    version = store.table(TRACK).versions.latest()
    merge(store, TRACK, [make_track_row("t1")], TUESDAY)
    assert store.table(TRACK).versions.latest() == version


def test_image_json_formatting_does_not_trigger_update(spark, store):
    for images_json in ('[{"url":"u","width":1}]', '[ {"width": 1, "url": "u"} ]'):
        plays_df = make_df(
            spark, PLAYED_RAW, [raw_play(1, 1, 0, "t1", album_images=images_json)]
        )
        stage_and_merge(
            store, TRACK, to_track_rows(get_latest_tracks(plays_df)), MONDAY
        )
    assert to_sorted_tuples(store.read(TRACK), "id", "updated") == [("t1", None)]


def test_play_merge_is_insert_only_and_preserves_existing_files(store):
    overwrite_table(store, PLAYED, [make_play_row(1, 500, "stored")])
    files_before = set(store.read(PLAYED).inputFiles())
    staged_rows = [
        make_play_row(1, 500, "rival"),
        make_play_row(1, 1, "late"),
        make_play_row(2, 500, "other"),
    ]
    assert merge(store, PLAYED, staged_rows).inserted == 2
    assert merge(store, PLAYED, staged_rows).inserted == 0
    assert values(store.read(PLAYED), "track_id") == ["late", "other", "stored"]
    assert files_before < set(store.read(PLAYED).inputFiles())


def test_merge_interrupted_before_commit_can_be_retried(spark, store):
    plays = [make_play_row(1, 5, "t1")]
    prepare_merge(store.table(PLAYED), make_df(spark, PLAYED, plays), MONDAY)
    assert store.read(PLAYED).isEmpty()
    merge(store, PLAYED, plays)
    assert to_sorted_tuples(store.read(PLAYED)) == plays


@pytest.mark.parametrize(
    "rows, message",
    [
        ([make_track_row("t1"), make_track_row("t1")], "is repeated"),
        (
            [make_track_row("t1"), make_track_row("t2", name=None)],
            "t2.* lacks a required value",
        ),
    ],
)
def test_invalid_staged_rows_raise_constraint_error(store, rows, message):
    with pytest.raises(ConstraintError, match=message):
        merge(store, TRACK, rows)
    assert store.read(TRACK).isEmpty()


def test_foreign_keys_can_reference_stored_or_staged_rows(spark, store):
    overwrite_table(store, ARTIST, [make_artist_row("a1")])
    staged_tables = {TRACK: make_df(spark, TRACK, [make_track_row("t1")])}
    require_valid(
        staged_tables | {TRACK_ARTIST: make_df(spark, TRACK_ARTIST, [("t1", "a1", 0)])},
        store,
    )
    with pytest.raises(
        ConstraintError, match="track_artist.artist_id a2 does not exist"
    ):
        require_valid(
            staged_tables
            | {TRACK_ARTIST: make_df(spark, TRACK_ARTIST, [("t1", "a2", 0)])},
            store,
        )
