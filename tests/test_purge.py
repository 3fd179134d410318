from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playlog.plans import purge
from playlog.plans.cursors import current_cursors
from playlog.plans.monthly import ARTIST_MONTHLY, write_monthly
from playlog.plans.publish import publish_play_facts
from playlog.plans.purge import purge_inactive
from playlog.schemas import HISTORY_FILES, PLAYED, TRACK, TRACK_ARTIST
from playlog.sources.store import Store
from tests.helpers import (
    MONDAY,
    overwrite_table,
    millis_to_datetime,
    raw_play,
    make_play_row,
    make_track_row,
    to_sorted_tuples,
    values,
    write_tables,
)

CUTOFF = millis_to_datetime(1000)


@pytest.fixture
def pending(store, tmp_path) -> str:
    """Seed the store and pending input so that only listener 1 is inactive.

    Listener 2 has a play at the cutoff, 3 and 4 have pending input, and 5 has no plays.
    """
    plays = [make_play_row(listener, 999, "t1") for listener in (1, 2, 3, 4)]
    overwrite_table(
        store, PLAYED, [*plays, (1, 5, None, "t1"), make_play_row(2, 1000, "t1")]
    )
    overwrite_table(store, HISTORY_FILES, [(1, 1, "a", None), (2, 5, "b", "[]")])
    overwrite_table(store, TRACK, [make_track_row("t1")])
    overwrite_table(store, TRACK_ARTIST, [("t1", "a1", 0)])
    pages = [(1, 3, MONDAY, None)]
    handoff_rows = [raw_play(1, 4, 0, None)]
    return write_tables(tmp_path / "pending", play_pages=pages, played_raw=handoff_rows)


def test_interrupted_purge_resumes_and_deletes_all_copies(store, pending, monkeypatch):
    def fail_on_played_table(table, listeners, original_erase=purge._erase):
        if table.spec is PLAYED:
            raise ConnectionError
        return original_erase(table, listeners)

    monthly_rows = to_sorted_tuples(write_monthly(store, MONDAY))
    publish_play_facts(store)
    current_cursors(store)
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(purge, "_erase", fail_on_played_table)
        purge_inactive(store, pending, CUTOFF)

    assert purge_inactive(store, pending, CUTOFF) == []
    files = Path(store.folder.removeprefix("file:")).rglob("*.parquet")
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert {row.get("listener_id") for row in rows} == {None, 2, 3, 4, 5}
    assert to_sorted_tuples(store.read(ARTIST_MONTHLY)) == monthly_rows[1:]
    assert values(store.read(PLAYED), "listener_id") == [2, 2, 3, 4]


def test_purge_reports_stale_paths_and_is_idempotent(spark, store, pending):
    original_paths = [*store.table(HISTORY_FILES).paths(), *store.table(PLAYED).paths()]
    assert purge_inactive(Store(spark, store.folder), pending, CUTOFF) == original_paths
    version = store.table(PLAYED).versions.latest()
    assert purge_inactive(Store(spark, store.folder), pending, CUTOFF) == original_paths
    assert store.table(PLAYED).versions.latest() == version
