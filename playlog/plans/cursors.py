"""Persist listener cursors in a state table, so an hourly job need not scan years of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlog.operators.cursors import stored_cursors
from playlog.operators.joins import union_all
from playlog.schemas import PLAYED, TableSpec
from playlog.sources.store import Store

CURSORS = TableSpec(
    "listener_cursors",
    {"listener_id": "bigint", "cursor_ms": "bigint"},
    key=("listener_id",),
    area="state",
)


def current_cursors(store: Store) -> DataFrame:
    """Return each stored listener's ``cursor_ms``, advanced by the plays added since the last call.

    The table records which version of the plays it reflects, so a crash cannot leave it stale.
    """
    cursor_table = store.table(CURSORS)
    plays_table = store.table(PLAYED)
    processed_version = cursor_table.versions.latest().notes.get("played")
    latest_version = plays_table.versions.latest()
    if processed_version != latest_version.number:
        appended_df = (
            None
            if processed_version is None
            else plays_table.read_appended(processed_version, latest_version.number)
        )
        saved_cursors_df = cursor_table.read().withColumnRenamed(
            "cursor_ms", "unix_timestamp"
        )
        plays_df = (
            plays_table.read(latest_version.folders)
            if appended_df is None
            else union_all([saved_cursors_df, appended_df])
        )
        cursor_table.replace(stored_cursors(plays_df), played=latest_version.number)
    return cursor_table.read()
