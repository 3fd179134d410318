"""Purge the personal data of inactive listeners."""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_millis

from playlog.functions.times import as_utc
from playlog.learning.recommend import RECOMMENDATIONS
from playlog.operators.cursors import stored_cursors
from playlog.operators.joins import salted_join, union_all
from playlog.plans.cursors import CURSORS
from playlog.plans.exports import EXPORTED_PLAYS
from playlog.plans.load import initialize_and_recover
from playlog.plans.monthly import ARTIST_MONTHLY
from playlog.plans.publish import PLAY_FACTS, TOP_ARTISTS
from playlog.plans.quarantine import REJECTED_ENTRIES, REJECTED_FILES, REJECTED_ITEMS
from playlog.plans.run import Run
from playlog.schemas import HISTORY_FILES, NEW_PLAYS, PLAY_PAGES, PLAYED, PLAYED_RAW
from playlog.sources.inputs import read_input
from playlog.sources.store import Store, Table
from playlog.streaming.monthly import LIVE_MONTHLY
from playlog.streaming.sessions import LIVE_SESSIONS
from playlog.streaming.trending import COUNTED_PLAYS
from playlog.streaming.uploads import UPLOADED_PLAYS

# Tables containing listener IDs. PLAYED is purged last so that retrying an interrupted purge
# finds the same inactive listeners.
PERSONAL_TABLES = (
    HISTORY_FILES,
    UPLOADED_PLAYS,
    EXPORTED_PLAYS,
    COUNTED_PLAYS,
    ARTIST_MONTHLY,
    LIVE_MONTHLY,
    LIVE_SESSIONS,
    PLAY_FACTS,
    TOP_ARTISTS,
    RECOMMENDATIONS,
    REJECTED_ITEMS,
    REJECTED_FILES,
    REJECTED_ENTRIES,
    CURSORS,
    PLAYED.staging,
    PLAYED,
)

log = logging.getLogger(__name__)


def find_inactive_listeners(
    played: DataFrame, pending: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return listeners whose latest play is before ``cutoff`` and who have no ``pending`` input."""
    is_before_cutoff = col("cursor_ms") < unix_millis(lit(as_utc(cutoff)))
    inactive = stored_cursors(played).filter(is_before_cutoff).select("listener_id")
    return inactive.join(
        pending.select("listener_id").distinct(), "listener_id", "left_anti"
    )


def _erase(table: Table, listeners: DataFrame) -> int:
    """Delete the listeners' rows and return the count. Skip the rewrite if no rows match."""
    df = table.read()
    matched_counts = df.groupBy("listener_id").count().join(listeners, "listener_id")
    if deleted_count := matched_counts.agg(F.sum("count")).first()[0]:
        salt_source = struct(*table.spec.key)
        table.replace(
            salted_join(
                df, listeners, "listener_id", "left_anti", spread_by=salt_source
            )
        )
    return deleted_count or 0


def purge_inactive(store: Store, pending_folder: str, cutoff: datetime) -> list[str]:
    """Delete inactive listeners' rows by ``listener_id`` from all tables with personal data.

    ``pending_folder`` holds the play pages and any hand-off not yet loaded. Superseded copies of
    the rows are deleted only if this run wrote them. Folders from other runs are returned and must
    also be deleted to complete the purge. Adopted files are not modified.
    """
    initialize_and_recover(store)
    pending_inputs = [read_input(store.spark, pending_folder, PLAY_PAGES)]
    with suppress(FileNotFoundError):
        pending_inputs.append(read_input(store.spark, pending_folder, PLAYED_RAW))
    pending_inputs += map(store.read, (NEW_PLAYS, PLAYED_RAW))
    pending = union_all(df.select("listener_id") for df in pending_inputs)
    tables = [table for table in map(store.table, PERSONAL_TABLES) if table.exists()]
    with Run(store.spark, "purge inactive listeners") as run:
        inactive = find_inactive_listeners(store.read(PLAYED), pending, cutoff)
        inactive = run.keep(inactive, listeners="true")
        for table in tables:
            run.counts[f"{table.spec.area}/{table.spec.name}"] = _erase(table, inactive)
    remaining_folders = [
        folder for table in tables for folder in table.discard_superseded()
    ]
    if remaining_folders:
        log.warning(
            "%d superseded folders of earlier runs may still hold erased rows.",
            len(remaining_folders),
        )
    return remaining_folders
