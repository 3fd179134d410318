"""Steps shared by all loads: look up artists, then stage, validate and merge four tables.

The store's load journal tracks progress. Once a load is ``staged``, the staging tables contain
all required data, and any later run can recover the load by re-merging them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playlog.functions.times import as_utc
from playlog.operators import cleaning
from playlog.operators.checks import row_key_sql
from playlog.operators.cursors import with_cursor
from playlog.operators.enrichment import (
    Lookup,
    failed_lookups,
    look_up_ids,
    split_links,
)
from playlog.operators.joins import union_all
from playlog.operators.ranking import first_per_group
from playlog.plans.cursors import current_cursors
from playlog.plans.merging import Merge, prepare_merge, require_valid
from playlog.plans.quarantine import (
    REJECTED_ARTISTS,
    REJECTED_ITEMS,
    REJECTED_LINKS,
    REJECTED_TRACKS,
    quarantine,
)
from playlog.plans.run import Run
from playlog.schemas import (
    ARTIST,
    HANDOFF_TABLES,
    PLAYED,
    TRACK,
    TRACK_ARTIST,
    TableSpec,
)
from playlog.sources.landing import PendingCheckpoint, commit_checkpoint
from playlog.sources.lookups import ARTISTS
from playlog.sources.pages import (
    play_items,
    filter_timestamped_plays,
    get_rejected_items,
)
from playlog.sources.store import Store

# This order preserves referential integrity after each merge.
MERGE_ORDER = (TRACK, PLAYED, ARTIST, TRACK_ARTIST)

# Columns that identify and order batches when each page is cleaned as a separate batch.
PAGE_KEY_COLUMNS = ("fetched_at", "page_id")

# The column reported as ``detail`` for each table in a load's change log.
_DETAIL_COLUMN_BY_TABLE = {
    TRACK: "popularity",
    PLAYED: "track_id",
    ARTIST: "followers",
    TRACK_ARTIST: "artist_position",
}

# Called after each table's merge is committed. An exception aborts the load at that point.
MergeCallback = Callable[[Merge], None]


@dataclass(frozen=True)
class LoadResult:
    """Result of a run. ``resumed`` means it completed an earlier load instead of its own input."""

    store: Store
    merges: list[Merge] = field(default_factory=list)
    counts: dict[str, int] = field(default_factory=dict)
    resumed: bool = False

    def changes(self) -> DataFrame:
        """Return ``table_name, row_key, action, detail`` for each inserted or updated row."""
        changes_by_table = {
            merge.table.spec: merge.changed_rows() for merge in self.merges
        }
        if not changes_by_table:
            changes_by_table[TRACK] = TRACK.empty(self.store.spark).withColumn(
                "action", lit("")
            )
        return union_all(
            df.selectExpr(
                f"'{spec.name}' as table_name",
                f"{row_key_sql(spec)} as row_key",
                "action",
                f"string({_DETAIL_COLUMN_BY_TABLE[spec]}) as detail",
            )
            for spec, df in changes_by_table.items()
        )


class Load(Run):
    """A single load into a store. Call ``begin_staging``, the ``stage_`` methods, then ``merge``."""

    def __init__(self, store: Store, job: str, run_time: datetime):
        super().__init__(store.spark, job)
        self.store = store
        self.run_time = as_utc(run_time)

    def set_aside(
        self, spec: TableSpec, df: DataFrame, reason: str | None = None
    ) -> None:
        metric_name = f"quarantined_{spec.name}"
        self.start_counted(
            metric_name, quarantine, self.store, spec, df, self.run_time, reason
        )

    def read_pages(self, play_pages: DataFrame) -> DataFrame:
        """Parse play pages once, quarantine invalid items and return the timestamped plays."""
        items = self.keep(
            play_items(play_pages),
            plays_landed="unix_timestamp is not null",
            faulty_items="reason is not null",
        )
        if self.counts["faulty_items"]:
            self.set_aside(REJECTED_ITEMS, get_rejected_items(items))
        return filter_timestamped_plays(items, "fetched_at")

    def begin_staging(
        self, handoff: TableSpec | None = None, receipt: PendingCheckpoint | None = None
    ) -> None:
        """Record in the journal that the staging tables are being overwritten.

        After the merge, the input checkpoint (``receipt``) is committed and ``handoff`` is
        cleared.
        """
        handoff_name = handoff.name if handoff else None
        self._record(
            "staging",
            run_time=self.run_time.isoformat(),
            handoff=handoff_name,
            receipt=receipt,
        )

    def stage_tracks(
        self, tracks: DataFrame, batch_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the complete track records and stage each track from its latest batch."""
        is_complete = cleaning.is_complete_track()
        tracks = self.keep(
            tracks,
            tracks_in="true",
            tracks_removed=~is_complete,
            tracks_without_artist=is_complete & cleaning.lacks_artists(),
        )
        if self.counts["tracks_removed"]:
            # For looked-up tracks, status distinguishes a missing response from an incomplete one.
            reason_sql = "status" if "status" in tracks.columns else "'incomplete'"
            rejected = cleaning.to_track_rows(
                tracks.filter(~is_complete), f"{reason_sql} as reason"
            )
            self.set_aside(REJECTED_TRACKS, rejected)
        valid = tracks.filter(is_complete)
        latest = (
            first_per_group(
                valid, ["id"], ", ".join(f"{c} desc" for c in batch_columns)
            )
            if batch_columns
            else valid
        )
        self.start(self._stage, TRACK, cleaning.to_track_rows(latest))
        return valid

    def stage_artists_and_links(
        self,
        tracks: DataFrame,
        artist_lookup: Lookup,
        batch_columns: Sequence[str] = (),
    ) -> None:
        """Start looking up all artists of valid tracks, including stored ones to refresh them."""
        self.start(self._look_up_and_stage, tracks, artist_lookup, batch_columns)

    def stage_plays(self, classified: DataFrame, row_order: str) -> DataFrame:
        """Stage plays with outcome ``kept`` and count the rows dropped by each cleaning rule.

        Returns all classified plays, materialized for the rest of the run.
        """
        classified = self.keep(classified, **cleaning.OUTCOME_COUNTS)
        self._stage(
            PLAYED,
            cleaning.to_play_rows(cleaning.filter_valid_plays(classified), row_order),
        )
        return classified

    def merge(self, on_merged: MergeCallback | None = None) -> LoadResult:
        """Validate the staging tables, then commit their merges in order.

        Data files for all four merges are written concurrently with validation. If validation
        fails, no merge is committed and the load is not marked as staged.
        """
        self.wait()
        store = self.store
        staged = {spec: store.read(spec.staging) for spec in MERGE_ORDER}
        merge_futures = [
            self.start(self._prepare, spec, df) for spec, df in staged.items()
        ]
        require_valid(staged, store)
        self._record("staged")
        merges = [future.result() for future in merge_futures]
        for merge in merges:
            merge.publish()
            name = merge.table.spec.name
            self.counts |= {
                f"inserted_{name}": merge.inserted,
                f"updated_{name}": merge.updated,
            }
            if on_merged:
                on_merged(merge)
        metadata = store.load_journal.latest().notes
        commit_checkpoint(store, metadata.get("receipt") or {})
        if metadata["handoff"]:
            store.table(HANDOFF_TABLES[metadata["handoff"]]).clear()
        self._record("merged", handoff=None, receipt=None)
        return LoadResult(store, merges, self.counts)

    def _look_up_and_stage(
        self, tracks: DataFrame, lookup: Lookup, batch_columns: Sequence[str]
    ) -> None:
        links = cleaning.explode_artist_links(tracks, batch_columns)
        lookup_results = self.keep(
            look_up_ids(links, "artist_id", ARTISTS, lookup, keep=self.keep),
            artists_requested="true",
            artists_failed="status != 'complete'",
        )
        self.start(self._stage, ARTIST, lookup_results.filter("status = 'complete'"))
        links = cleaning.deduplicate_links(links, batch_columns)
        if self.counts["artists_failed"]:
            self.set_aside(REJECTED_ARTISTS, failed_lookups(lookup_results))
            stored = map(self.store.read, (ARTIST, TRACK_ARTIST))
            links, rejected = split_links(
                links, lookup_results, *stored, keep=self.keep
            )
            self.set_aside(REJECTED_LINKS, rejected, "unknown_artist")
        self.start(self._stage, TRACK_ARTIST, links)

    def _prepare(self, spec: TableSpec, staged: DataFrame) -> Merge:
        possible_duplicates = self._late_plays(staged) if spec is PLAYED else None
        return prepare_merge(
            self.store.table(spec), staged, self.run_time, possible_duplicates
        )

    def _late_plays(self, staged: DataFrame) -> DataFrame:
        """Return the keys of plays at or before their listener's cursor.

        Only these can already be stored, so an empty result avoids scanning the plays table.
        """
        late = with_cursor(staged, current_cursors(self.store)).filter("not is_new")
        late = self.keep(late.select(*PLAYED.key), late_plays="true")
        return late if self.counts["late_plays"] else late.filter("false")

    def _stage(self, spec: TableSpec, df: DataFrame) -> None:
        self.counts[f"staged_{spec.name}"] = self.store.table(spec.staging).replace(df)

    def _record(self, state: str, **metadata: Any) -> None:
        journal = self.store.load_journal
        journal.add(journal.latest(), state=state, **metadata)


def get_load_state(store: Store) -> str | None:
    """Return the last load's state (``staging``, ``staged`` or ``merged``), or None if none ran."""
    return store.load_journal.latest().notes.get("state")


def initialize_and_recover(
    store: Store, on_merged: MergeCallback | None = None
) -> LoadResult | None:
    """Create missing tables and resume any staged, interrupted load with its original run time.

    Every load calls this first, as it is about to overwrite the interrupted load's staging tables.
    """
    store.create_tables()
    if get_load_state(store) != "staged":
        return None
    run_time = datetime.fromisoformat(store.load_journal.latest().notes["run_time"])
    with Load(store, "resume", run_time) as load:
        return replace(load.merge(on_merged), resumed=True)
