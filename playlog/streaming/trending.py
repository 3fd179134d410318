"""Streaming chart of the most played tracks per sliding window, computed from landed pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.times import utc_now
from playlog.operators.ranking import top_n_per_group
from playlog.plans.merging import prepare_merge
from playlog.schemas import TableSpec
from playlog.scratch import ScratchFolder
from playlog.sources.pages import flatten_plays
from playlog.sources.store import Store
from playlog.streaming.runner import is_batch_committed, start_job

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

# Deduplication state. Retains all counted plays, as overlapping pages can redeliver one at any time.
COUNTED_PLAYS = TableSpec(
    "counted_plays",
    {"listener_id": "bigint", "unix_timestamp": "bigint", "track_id": "string"},
    key=("listener_id", "unix_timestamp", "track_id"),
    time_key="unix_timestamp",
    area="state",
)

WINDOW_COUNTS = TableSpec(
    "track_window_sums",
    {"window_start": "timestamp", "track_id": "string", "plays": "bigint"},
    key=("window_start", "track_id"),
    summed=True,
    area="stats",
)


def _count_plays_per_window(plays: DataFrame) -> DataFrame:
    window = F.window(timestamp_millis("unix_timestamp"), WINDOW_LENGTH, WINDOW_SLIDE)
    counts = plays.groupBy(window, "track_id").count()
    return counts.selectExpr(
        "window.start as window_start", "track_id", "count as plays"
    )


def count_pages(store: Store, play_pages: DataFrame, batch_no: int) -> None:
    """Deduplicate a micro-batch against earlier pages and add its new plays to the window counts.

    The deduplication state is committed last. If the job fails before then, the retry finds the
    same new plays and skips the append if the counts for this batch are already committed.
    """
    plays = (
        flatten_plays(play_pages).filter("track_id != ''").select(*COUNTED_PLAYS.key)
    )
    counts_table = store.table(WINDOW_COUNTS)
    with ScratchFolder(store.spark) as scratch:
        merge = prepare_merge(
            store.table(COUNTED_PLAYS), scratch.keep(plays.distinct()), utc_now()
        )
        if merge.inserted and not is_batch_committed(counts_table, batch_no):
            counts_table.append(
                _count_plays_per_window(merge.changed_rows()), batch_no=batch_no
            )
    merge.publish()
    counts_table.compact_if_due()


def start(
    play_pages: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    return start_job(
        play_pages, store, "trending", partial(count_pages, store), interval
    )


def build_trending_chart(store: Store, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most played tracks per window, breaking ties by lowest track ID."""
    chart = top_n_per_group(
        store.read(WINDOW_COUNTS), ["window_start"], "plays desc, track_id", top_n
    )
    return chart.select("window_start", "place", "track_id", "plays")
