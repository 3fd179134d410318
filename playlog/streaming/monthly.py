"""Streaming aggregation of stored plays into monthly listening time per listener and artist."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlog.analytics.credits import MONTHLY_KEY, lead_credits, monthly_totals
from playlog.plans.monthly import ARTIST_MONTHLY
from playlog.schemas import TRACK, TRACK_ARTIST, TableSpec
from playlog.sources.store import Store
from playlog.streaming.runner import start_plays_consumer, is_batch_committed, start_job

# Separate from the batch job's table, which may already include these plays, to avoid double counting.
LIVE_MONTHLY = TableSpec(
    "live_monthly_sums",
    {
        name: ARTIST_MONTHLY.columns[name]
        for name in (*MONTHLY_KEY, "plays", "ms_listened")
    },
    key=MONTHLY_KEY,
    summed=True,
    area="stats",
)


def add_plays(store: Store, played: DataFrame, batch_no: int) -> None:
    """Append the partial aggregates for a micro-batch, unless it is already committed."""
    table = store.table(LIVE_MONTHLY)
    if not is_batch_committed(table, batch_no):
        credits = lead_credits(store.read(TRACK), store.read(TRACK_ARTIST))
        table.append(monthly_totals(played, credits), batch_no=batch_no)
        table.compact_if_due()


def start(
    played: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    return start_job(played, store, "monthly", partial(add_plays, store), interval)


def follow(store: Store, interval: str | None = None) -> StreamingQuery:
    """Consume plays from the store, attributing each using its track data at processing time."""
    return start_plays_consumer(store, "monthly", LIVE_MONTHLY, add_plays, interval)


def get_live_totals(store: Store) -> DataFrame:
    """Return plays and listening time across all batches, truncated to seconds after summing."""
    totals = store.read(LIVE_MONTHLY)
    return totals.selectExpr(
        *MONTHLY_KEY, "plays", "ms_listened div 1000 as sec_listened"
    )
