"""Streaming upserts into the artist table from lookup responses that may arrive out of order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.times import utc_now
from playlog.functions.values import all_non_empty
from playlog.operators.ranking import first_per_group
from playlog.plans.merging import prepare_merge
from playlog.plans.quarantine import REJECTED_ARTIST_ENTRIES, quarantine
from playlog.plans.run import Run
from playlog.schemas import ARTIST, AUDIT_COLUMNS, TableSpec
from playlog.sources.lookups import LATEST_RESPONSE_ORDER
from playlog.sources.pages import flatten_artists
from playlog.sources.store import Store
from playlog.streaming.runner import start_job

# Tracks the last response applied to each artist, so a stale response cannot overwrite newer data.
ARTIST_ORIGINS = TableSpec(
    "artist_origins",
    {"id": "string", "fetched_at": "timestamp", "page_id": "bigint", **AUDIT_COLUMNS},
    key=("id",),
    area="state",
)


def upsert_artist_responses(
    store: Store, artist_pages: DataFrame, run_time: datetime
) -> None:
    """Upsert the latest complete record for each artist, unless a newer one was already applied."""
    is_complete = all_non_empty(ARTIST.required)
    with Run(store.spark, "apply artist answers") as run:
        entries = run.keep(
            flatten_artists(artist_pages), entries="true", incomplete=~is_complete
        )
        if run.counts["incomplete"]:
            rejected = entries.filter(~is_complete)
            run.start(
                quarantine,
                store,
                REJECTED_ARTIST_ENTRIES,
                rejected,
                run_time,
                "incomplete",
            )
        origins = store.read(ARTIST_ORIGINS).join(entries, "id", "left_semi")
        updates = run.keep(
            first_per_group(entries.filter(is_complete), ["id"], LATEST_RESPONSE_ORDER)
            .join(
                origins.selectExpr("id", "(fetched_at, page_id) as applied"),
                "id",
                "left",
            )
            .filter("applied is null or (fetched_at, page_id) > applied")
        )
        # Commit origins last: if the job fails between commits, the retry reapplies the updates.
        merge_futures = [
            run.start(prepare_merge, store.table(spec), updates, run_time)
            for spec in (ARTIST, ARTIST_ORIGINS)
        ]
        for future in merge_futures:
            future.result().publish()


def start(
    artist_pages: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _batch_no: int) -> None:
        upsert_artist_responses(store, batch_df, utc_now())

    return start_job(artist_pages, store, "artists", process_batch, interval)


def get_current_artists(store: Store) -> DataFrame:
    """Return all artists with ``as_of``, the fetch time of the last applied response or null."""
    origins = store.read(ARTIST_ORIGINS).selectExpr("id", "fetched_at as as_of")
    return store.read(ARTIST).drop(*AUDIT_COLUMNS).join(origins, "id", "left")
