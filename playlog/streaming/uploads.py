"""Streaming ingestion of uploaded history files, deduplicating plays across exports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playlog.functions.times import utc_now
from playlog.plans.merging import prepare_merge
from playlog.plans.quarantine import REJECTED_FILES, quarantine
from playlog.plans.run import Run
from playlog.schemas import TableSpec
from playlog.sources.history import (
    DEFAULT_FORMATS,
    ExportFormat,
    parse_history_entries,
    filter_history_plays,
)
from playlog.sources.store import Store
from playlog.streaming.runner import start_job

UPLOADED_PLAYS = TableSpec(
    "uploaded_plays",
    {
        "listener_id": "bigint",
        "unix_timestamp": "bigint",
        "track_id": "string",
        "played_at": "timestamp",
    },
    key=("listener_id", "unix_timestamp", "track_id"),
    time_key="unix_timestamp",
)


def import_files(
    store: Store,
    files: DataFrame,
    run_time: datetime,
    formats: Sequence[ExportFormat] = DEFAULT_FORMATS,
) -> None:
    """Insert plays that are not already in the table and quarantine unreadable files."""
    is_unreadable = "status = 'unreadable'"
    with Run(store.spark, "import history files") as run:
        entries = run.keep(
            parse_history_entries(files, formats), unreadable_files=is_unreadable
        )
        if run.counts["unreadable_files"]:
            rejected = entries.filter(is_unreadable)
            run.start(
                quarantine, store, REJECTED_FILES, rejected, run_time, "unreadable"
            )
        plays = filter_history_plays(entries).select(*UPLOADED_PLAYS.key).distinct()
        timestamped_plays = plays.selectExpr(
            "*", "timestamp_millis(unix_timestamp) as played_at"
        )
        merge = prepare_merge(
            store.table(UPLOADED_PLAYS), timestamped_plays, run_time
        ).publish()
        run.counts["inserted"] = merge.inserted


def start(
    files: DataFrame,
    store: Store,
    interval: str | None = None,
    formats: Sequence[ExportFormat] = DEFAULT_FORMATS,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _batch_no: int) -> None:
        import_files(store, batch_df, utc_now(), formats)

    return start_job(files, store, "uploads", process_batch, interval)
