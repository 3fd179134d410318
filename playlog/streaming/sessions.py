"""Streaming sessionization of plays. A late-arriving play can extend a session or merge two."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from playlog.operators.joins import union_all
from playlog.operators.sessions import (
    SESSION_GAP_MS,
    merge_spans_into_sessions,
    aggregate_slot_spans,
)
from playlog.schemas import TableSpec
from playlog.scratch import ScratchFolder
from playlog.sources.store import Store
from playlog.streaming.runner import start_plays_consumer, is_batch_committed, start_job

LIVE_SESSIONS = TableSpec(
    "live_session_spans",
    {
        "listener_id": "bigint",
        "start_ms": "bigint",
        "end_ms": "bigint",
        "plays": "bigint",
    },
    key=("listener_id", "start_ms"),
    time_key="start_ms",
    area="stats",
)


def _filter_nearby_sessions(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    """Return sessions within one session gap of the time range of their listener's new spans.

    Files are ordered by time, so those outside the batch's overall time range are pruned.
    """
    bounds = [
        expr(f"min(start_ms) - {SESSION_GAP_MS} as from_ms"),
        expr(f"max(end_ms) + {SESSION_GAP_MS} as to_ms"),
    ]
    from_ms, to_ms = spans.agg(*bounds).first()
    return (
        sessions.filter((col("end_ms") >= from_ms) & (col("start_ms") <= to_ms))
        .join(spans.groupBy("listener_id").agg(*bounds), "listener_id")
        .filter("end_ms >= from_ms and start_ms <= to_ms")
        .select(*sessions.columns)
    )


def add_plays(store: Store, played: DataFrame, batch_no: int) -> None:
    """Merge a micro-batch into nearby sessions, writing only those. Skip committed batches."""
    table = store.table(LIVE_SESSIONS)
    if is_batch_committed(table, batch_no):
        return
    with ScratchFolder(store.spark) as scratch:
        spans = scratch.keep(aggregate_slot_spans(played).drop("slot"))
        existing = scratch.keep(_filter_nearby_sessions(table.read(), spans))
        merged = merge_spans_into_sessions(spans.unionByName(existing)).withColumn(
            "action", lit("updated")
        )
        obsolete = existing.join(merged, list(LIVE_SESSIONS.key), "left_anti")
        changes = union_all([merged, obsolete.withColumn("action", lit("deleted"))])
        table.patch(changes, batch_no=batch_no)
    table.compact_if_due()


def start(
    played: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    return start_job(played, store, "sessions", partial(add_plays, store), interval)


def follow(store: Store, interval: str | None = None) -> StreamingQuery:
    """Update sessions as plays are committed to the store."""
    return start_plays_consumer(store, "sessions", LIVE_SESSIONS, add_plays, interval)
