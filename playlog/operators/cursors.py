"""High-watermark cursors for loading landed plays incrementally."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlog.operators.joins import salted_join, skew_join
from playlog.operators.timeline import with_running_aggregates

_RUN_ORDER = ("fetched_at", "page_id")


def stored_cursors(played: DataFrame) -> DataFrame:
    """Return each listener's latest stored play timestamp (``cursor_ms``) and play count."""
    return played.groupBy("listener_id").agg(
        expr("max(unix_timestamp) as cursor_ms"),
        expr("count(unix_timestamp) as stored_plays"),
    )


def all_cursors(played: DataFrame, listeners: DataFrame) -> DataFrame:
    """Return the stored cursors, plus null cursors for ``listeners`` with no stored plays."""
    timestamps = played.select("listener_id", "unix_timestamp")
    return stored_cursors(
        timestamps.unionByName(
            listeners.select("listener_id"), allowMissingColumns=True
        )
    )


def with_cursor(plays: DataFrame, cursors: DataFrame) -> DataFrame:
    """Add the listener's ``cursor_ms``, and flag plays after it or without one as ``is_new``."""
    joined = salted_join(plays, cursors, "listener_id", "left")
    return joined.selectExpr(
        "*", "coalesce(unix_timestamp > cursor_ms, true) as is_new"
    )


def filter_after_cursor(plays: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return plays after their listener's cursor, each from the first page that contains it."""
    rank_sql = "rank() over (partition by listener_id, unix_timestamp, track_id order by page_id)"
    return (
        with_cursor(plays, cursors)
        .filter("is_new")
        .selectExpr(*plays.columns, f"{rank_sql} as _delivery")
        .filter("_delivery = 1")
        .drop("_delivery")
    )


def _filter_accepted_replays(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep replays whose original play is at or before the run's cursor.

    The input must be sorted by listener and run order.
    """
    listener_id = page_id = None
    for batch in batches:
        mask = []
        for replay in batch.to_pylist():
            if replay["listener_id"] != listener_id:
                listener_id = replay["listener_id"]
                watermark = float("-inf")
            if replay["page_id"] != page_id:
                page_id, cursor = replay["page_id"], watermark
            mask.append(replay["certain"] or replay["replayed_ms"] <= cursor)
            if mask[-1]:
                watermark = max(watermark, replay["unix_timestamp"])
        yield batch.filter(pa.array(mask, pa.bool_()))


def _cursor_per_page(classified_plays: DataFrame) -> DataFrame:
    """Compute each page's ``cursor_before``, the latest play timestamp stored before its run.

    This is a running maximum over ``kept`` plays, with one exception. A replay is accepted if the
    cursor filters out its original play, and it advances the cursor if it is also the page's
    latest play. Only those few replays need to be evaluated sequentially.
    """
    pages = classified_plays.groupBy("listener_id", *_RUN_ORDER).agg(
        expr("max(cursor_ms) as stored_ms"),
        expr("max(if(outcome = 'kept', unix_timestamp, null)) as kept_ms"),
        expr("max(if(outcome != 'no_track', unix_timestamp, null)) as newest_ms"),
    )
    bound_aggs = {
        "lowest_cursor": ("max", "kept_ms"),
        "highest_cursor": ("max", "newest_ms"),
    }
    cursor_bounds = with_running_aggregates(
        pages, "listener_id", _RUN_ORDER, before=bound_aggs
    )
    candidate_replays = (
        skew_join(
            classified_plays.filter("outcome = 'replay'"),
            cursor_bounds,
            ["listener_id", *_RUN_ORDER],
        )
        .filter("replayed_ms <= highest_cursor")
        .filter("coalesce(unix_timestamp > greatest(lowest_cursor, kept_ms), true)")
        .selectExpr(
            "listener_id",
            *_RUN_ORDER,
            "unix_timestamp",
            "replayed_ms",
            "coalesce(replayed_ms <= lowest_cursor, false) as certain",
        )
        .distinct()
        .repartition("listener_id")
        .sortWithinPartitions("listener_id", *_RUN_ORDER)
        .drop("fetched_at")
    )
    accepted = (
        candidate_replays.mapInArrow(_filter_accepted_replays, candidate_replays.schema)
        .groupBy("page_id")
        .agg(expr("max(unix_timestamp) as passed_ms"))
    )
    cursor_aggs = {"reached_ms": ("max", "greatest(kept_ms, passed_ms)")}
    cursors = with_running_aggregates(
        pages.join(accepted, "page_id", "left"), "listener_id", _RUN_ORDER, cursor_aggs
    )
    return cursors.selectExpr(
        "page_id", "greatest(stored_ms, reached_ms) as cursor_before"
    )


def apply_incremental_cursor(classified_plays: DataFrame) -> DataFrame:
    """Return the plays that one run per page would ingest, with ``cursor_before`` and ``outcome``.

    ``classified_plays`` holds the plays after the stored ``cursor_ms``, cleaned per page. A run
    skips plays at or before its cursor, so a replay of one of those is reclassified as ``kept``.
    """
    new_plays = skew_join(
        classified_plays, _cursor_per_page(classified_plays), "page_id"
    ).filter("cursor_before is null or unix_timestamp > cursor_before")
    outcome_sql = (
        "if(outcome = 'replay' and replayed_ms <= cursor_before, 'kept', outcome)"
    )
    return new_plays.withColumn("outcome", expr(outcome_sql))
