"""Sessionize plays by inactivity gap, and count track transitions within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlog.operators.timeline import with_previous_row

# Maximum gap between consecutive plays in the same session.
SESSION_GAP_MS = 1_800_000


def with_time_slot(plays_df: DataFrame, max_gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Add a time ``slot`` short enough that all of a listener's plays in it share a session."""
    return plays_df.selectExpr("*", f"floor(unix_timestamp / {max_gap_ms + 1}) as slot")


def aggregate_slot_spans(
    plays_df: DataFrame, max_gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Aggregate plays to one span per listener and slot: ``start_ms``, ``end_ms`` and ``plays``.

    Regardless of play volume, 30-minute slots produce at most 48 rows per listener and day, so a
    listener's spans safely fit in one window partition.
    """
    return (
        with_time_slot(plays_df, max_gap_ms)
        .groupBy("listener_id", "slot")
        .agg(
            expr("min(unix_timestamp) as start_ms"),
            expr("max(unix_timestamp) as end_ms"),
            expr("count(*) as plays"),
        )
    )


def assign_session_numbers(
    spans_df: DataFrame, max_gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Add each span's ``session_no``, numbered from 1 in time order. Spans may overlap."""
    window = "partition by listener_id order by start_ms, end_ms"
    previous_end = (
        f"max(end_ms) over ({window} rows between unbounded preceding and 1 preceding)"
    )
    flagged_df = spans_df.selectExpr(
        "*", f"if(start_ms - {previous_end} <= {max_gap_ms}, 0, 1) as _starts"
    )
    return flagged_df.selectExpr(
        *spans_df.columns, f"sum(_starts) over ({window}) as session_no"
    )


def merge_spans_into_sessions(
    spans_df: DataFrame, max_gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap_ms`` apart into sessions."""
    return (
        assign_session_numbers(spans_df, max_gap_ms)
        .groupBy("listener_id", "session_no")
        .agg(
            expr("min(start_ms) as start_ms"),
            expr("max(end_ms) as end_ms"),
            expr("sum(plays) as plays"),
        )
        .drop("session_no")
    )


def count_track_transitions(
    plays_df: DataFrame, max_gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Count how many ``times`` one track directly followed another, or itself, within a session."""
    return (
        with_previous_row(plays_df, ["listener_id"], max_gap_ms, ["track_id"])
        .filter("follows")
        .selectExpr("previous_track_id as track_id", "track_id as next_track_id")
        .groupBy("track_id", "next_track_id")
        .agg(expr("count(*) as times"))
    )
