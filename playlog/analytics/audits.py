"""Data quality audits for missing plays, overstated listening time and failed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, timestamp_millis

from playlog.analytics.credits import lead_credits
from playlog.functions.times import year_and_month
from playlog.operators.cleaning import REPLAY_WINDOW_MS
from playlog.operators.joins import skew_join, union_all
from playlog.operators.timeline import SLICE_MS, compute_time_gaps
from playlog.scratch import materialize
from playlog.sources.pages import PAGE_LIMIT, count_page_items

_PLAY_KEY = ("listener_id", "track_id", "unix_timestamp")


def reconcile_history(
    history_plays: DataFrame, plays: DataFrame, tolerance_ms: int = REPLAY_WINDOW_MS
) -> DataFrame:
    """Count exported plays with an exact, near or missing stored match, per listener and month.

    Plays are compared within time slices. A stored play near a boundary is replicated to both
    slices, so the closest match for each exported play can be found in a single sorted pass.
    """
    first_slice, current_slice, last_slice = (
        f"floor((unix_timestamp + {offset_ms}) / {SLICE_MS})"
        for offset_ms in (-tolerance_ms, 0, tolerance_ms)
    )
    stored = plays.selectExpr(
        *_PLAY_KEY,
        "unix_timestamp as stored_ms",
        f"explode(sequence({first_slice}, {last_slice})) as slice",
    )
    exported = (
        history_plays.select(*_PLAY_KEY)
        .distinct()
        .selectExpr("*", f"{current_slice} as slice")
    )
    timeline = union_all([stored, exported])
    window = (
        "partition by listener_id, track_id, slice order by unix_timestamp, stored_ms"
    )
    distance_expr = f"""least(unix_timestamp - lag(stored_ms) ignore nulls over ({window}),
                         lead(stored_ms) ignore nulls over ({window}) - unix_timestamp,
                         {tolerance_ms}) as distance"""
    return (
        timeline.selectExpr("*", distance_expr)
        .filter("stored_ms is null")
        .groupBy("listener_id", *year_and_month(timestamp_millis("unix_timestamp")))
        .agg(
            expr("count(*) as history_plays"),
            expr("count_if(distance = 0) as exact_plays"),
            expr(f"count_if(distance > 0 and distance < {tolerance_ms}) as near_plays"),
            expr(f"count_if(distance = {tolerance_ms}) as missing_plays"),
        )
    )


def credited_vs_played_time(
    history_plays: DataFrame, tracks: DataFrame, links: DataFrame
) -> DataFrame:
    """Compare each artist's credited time (full track durations) with the actual ``ms_played``.

    Exported plays are deduplicated, keeping the largest ``ms_played``. Rows where it is null or
    negative are excluded.
    """
    per_track = (
        history_plays.filter("ms_played >= 0")
        .groupBy(*_PLAY_KEY)
        .agg(expr("max(ms_played) as ms_played"))
        .groupBy("track_id")
        .agg(expr("count(*) as plays"), expr("sum(ms_played) as ms_heard"))
    )
    return (
        skew_join(lead_credits(tracks, links), per_track, "track_id")
        .groupBy("artist_id")
        .agg(
            expr("sum(plays) as plays"),
            expr("sum(plays * duration_ms) div 1000 as sec_credited"),
            expr("sum(ms_heard) div 1000 as sec_heard"),
            expr("try_divide(sum(ms_heard), sum(plays * duration_ms)) as heard_ratio"),
        )
    )


def poll_health(play_pages: DataFrame) -> DataFrame:
    """Report each listener's failed, empty and full polls, and the longest gap between successes.

    A poll fetches one page and does not paginate, so a full page or a long gap means that plays
    may have been missed.
    """
    polls = materialize(count_page_items(play_pages))
    successful_polls = polls.filter("items is not null").selectExpr(
        "*", "unix_micros(fetched_at) as micros"
    )
    longest_gaps = (
        compute_time_gaps(successful_polls, "listener_id", "micros", SLICE_MS * 1000)
        .groupBy("listener_id")
        .agg(expr("max(gap) div 1000000 as longest_gap_sec"))
    )
    counts = polls.groupBy("listener_id").agg(
        expr("count(*) as polls"),
        expr("count_if(items is null) as failed_polls"),
        expr("count_if(items = 0) as empty_polls"),
        expr(f"count_if(items >= {PAGE_LIMIT}) as full_polls"),
        expr("max(if(items is null, null, fetched_at)) as last_success"),
    )
    return counts.join(longest_gaps, "listener_id", "left")
