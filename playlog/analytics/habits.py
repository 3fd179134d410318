"""Listener behaviour: sessions, streaks, hourly activity, artist discovery and audio profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playlog.analytics.credits import join_dated_plays, track_durations, lead_links
from playlog.functions.times import UTC, local_date, local_hour
from playlog.functions.values import finite_or_null
from playlog.operators.joins import salted_join, skew_join
from playlog.operators.sessions import (
    SESSION_GAP_MS,
    assign_session_numbers,
    aggregate_slot_spans,
    with_time_slot,
)

PROFILE_MEASURES = ("danceability", "energy", "valence", "acousticness", "tempo")


def session_summaries(
    plays: DataFrame, tracks: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return each session's start, end, play count, distinct track count and listening time.

    A gap of exactly ``gap_ms`` does not start a new session. Every play belongs to a session, but
    plays of unknown tracks add no listening time.
    """
    session_slots = assign_session_numbers(
        aggregate_slot_spans(plays, gap_ms), gap_ms
    ).drop("plays")
    plays_with_duration = salted_join(
        with_time_slot(plays, gap_ms), track_durations(tracks), "track_id", "left"
    )
    return (
        skew_join(plays_with_duration, session_slots, ["listener_id", "slot"])
        .groupBy("listener_id", "session_no")
        .agg(
            expr("min(start_ms) as start_ms"),
            expr("max(end_ms) as end_ms"),
            expr("count(*) as plays"),
            expr("count(distinct track_id) as tracks"),
            expr("sum(coalesce(duration_ms, 0)) div 1000 as sec_listened"),
        )
    )


def longest_streaks(plays: DataFrame) -> DataFrame:
    """Count each listener's streaks of consecutive active UTC days and find the longest.

    Ties are broken by earliest start. Plays are deduplicated by listener and day first, so each
    window partition has at most one row per calendar day.
    """
    dated_plays = plays.filter("played_at is not null")
    active_days = dated_plays.select(
        "listener_id", local_date("played_at").alias("day")
    ).distinct()
    # Gaps and islands: the date minus its row number is constant within a streak.
    streak_expr = "unix_date(day) - row_number() over (partition by listener_id order by day) as streak"
    return (
        active_days.selectExpr("*", streak_expr)
        .groupBy("listener_id", "streak")
        .agg(
            expr("count(*) as days"),
            expr("min(day) as first"),
            expr("max(day) as last"),
        )
        .groupBy("listener_id")
        .agg(
            expr("sum(days) as active_days"),
            expr("count(*) as streaks"),
            expr("max(days) as longest_days"),
            expr("min_by(first, (-days, first)) as longest_start"),
            expr("min_by(last, (-days, first)) as longest_end"),
        )
    )


def weekly_clock(plays: DataFrame, tracks: DataFrame, zone: str = UTC) -> DataFrame:
    """Aggregate each listener's plays by local weekday (1 is Monday) and hour.

    A track's full duration is attributed to the hour in which it ended. ``share`` is the fraction
    of the listener's dated plays in that hour; each window partition has at most 168 rows.
    """
    weekday = (F.weekday(local_date("played_at", zone)) + 1).alias("weekday")
    hour = local_hour("played_at", zone).alias("hour")
    return (
        join_dated_plays(plays, track_durations(tracks), "left")
        .groupBy("listener_id", weekday, hour)
        .agg(
            expr("count(*) as plays"),
            expr("sum(coalesce(duration_ms, 0)) div 1000 as sec_listened"),
        )
        .selectExpr("*", "plays / sum(plays) over (partition by listener_id) as share")
    )


def monthly_discoveries(plays: DataFrame, links: DataFrame) -> DataFrame:
    """Count new, retained (month over month) and returning artists per listener and month.

    Only lead artists are included, and each counts once regardless of play count.
    """
    monthly_artists = (
        join_dated_plays(plays, lead_links(links))
        .selectExpr("listener_id", "artist_id", "year", "month")
        .distinct()
    )
    window = "partition by listener_id, artist_id order by year, month"
    previous_active_month = f"lag(year * 12 + month) over ({window})"
    return (
        monthly_artists.selectExpr(
            "*", f"year * 12 + month - {previous_active_month} as months_since"
        )
        .groupBy("listener_id", "year", "month")
        .agg(
            expr("count(*) as artists"),
            expr("count_if(months_since is null) as new_artists"),
            expr("count_if(months_since = 1) as kept_artists"),
            expr("count_if(months_since > 1) as returned_artists"),
        )
    )


def monthly_sound(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Compute average audio features per listener and month.

    Averages are taken over plays, not tracks, and ignore null and non-finite values.
    ``major_share`` only considers plays with a known mode.
    """
    audio_features = features.select(
        "track_id",
        expr("1 as described"),
        expr("int(mode = 1) as major"),
        *[finite_or_null(name).alias(name) for name in PROFILE_MEASURES],
    )
    avg_columns = {f"avg_{name}": name for name in PROFILE_MEASURES} | {
        "major_share": "major"
    }
    return (
        join_dated_plays(plays, audio_features, "left")
        .groupBy("listener_id", "year", "month")
        .agg(
            expr("count(*) as plays"),
            expr("count(described) as plays_with_features"),
            *[
                expr(f"avg({column}) as {alias}")
                for alias, column in avg_columns.items()
            ],
        )
    )
