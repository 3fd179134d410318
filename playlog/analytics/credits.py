"""Artist attribution: each play credits the full track duration to every lead artist."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from playlog.functions.times import UTC, year_and_month
from playlog.operators.joins import salted_join, skew_join
from playlog.operators.ranking import first_per_group

MONTHLY_KEY = ("listener_id", "year_played", "month_played", "artist_id")


def lead_links(links: DataFrame) -> DataFrame:
    return links.filter("artist_position = 0").select("track_id", "artist_id")


def track_durations(tracks: DataFrame) -> DataFrame:
    return tracks.selectExpr("id as track_id", "duration_ms")


def lead_credits(tracks: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``weight`` (play count) and ``duration_ms`` a play credits to each lead artist."""
    credits = skew_join(lead_links(links), track_durations(tracks), "track_id")
    return credits.selectExpr("*", "1 as weight")


def count_plays(plays: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count plays by ``group_cols`` and track. Pre-aggregating avoids join skew on hot tracks."""
    return plays.groupBy(*group_cols, "track_id").agg(expr("count(*) as plays"))


def count_monthly_plays(
    plays: DataFrame, *group_cols: Column | str, zone: str = UTC
) -> DataFrame:
    """Like :func:`count_plays`, but also group by ``year`` and ``month`` and drop undated plays."""
    dated_plays = plays.filter("played_at is not null")
    return count_plays(dated_plays, *group_cols, *year_and_month("played_at", zone))


def join_dated_plays(
    plays: DataFrame,
    track_details: DataFrame,
    how: str = "inner",
    zone: str = UTC,
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Join dated plays to ``track_details`` and add ``year`` and ``month`` columns.

    Intended for per-listener totals. Pre-aggregating would still leave one row per listener for a
    hot track, so it would add a shuffle without removing the need for salting.
    """
    dated_plays = plays.filter("played_at is not null")
    joined = salted_join(
        dated_plays, track_details, "track_id", how, hot, spread_by="played_at"
    )
    return joined.select("*", *year_and_month("played_at", zone))


def monthly_totals(
    plays: DataFrame,
    credits: DataFrame,
    zone: str = UTC,
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Aggregate ``plays`` and ``ms_listened`` by listener, month and artist.

    Undated plays and plays with no match in ``credits`` are excluded. A track with two lead artists
    counts in full for both. Pass known hot track keys as ``hot`` to skip the skew detection scan.
    """
    return (
        join_dated_plays(plays, credits, zone=zone, hot=hot)
        .withColumnsRenamed({"year": "year_played", "month": "month_played"})
        .groupBy(*MONTHLY_KEY)
        .agg(expr("sum(weight) as plays"), expr("sum(duration_ms) as ms_listened"))
    )


def top_artists(monthly_stats: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each listener's top artist by listening time per month, excluding unknown artists.

    Ties are broken by lowest id. ``image`` is the URL of the artist's second (medium-size) image.
    """
    details = artists.selectExpr(
        "id as artist_id", "name", "get(images, 1).url as image"
    )
    matched = skew_join(
        monthly_stats, details.select("artist_id"), "artist_id", "left_semi"
    )
    top_ranked = first_per_group(
        matched, MONTHLY_KEY[:3], "sec_listened desc, artist_id"
    )
    return skew_join(top_ranked, details, "artist_id").selectExpr(
        "listener_id",
        "year_played as year",
        "month_played as month",
        "artist_id",
        "name",
        "image",
        "sec_listened div 60 as min_listened",
    )


def artist_months_in_zone(
    plays: DataFrame, tracks: DataFrame, links: DataFrame, zone: str
) -> DataFrame:
    """Compute each artist's monthly listening totals in the given time zone.

    ``shifted_plays`` counts the plays that fall in a different month in UTC.
    """
    utc_month = year_and_month("played_at")[1].alias("utc_month")
    counts = count_monthly_plays(plays, utc_month, zone=zone)
    return (
        skew_join(counts, lead_credits(tracks, links), "track_id")
        .groupBy("year", "month", "artist_id")
        .agg(
            expr("sum(plays * duration_ms) div 1000 as sec_listened"),
            expr("sum(plays) as plays"),
            expr("sum(if(month = utc_month, 0, plays)) as shifted_plays"),
        )
        .withColumnsRenamed({"year": "year_played", "month": "month_played"})
    )


def time_by_role(plays: DataFrame, tracks: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each artist's plays and time by role (lead or guest), and count guest-only listeners.

    Every artist on a track is credited with its full duration. Undated plays are included.
    """
    roles = skew_join(links, track_durations(tracks), "track_id")
    per_listener = (
        salted_join(plays, roles, "track_id")
        .groupBy("artist_id", "listener_id")
        .agg(
            expr("count_if(artist_position = 0) as lead_plays"),
            expr("count_if(artist_position != 0) as guest_plays"),
            expr("sum(if(artist_position = 0, duration_ms, 0)) as lead_ms"),
            expr("sum(if(artist_position = 0, 0, duration_ms)) as guest_ms"),
        )
    )
    return per_listener.groupBy("artist_id").agg(
        expr("sum(lead_plays) as lead_plays"),
        expr("sum(guest_plays) as guest_plays"),
        expr("sum(lead_ms) div 1000 as lead_sec"),
        expr("sum(guest_ms) div 1000 as guest_sec"),
        expr("count_if(lead_plays = 0) as guest_only_listeners"),
    )


def lead_conflicts(plays: DataFrame, tracks: DataFrame, links: DataFrame) -> DataFrame:
    """Find tracks without exactly one lead artist and the listening time miscounted as a result.

    Links are never updated, so a track whose lead was replaced ends up with two. ``miscounted_ms``
    is positive for overcounted time and negative for unattributed time.
    """
    leads = (
        lead_links(links)
        .groupBy("track_id")
        .agg(expr("collect_list(artist_id) as leads"))
    )
    return (
        track_durations(tracks)
        .join(leads, "track_id", "left")
        .filter("array_size(leads) is distinct from 1")
        .join(count_plays(plays.filter("played_at is not null")), "track_id", "left")
        .fillna({"plays": 0})
        .selectExpr(
            "track_id",
            "coalesce(sort_array(leads), array()) as lead_artist_ids",
            "plays",
            "plays * duration_ms * (coalesce(array_size(leads), 0) - 1) as miscounted_ms",
        )
    )
