"""Rankings and listening totals for artists, tracks, albums and genres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from playlog.analytics.credits import (
    count_monthly_plays,
    join_dated_plays,
    track_durations,
    lead_credits,
    lead_links,
    monthly_totals,
)
from playlog.operators.joins import salted_join, skew_join
from playlog.operators.ranking import top_n_per_group
from playlog.operators.sessions import count_track_transitions
from playlog.scratch import materialize


def _previous_month_ranks(chart: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each charted artist's previous-month rank by counting artists at or above them.

    This works for any rank without sorting all of a month's artists in one task. The chart has a
    bounded number of rows per calendar month, so it is safe to broadcast at any data volume.
    """
    previous_totals = totals.selectExpr(
        "period + 1 as period", "artist_id", "sec_listened"
    )
    charted_totals = previous_totals.join(chart, ["period", "artist_id"], "left_semi")
    comparison_totals = previous_totals.toDF("period", "rival_id", "rival_sec")
    return (
        comparison_totals.join(broadcast(charted_totals), "period")
        .filter(
            "rival_sec > sec_listened or (rival_sec = sec_listened and rival_id <= artist_id)"
        )
        .groupBy("period", "artist_id")
        .agg(expr("count(*) as previous_place"))
    )


def artist_chart(
    plays: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    links: DataFrame,
    places: int = 10,
) -> DataFrame:
    """Return the top artists by listening time per UTC month, with their previous-month rank.

    Ties are broken by lowest artist id. ``previous_place`` may exceed ``places``, and is null if
    the artist had no plays in the previous month. Artists missing from ``artists`` get a null name.
    """
    totals = materialize(
        monthly_totals(plays, lead_credits(tracks, links))
        .groupBy("year_played", "month_played", "artist_id")
        .agg(
            expr("sum(ms_listened) div 1000 as sec_listened"),
            expr("count(*) as listeners"),
        )
        .selectExpr("*", "year_played * 12 + month_played as period")
    )
    chart = materialize(
        top_n_per_group(totals, ["period"], "sec_listened desc, artist_id", places)
    )
    names = artists.selectExpr("id as artist_id", "name").join(
        chart, "artist_id", "left_semi"
    )
    return (
        chart.join(
            _previous_month_ranks(chart, totals), ["period", "artist_id"], "left"
        )
        .join(names, "artist_id", "left")
        .selectExpr(
            "year_played as year",
            "month_played as month",
            "place",
            "artist_id",
            "name",
            "sec_listened",
            "listeners",
            "previous_place",
        )
    )


def top_tracks_per_year(
    plays: DataFrame, tracks: DataFrame, places: int = 5
) -> DataFrame:
    """Return each listener's most played tracks per UTC year, excluding unknown tracks.

    Ties are broken by lowest track id. Titles are joined after ranking, so they are only shuffled
    with the top-ranked rows.
    """
    play_counts = (
        join_dated_plays(plays, track_durations(tracks))
        .groupBy("listener_id", "year", "track_id", "duration_ms")
        .agg(expr("count(*) as plays"))
    )
    top_tracks = materialize(
        top_n_per_group(
            play_counts, ["listener_id", "year"], "plays desc, track_id", places
        )
    )
    titles = tracks.selectExpr("id as track_id", "name", "album_name")
    return salted_join(
        top_tracks, titles, "track_id", spread_by="listener_id"
    ).selectExpr(
        "listener_id",
        "year",
        "place",
        "track_id",
        "name",
        "album_name",
        "plays",
        "plays * duration_ms div 60000 as min_listened",
    )


def album_totals(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Compute listening totals per album and count the listeners who played all of its tracks.

    Albums are derived from ``tracks``; conflicting album names resolve to the minimum. Unplayed
    albums and undated plays are included.
    """
    albums = tracks.groupBy("album_id").agg(
        expr("min(album_name) as album_name"), expr("count(*) as tracks")
    )
    album_tracks = tracks.selectExpr("id as track_id", "album_id", "duration_ms")
    totals_by_coverage = (
        salted_join(plays, album_tracks, "track_id")
        .groupBy("album_id", "listener_id")
        .agg(
            expr("count(distinct track_id) as tracks_heard"),
            expr("count(*) as plays"),
            expr("sum(duration_ms) as ms"),
        )
        .groupBy("album_id", "tracks_heard")
        .agg(
            expr("count(*) as listeners"),
            expr("sum(plays) as plays"),
            expr("sum(ms) as ms"),
        )
    )
    return (
        albums.join(totals_by_coverage, "album_id", "left")
        .fillna(0)
        .groupBy("album_id", "album_name", "tracks")
        .agg(
            expr("sum(plays) as plays"),
            expr("sum(ms) div 1000 as sec_listened"),
            expr("sum(listeners) as listeners"),
            expr("sum(if(tracks_heard = tracks, listeners, 0)) as full_listeners"),
        )
    )


def genre_shares(
    plays: DataFrame, tracks: DataFrame, artists: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute each genre's share of monthly listening time.

    A track inherits the genres of its lead artists, compared without normalization. A play counts
    in full for each of its genres, and plays without a genre still count towards the monthly
    total, so the shares may not sum to 1.
    """
    artist_genres = artists.selectExpr("id as artist_id", "genres")
    track_genres = (
        skew_join(lead_links(links), artist_genres, "artist_id")
        .selectExpr("track_id", "explode(genres) as genre")
        .filter("genre is not null")
        .distinct()
    )
    play_counts = count_monthly_plays(plays).join(track_durations(tracks), "track_id")
    month_totals = play_counts.groupBy("year", "month").agg(
        expr("sum(plays * duration_ms) as month_ms")
    )
    genre_totals = (
        play_counts.join(track_genres, "track_id")
        .groupBy("year", "month", "genre")
        .agg(expr("sum(plays) as plays"), expr("sum(plays * duration_ms) as ms"))
    )
    return skew_join(genre_totals, month_totals, ["year", "month"]).selectExpr(
        "year",
        "month",
        "genre",
        "plays",
        "ms div 1000 as sec_listened",
        "try_divide(ms, month_ms) as share",
    )


def top_track_transitions(plays: DataFrame, places: int = 5) -> DataFrame:
    """Return each track's most frequent next tracks within a session, excluding self-transitions.

    Ties are broken by lowest id. ``probability`` is relative to all transitions from the track to
    a different one, including those outside the top ``places``.
    """
    transitions = count_track_transitions(plays).filter("track_id != next_track_id")
    outgoing_totals = transitions.groupBy("track_id").agg(expr("sum(times) as leaving"))
    top_transitions = top_n_per_group(
        transitions, ["track_id"], "times desc, next_track_id", places
    )
    return top_transitions.join(outgoing_totals, "track_id").selectExpr(
        "track_id",
        "place",
        "next_track_id",
        "times as transitions",
        "times / leaving as probability",
    )
