"""Denormalized play fact table for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlog.functions.times import year_and_month
from playlog.operators.joins import salted_join, skew_join


def play_facts(
    plays: DataFrame,
    tracks: DataFrame,
    artists: DataFrame,
    links: DataFrame,
    features: DataFrame,
) -> DataFrame:
    """Return exactly one row per play with track metadata, ordered artist names and audio features.

    Dimensions are combined per track first, so the plays are only joined once.
    """
    artist_names = (
        skew_join(links, artists.selectExpr("id as artist_id", "name"), "artist_id")
        .groupBy("track_id")
        .agg(
            expr(
                "sort_array(collect_list((artist_position, artist_id, name))).name as names"
            )
        )
    )
    metadata = tracks.selectExpr("id as track_id", "name", "album_name", "duration_ms")
    audio_features = features.select("track_id", "energy", "valence", "tempo")
    track_details = metadata.join(artist_names, "track_id", "full").join(
        audio_features, "track_id", "full"
    )
    year, month = year_and_month("played_at")
    return salted_join(plays, track_details, "track_id", "left").select(
        "listener_id",
        "unix_timestamp",
        "track_id",
        year.alias("year_played"),
        month.alias("month_played"),
        expr("name as track_name"),
        "album_name",
        "duration_ms",
        expr("coalesce(names, array()) as artist_names"),
        "energy",
        "valence",
        "tempo",
    )
