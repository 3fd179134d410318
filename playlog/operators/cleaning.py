"""Clean denormalized play rows and split them into tracks, plays and track-artist links.

By default a load is cleaned as a whole. When each page represents a separate run, pass
``per=["page_id"]`` to apply the same rules to each page independently in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from playlog.functions.json_text import parse_json
from playlog.functions.values import all_non_empty
from playlog.operators.joins import salted_join, skew_join, union_all
from playlog.operators.ranking import first_per_group
from playlog.operators.timeline import with_previous_row
from playlog.schemas import (
    IMAGES_TYPE,
    TRACK_TO_PLAY_COLUMNS,
    PLAYED,
    TRACK,
    TRACK_ARTIST,
)
from playlog.scratch import materialize

# A track that ends again within this window is a restart or duplicate event, not a second listen.
REPLAY_WINDOW_MS = 30_000

# Play count metrics reported by a load, as SQL predicates on the output of classify_plays.
OUTCOME_COUNTS = {
    "plays_in": "true",
    "plays_without_track": "outcome = 'no_track'",
    "replays_removed": "outcome = 'replay'",
    "plays_out": "outcome = 'kept'",
}


def get_latest_tracks(
    plays: DataFrame, tiebreaker: str = "row_id", per: Sequence[str] = ()
) -> DataFrame:
    """Return one raw track record per track id, with all fields taken from its latest play."""
    latest_plays = first_per_group(
        plays, [*per, "track_id"], f"unix_timestamp desc, {tiebreaker}"
    )
    return latest_plays.selectExpr(
        *per, *[f"{old} as {new}" for new, old in TRACK_TO_PLAY_COLUMNS.items()]
    )


def is_complete_track() -> Column:
    """Return a predicate for track records whose required columns are all non-empty."""
    return all_non_empty(TRACK.required)


def filter_complete_tracks(tracks: DataFrame) -> DataFrame:
    return tracks.filter(is_complete_track())


def to_track_rows(tracks: DataFrame, *extra_cols: str) -> DataFrame:
    """Conform track records to the track schema, parsing ``album_images`` if it is JSON text."""
    if dict(tracks.dtypes)["album_images"] == "string":
        tracks = tracks.withColumn(
            "album_images", parse_json("album_images", IMAGES_TYPE)
        )
    return TRACK.staging.conform(tracks, *extra_cols)


def lacks_artists() -> Column:
    """Return a predicate for track records with no non-empty artist id, and therefore no links."""
    return expr("coalesce(array_max(artist_ids), '') = ''")


def explode_artist_links(tracks: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Explode ``artist_ids`` into one row per non-empty id, with its zero-based position."""
    exploded = tracks.selectExpr(
        *per, "id as track_id", "posexplode(artist_ids) as (artist_position, artist_id)"
    )
    return exploded.filter("artist_id != ''").select(
        *per, "track_id", "artist_id", "artist_position"
    )


def deduplicate_links(links: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Keep one link per track and artist, preferring the first run, then the lowest position."""
    return first_per_group(
        links, TRACK_ARTIST.key, ", ".join([*per, "artist_position"])
    ).drop(*per)


def _find_replays(plays: DataFrame, window_ms: int, per: Sequence[str]) -> DataFrame:
    """Find timestamps at which a listener replayed a track less than ``window_ms`` later.

    Duplicate plays are aggregated before sorting.
    """
    group_cols = [*per, "listener_id", "track_id"]
    distinct_plays = plays.groupBy(*group_cols, "unix_timestamp").agg(
        expr(f"if({window_ms} > 0, count(*) - 1, 0) as copies")
    )
    return (
        with_previous_row(distinct_plays, group_cols, window_ms - 1, ["unix_timestamp"])
        .filter("follows or copies > 0")
        .selectExpr(
            *group_cols,
            "unix_timestamp",
            "copies + int(follows) as replays",
            "if(copies > 0, unix_timestamp, previous_unix_timestamp) as replayed_ms",
        )
    )


def classify_plays(
    plays: DataFrame,
    tracks: DataFrame,
    window_ms: int = REPLAY_WINDOW_MS,
    per: Sequence[str] = (),
    no_track_only: Sequence[str] = (),
) -> DataFrame:
    """Add an ``outcome`` to each play and drop its track detail columns.

    The outcome is ``no_track`` if the track is not in the cleaned ``tracks``, ``replay`` if the
    listener has a replay of any valid track at the same timestamp, and ``kept`` otherwise.
    At such timestamps, ``replays`` is the replay count and ``replayed_ms`` is the time of the
    latest play being repeated. Columns in ``no_track_only`` are set to null for all outcomes but
    ``no_track``, so other plays do not carry their values past the first join.
    """
    plays = plays.drop(
        *(name for name in TRACK_TO_PLAY_COLUMNS.values() if name != "track_id")
    )
    known_tracks = tracks.selectExpr(*per, "id as track_id", "true as _known")
    # Join keys that include the page have few rows each, so they need no salting.
    join_fn = skew_join if per else salted_join
    joined = join_fn(plays, known_tracks, ["track_id", *per], "left")
    for name in no_track_only:
        joined = joined.withColumn(name, when(isnull("_known"), col(name)))
    replays = (
        skew_join(
            _find_replays(plays, window_ms, per), known_tracks, [*per, "track_id"]
        )
        .groupBy(*per, *PLAYED.key)
        .agg(expr("sum(replays) as replays"), expr("max(replayed_ms) as replayed_ms"))
    )
    return skew_join(joined, replays, [*per, *PLAYED.key], "left").selectExpr(
        *plays.columns,
        "replays",
        "replayed_ms",
        """case when _known is null then 'no_track'
                when replays is not null then 'replay'
                else 'kept'
           end as outcome""",
    )


def filter_valid_plays(classified_plays: DataFrame) -> DataFrame:
    return classified_plays.filter("outcome = 'kept'").drop(
        "outcome", "replays", "replayed_ms"
    )


def to_play_rows(plays: DataFrame, order_by: str, *extra_cols: str) -> DataFrame:
    """Keep the first play per listener and timestamp, and select the play table's columns."""
    return first_per_group(plays, PLAYED.key, order_by).selectExpr(
        *PLAYED.key,
        "timestamp_millis(unix_timestamp) as played_at",
        "track_id",
        *extra_cols,
    )


def cleaning_counts(plays: DataFrame, window_ms: int = REPLAY_WINDOW_MS) -> DataFrame:
    """Return a single row of input, removed and output counts for the cleaning steps."""
    tracks = materialize(
        get_latest_tracks(plays).select(
            "id", "artist_ids", is_complete_track().alias("complete")
        )
    )
    complete_tracks = tracks.filter("complete")
    classified_plays = classify_plays(plays, complete_tracks, window_ms)
    play_counts = classified_plays.groupBy(*PLAYED.key, "outcome", "replays").count()
    metric_dfs = [
        tracks.selectExpr("1 as tracks_in", "int(not complete) as tracks_removed"),
        play_counts.selectExpr(
            *[
                f"if({predicate}, count, 0) as {name}"
                for name, predicate in OUTCOME_COUNTS.items()
            ],
            "if(outcome = 'replay', replays, 0) as replays_found",
        ),
        explode_artist_links(complete_tracks)
        .groupBy("artist_id")
        .count()
        .selectExpr("count as links_out", "1 as artists_requested"),
    ]
    metric_names = [
        "plays_in",
        "tracks_in",
        "tracks_removed",
        "plays_without_track",
        "replays_found",
        "replays_removed",
        "plays_out",
        "links_out",
        "artists_requested",
    ]
    return union_all(metric_dfs).selectExpr(
        *[f"coalesce(sum({name}), 0) as {name}" for name in metric_names]
    )
