"""Flatten the music service's JSON responses into typed rows.

Pages are deduplicated by ``page_id``. ``item_index`` is an entry's position in its page, counting
null entries. Malformed pages and entries never fail a job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, transform, xxhash64

from playlog.functions.json_text import parse_json
from playlog.functions.times import epoch_ms
from playlog.functions.values import all_non_empty_sql, to_array_text
from playlog.schemas import (
    AUDIO_FEATURES,
    IMAGES_TYPE,
    TRACK_TO_PLAY_COLUMNS,
    NEW_PLAYS,
    TRACK,
)

# Maximum number of plays the API returns per poll.
PAGE_LIMIT = 50

_DEDUP_BUCKETS = 1 << 22

_TRACK_SCHEMA = f"""struct<
    id:string, name:string, popularity:int, duration_ms:int, uri:string,
    artists:array<struct<id:string, name:string>>,
    album:struct<id:string, name:string, images:{IMAGES_TYPE}>>"""
_PLAY_SCHEMA = f"struct<played_at:string, track:{_TRACK_SCHEMA}>"
_ARTIST_SCHEMA = f"""struct<
    id:string, name:string, followers:struct<total:int>, genres:array<string>,
    popularity:int, uri:string, images:{IMAGES_TYPE}>"""
_FEATURES_SCHEMA = "struct<id:string, {}>".format(
    ", ".join(
        f"`{name}`:{AUDIO_FEATURES.columns[name]}" for name in AUDIO_FEATURES.values
    )
)

# Maps each track column to its field path in the API's track object.
_TRACK_PATHS = {
    "id": "id",
    "name": "name",
    "popularity": "popularity",
    "duration_ms": "duration_ms",
    "artist_ids": "artists.id",
    "artist_names": "artists.name",
    "album_id": "album.id",
    "album_name": "album.name",
    "album_images": "album.images",
    "uri": "uri",
}


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``page_id``, shuffling only the bodies of possible duplicates.

    Duplicates are detected from the IDs alone and hashed into a fixed number of buckets to bound
    the broadcast size. A hash collision only causes a unique page to be shuffled unnecessarily.
    """
    bucket = pmod(xxhash64("page_id"), lit(_DEDUP_BUCKETS))
    duplicate_buckets = (
        pages.groupBy("page_id")
        .count()
        .filter("count > 1")
        .select(bucket.alias("slot"))
    )
    unique_pages, possible_duplicates = (
        pages.join(
            broadcast(duplicate_buckets.distinct()), bucket == col("slot"), join_type
        )
        for join_type in ("left_anti", "left_semi")
    )
    return unique_pages.unionByName(possible_duplicates.dropDuplicates(["page_id"]))


def _parse_pages(
    pages: DataFrame, array_field: str | None, entry_schema: str
) -> DataFrame:
    """Deduplicate pages and parse each body into an ``entries`` array (null if malformed)."""
    if array_field:
        entries = parse_json("body", f"struct<{array_field}:array<{entry_schema}>>")[
            array_field
        ]
    else:
        entries = parse_json("body", f"array<{entry_schema}>")
    return _deduplicate_pages(pages).withColumn("entries", entries)


def _explode_entries(parsed_pages: DataFrame) -> DataFrame:
    """Explode to one row per entry. A page without entries yields a row with null ``item_index``.

    With an inner explode, Spark would infer a filter that parses every body two more times.
    """
    return parsed_pages.withColumn("readable", expr("entries is not null")).selectExpr(
        "* except (entries)", "posexplode_outer(entries) as (item_index, entry)"
    )


def _flatten_lookup_pages(
    pages: DataFrame,
    array_field: str | None,
    entry_schema: str,
    fields: Mapping[str, str],
) -> DataFrame:
    entries = _explode_entries(_parse_pages(pages, array_field, entry_schema)).filter(
        "entry is not null"
    )
    select_exprs = [f"entry.{path} as `{name}`" for name, path in fields.items()]
    return entries.selectExpr("page_id", "item_index", "fetched_at", *select_exprs)


def flatten_tracks(track_pages: DataFrame) -> DataFrame:
    """Flatten response pages into one row per track entry."""
    return _flatten_lookup_pages(track_pages, "tracks", _TRACK_SCHEMA, _TRACK_PATHS)


def flatten_artists(artist_pages: DataFrame) -> DataFrame:
    """Flatten response pages into one row per artist entry."""
    fields = {
        name: name
        for name in ("id", "name", "followers", "genres", "popularity", "uri")
    }
    fields |= {"followers": "followers.total", "images": "images"}
    return _flatten_lookup_pages(artist_pages, "artists", _ARTIST_SCHEMA, fields)


def with_genres_text(artists: DataFrame) -> DataFrame:
    """Add ``genres_text``, a SQL array literal for database loads, after the ``genres`` column."""
    position = artists.columns.index("genres") + 1
    genres_text = to_array_text("genres").alias("genres_text")
    return artists.select(
        *artists.columns[:position], genres_text, *artists.columns[position:]
    )


def flatten_audio_features(feature_pages: DataFrame) -> DataFrame:
    """Flatten response pages (top-level JSON arrays) into one row per audio features entry."""
    fields = {"track_id": "id"} | {name: name for name in AUDIO_FEATURES.values}
    return _flatten_lookup_pages(feature_pages, None, _FEATURES_SCHEMA, fields)


def count_page_items(play_pages: DataFrame) -> DataFrame:
    """Return deduplicated play pages with their ``items`` count (null for malformed pages)."""
    parsed_pages = _parse_pages(play_pages, "items", "struct<played_at:string>")
    return parsed_pages.selectExpr(
        "page_id", "listener_id", "fetched_at", "array_size(entries) as items"
    )


def play_items(play_pages: DataFrame) -> DataFrame:
    """Parse and validate play pages, returning one denormalized row per non-null item.

    A malformed page yields one row with ``item_index`` -1. Invalid rows have a ``reason``, and the
    first invalid row of each page also keeps the page ``body``, so a single parse serves both
    :func:`filter_timestamped_plays` and :func:`get_rejected_items`.
    """
    is_complete = all_non_empty_sql(
        f"entry.track.{_TRACK_PATHS[name]}" for name in TRACK.required
    )
    # array_contains returns null, not false, if there is no match and the array contains a null.
    reason_sql = f"""
        case when entry is null then null
             when millis is null then 'bad_time'
             when entry.track is null then 'no_track'
             when not ({is_complete}) then 'incomplete_track'
             when array_size(entry.track.artists) = 0
               or array_contains(entry.track.artists.id, '') is not false then 'bad_artists'
        end"""
    first_error_index = (
        "array_position(transform(reasons, one -> one is not null), true) - 1"
    )
    validated_pages = (
        _parse_pages(play_pages, "items", _PLAY_SCHEMA)
        .withColumn(
            "times", transform("entries", lambda entry: epoch_ms(entry["played_at"]))
        )
        .selectExpr(
            "*", f"zip_with(entries, times, (entry, millis) -> {reason_sql}) as reasons"
        )
        .selectExpr("*", f"{first_error_index} as first_fault")
    )
    items = _explode_entries(validated_pages).filter(
        "entry is not null or not readable"
    )
    return items.selectExpr(
        "page_id",
        "coalesce(item_index, -1) as item_index",
        "listener_id",
        "fetched_at",
        # The condition prevents timestamp filters from being pushed down below the JSON parse.
        "if(readable, times[item_index], null) as unix_timestamp",
        "entry.played_at",
        *[
            f"entry.track.{path} as {TRACK_TO_PLAY_COLUMNS[name]}"
            for name, path in _TRACK_PATHS.items()
        ],
        "if(readable, reasons[item_index], 'bad_body') as reason",
        "if(item_index <=> first_fault, body, null) as body",
    )


def filter_timestamped_plays(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the items with a valid timestamp. No other cleaning is applied."""
    return items.filter("unix_timestamp is not null").select(
        *NEW_PLAYS.columns, *extra_columns
    )


def get_rejected_items(items: DataFrame) -> DataFrame:
    """Return the pages and items that failed validation, each with its first rejection reason."""
    return items.filter("reason is not null").select(
        "page_id", "item_index", "listener_id", "reason", "body"
    )


def flatten_plays(play_pages: DataFrame) -> DataFrame:
    """Return one denormalized row per recently played item with a valid timestamp."""
    return filter_timestamped_plays(play_items(play_pages))
