"""Publish derived tables for downstream consumers. Each run overwrites the previous output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from playlog.analytics.artist_history import artist_versions
from playlog.analytics.credits import lead_credits, monthly_totals, top_artists
from playlog.analytics.facts import play_facts
from playlog.analytics.sketches import audience_sketches
from playlog.plans.run import log_counts
from playlog.schemas import (
    ARTIST,
    AUDIO_FEATURES,
    PLAYED,
    TRACK,
    TRACK_ARTIST,
    TableSpec,
)
from playlog.sources.store import Store

_published_table_spec = partial(TableSpec, area="published")

PLAY_FACTS = _published_table_spec(
    "play_facts",
    {
        "listener_id": "bigint",
        "unix_timestamp": "bigint",
        "track_id": "string",
        "year_played": "int",
        "month_played": "int",
        "track_name": "string",
        "album_name": "string",
        "duration_ms": "int",
        "artist_names": "array<string>",
        "energy": "double",
        "valence": "double",
        "tempo": "double",
    },
    key=PLAYED.key,
    partition_by=("year_played", "month_played"),
)

TOP_ARTISTS = _published_table_spec(
    "top_artists",
    {
        "listener_id": "bigint",
        "year": "int",
        "month": "int",
        "artist_id": "string",
        "name": "string",
        "image": "string",
        "min_listened": "bigint",
    },
    key=("listener_id", "year", "month"),
    partition_by=("year", "month"),
)


def _publish(store: Store, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = store.table(spec)
    log_counts(f"publish {table.folder}", {"rows": table.replace(df)})
    return table.read()


def publish_play_facts(store: Store) -> DataFrame:
    """Publish one denormalized row per play for reporting, partitioned by year and month."""
    facts = play_facts(
        *map(store.read, (PLAYED, TRACK, ARTIST, TRACK_ARTIST, AUDIO_FEATURES))
    )
    return _publish(store, PLAY_FACTS, facts)


def publish_top_artists(store: Store) -> DataFrame:
    """Publish a serving table with each listener's top artist per UTC month."""
    credits = lead_credits(store.read(TRACK), store.read(TRACK_ARTIST))
    totals = monthly_totals(store.read(PLAYED), credits)
    monthly = totals.selectExpr("*", "ms_listened div 1000 as sec_listened")
    return _publish(store, TOP_ARTISTS, top_artists(monthly, store.read(ARTIST)))


def publish_artist_versions(store: Store, artist_pages: DataFrame) -> DataFrame:
    """Publish each artist's version history, preserving values that upserts overwrite."""
    versions = artist_versions(artist_pages)
    spec = _published_table_spec(
        "artist_versions", dict(versions.dtypes), ("artist_id", "version_no")
    )
    return _publish(store, spec, versions)


def publish_audience_sketches(store: Store) -> DataFrame:
    """Publish a mergeable sketch of listeners per artist and month."""
    sketches = audience_sketches(store.read(PLAYED), store.read(TRACK_ARTIST))
    spec = _published_table_spec(
        "audience_sketches", dict(sketches.dtypes), ("artist_id", "year", "month")
    )
    return _publish(store, spec, sketches)
