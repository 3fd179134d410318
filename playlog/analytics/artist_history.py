"""Historical artist attributes, reconstructed from recorded API snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlog.analytics.credits import lead_links
from playlog.functions.times import year_and_month
from playlog.operators.as_of import AsOfIndex
from playlog.operators.joins import (
    find_hot_keys,
    sample_for_skew,
    salted_join,
    skew_join,
)
from playlog.operators.ranking import first_per_group
from playlog.operators.timeline import with_running_aggregates
from playlog.scratch import materialize
from playlog.sources.pages import flatten_artists


def _parse_artist_entries(
    artist_pages: DataFrame, condition: str, *value_exprs: str
) -> DataFrame:
    """Return one entry matching ``condition`` per artist and fetch time.

    The result is materialized so that the pages are parsed only once.
    """
    entries = flatten_artists(artist_pages).filter(condition)
    deduplicated = first_per_group(
        entries, ["id", "fetched_at"], "page_id desc, item_index"
    )
    return materialize(
        deduplicated.selectExpr("id as artist_id", "fetched_at", *value_exprs)
    )


def artist_versions(artist_pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each artist's name, followers and popularity.

    A version is valid from its first snapshot until the next version starts; ``valid_to`` is null
    for the current version. Reverting to earlier values starts a new version.
    """
    snapshots = _parse_artist_entries(
        artist_pages, "id != ''", "(name, followers, popularity) as details"
    )
    with_previous = with_running_aggregates(
        snapshots,
        "artist_id",
        ["fetched_at"],
        before={"latest": ("max", "(fetched_at, details)")},
    )
    changes = materialize(
        with_previous.filter("details is distinct from latest.details").drop("latest")
    )
    return with_running_aggregates(
        changes,
        "artist_id",
        ["fetched_at"],
        before={"earlier_versions": ("sum", "1")},
        after={"valid_to": ("min", "fetched_at")},
    ).selectExpr(
        "artist_id",
        "int(earlier_versions + 1) as version_no",
        "details.*",
        "fetched_at as valid_from",
        "valid_to",
    )


def popularity_when_played(
    plays: DataFrame, links: DataFrame, artist_pages: DataFrame
) -> DataFrame:
    """Compute the average lead artist popularity at play time, per listener and month.

    The as-of join uses the latest snapshot at or before each play, regardless of its age. Plays
    before an artist's first snapshot count towards ``lead_plays`` but not ``known_plays``.
    """
    has_popularity = "id is not null and popularity is not null"
    popularity_index = AsOfIndex(
        _parse_artist_entries(artist_pages, has_popularity, "popularity"),
        "artist_id",
        "fetched_at",
    )
    dated_plays = plays.filter("played_at is not null")
    leads = lead_links(links)
    hot_keys = find_hot_keys(
        skew_join(sample_for_skew(dated_plays), leads, "track_id"), "artist_id"
    )
    artist_plays = salted_join(
        dated_plays,
        popularity_index.with_grid(leads),
        "track_id",
        spread_by="played_at",
    )
    return (
        popularity_index.as_of(artist_plays, "played_at", hot_keys)
        .groupBy("listener_id", *year_and_month("played_at"))
        .agg(
            expr("count(*) as lead_plays"),
            expr("count(popularity) as known_plays"),
            expr("avg(popularity) as avg_popularity"),
        )
    )
