"""Similarity and co-occurrence reports based on listening history and audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlog.analytics.credits import join_dated_plays, lead_links
from playlog.functions.times import local_date
from playlog.functions.values import all_finite
from playlog.operators.graphs import propagate_labels
from playlog.operators.itemsets import frequent_sets
from playlog.operators.joins import salted_join, skew_join
from playlog.operators.neighbours import find_nearest_neighbours
from playlog.operators.overlap import find_top_k_similar, find_similar_pairs
from playlog.schemas import AUDIO_MEASURE_COLUMNS
from playlog.scratch import materialize

# Audio features in the range [0, 1], which can be compared without scaling.
UNIT_MEASURES = [
    name for name in AUDIO_MEASURE_COLUMNS if name not in ("loudness", "tempo")
]


def _artist_listener_sets(plays: DataFrame, links: DataFrame) -> DataFrame:
    artist_plays = salted_join(plays, lead_links(links), "track_id")
    return artist_plays.selectExpr(
        "artist_id as set_id", "listener_id as member"
    ).distinct()


def artists_with_similar_audience(
    plays: DataFrame, links: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return the exact ``top_k`` most similar artists for each lead artist, by listener overlap."""
    return find_top_k_similar(_artist_listener_sets(plays, links), top_k).selectExpr(
        "set_id as artist_id",
        "place",
        "other_id as other_artist_id",
        "shared as shared_listeners",
        "similarity",
    )


def listeners_with_similar_library(
    plays: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Return all listener pairs whose track sets have exact Jaccard similarity >= ``threshold``."""
    libraries = plays.selectExpr(
        "listener_id as set_id", "track_id as member"
    ).distinct()
    return find_similar_pairs(libraries, threshold).selectExpr(
        "least(set_id, other_id) as listener_id",
        "greatest(set_id, other_id) as other_listener_id",
        "shared as shared_tracks",
        "similarity",
    )


def frequent_artist_itemsets(
    plays: DataFrame, links: DataFrame, min_support: int = 50
) -> DataFrame:
    """Find frequent pairs and triples of lead artists, using one basket per listener and day."""
    artist_plays = join_dated_plays(plays, lead_links(links)).withColumn(
        "day", local_date("played_at")
    )
    basket_items = artist_plays.selectExpr(
        "concat(listener_id, ':', unix_date(day)) as basket", "artist_id as item"
    )
    return frequent_sets(materialize(basket_items.distinct()), min_support).selectExpr(
        "array_join(items, ',') as artist_set", "size(items) as set_size", "baskets"
    )


def detect_artist_communities(
    plays: DataFrame, links: DataFrame, top_k: int = 10
) -> DataFrame:
    """Detect artist communities by label propagation on the top-k audience similarity graph.

    Returns one row per lead artist with plays. ``scene_id`` is the community's lowest artist id.
    ``cohesion`` is the fraction of the artist's outgoing edge weight that stays within the
    community; it is low for artists who are popular across communities.
    """
    audiences = materialize(_artist_listener_sets(plays, links))
    edges = materialize(
        find_top_k_similar(audiences, top_k).selectExpr(
            "set_id as source", "other_id as target", "similarity as weight"
        )
    )
    labels = propagate_labels(edges)
    cohesion = (
        skew_join(edges, labels.toDF("target", "target_label"), "target")
        .withColumnRenamed("source", "node")
        .join(labels, "node")
        .groupBy("node", "label")
        .agg(expr("sum(if(label = target_label, weight, 0)) / sum(weight) as cohesion"))
    )
    communities = labels.groupBy("label").agg(
        expr("min(node) as lowest"), expr("count(*) as size")
    )
    artists = audiences.groupBy(expr("set_id as node")).agg(
        expr("count(*) as listeners")
    )
    return artists.join(
        skew_join(cohesion, communities, "label"), "node", "left"
    ).selectExpr(
        "node as artist_id",
        "coalesce(lowest, node) as scene_id",
        "coalesce(size, 1) as scene_size",
        "listeners",
        "cohesion",
    )


def find_similar_tracks(features: DataFrame, top_k: int = 5) -> DataFrame:
    """Find each track's approximate nearest neighbours by ``UNIT_MEASURES``.

    Tracks with a null or non-finite value in any of these features are excluded.
    """
    valid_features = features.filter(all_finite(UNIT_MEASURES))
    return find_nearest_neighbours(
        valid_features, "track_id", UNIT_MEASURES, top_k
    ).selectExpr("id as track_id", "place", "other_id as other_track_id", "distance")
