"""Graph analytics on artist collaborations and listening transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from playlog.analytics.credits import lead_links
from playlog.operators.codes import IdEncoder
from playlog.operators.graphs import connected_components, page_rank
from playlog.operators.joins import skew_join
from playlog.operators.sessions import count_track_transitions
from playlog.scratch import materialize

# Tracks with more artists than this are processed per artist group to avoid a pairwise self-join.
_LARGE_TRACK_ARTIST_COUNT = 16


def _collaborator_counts(links: DataFrame) -> DataFrame:
    """Count each artist's distinct ``collaborators`` from links with a ``cast_size`` column.

    Artists on exactly the same large tracks share a group (``circle``), so the artists on those
    tracks are enumerated only once per group. Collaborators from small tracks are then added,
    unless already counted through the group.
    """
    large_track_links = links.filter(f"cast_size > {_LARGE_TRACK_ARTIST_COUNT}").select(
        "track_id", "artist_id"
    )
    small_track_links = links.filter(
        f"cast_size between 2 and {_LARGE_TRACK_ARTIST_COUNT}"
    ).select("track_id", "artist_id")
    fingerprint_expr = (
        "(bit_xor(xxhash64(1, track_id)), bit_xor(xxhash64(2, track_id))) as casts"
    )
    fingerprints = large_track_links.groupBy("artist_id").agg(expr(fingerprint_expr))
    group_ids = fingerprints.groupBy("casts").agg(expr("min(artist_id) as circle"))
    artist_groups = materialize(
        skew_join(fingerprints, group_ids, "casts").drop("casts")
    )

    group_tracks = skew_join(
        large_track_links, artist_groups.filter("artist_id = circle"), "artist_id"
    )
    group_partners = skew_join(
        large_track_links.toDF("track_id", "partner"), group_tracks, "track_id"
    )
    group_partners = group_partners.select("circle", "partner").distinct()
    partner_counts = group_partners.groupBy("circle").agg(
        expr("count(*) - 1 as partners")
    )

    pairs = skew_join(
        small_track_links, small_track_links.toDF("track_id", "partner"), "track_id"
    )
    pairs = (
        pairs.filter("artist_id != partner").select("artist_id", "partner").distinct()
    )
    pairs_with_group = skew_join(pairs, artist_groups, "artist_id", "left")
    uncounted_pairs = skew_join(
        pairs_with_group, group_partners, ["circle", "partner"], "left_anti"
    )
    return (
        skew_join(artist_groups, partner_counts, "circle")
        .select("artist_id", "partners")
        .union(uncounted_pairs.selectExpr("artist_id", "1"))
        .groupBy("artist_id")
        .agg(expr("sum(partners) as collaborators"))
    )


def collaboration_groups(artists: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each artist to a connected component of the collaboration graph.

    ``group_id`` is the component's lowest artist id. Artists with no shared tracks form singleton
    components. ``collaborators`` counts the distinct artists who share a track with the artist.
    """
    track_stats = links.groupBy("track_id").agg(
        expr("min(artist_id) as hub"), expr("count(*) as cast_size")
    )
    collab_links = materialize(
        skew_join(links, track_stats.filter("cast_size > 1"), "track_id")
    )
    # Linking each artist to one hub per track yields the same components as linking all pairs.
    components = connected_components(collab_links.select("artist_id", "hub")).toDF(
        "artist_id", "group_id"
    )
    component_sizes = components.groupBy("group_id").agg(
        expr("count(*) + 1 as group_size")
    )
    all_artists = (
        artists.selectExpr("id as artist_id")
        .union(links.select("artist_id"))
        .distinct()
    )
    artist_components = (
        all_artists.join(components, "artist_id", "left")
        .join(_collaborator_counts(collab_links), "artist_id", "left")
        .withColumn("group_id", coalesce("group_id", "artist_id"))
    )
    return (
        skew_join(artist_components, component_sizes, "group_id", "left")
        .fillna({"group_size": 1, "collaborators": 0})
        .select("artist_id", "group_id", "group_size", "collaborators")
    )


def artist_page_rank(
    plays: DataFrame, links: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute PageRank for lead artists, using track transitions as weighted edges.

    Each transition within a session links every lead of a track to every lead of the next,
    excluding self-loops. ``in_weight`` is the artist's number of incoming transitions.
    """
    encoder = IdEncoder(lead_links(links).select("artist_id"))
    leads = materialize(encoder.encode(lead_links(links), "artist_id"))
    # A shuffle hash join streams the large transitions side; sort-merge would sort and spill it.
    hinted_leads = leads.hint("shuffle_hash")
    with_source = skew_join(
        count_track_transitions(plays),
        hinted_leads.toDF("track_id", "source"),
        "track_id",
    )
    edges = materialize(
        skew_join(
            with_source, hinted_leads.toDF("next_track_id", "target"), "next_track_id"
        )
        .filter("source != target")
        .groupBy("source", "target")
        .agg(expr("sum(times) as weight"))
    )
    in_weights = edges.groupBy(expr("target as node")).agg(
        expr("sum(weight) as in_weight")
    )
    ranks = (
        page_rank(leads.selectExpr("artist_id as node").distinct(), edges, iterations)
        .join(in_weights, "node", "left")
        .selectExpr("node as artist_id", "score", "coalesce(in_weight, 0) as in_weight")
    )
    return encoder.decode(ranks, "artist_id")
