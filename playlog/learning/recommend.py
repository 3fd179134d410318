"""Recommend new artists to listeners using item-based collaborative filtering."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from playlog.analytics.credits import lead_links
from playlog.functions.times import as_utc
from playlog.learning.scores import report_scores
from playlog.operators.codes import IdEncoder
from playlog.operators.joins import (
    find_hot_keys,
    sample_for_skew,
    salted_join,
    with_salt,
)
from playlog.operators.overlap import find_top_k_similar
from playlog.operators.ranking import assign_row_numbers, top_n_per_group
from playlog.plans.run import Run
from playlog.schemas import PLAYED, TRACK_ARTIST, TableSpec
from playlog.session import get_shuffle_partitions
from playlog.sources.store import Store

ARTIST_NEIGHBOURS = TableSpec(
    "artist_neighbours",
    {"artist_id": "string", "neighbour_id": "string", "similarity": "double"},
    key=("artist_id", "neighbour_id"),
    area="models",
)

RECOMMENDATIONS = TableSpec(
    "artist_recommendations",
    {"listener_id": "bigint", "place": "int", "artist_id": "string", "score": "double"},
    key=("listener_id", "place"),
    area="published",
)

# Score bonus for the most popular artist. It only matters when the collaborative signal is weak.
_POPULARITY_BONUS = 0.1


def count_artist_plays(plays: DataFrame, track_artists: DataFrame) -> DataFrame:
    """Count ``plays`` per listener and lead artist."""
    artist_plays = salted_join(plays, lead_links(track_artists), "track_id")
    return artist_plays.groupBy("listener_id", "artist_id").agg(
        expr("count(*) as plays")
    )


def fit_neighbours(play_counts: DataFrame, num_neighbours: int = 20) -> DataFrame:
    """Find each artist's nearest neighbours by audience similarity."""
    audiences = play_counts.selectExpr("artist_id as set_id", "listener_id as member")
    return find_top_k_similar(audiences, num_neighbours).selectExpr(
        "set_id as artist_id", "other_id as neighbour_id", "similarity"
    )


def popular_candidates(play_counts: DataFrame, top_n: int) -> DataFrame:
    """Score enough of the most popular artists per listener to include ``top_n`` unheard ones."""
    audience_sizes = play_counts.groupBy("artist_id").count()
    popularity_ranks = assign_row_numbers(
        audience_sizes.orderBy(desc("count"), "artist_id"), "rank"
    )
    candidate_ranks = play_counts.groupBy("listener_id").count()
    candidate_ranks = candidate_ranks.selectExpr(
        "listener_id", f"explode(sequence(0, count + {top_n - 1})) as rank"
    )
    return salted_join(
        candidate_ranks, popularity_ranks, "rank", spread_by="listener_id"
    ).select(
        "listener_id",
        "artist_id",
        (_POPULARITY_BONUS / expr("rank + 1")).alias("score"),
    )


def collaborative_candidates(play_counts: DataFrame, model: DataFrame) -> DataFrame:
    """Score the neighbours of each played artist by similarity, weighted by log play count."""
    # Encoded rows are far smaller on disk than in memory, so Spark would otherwise broadcast them.
    model = model.hint("shuffle_hash")
    return salted_join(
        play_counts, model, "artist_id", spread_by="listener_id"
    ).selectExpr(
        "listener_id", "neighbour_id as artist_id", "log1p(plays) * similarity as score"
    )


def rank_unheard_artists(
    candidates: DataFrame, play_counts: DataFrame, top_n: int
) -> DataFrame:
    """Return each listener's ``top_n`` unheard artists by total score.

    Candidates are shuffled once, by listener, so each task can aggregate, filter and rank within
    its partition. Very active listeners are salted by artist to mitigate skew.
    """
    key_columns = ["listener_id", "artist_id"]
    candidate_scores = candidates.selectExpr(*key_columns, "score", "false as is_heard")
    flagged = candidate_scores.union(
        play_counts.dropna(subset=key_columns).selectExpr(*key_columns, "null", "true")
    )
    unheard = (
        with_salt(
            flagged,
            "listener_id",
            find_hot_keys(sample_for_skew(play_counts), "listener_id"),
            "artist_id",
        )
        .repartition(
            get_shuffle_partitions(play_counts.sparkSession), "listener_id", "_salt"
        )
        .groupBy(*key_columns, "_salt")
        .agg(expr("sum(score) as score"), expr("bool_or(is_heard) as is_heard"))
        .filter("not is_heard")
        .select(*key_columns, "score")
    )
    return top_n_per_group(unheard, ["listener_id"], "score desc, artist_id", top_n)


def recommend(store: Store, cutoff: datetime, top_n: int = 10) -> DataFrame:
    """Train on plays before ``cutoff``, then save the model and its recommendations.

    Later plays are used only for evaluation, comparing hits against a popularity baseline.
    """
    plays = store.read(PLAYED)
    track_artists = store.read(TRACK_ARTIST)
    is_before_cutoff = col("played_at") < as_utc(cutoff)
    test_counts = count_artist_plays(plays.filter(~is_before_cutoff), track_artists)

    def count_hits(recommendations: DataFrame) -> int:
        return recommendations.join(
            test_counts, ["listener_id", "artist_id"], "left_semi"
        ).count()

    with Run(store.spark, "recommend artists") as run:
        train_counts = run.keep(
            count_artist_plays(plays.filter(is_before_cutoff), track_artists)
        )
        encoder = IdEncoder(train_counts.select("artist_id"), run.keep)
        encoded_counts = run.keep(encoder.encode(train_counts, "artist_id"))

        def rank_and_decode(candidates: DataFrame) -> DataFrame:
            return encoder.decode(
                rank_unheard_artists(candidates, encoded_counts, top_n), "artist_id"
            )

        popular_future = run.start(
            lambda: run.keep(popular_candidates(encoded_counts, top_n))
        )
        baseline_future = run.start(
            lambda: count_hits(rank_and_decode(popular_future.result()))
        )
        neighbours = run.keep(fit_neighbours(encoded_counts))
        model_table = store.table(ARTIST_NEIGHBOURS)
        model_table.replace(encoder.decode(neighbours, "artist_id", "neighbour_id"))
        candidates = collaborative_candidates(encoded_counts, neighbours).union(
            popular_future.result()
        )
        store.table(RECOMMENDATIONS).replace(rank_and_decode(candidates))
        recommendations = store.read(RECOMMENDATIONS)
        report_scores(
            model_table, "hits", count_hits(recommendations), baseline_future.result()
        )
    return recommendations
