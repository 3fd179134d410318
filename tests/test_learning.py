"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime
from math import log

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansSummary

from playlog.learning.embeddings import learn_embeddings
from playlog.learning.genres import (
    GENRE_WEIGHTS,
    build_artist_features,
    fit_genre_classifier,
    learn_genres,
    predict_genres,
)
from playlog.learning.recommend import (
    ARTIST_NEIGHBOURS,
    rank_unheard_artists,
    recommend,
)
from playlog.learning.scores import latest_scores
from playlog.learning.skips import SKIP_EFFECTS, learn_skips
from playlog.learning.sound_clusters import (
    SOUND_CLUSTERS,
    assign_clusters,
    learn_clusters,
)
from playlog.queries.extraction import HISTORY_ENTRIES_SQL
from playlog.queries.reports import LEAD_PLAYS_SQL, PLAYS_IN_ORDER_SQL
from playlog.schemas import (
    ARTIST,
    AUDIO_FEATURES,
    HISTORY_FILES,
    PLAYED,
    AUDIO_MEASURE_COLUMNS,
    TRACK_ARTIST,
)
from playlog.scratch import materialize
from playlog.sources.history import parse_history_entries, read_history_files
from playlog.sources.inputs import shallow_clone_tables
from tests.helpers import (
    overwrite_table,
    make_df,
    millis_to_datetime,
    iso_to_millis,
    to_records,
    run_sql,
    settings,
    make_artist_row,
    make_play_row,
    to_sorted_tuples,
    values,
)
from tests.traffic import traffic


@pytest.fixture
def large_dir(data_root, store) -> str:
    """Shallow-clone the largest test dataset into the store and return the dataset's path."""
    shallow_clone_tables(store, str(data_root / "sf0.1"))
    return str(data_root / "sf0.1")


def test_recommendations_beat_popularity_baseline(store, large_dir):
    history_by_split = {True: defaultdict(set), False: defaultdict(set)}
    sql = f"""SELECT DISTINCT local_time < '2024-10-01', listener_id, artist_id
              FROM ({LEAD_PLAYS_SQL})"""
    for is_train, listener, artist in to_sorted_tuples(run_sql(large_dir, sql)):
        history_by_split[is_train][listener].add(artist)
    train = history_by_split[True]
    holdout = history_by_split[False]
    listener_counts = Counter(
        artist for artists in train.values() for artist in artists
    )
    popular_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline_hits = sum(
        len(
            holdout[listener].intersection(
                [a for a in popular_artists if a not in heard_artists][:10]
            )
        )
        for listener, heard_artists in train.items()
    )

    recommendations = to_sorted_tuples(recommend(store, datetime(2024, 10, 1)))

    assert [row[:2] for row in recommendations] == [
        (n, rank) for n in sorted(train) for rank in range(1, 11)
    ]
    assert all(
        artist in listener_counts and artist not in train[n]
        for n, _, artist, _ in recommendations
    )
    hits = sum(
        artist in holdout[listener] for listener, _, artist, _ in recommendations
    )
    assert hits > 2 * baseline_hits
    scores = latest_scores(store.table(ARTIST_NEIGHBOURS))
    assert (scores["model"], scores["baseline"]) == (hits, baseline_hits)


def test_candidates_are_shuffled_once_despite_listener_skew(spark, tmp_path):
    candidates_df = spark.range(100_000).selectExpr(
        "if(id < 50000, 0, id div 500) as listener_id",
        "id as artist_id",
        "double(id) as score",
    )
    # Materialize because Spark treats a range as partitioned by id, unlike the output of a join.
    candidates_df = materialize(candidates_df)
    heard_df = candidates_df.filter("artist_id % 10 = 9").drop("score")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf), traffic(spark, tmp_path) as metrics:
        actual = to_sorted_tuples(
            rank_unheard_artists(candidates_df, heard_df, 9),
            "listener_id",
            "place",
            "artist_id",
        )
    max_artist_ids = {0: 49_999} | {n: 500 * n + 499 for n in range(100, 200)}
    assert actual == [
        (n, rank, max_artist_ids[n] - rank)
        for n in max_artist_ids
        for rank in range(1, 10)
    ]
    assert metrics["shuffled_rows"] < 130_000


def test_small_catalogue_recommends_all_unheard_artists_from_before_cutoff(store):
    overwrite_table(store, TRACK_ARTIST, [(artist, artist, 0) for artist in "abcz"])
    plays = [(1, 1, "a"), (2, 1, "b"), (2, 2, "c"), (2, 100, "z"), (3, 100, "a")]
    overwrite_table(
        store, PLAYED, [(4, 1, None, "z"), *[make_play_row(*play) for play in plays]]
    )
    recommendations_df = recommend(store, millis_to_datetime(100))
    assert to_sorted_tuples(recommendations_df, "listener_id", "artist_id") == [
        (1, "b"),
        (1, "c"),
        (2, "a"),
    ]


def test_skip_predictions_beat_base_rate(spark, store, large_dir):
    def log_loss(pairs) -> float:
        return -np.mean([log(p if skipped else 1 - p) for skipped, p in pairs])

    cutoff = iso_to_millis("2024-01-01T00:00:00Z")
    plays = to_records(
        run_sql(large_dir, f"FROM ({HISTORY_ENTRIES_SQL}) WHERE is_play")
    )
    train_labels = [
        play["skipped"] for play in plays if play["unix_timestamp"] < cutoff
    ]
    base_rate = np.mean([skipped for skipped in train_labels if skipped is not None])

    entries_df = parse_history_entries(read_history_files(spark, large_dir))
    predictions = to_sorted_tuples(
        learn_skips(store, entries_df, millis_to_datetime(cutoff)),
        "skipped",
        "skip_probability",
    )

    assert len(predictions) == len(plays) - len(train_labels) and all(
        0 < p < 1 for _, p in predictions
    )
    labelled = [(skipped, p) for skipped, p in predictions if skipped is not None]
    losses = log_loss(labelled), log_loss(
        (skipped, base_rate) for skipped, _ in labelled
    )
    assert losses[0] < 0.9 * losses[1]
    scores = latest_scores(store.table(SKIP_EFFECTS))
    assert (scores["model"], scores["baseline"]) == pytest.approx(losses)


@pytest.mark.parametrize(
    "early_labels, leaning", [([], 0), ([None], 0), ([True] * 9, 1)]
)
def test_skip_predictions_have_no_label_leakage(spark, store, early_labels, leaning):
    plays = [("2020", label) for label in early_labels] + [
        ("2024", True),
        ("2024", False),
    ]
    body = json.dumps(
        [
            {
                "ts": f"{year}-06-01T00:00:00Z",
                "track_uri": f"music:track:{year}",
                "skipped": label,
            }
            for year, label in plays
        ]
    )
    files_df = make_df(
        spark, HISTORY_FILES, [(1, 1, "Streaming_History_Audio_0.json", body)]
    )
    predictions_df = learn_skips(
        store, parse_history_entries(files_df), datetime(2024, 1, 1)
    )
    first_prob, second_prob = values(predictions_df, "skip_probability")
    assert (
        first_prob == second_prob
        and 0 < first_prob < 1
        and np.sign(first_prob - 0.5) == leaning
    )


def test_genre_model_beats_baseline_on_holdout_and_is_saved(store, large_dir):
    predictions = to_sorted_tuples(learn_genres(store))
    accuracy = np.mean(
        [label == predicted for _, label, predicted in predictions if label is not None]
    )
    scores = latest_scores(store.table(GENRE_WEIGHTS))
    assert (
        scores["model"] == pytest.approx(accuracy)
        and accuracy > scores["baseline"] + 0.3
    )

    features_df = build_artist_features(
        *map(store.read, (ARTIST, TRACK_ARTIST, AUDIO_FEATURES))
    )
    assert set(predictions) < set(
        to_sorted_tuples(predict_genres(features_df, store.read(GENRE_WEIGHTS)))
    )


def test_holdout_only_genre_is_never_predicted(store):
    artists = {
        "held out": (5, ["secret"]),
        "trained": (6, ["pop", "rock"]),
        "untagged": (7, []),
    }
    overwrite_table(
        store,
        ARTIST,
        [make_artist_row(a, followers=n, genres=g) for a, (n, g) in artists.items()],
    )
    overwrite_table(store, TRACK_ARTIST, [("t", artist, 0) for artist in artists])
    overwrite_table(
        store,
        AUDIO_FEATURES,
        [{"track_id": "t", **dict.fromkeys(AUDIO_MEASURE_COLUMNS, 0.5)}],
    )
    assert to_sorted_tuples(learn_genres(store)) == [
        ("held out", "secret", "pop"),
        ("untagged", None, "pop"),
    ]


def test_genre_classifier_logs_non_convergence_at_max_iterations(spark, caplog):
    feature_exprs = [f"double(id) as {name}" for name in AUDIO_MEASURE_COLUMNS]
    train_df = spark.range(30).selectExpr(
        "string(id div 10) as known_genre", *feature_exprs
    )
    fit_genre_classifier(train_df, max_iterations=1)
    assert "has not converged" in caplog.text


def test_clustering_raises_when_clusters_remain_empty(store, monkeypatch):
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [3, 0])
    tracks = [
        {"track_id": str(n), **dict.fromkeys(AUDIO_MEASURE_COLUMNS, n / 3)}
        for n in range(3)
    ]
    overwrite_table(store, AUDIO_FEATURES, tracks)
    with pytest.raises(RuntimeError, match="clusters empty"):
        learn_clusters(store, clusters=2)


def test_sound_clusters_are_compact_and_assign_tracks_to_nearest_centroid(
    store, large_dir
):
    _, clusters, distances = map(
        np.array, zip(*to_sorted_tuples(learn_clusters(store)))
    )
    feature_rows = to_sorted_tuples(
        run_sql(large_dir, "FROM audio_features"), "track_id", *AUDIO_MEASURE_COLUMNS
    )
    points = np.array([row[1:] for row in feature_rows if None not in row])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) > 0.95
    assert np.mean(distances**2) < 0.7 * len(AUDIO_MEASURE_COLUMNS)
    assignments = to_sorted_tuples(
        assign_clusters(store.read(AUDIO_FEATURES), store.read(SOUND_CLUSTERS))
    )
    assert [cluster for _, cluster, _ in assignments] == list(
        centroid_distances.argmin(axis=1)
    )


def test_identical_tracks_share_a_cluster_and_constant_features_are_ignored(store):
    constant_features = dict.fromkeys(AUDIO_MEASURE_COLUMNS, 0.1)
    tempos = [90.0, 90.0, 90.0, 150.0, float("inf")]
    tracks = [
        constant_features | {"track_id": f"t{n}", "tempo": tempo}
        for n, tempo in enumerate(tempos)
    ]
    overwrite_table(store, AUDIO_FEATURES, tracks)
    _, clusters, distances = zip(*to_sorted_tuples(learn_clusters(store)))
    assert clusters[0] == clusters[1] == clusters[2] != clusters[3]
    assert distances == pytest.approx([0] * 4)


def test_embeddings_rank_next_track_above_random_track_on_holdout(store, large_dir):
    cutoff = iso_to_millis("2024-10-01T00:00:00Z")
    store.table(PLAYED).replace(store.read(PLAYED).filter(f"unix_timestamp < {cutoff}"))
    vectors = {
        track: np.array(vector)
        for track, vector in to_sorted_tuples(learn_embeddings(store))
    }
    assert sorted(vectors) == values(
        store.read(PLAYED).select("track_id").distinct(), "track_id"
    )
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    holdout_sql = f"""SELECT previous_track_id, track_id FROM ({PLAYS_IN_ORDER_SQL})
                WHERE unix_timestamp >= {cutoff} AND gap <= 1800000"""
    transitions = [
        (a, b) for a, b in to_sorted_tuples(run_sql(large_dir, holdout_sql)) if a != b
    ]
    transitions = [
        (vectors[a], vectors[b])
        for a, b in transitions
        if a in vectors and b in vectors
    ]
    current_vectors, next_vectors = map(np.array, zip(*transitions))
    random_vectors = np.random.default_rng(1).permutation(next_vectors)
    is_closer = (current_vectors * next_vectors).sum(axis=1) > (
        current_vectors * random_vectors
    ).sum(axis=1)
    assert is_closer.mean() > 0.75


def test_embeddings_are_more_similar_within_sessions_than_across_sessions(store):
    sessions = ["abcabc", "xyzxyz", "l", "rrr"]
    plays = [
        (1, day * 86_400_000 + position, None, track)
        for day, session in enumerate(sessions)
        for position, track in enumerate(session)
    ]
    overwrite_table(store, PLAYED, plays)
    vectors = {
        track: np.array(vector)
        for track, vector in to_sorted_tuples(learn_embeddings(store))
    }
    assert sorted(vectors) == list("abclrxyz")
    assert vectors["a"] @ vectors["c"] > 0.9
    assert all(abs(vectors["a"] @ vectors[other]) < 0.5 for other in "lrx")
