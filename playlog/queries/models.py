"""Machine learning queries. Each trains and saves a model, then returns its predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.learning.embeddings import learn_embeddings
from playlog.learning.genres import learn_genres
from playlog.learning.recommend import recommend
from playlog.learning.skips import learn_skips
from playlog.learning.sound_clusters import learn_clusters
from playlog.queries.trial import create_temp_store
from playlog.schemas import ARTIST, AUDIO_FEATURES, PLAYED, TRACK_ARTIST
from playlog.sources.history import parse_history_entries, read_history_files


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Recommend ten unplayed artists per listener, training on plays before ``cutoff``."""
    return recommend(create_temp_store(spark, data_dir, PLAYED, TRACK_ARTIST), cutoff)


def cluster_tracks_by_sound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each track to one of eight clusters based on its audio features."""
    return learn_clusters(create_temp_store(spark, data_dir, AUDIO_FEATURES))


def predict_skips(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Predict the skip probability of each exported play at or after ``cutoff``."""
    entries = parse_history_entries(read_history_files(spark, data_dir))
    return learn_skips(create_temp_store(spark, data_dir), entries, cutoff)


def predict_artist_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary genre of untagged artists, and of held-out ones with their true label."""
    return learn_genres(
        create_temp_store(spark, data_dir, ARTIST, TRACK_ARTIST, AUDIO_FEATURES)
    )


def track_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding for each played track, for radio and next-track recommendations."""
    return learn_embeddings(create_temp_store(spark, data_dir, PLAYED))
