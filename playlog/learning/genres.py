"""Predict each artist's primary genre from the audio features of their tracks."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, mode

from playlog.analytics.credits import lead_links
from playlog.functions.values import all_finite
from playlog.learning.scores import report_scores
from playlog.operators.joins import skew_join
from playlog.schemas import (
    ARTIST,
    AUDIO_FEATURES,
    AUDIO_MEASURE_COLUMNS,
    TRACK_ARTIST,
    TableSpec,
)
from playlog.scratch import materialize
from playlog.sources.store import Store

log = logging.getLogger(__name__)

# One row per genre. The weights are in AUDIO_MEASURE_COLUMNS order.
GENRE_WEIGHTS = TableSpec(
    "genre_weights",
    {"genre": "string", "intercept": "double", "weights": "array<double>"},
    key=("genre",),
    area="models",
)


def build_artist_features(
    artists: DataFrame, track_artists: DataFrame, audio_features: DataFrame
) -> DataFrame:
    """Return each artist's mean audio features, labelled with their first genre.

    Only tracks with complete features on which the artist is the lead are included. Artists whose
    follower count is divisible by 5 (about 20%) are marked ``held_out`` as the test set.
    """
    mean_features = (
        skew_join(
            lead_links(track_artists),
            audio_features.filter(all_finite(AUDIO_MEASURE_COLUMNS)),
            "track_id",
        )
        .groupBy("artist_id")
        .agg(*[expr(f"avg({name}) as {name}") for name in AUDIO_MEASURE_COLUMNS])
    )
    labels = artists.selectExpr(
        "id as artist_id",
        "get(genres, 0) as known_genre",
        "followers % 5 = 0 as held_out",
    )
    return labels.join(mean_features, "artist_id")


def fit_genre_classifier(train_df: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Fit a multinomial logistic regression to predict ``known_genre`` and return its weights."""
    label_indexer = StringIndexer(inputCol="known_genre", outputCol="label").fit(
        train_df
    )
    vectors = VectorAssembler(
        inputCols=AUDIO_MEASURE_COLUMNS, outputCol="features"
    ).transform(train_df)
    estimator = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4)
    model = estimator.setMaxIter(max_iterations).fit(label_indexer.transform(vectors))
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The genre model has not converged after %d iterations.", max_iterations
        )
    coefficients = {
        "genre": label_indexer.labels,
        "intercept": model.interceptVector.toArray(),
        "weights": model.coefficientMatrix.toArray().tolist(),
    }
    return train_df.sparkSession.createDataFrame(pa.table(coefficients))


def predict_genres(artist_features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each artist's most likely genre, or null if the model is empty."""
    dot_product_sql = " + ".join(
        f"g.weights[{dim}] * {name}" for dim, name in enumerate(AUDIO_MEASURE_COLUMNS)
    )
    scores_sql = f"transform(genres, g -> struct(g.intercept + {dot_product_sql} as score, g.genre as genre))"
    genre_weights = model.selectExpr("collect_list(struct(*))").scalar()
    return artist_features.withColumn("genres", genre_weights).selectExpr(
        "artist_id", "known_genre", f"array_max({scores_sql}).genre as predicted_genre"
    )


def learn_genres(store: Store) -> DataFrame:
    """Fit and save the model, then predict genres for held-out and unlabelled artists."""
    artist_features = materialize(
        build_artist_features(*map(store.read, (ARTIST, TRACK_ARTIST, AUDIO_FEATURES)))
    )
    is_training = expr("known_genre is not null and not held_out")
    train_df = artist_features.filter(is_training)
    model_table = store.table(GENRE_WEIGHTS)
    majority_genre = train_df.agg(mode("known_genre", deterministic=True)).first()[0]
    model_table.replace(
        GENRE_WEIGHTS.empty(store.spark)
        if majority_genre is None
        else fit_genre_classifier(train_df)
    )

    predictions = predict_genres(
        artist_features.filter(~is_training), model_table.read()
    )
    accuracies = [
        avg((col("known_genre") == prediction).cast("int"))
        for prediction in (col("predicted_genre"), majority_genre)
    ]
    report_scores(model_table, "accuracy", *predictions.agg(*accuracies).first())
    return predictions
