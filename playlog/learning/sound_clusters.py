"""Cluster tracks by their standardised audio features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

from playlog.functions.values import all_finite
from playlog.schemas import AUDIO_FEATURES, AUDIO_MEASURE_COLUMNS, TableSpec
from playlog.scratch import ScratchFolder
from playlog.sources.store import Store

# One row per cluster. Arrays are in AUDIO_MEASURE_COLUMNS order; all rows share the same scaling.
SOUND_CLUSTERS = TableSpec(
    "sound_clusters",
    {
        "cluster_no": "int",
        "centre": "array<double>",
        "measure_means": "array<double>",
        "measure_deviations": "array<double>",
    },
    key=("cluster_no",),
    area="models",
)

_FEATURE_INDICES = range(len(AUDIO_MEASURE_COLUMNS))
_MAX_FIT_ATTEMPTS = 5


def _standardise_features(scaling_stats: Row) -> Column:
    column_stats = zip(
        AUDIO_MEASURE_COLUMNS,
        scaling_stats.measure_means,
        scaling_stats.measure_deviations,
        strict=True,
    )
    z_scores = [
        f"({name} - double('{mean!r}')) / double('{stddev!r}')" if stddev else "0d"
        for name, mean, stddev in column_stats
    ]
    return expr(f"array({', '.join(z_scores)}) as point")


def _distance_sql(centre: list[float]) -> str:
    squared_diffs = (
        f"pow(point[{dim}] - double('{centre[dim]!r}'), 2)" for dim in _FEATURE_INDICES
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def assign_clusters(features: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each track with complete audio features to the nearest cluster of a saved model."""
    clusters = model.collect()
    distances_sql = ", ".join(
        f"struct({_distance_sql(c.centre)} as distance, {c.cluster_no} as cluster_no)"
        for c in clusters
    )
    return (
        features.filter(all_finite(AUDIO_MEASURE_COLUMNS))
        .select("track_id", _standardise_features(clusters[0]))
        .selectExpr("track_id", f"array_min(array({distances_sql})) as nearest")
        .select("track_id", "nearest.cluster_no", "nearest.distance")
    )


def _fit_kmeans(points: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means on the distinct points, weighted by frequency.

    A fit occasionally produces an empty cluster, in which case it is retried with a new seed.
    """
    with ScratchFolder(points.sparkSession) as scratch:
        weighted_points = scratch.keep(points.groupBy("point").count())
        weighted_points = weighted_points.withColumn(
            "features", array_to_vector("point")
        )
        for seed in range(_MAX_FIT_ATTEMPTS):
            # Only the row solver handles fewer points than clusters.
            kmeans = KMeans(
                k=clusters, weightCol="count", seed=seed, tol=0.01, solver="row"
            )
            model = kmeans.setPredictionCol("cluster_no").fit(weighted_points)
            cluster_sizes = model.summary.clusterSizes
            if all(cluster_sizes) or sum(cluster_sizes) < clusters:
                return model
    raise RuntimeError(
        f"Each of {_MAX_FIT_ATTEMPTS} fits left one of the {clusters} clusters empty."
    )


def learn_clusters(store: Store, clusters: int = 8) -> DataFrame:
    """Fit and save k-means clusters; return each track's cluster and distance to its centroid."""
    valid_features = store.read(AUDIO_FEATURES).filter(
        all_finite(AUDIO_MEASURE_COLUMNS)
    )
    means_sql = ", ".join(f"avg({name})" for name in AUDIO_MEASURE_COLUMNS)
    stddevs_sql = ", ".join(
        f"if(min({name}) = max({name}), 0, stddev_pop({name}))"
        for name in AUDIO_MEASURE_COLUMNS
    )
    scaling_stats = valid_features.selectExpr(
        f"array({means_sql}) as measure_means",
        f"array({stddevs_sql}) as measure_deviations",
    ).first()
    if scaling_stats.measure_means[0] is None:
        return valid_features.selectExpr(
            "track_id", "0 as cluster_no", "0d as distance"
        )

    points = valid_features.select("track_id", _standardise_features(scaling_stats))
    vectors = points.withColumn("features", array_to_vector("point"))
    assignments = _fit_kmeans(points, clusters).transform(vectors)

    centroid_sql = f"array({', '.join(f'avg(point[{dim}])' for dim in _FEATURE_INDICES)}) as centre"
    model = assignments.groupBy("cluster_no").agg(expr(centroid_sql))
    model = model.withColumns(
        {name: lit(values) for name, values in scaling_stats.asDict().items()}
    )
    store.table(SOUND_CLUSTERS).replace(model)
    when_clauses = " ".join(
        f"when {cluster.cluster_no} then {_distance_sql(cluster.centre)}"
        for cluster in store.read(SOUND_CLUSTERS).collect()
    )
    return assignments.selectExpr(
        "track_id", "cluster_no", f"case cluster_no {when_clauses} end as distance"
    )
