"""Approximate metrics from mergeable sketches, accurate only within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.analytics import sketches
from playlog.plans.publish import publish_audience_sketches
from playlog.queries.trial import create_temp_store
from playlog.schemas import PLAYED, TRACK_ARTIST
from playlog.sources.inputs import read_input


def approx_artist_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and yearly distinct listeners from stored monthly sketches."""
    store = create_temp_store(spark, data_dir, PLAYED, TRACK_ARTIST)
    return sketches.audience_estimates(publish_audience_sketches(store))


def approx_play_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly play gap quantiles, for tuning the replay window and session timeout."""
    return sketches.gap_quantiles(read_input(spark, data_dir, PLAYED))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's heavy hitters: tracks with at least 0.1% of that year's plays."""
    return sketches.heavy_hitter_tracks(read_input(spark, data_dir, PLAYED))
