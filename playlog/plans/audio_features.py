"""Refresh the audio features of all stored tracks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from playlog.operators.enrichment import Lookup, look_up_ids
from playlog.plans.merging import Merge, stage_and_merge
from playlog.plans.run import Run
from playlog.schemas import AUDIO_FEATURES, TRACK, TableSpec
from playlog.sources.lookups import FEATURES
from playlog.sources.store import Store

UNANSWERED_TRACKS = TableSpec(
    "unanswered_feature_lookups",
    {"track_id": "string"},
    key=("track_id",),
    area="reports",
)


def load_features(
    spark: SparkSession, store_folder: str, run_time: datetime, lookup: Lookup
) -> Merge:
    """Look up and upsert audio features for every stored track. Report tracks with no response."""
    store = Store.existing(spark, store_folder)
    store.create_tables()
    with Run(spark, "load audio features") as run:
        responses_df = look_up_ids(
            store.read(TRACK), "id", FEATURES, lookup, keep=run.keep
        )
        responses_df = run.keep(responses_df, requested="true")
        missing_df = responses_df.filter("status = 'missing'")
        run.start_counted(
            "unanswered", store.table(UNANSWERED_TRACKS).replace, missing_df
        )
        features_df = responses_df.filter("status != 'missing'")
        return stage_and_merge(store, AUDIO_FEATURES, features_df, run_time)
