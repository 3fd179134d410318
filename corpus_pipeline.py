"""From raw documents to a clean, mixed and sharded training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Run the pipeline with::

    spark-submit corpus_pipeline.py --data tables/ --out shards/
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playlog.llm.decontamination import drop_contaminated
from playlog.llm.frames import workspace
from playlog.llm.queries import SHARDS, read_table, training_mix
from playlog.llm.sharding import assign_shards, write_shards
from playlog.llm.similarity_join import drop_near_duplicates
from playlog.llm.toxicity import drop_toxic
from playlog.scratch import Keep, materialize
from playlog.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above the toxicity threshold for their language."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    return training_mix(docs).apply(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns using a deterministic shuffle."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: list, materialize_fn: Keep
) -> DataFrame:
    """Run ``stages`` in order, materializing each stage's output and then releasing its input."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (_, stage) = stages
    with workspace(spark) as scratch:
        return materialize_fn(
            stage(spark, _run_stages(spark, sf_dir, upstream, scratch.keep), sf_dir)
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet."""
    return _run_stages(spark, sf_dir, STAGES, materialize)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.data), args.out)


if __name__ == "__main__":
    main()
