"""Tests for the physical plan properties that the text operators need in order to scale."""

import re

import pytest

from playlog import scratch
from playlog.llm import queries
from playlog.llm.exact_dedup import find_exact_duplicates
from tests.helpers import settings
from tests.llm.corpus import get_executed_plan


@pytest.fixture
def written(monkeypatch):
    """Record the executed plan and resulting DataFrame of each intermediate write."""
    writes, original_write = [], scratch._written

    def write_spy(df, folder):
        writes.append((get_executed_plan(df), original_write(df, folder)))
        return writes[-1][1]

    monkeypatch.setattr(scratch, "_written", write_spy)
    return writes


@pytest.mark.parametrize("query", [queries.chat_transcripts, queries.exact_duplicates])
def test_chat_formatting_and_exact_dedup_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, written, query
):
    plans = [
        get_executed_plan(query(spark, sample_dir)),
        *(plan for plan, _ in written),
    ]
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_exact_dedup_range_partitions_texts_once_without_skew(spark, written):
    skewed_df = spark.range(30_000).selectExpr(
        "id as doc_id", "string(if(id % 2 = 0, 0, id)) as text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        find_exact_duplicates(skewed_df)
    plan, runs_df = written[-1]
    assert re.findall(r"\bExchange (\w+)", plan) == ["rangepartitioning"]
    rows_per_task_df = runs_df.groupBy("_metadata.file_name").count()
    assert max(row["count"] for row in rows_per_task_df.collect()) < 30_000 / 4
