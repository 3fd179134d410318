"""Tests for physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re

import pytest

from playlog.analytics.credits import join_dated_plays, lead_credits, monthly_totals
from playlog.functions.times import HOUR_MS
from playlog.operators.cleaning import get_latest_tracks
from playlog.operators.joins import find_hot_keys, salted_join, skew_join
from playlog.operators.merge import get_rows_to_insert
from playlog.queries import extraction
from playlog.queries.estimates import approx_heavy_tracks
from playlog.queries.monthly import top_artist_of_month
from playlog.schemas import PLAYED, PLAYED_RAW, TRACK, TRACK_ARTIST
from playlog.sources.history import (
    parse_history_entries,
    filter_history_plays,
    read_history_files,
)
from playlog.sources.inputs import read_input, read_inputs
from tests.helpers import (
    overwrite_table,
    make_play_page,
    settings,
    make_play_row,
    to_sorted_tuples,
    values,
    write_tables,
)


def get_final_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def metrics(df, node_type: str, metric_name: str, output_filter: str = "") -> list[int]:
    """Execute the DataFrame and return a metric for each plan node with matching type and output."""

    def collect_metrics(node):
        class_name = node.getClass().getSimpleName()
        if class_name == node_type and output_filter in node.output().toString():
            yield node.metrics().apply(metric_name).value()
        elif class_name == "AdaptiveSparkPlanExec":
            yield from collect_metrics(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from collect_metrics(node.plan())
        else:
            for index in range(node.children().size()):
                yield from collect_metrics(node.children().apply(index))

    df.collect()
    return list(collect_metrics(df._jdf.queryExecution().executedPlan()))


def get_scanned_row_counts(df) -> list[int]:
    return metrics(df, "FileSourceScanExec", "numOutputRows")


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    fact_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) k", "hash(id) v"
    )
    dim_df = spark.range(10_000).selectExpr("id % 5000 as k").groupBy("k").count()
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, scaled_down_conf):
        assert "skew=true" in get_final_plan(
            skew_join(fact_df, dim_df, "k").groupBy("k").sum()
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_spreads_hot_keys_without_aqe_and_matches_plain_join(spark, how):
    plays_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id as unix_timestamp",
        "case id % 3 when 0 then 0 when 1 then 1 else id % 5000 end as k",
    )
    dim_df = spark.range(0, 5000, 2).selectExpr(
        "id as k", "explode(array('a', 'b')) as lead"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(plays_df, dim_df, "k", how)
        partition_sizes = values(
            joined_df.selectExpr("spark_partition_id() p").groupBy("p").count(), "count"
        )
        assert max(partition_sizes) < sum(partition_sizes) / 4
        assert to_sorted_tuples(joined_df) == to_sorted_tuples(
            plays_df.join(dim_df, "k", how)
        )


@pytest.mark.parametrize(
    "kinds", [("int", "bigint"), ("bigint", "int"), ("int", "double")]
)
def test_skew_join_matches_keys_of_different_types(spark, kinds):
    fact_df, dim_df = (
        spark.range(100).selectExpr(f"cast(id as {dtype}) as k") for dtype in kinds
    )
    assert skew_join(fact_df, dim_df, "k").count() == 100


@pytest.mark.parametrize("partitions, salts", [(8, {0: 32}), (1000, {0: 4096, 1: 64})])
def test_salt_count_scales_with_key_frequency_and_partition_count(
    spark, partitions, salts
):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, if(id % 100 = 1, 1, id)) as k"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert find_hot_keys(df, "k") == salts


def test_monthly_totals_shuffles_plays_twice_and_spreads_hot_track(spark):
    plays_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id as listener_id",
        "timestamp_seconds(id) as played_at",
        "if(id % 3 = 0, 0, id) track_id",
    )
    credits_df = spark.range(60_000).selectExpr(
        "id as track_id", "id as artist_id", "1 as weight", "9 as duration_ms"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        # One shuffle for each side of the join (credits and plays), and one for the aggregation.
        assert (
            get_final_plan(monthly_totals(plays_df, credits_df)).count("Exchange") == 3
        )
        tasks_df = join_dated_plays(plays_df, credits_df).selectExpr(
            "spark_partition_id() as task"
        )
        assert max(values(tasks_df.groupBy("task").count(), "count")) < 60_000 / 4


def test_approx_heavy_tracks_scans_plays_once_and_stays_in_jvm(spark, sample_dir):
    plan = get_final_plan(approx_heavy_tracks(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Arrow" not in plan


def test_get_latest_tracks_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_final_plan(get_latest_tracks(read_input(spark, sample_dir, PLAYED_RAW)))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def lazy_history_plays(spark, data_dir):
    return filter_history_plays(
        parse_history_entries(read_history_files(spark, data_dir))
    )


@pytest.mark.parametrize(
    "flatten",
    [extraction.extract_recent_plays, extraction.extract_artists, lazy_history_plays],
)
def test_optimizer_does_not_duplicate_json_parsing(spark, sample_dir, flatten):
    plan = get_final_plan(flatten(spark, sample_dir))
    # Unique and duplicate pages are parsed in separate branches of a union.
    assert plan.count("from_json(StructField(value") == 1 + plan.count("Union")


def test_only_duplicate_page_bodies_are_shuffled(spark, tmp_path):
    pages = [
        make_play_page(page_id, 1, [(page_id, "t")]) for page_id in [*range(100), 7]
    ]
    plays_df = extraction.extract_recent_plays(
        spark, write_tables(tmp_path, play_pages=pages)
    )
    assert plays_df.count() == 100
    assert metrics(
        plays_df, "ShuffleExchangeExec", "shuffleRecordsWritten", "first#"
    ) == [1]


def test_monthly_totals_prunes_columns_and_pushes_down_lead_filter(spark, sample_dir):
    plays_df, tracks_df, track_artists_df = read_inputs(
        spark, sample_dir, PLAYED, TRACK, TRACK_ARTIST
    )
    plan = get_final_plan(
        monthly_totals(plays_df, lead_credits(tracks_df, track_artists_df))
    )
    assert "ReadSchema: struct<id:string,duration_ms:int>" in plan
    assert "EqualTo(artist_position,0)" in plan


def test_top_artist_of_month_prunes_to_one_partition(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(top_artist_of_month(spark, sample_dir, 2024, 5))
    assert re.search(r"PartitionFilters: \[[^]]*= 2024\)[^]]*= 5\)", plan)


def test_merging_recent_plays_skips_older_files(spark, store):
    history_df = spark.range(0, 100_000, 1, 10).selectExpr(
        "1 as listener_id",
        "id as unix_timestamp",
        "null as played_at",
        "'t' as track_id",
    )
    store.table(PLAYED).replace(history_df)
    overwrite_table(
        store,
        PLAYED.staging,
        [make_play_row(1, 99_999, "t"), make_play_row(1, 100_000, "t")],
    )
    inserts_df = get_rows_to_insert(
        store.read(PLAYED), store.read(PLAYED.staging), PLAYED
    )
    assert 0 < max(get_scanned_row_counts(inserts_df)) <= 10_000


def test_merging_late_play_does_not_scan_all_newer_files(spark, store):
    history_df = spark.range(0, 100_000 * HOUR_MS, HOUR_MS, 10).selectExpr(
        "1 as listener_id",
        "id as unix_timestamp",
        "null as played_at",
        "'t' as track_id",
    )
    store.table(PLAYED).replace(history_df)
    staged_rows = [make_play_row(1, millis, "t") for millis in (0, 1, 99_999 * HOUR_MS)]
    overwrite_table(store, PLAYED.staging, staged_rows)
    inserts_df = get_rows_to_insert(
        store.read(PLAYED), store.read(PLAYED.staging), PLAYED
    )
    assert max(get_scanned_row_counts(inserts_df)) <= 20_000 and to_sorted_tuples(
        inserts_df
    ) == [staged_rows[1]]
