"""Tests that compare approximate query results with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from playlog.analytics.affinity import UNIT_MEASURES
from playlog.analytics.sketches import (
    GAP_QUANTILES,
    audience_estimates,
    audience_sketches,
    heavy_hitter_tracks,
)
from playlog.queries import estimates
from playlog.queries.discovery import similar_tracks_by_sound
from playlog.queries.reports import LEAD_PLAYS_SQL, PLAYS_IN_ORDER_SQL
from playlog.schemas import TRACK_ARTIST
from tests.helpers import make_df, to_records, run_sql, to_sorted_tuples, write_tables


def test_audience_estimates_are_close_to_exact_counts(spark, data_dir):
    exact_sql = f"""SELECT artist_id, year, coalesce(month, 0), count(*), count(DISTINCT listener_id)
                FROM ({LEAD_PLAYS_SQL}) GROUP BY artist_id, year, ROLLUP (month)"""
    assert to_sorted_tuples(estimates.approx_artist_audience(spark, data_dir)) == [
        (*row, pytest.approx(listeners, rel=0.05, abs=1))
        for *row, listeners in to_sorted_tuples(run_sql(data_dir, exact_sql))
    ]


def test_yearly_audience_deduplicates_listeners_across_months(spark):
    played_df = spark.range(200_000).selectExpr(
        "id % 150000 as listener_id",
        "timestamp_millis(if(id < 100000, 0, 40 * 86400000L)) as played_at",
        "'t' as track_id",
    )
    sketches_df = audience_sketches(
        played_df, make_df(spark, TRACK_ARTIST, [("t", "a", 0)])
    )
    assert dict(
        to_sorted_tuples(audience_estimates(sketches_df), "month", "listeners")
    ) == pytest.approx({0: 150_000, 1: 100_000, 2: 100_000}, rel=0.03)


def test_gap_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""SELECT year(epoch_ms(unix_timestamp)), month(epoch_ms(unix_timestamp)), list(gap)
                FROM ({PLAYS_IN_ORDER_SQL}) WHERE gap IS NOT NULL GROUP BY ALL"""
    gaps_by_month = {
        (year, month): sorted(gaps)
        for year, month, gaps in to_sorted_tuples(run_sql(data_dir, exact_sql))
    }
    for row in to_records(estimates.approx_play_gap_quantiles(spark, data_dir)):
        gaps = gaps_by_month.pop((row["year"], row["month"]))
        assert row["gaps"] == len(gaps)
        for name, quantile in GAP_QUANTILES.items():
            min_rank = bisect_left(gaps, row[name]) + 1
            max_rank = bisect_right(gaps, row[name])
            tolerance = 0.002 * len(gaps) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(gaps) <= max_rank + tolerance
            )
    assert not gaps_by_month


def assert_heavy_hitters(result_df, exact_counts: Counter, min_share: float) -> None:
    yearly_totals = Counter()
    for (year, _), plays in exact_counts.items():
        yearly_totals[year] += plays
    reported = {
        (year, track): (plays, total)
        for year, track, plays, total in to_sorted_tuples(result_df)
    }
    assert {
        key for key, n in exact_counts.items() if n >= min_share * yearly_totals[key[0]]
    } <= set(reported)
    for (year, track), (plays, total) in reported.items():
        assert (
            total == yearly_totals[year]
            and exact_counts[year, track] >= min_share / 2 * total
        )
        assert 0 <= exact_counts[year, track] - plays <= min_share / 4 * total


def test_finds_all_heavy_hitter_tracks(spark, data_dir):
    plays_sql = "SELECT year(played_at AT TIME ZONE 'UTC') y, track_id FROM played WHERE y IS NOT NULL"
    exact_counts = Counter(to_sorted_tuples(run_sql(data_dir, plays_sql)))
    assert_heavy_hitters(
        estimates.approx_heavy_tracks(spark, data_dir), exact_counts, 0.001
    )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    played_df = spark.range(0, 120_000, 1, 3).selectExpr(
        "1970 + id % 2 as year",
        "timestamp_millis(id % 2 * 400 * 86400000) as played_at",
        "string(floor(pow(50000, pmod(hash(id), 10000) / 10000))) as track_id",
    )
    assert_heavy_hitters(
        heavy_hitter_tracks(played_df, 0.01),
        Counter(to_sorted_tuples(played_df, "year", "track_id")),
        0.01,
    )


def write_audio_features(output_dir, points: np.ndarray) -> str:
    rows = [
        {"track_id": str(n), **dict(zip(UNIT_MEASURES, p))}
        for n, p in enumerate(points)
    ]
    invalid_rows = [
        {"track_id": "silent"},
        rows[0] | {"track_id": "broken", "energy": float("nan")},
    ]
    return write_tables(output_dir, audio_features=rows + invalid_rows)


@pytest.mark.parametrize("count", [1, 4, 12_000])
def test_approximate_nearest_neighbours_have_high_recall(spark, tmp_path, count):
    points = np.random.default_rng(1).random((count, 7))
    points[: count // 3] = points[0]
    points[-1, 0] = 1e12
    neighbours = to_sorted_tuples(
        similar_tracks_by_sound(spark, write_audio_features(tmp_path, points))
    )

    k = min(5, count - 1)
    assert (
        len(
            {
                (track, neighbour)
                for track, _, neighbour, _ in neighbours
                if track != neighbour
            }
        )
        == count * k
    )
    assert Counter(row[1] for row in neighbours) == dict.fromkeys(
        range(1, k + 1), count
    )
    sample, hits = neighbours[::7], 0
    for track, _, neighbour, distance in sample:
        distances = np.linalg.norm(points - points[int(track)], axis=1)
        assert distance == pytest.approx(distances[int(neighbour)])
        hits += distances[int(neighbour)] <= np.partition(distances, k)[k]
    assert hits >= 0.95 * len(sample)
