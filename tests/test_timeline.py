"""Tests that the time-sliced operators match simple, unsliced reference implementations."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import desc

from playlog.operators.as_of import AsOfIndex
from playlog.operators.ranking import assign_row_numbers
from playlog.operators.timeline import (
    SLICE_MS,
    compute_time_gaps,
    with_previous_row,
    with_running_aggregates,
)
from tests.helpers import make_df, millis_to_datetime, settings, to_sorted_tuples


def generate_timelines(seed: int) -> dict[int, list[int]]:
    """Generate distinct timestamps near slice boundaries for three keys, leaving some slices empty."""
    rng = Random(seed)
    timestamps = [
        n * SLICE_MS + offset for n in (-1, 0, 1, 2, 9) for offset in range(-12, 12)
    ]
    return {
        key: sorted(rng.sample(timestamps, count))
        for key, count in enumerate([1, 15, 60])
    }


@pytest.mark.parametrize("max_gap", [3, 3 * SLICE_MS])
def test_finds_previous_row_within_max_gap(spark, max_gap):
    timelines = generate_timelines(1)
    rows = [(key, ts) for key, timestamps in timelines.items() for ts in timestamps]
    result_df = with_previous_row(
        make_df(spark, "key int, unix_timestamp bigint", rows),
        ["key"],
        max_gap,
        ["unix_timestamp"],
    )
    assert to_sorted_tuples(result_df, "key", "unix_timestamp") == rows
    assert to_sorted_tuples(
        result_df.filter("follows"), "key", "previous_unix_timestamp", "unix_timestamp"
    ) == [
        (key, a, b)
        for key, timestamps in timelines.items()
        for a, b in pairwise(timestamps)
        if b - a <= max_gap
    ]


def test_compute_time_gaps_handles_long_gaps_and_duplicate_timestamps(spark):
    timelines = {
        key: sorted(timestamps + timestamps[1:4])
        for key, timestamps in generate_timelines(2).items()
    }
    rows = [(key, ts) for key, timestamps in timelines.items() for ts in timestamps]
    expected = [
        (key, b, b - a)
        for key, timestamps in timelines.items()
        for a, b in pairwise(timestamps)
    ]
    assert to_sorted_tuples(
        compute_time_gaps(make_df(spark, "key int, t bigint", rows), "key", "t")
    ) == sorted(expected)


def test_running_aggregates(spark):
    rows = [
        (key, millis_to_datetime(ts), ts % 7)
        for key, timestamps in generate_timelines(3).items()
        for ts in timestamps
    ]
    result_df = with_running_aggregates(
        make_df(spark, "key int, at timestamp, amount int", rows),
        "key",
        ["at"],
        before={"total": ("sum", "amount"), "peak": ("max", "amount")},
        after={"next": ("min", "at")},
    )
    expected = []
    for key, event_time, amount in rows:
        earlier_amounts = [
            row[2] for row in rows if row[0] == key and row[1] < event_time
        ]
        later_times = [row[1] for row in rows if row[0] == key and row[1] > event_time]
        aggregates = (
            sum(earlier_amounts),
            max(earlier_amounts, default=None),
            min(later_times, default=None),
        )
        expected.append((key, event_time, amount, *aggregates))
    assert to_sorted_tuples(result_df) == expected


def test_as_of_join_returns_latest_observation_at_or_before_event(spark):
    timelines = generate_timelines(4)
    events = [
        (key, event_ts)
        for key in range(4)
        for event_ts in generate_timelines(5)[2]
        for _ in range(2)
    ]
    observations = [
        (key, millis_to_datetime(ts), ts)
        for key, timestamps in timelines.items()
        for ts in timestamps
    ]
    observations_df = make_df(
        spark, "key int, seen timestamp, value bigint", observations
    )
    events_df = make_df(
        spark,
        "key int, at timestamp",
        [(key, millis_to_datetime(event_ts)) for key, event_ts in events],
    )
    index = AsOfIndex(observations_df, "key", "seen")
    joined_df = index.as_of(index.with_grid(events_df), "at")
    assert to_sorted_tuples(joined_df) == [
        (
            key,
            millis_to_datetime(event_ts),
            max((ts for ts in timelines.get(key, []) if ts <= event_ts), default=None),
        )
        for key, event_ts in events
    ]


def test_assign_row_numbers_preserves_order_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = assign_row_numbers(spark.range(500).orderBy(desc("id")), "number")
        assert to_sorted_tuples(numbered_df) == [(n, 499 - n) for n in range(500)]
