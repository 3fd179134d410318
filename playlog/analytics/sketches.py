"""Approximate aggregates from sketches that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    percentile_approx,
    timestamp_millis,
)

from playlog.analytics.credits import count_plays, join_dated_plays, lead_links
from playlog.functions.times import year_and_month
from playlog.operators.timeline import compute_time_gaps

# 2^14 HyperLogLog registers give a standard error below 1% and use at most about 16 kB.
_AUDIENCE_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

GAP_QUANTILES = {
    "p01_ms": 0.01,
    "p10_ms": 0.1,
    "p50_ms": 0.5,
    "p90_ms": 0.9,
    "p99_ms": 0.99,
}


def audience_sketches(plays: DataFrame, links: DataFrame) -> DataFrame:
    """Compute exact play counts and a HyperLogLog listener sketch per lead artist and UTC month."""
    return (
        join_dated_plays(plays, lead_links(links))
        .groupBy("artist_id", "year", "month")
        .agg(
            expr("count(*) as plays"),
            expr(f"hll_sketch_agg(listener_id, {_AUDIENCE_PRECISION}) as audience"),
        )
    )


def audience_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per month and per year (month 0) from the monthly sketches."""
    yearly_sketches = sketches.groupBy("artist_id", "year").agg(
        expr("0 as month"),
        expr("sum(plays) as plays"),
        expr("hll_union_agg(audience) as audience"),
    )
    return sketches.unionByName(yearly_sketches).selectExpr(
        "artist_id",
        "year",
        "month",
        "plays",
        "hll_sketch_estimate(audience) as listeners",
    )


def gap_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate quantiles of the gap between a listener's consecutive plays, per UTC month."""
    probabilities = list(GAP_QUANTILES.values())
    return (
        compute_time_gaps(plays, "listener_id", "unix_timestamp")
        .groupBy(*year_and_month(timestamp_millis("unix_timestamp")))
        .agg(
            expr("count(*) as gaps"),
            percentile_approx("gap", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "year",
            "month",
            "gaps",
            *[
                f"quantiles[{index}] as {name}"
                for index, name in enumerate(GAP_QUANTILES)
            ],
        )
    )


def heavy_hitter_tracks(plays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return tracks that account for at least ``min_share`` of a UTC year's plays.

    Partial aggregation reduces the data enough without a sketch, so the result is exact. The totals
    reuse the same shuffle and are broadcast, as there is only one row per calendar year.
    """
    year, _ = year_and_month("played_at")
    counts = count_plays(plays.filter("played_at is not null"), year)
    totals = counts.groupBy("year").agg(expr("sum(plays) as year_plays"))
    counts_with_totals = counts.join(broadcast(totals), "year")
    return counts_with_totals.filter(col("plays") / col("year_plays") >= min_share)
