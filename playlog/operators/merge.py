"""Compute the inserts and updates that staged rows make to a stored table.

A load is small relative to the store. Both operators first filter the stored table to the staged
keys, which avoids shuffling the stored rows as long as those keys are small enough to broadcast.
"""

from __future__ import annotations

from datetime import datetime
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playlog.functions.times import DAY_MS, as_utc, time_bucket
from playlog.schemas import TableSpec

_MAX_TIME_RANGES = 32


def _build_time_range_filter(staged_df: DataFrame, time_key: str) -> Column:
    """Build a predicate covering each month's staged time range, for Parquet file skipping.

    Only the widest gaps between the ranges are excluded, to keep the predicate short.
    """
    by_month = staged_df.groupBy(time_bucket(col(time_key), 30 * DAY_MS).alias("month"))
    spans = sorted(
        by_month.agg(F.min(time_key), F.max(time_key)).dropna().drop("month").collect()
    )
    if not spans:
        return lit(False)
    gaps = sorted(
        ((prev[1], curr[0]) for prev, curr in pairwise(spans)),
        key=lambda g: g[0] - g[1],
    )
    bounds = sorted([spans[0][0], *sum(gaps[: _MAX_TIME_RANGES - 1], ()), spans[-1][1]])
    predicates = (
        f"{time_key} between {start} and {end}" for start, end in batched(bounds, 2)
    )
    return expr(" or ".join(predicates))


def _filter_by_staged_keys(
    stored_df: DataFrame, staged_df: DataFrame, spec: TableSpec
) -> DataFrame:
    if spec.time_key:
        stored_df = stored_df.filter(_build_time_range_filter(staged_df, spec.time_key))
    return stored_df.join(staged_df, list(spec.key), "left_semi")


def get_rows_to_insert(
    stored_df: DataFrame,
    staged_df: DataFrame,
    spec: TableSpec,
    candidates_df: DataFrame | None = None,
) -> DataFrame:
    """Return the staged rows whose key is not in the stored table.

    If only some staged rows can already exist, pass them as ``candidates_df`` to check only those.
    """
    existing_df = _filter_by_staged_keys(
        stored_df, staged_df if candidates_df is None else candidates_df, spec
    )
    return staged_df.join(existing_df, list(spec.key), "left_anti")


def get_rows_to_upsert(
    stored_df: DataFrame, staged_df: DataFrame, spec: TableSpec, run_time: datetime
) -> DataFrame:
    """Return the new or changed staged rows, with audit timestamps and an ``action`` column.

    A new row is ``inserted``: ``created`` is the run time and ``updated`` is null. A changed row is
    ``updated`` at the run time and keeps its ``created``. Comparisons are null-safe.
    """
    values_sql = f"struct({', '.join(f'`{name}`' for name in spec.values)})"
    existing_df = _filter_by_staged_keys(stored_df, staged_df, spec).selectExpr(
        *spec.key, f"{values_sql} as _before", "created"
    )
    return (
        staged_df.join(existing_df, list(spec.key), "left")
        .filter(f"_before is distinct from {values_sql}")
        .withColumn("_now", lit(as_utc(run_time)))
        .selectExpr(
            *staged_df.columns,
            "if(_before is null, _now, created) as created",
            "if(_before is null, null, _now) as updated",
            "if(_before is null, 'inserted', 'updated') as action",
        )
    )
