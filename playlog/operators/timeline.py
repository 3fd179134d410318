"""Skew-resistant window operations over the timeline of a listener or artist.

A window partitioned by listener sends all plays of the busiest one to a single task. These
operators split each timeline into slices of a few hours, process the slices in parallel and
propagate only the state that the next slice needs. A window over a whole timeline sees at most one
summary row per slice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playlog.functions.times import HOUR_MS

SLICE_MS = 6 * HOUR_MS


def with_previous_row(
    df: DataFrame, keys: Sequence[str], max_gap_ms: int, lag_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``follows``: whether the previous row by ``unix_timestamp`` is within ``max_gap_ms``.

    If so, ``previous_<column>`` holds that row's value for each of the ``lag_columns``. Rows near
    the end of a slice are replicated into the next slice, so one shuffle is enough.
    """
    slice_width = max(SLICE_MS, max_gap_ms)
    row_slice = f"floor(unix_timestamp / {slice_width})"
    last_slice = f"floor((unix_timestamp + {max(max_gap_ms, 0)}) / {slice_width})"
    window = f"over (partition by {', '.join(keys)}, _slice order by unix_timestamp)"
    gap = f"unix_timestamp - lag(unix_timestamp) {window}"
    return (
        df.selectExpr("*", f"explode(sequence({row_slice}, {last_slice})) as _slice")
        .selectExpr(
            "*",
            f"coalesce({gap} <= {max_gap_ms}, false) as follows",
            *[f"lag({column}) {window} as previous_{column}" for column in lag_columns],
        )
        .filter(f"_slice = {row_slice}")
        .drop("_slice")
    )


def compute_time_gaps(
    df: DataFrame, key: str, time_column: str, slice_width: int = SLICE_MS
) -> DataFrame:
    """Return each row's time and ``gap`` to the previous row, excluding the first row per key.

    ``time_column`` is an integer column, and ``slice_width`` is in the same unit.
    """
    window = f"over (partition by {key}, _slice order by {time_column})"
    sliced_df = df.selectExpr(
        key, time_column, f"floor({time_column} / {slice_width}) as _slice"
    )
    within_slice_df = sliced_df.selectExpr(
        key, time_column, f"{time_column} - lag({time_column}) {window} as gap"
    )
    spans_df = sliced_df.groupBy(key, "_slice").agg(
        F.min(time_column).alias(time_column), F.max(time_column).alias("_last")
    )
    cross_slice_df = spans_df.selectExpr(
        key,
        time_column,
        f"{time_column} - lag(_last) over (partition by {key} order by _slice) as gap",
    )
    return within_slice_df.unionByName(cross_slice_df).filter("gap is not null")


# SQL templates that combine the aggregate over other slices with the one within the row's slice.
_COMBINE_TEMPLATES = {
    "min": "least({}, {})",
    "max": "greatest({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    before: Mapping[str, tuple[str, str]] | None = None,
    after: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add aggregates over all of a key's rows strictly before or strictly after each row.

    ``order_by`` starts with a timestamp column. ``before`` and ``after`` map each new column to its
    function (``min``, ``max`` or ``sum``) and the SQL expression to which it is applied.
    """
    agg_specs = [(name, *spec, "asc") for name, spec in (before or {}).items()]
    agg_specs += [(name, *spec, "desc") for name, spec in (after or {}).items()]

    def build_window(partition_by: str, columns: Sequence[str], direction: str) -> str:
        ordering = ", ".join(f"{column} {direction}" for column in columns)
        frame = "rows between unbounded preceding and 1 preceding"
        return f"over (partition by {partition_by} order by {ordering} {frame})"

    slice_aggs = []
    cross_slice_exprs = []
    output_exprs = []
    for name, function, value_sql, direction in agg_specs:
        slice_aggs.append(expr(f"{function}({value_sql}) as {name}"))
        cross_slice_exprs.append(
            f"{function}({name}) {build_window(key, ['_slice'], direction)} as _{name}"
        )
        within_slice_sql = f"{function}({value_sql}) {build_window(f'{key}, _slice', order_by, direction)}"
        output_exprs.append(
            f"{_COMBINE_TEMPLATES[function].format(f'_{name}', within_slice_sql)} as {name}"
        )

    sliced_df = df.selectExpr(
        "*", f"floor(unix_millis({order_by[0]}) / {SLICE_MS}) as _slice"
    )
    cross_slice_df = (
        sliced_df.groupBy(key, "_slice")
        .agg(*slice_aggs)
        .selectExpr(key, "_slice", *cross_slice_exprs)
    )
    return sliced_df.join(cross_slice_df, [key, "_slice"]).selectExpr(
        *df.columns, *output_exprs
    )
