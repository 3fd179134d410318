"""As-of (point-in-time) joins that match each event to the latest observation at or before it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlog.operators.joins import salted_join, skew_join
from playlog.operators.timeline import with_running_aggregates


def _time_bucket_sql(time_col: str) -> str:
    return f"least((unix_micros({time_col}) - _origin) div _width, _last_bucket)"


class AsOfIndex:
    """A time-bucketed index of observations, which must be unique per ``key`` and timestamp.

    Each key's time range is split into as many equal-width buckets as it has observations. Each
    observation is replicated to the buckets its validity interval overlaps, which at most doubles
    the row count. An event then joins only the few observations in its own bucket, so the events
    of a hot key are never sorted in a single partition.
    """

    def __init__(self, rows: DataFrame, key: str, time_col: str):
        self._key = key
        self._values = [name for name in rows.columns if name not in (key, time_col)]
        micros = f"unix_micros({time_col})"
        self._grids = rows.groupBy(key).agg(
            expr(f"min({micros}) as _origin"),
            expr(f"(max({micros}) - min({micros})) div count(*) + 1 as _width"),
            expr("count(*) - 1 as _last_bucket"),
        )
        intervals = with_running_aggregates(
            rows, key, [time_col], after={"_until": ("min", time_col)}
        )
        # The last interval has a null end. least() ignores nulls, so it ends in the last bucket.
        self._holding = skew_join(intervals, self._grids, key).selectExpr(
            key,
            f"explode(sequence({_time_bucket_sql(time_col)}, {_time_bucket_sql('_until')})) as _bucket",
            f"{time_col} as _since",
            "_until",
            *self._values,
        )

    def with_grid(self, rows: DataFrame) -> DataFrame:
        """Add each key's bucket grid columns to the events, or to a smaller table they join to."""
        return skew_join(rows, self._grids, self._key, "left")

    def as_of(
        self, events: DataFrame, time_col: str, hot_keys: Mapping | None = None
    ) -> DataFrame:
        """Left join each event to the latest observation at or before its timestamp.

        ``events`` must already have the columns added by :meth:`with_grid`.
        """
        bucketed = events.selectExpr(
            "* except (_origin, _width, _last_bucket)",
            f"if(unix_micros({time_col}) >= _origin, {_time_bucket_sql(time_col)}, -1) as _bucket",
        )
        return (
            salted_join(
                bucketed,
                self._holding,
                [self._key, "_bucket"],
                "left",
                hot_keys,
                spread_by=time_col,
            )
            .filter(
                f"coalesce(_since <= {time_col}, true) and coalesce({time_col} < _until, true)"
            )
            .select(*bucketed.columns[:-1], *self._values)
        )
