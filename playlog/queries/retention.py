"""Data retention queries that purge personal data."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playlog.operators.joins import union_all
from playlog.plans.load import MERGE_ORDER
from playlog.plans.monthly import ARTIST_MONTHLY, write_monthly
from playlog.plans.purge import purge_inactive
from playlog.queries.monthly import MONTHLY_TOTALS_SQL
from playlog.queries.trial import RUN_TIME, create_temp_store
from playlog.schemas import HISTORY_FILES, PLAYED
from playlog.scratch import materialize
from playlog.sources.store import Store

CUTOFF = datetime(2024, 12, 1, tzinfo=timezone.utc)


def _count_rows_per_listener(store: Store, name: str) -> DataFrame:
    listener_rows = union_all(
        store.read(spec).select(lit(spec.name).alias("table_name"), "listener_id")
        for spec in (PLAYED, HISTORY_FILES, ARTIST_MONTHLY)
    )
    return listener_rows.groupBy("table_name", "listener_id").agg(
        count("*").alias(name)
    )


def purge_inactive_listeners(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Purge inactive listeners and return before and after row counts per table and listener."""
    store = create_temp_store(spark, data_dir, *MERGE_ORDER, HISTORY_FILES)
    write_monthly(store, RUN_TIME)
    before = materialize(_count_rows_per_listener(store, "rows_before"))
    purge_inactive(store, data_dir, cutoff)
    after = _count_rows_per_listener(store, "rows_after")
    return before.join(after, ["table_name", "listener_id"], "left").fillna(
        {"rows_after": 0}
    )


PURGED_ROWS_SQL = f"""
WITH inactive AS (
    SELECT listener_id FROM played GROUP BY ALL
    HAVING max(unix_timestamp) < epoch_ms(TIMESTAMPTZ '{CUTOFF.isoformat()}')
    EXCEPT SELECT listener_id FROM play_pages
    EXCEPT SELECT listener_id FROM played_raw
)
SELECT table_name, listener_id, count(*) AS rows_before,
       if(listener_id IN (FROM inactive), 0, count(*)) AS rows_after
FROM (SELECT 'played' AS table_name, listener_id FROM played
      UNION ALL SELECT 'history_files', listener_id FROM history_files
      UNION ALL SELECT 'artist_monthly', listener_id FROM ({MONTHLY_TOTALS_SQL}))
GROUP BY table_name, listener_id
"""
