"""Shared settings and temporary store setup for the queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from playlog.schemas import TableSpec
from playlog.scratch import create_app_temp_folder
from playlog.sources.inputs import shallow_clone_tables
from playlog.sources.store import Store

# Trial runs use a fixed run time so that their audit timestamps are reproducible.
RUN_TIME = datetime(2025, 1, 5, tzinfo=timezone.utc)
RUN_TIME_SQL = f"TIMESTAMPTZ '{RUN_TIME.isoformat()}'"

# Default time zone for reports that use local time.
LOCAL_ZONE = "Europe/Berlin"


def create_temp_store(spark: SparkSession, data_dir: str, *tables: TableSpec) -> Store:
    """Shallow-clone ``tables`` from ``data_dir`` into a new store, deleted on application exit."""
    store = Store(spark, create_app_temp_folder(spark))
    shallow_clone_tables(store, data_dir, tables)
    return store
