"""Quarantine tables that store rejected input with a rejection reason so it can be repaired."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from playlog.functions.times import as_utc
from playlog.operators.joins import union_all
from playlog.plans.merging import prepare_merge
from playlog.schemas import (
    ARTIST,
    ARTIST_CSV,
    HISTORY_FILES,
    TRACK,
    TRACK_ARTIST,
    TableSpec,
)
from playlog.sources.store import Store


def _build_quarantine_spec(
    name: str, columns: Mapping[str, str], *key_columns: str
) -> TableSpec:
    columns = {**columns, "reason": "string", "rejected_at": "timestamp"}
    return TableSpec(name, columns, key=(*key_columns, "reason"), area="quarantine")


_PAGE_ITEM_COLUMNS = {"page_id": "bigint", "item_index": "int"}
_HISTORY_ENTRY_COLUMNS = {"file_id": "bigint", "entry_index": "int"}

REJECTED_ITEMS = _build_quarantine_spec(
    "play_items",
    {**_PAGE_ITEM_COLUMNS, "listener_id": "bigint", "body": "string"},
    *_PAGE_ITEM_COLUMNS,
)
REJECTED_TRACKS = _build_quarantine_spec("tracks", TRACK.staging.columns, *TRACK.key)
REJECTED_ARTISTS = _build_quarantine_spec(
    "artists", ARTIST.staging.columns, *ARTIST.key
)
REJECTED_LINKS = _build_quarantine_spec(
    "links", TRACK_ARTIST.columns, *TRACK_ARTIST.key
)
REJECTED_ARTIST_ENTRIES = _build_quarantine_spec(
    "artist_entries",
    {**_PAGE_ITEM_COLUMNS, **ARTIST.staging.columns},
    *_PAGE_ITEM_COLUMNS,
)
REJECTED_ARTIST_RECORDS = _build_quarantine_spec(
    "artist_records", ARTIST_CSV.columns, *ARTIST_CSV.key
)
REJECTED_CSV_RECORDS = _build_quarantine_spec(
    "csv_records", {"table_name": "string", "record": "string"}, "table_name", "record"
)
REJECTED_FILES = _build_quarantine_spec(
    "history_files", HISTORY_FILES.columns, *HISTORY_FILES.key
)
REJECTED_ENTRIES = _build_quarantine_spec(
    "history_entries",
    {
        **_HISTORY_ENTRY_COLUMNS,
        "listener_id": "bigint",
        "played_at": "string",
        "track_uri": "string",
    },
    *_HISTORY_ENTRY_COLUMNS,
)

QUARANTINE_TABLES = (
    REJECTED_ITEMS,
    REJECTED_TRACKS,
    REJECTED_ARTISTS,
    REJECTED_LINKS,
    REJECTED_ARTIST_ENTRIES,
    REJECTED_ARTIST_RECORDS,
    REJECTED_CSV_RECORDS,
    REJECTED_FILES,
    REJECTED_ENTRIES,
)


def quarantine(
    store: Store,
    spec: TableSpec,
    rows: DataFrame,
    run_time: datetime,
    reason: str | None = None,
) -> int:
    """Write rows to a quarantine table and return the number inserted.

    Uses ``reason`` if given, otherwise each row's ``reason`` column. The write is idempotent:
    reprocessing the same input does not create duplicates.
    """
    metadata_columns = {"rejected_at": lit(as_utc(run_time))} | (
        {"reason": lit(reason)} if reason else {}
    )
    rejected = (
        rows.withColumns(metadata_columns)
        .fillna("", list(spec.key))
        .dropDuplicates(list(spec.key))
    )
    return prepare_merge(store.table(spec), rejected, run_time).publish().inserted


def summarize_quarantine(store: Store) -> DataFrame:
    """Return the row count and latest rejection time per quarantine table and reason."""
    rejected = union_all(
        store.read(spec).selectExpr(f"'{spec.name}' as kind", "reason", "rejected_at")
        for spec in QUARANTINE_TABLES
    )
    return rejected.groupBy("kind", "reason").agg(
        expr("count(*) as row_count"), expr("max(rejected_at) as last_rejected")
    )
