"""Helpers for building test inputs and comparing results. All music data is synthetic."""

from __future__ import annotations

import json
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlog import schemas
from playlog.schemas import TableSpec

INPUT_TABLES = (
    *schemas.STORED_TABLES,
    schemas.PLAY_PAGES,
    schemas.TRACK_PAGES,
    schemas.ARTIST_PAGES,
    schemas.FEATURE_PAGES,
    schemas.HISTORY_FILES,
    schemas.PLAYED_RAW,
    schemas.ARTIST_CSV,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
TUESDAY = MONDAY + timedelta(days=1)


def millis_to_datetime(millis: int) -> datetime:
    return EPOCH + timedelta(milliseconds=millis)


def iso_to_millis(text: str) -> int:
    return (datetime.fromisoformat(text) - EPOCH) // timedelta(milliseconds=1)


def make_arrow_table(schema: TableSpec | str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling omitted columns with nulls."""
    spark_schema = StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, schema: TableSpec | str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(output_dir: Path, **rows_by_table) -> str:
    """Write every input table as Parquet, using the rows given for its name or no rows if omitted."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(spec.name, [])),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def write_landing_file(landing_dir: Path, spec: TableSpec, rows) -> Path:
    """Write a new Parquet file for a table to the landing directory."""
    path = landing_dir / f"{spec.name}.parquet" / f"{uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), path)
    return path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return pa.table(connection.sql(sql))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as tuples of the given columns (all by default), sorted with nulls first."""
    projected = [
        tuple(row[name] for name in columns or row) for row in to_records(data)
    ]
    return sorted(
        projected, key=lambda row: [(value is not None, value) for value in row]
    )


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in to_sorted_tuples(df.select(column))]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a relative tolerance."""

    def sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, nan_ok=True)
            if isinstance(value, float)
            else value
        )

    actual_rows, expected_rows = (
        sorted(to_records(data), key=sort_key) for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == {
            name: approx_if_float(value) for name, value in expected_row.items()
        }
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def make_images(*urls: str) -> list[dict]:
    return [{"height": None, "url": url, "width": None} for url in urls]


def make_track_json(track_id, artist_ids=("a1",), **changes) -> dict:
    """Build a complete track object in the API response format."""
    return {
        "id": track_id,
        "name": f"Song {track_id}",
        "popularity": 50,
        "duration_ms": 200_000,
        "uri": f"music:track:{track_id}",
        "artists": [
            {"id": artist_id, "name": f"Band {artist_id}"} for artist_id in artist_ids
        ],
        "album": {
            "id": "al1",
            "name": "Album",
            "images": [{"url": "large"}, {"url": "medium"}],
        },
    } | changes


def make_artist_json(artist_id, **changes) -> dict:
    """Build a complete artist object in the API response format."""
    return {
        "id": artist_id,
        "name": f"Band {artist_id}",
        "followers": {"total": 1000},
        "genres": ["pop", "rock"],
        "popularity": 60,
        "uri": f"music:artist:{artist_id}",
        "images": [{"url": "large"}, {"url": "medium"}],
    } | changes


def make_play_page(
    page_id: int, listener_id: int, plays, fetched_at: datetime = MONDAY
) -> tuple:
    """Build a play page row from (epoch milliseconds, track or track ID) pairs."""
    items = [
        {
            "played_at": millis_to_datetime(millis).isoformat(),
            "track": make_track_json(track) if isinstance(track, str) else track,
        }
        for millis, track in plays
    ]
    return page_id, listener_id, fetched_at, json.dumps({"items": items})


def make_lookup_page(
    page_id: int, list_key: str | None, entries, fetched_at: datetime = MONDAY
) -> tuple:
    return page_id, fetched_at, json.dumps({list_key: entries} if list_key else entries)


def make_history_body(plays) -> str:
    """Build the JSON body of a history export from (epoch milliseconds, track ID) pairs."""
    return json.dumps(
        [
            {
                "ts": millis_to_datetime(ms).isoformat(),
                "track_uri": f"music:track:{track_id}",
            }
            for ms, track_id in plays
        ]
    )


def make_track_row(track_id: str, **changes) -> dict:
    return {
        "id": track_id,
        "name": f"Song {track_id}",
        "popularity": 50,
        "duration_ms": 200_000,
        "album_id": "al1",
        "album_name": "Album",
        "album_images": make_images("large", "medium"),
        "uri": f"music:track:{track_id}",
    } | changes


def make_artist_row(artist_id: str, **changes) -> dict:
    return (
        make_artist_json(
            artist_id, followers=1000, images=make_images("large", "medium")
        )
        | changes
    )


def make_play_row(listener_id: int, millis: int, track_id: str) -> tuple:
    return listener_id, millis, millis_to_datetime(millis), track_id


def raw_play(row_id: int, listener_id: int, millis: int, track_id, **changes) -> dict:
    """Build a complete row for the denormalized ``played_raw`` table."""
    return {
        "row_id": row_id,
        "listener_id": listener_id,
        "unix_timestamp": millis,
        "played_at": millis_to_datetime(millis).isoformat(),
        "track_id": track_id,
        "track_name": f"Song {track_id}",
        "popularity": 50,
        "duration_ms": 200_000,
        "artist_ids": ["a1"],
        "artist_names": ["Band a1"],
        "album_id": "al1",
        "album_name": "Album",
        "album_images": '[{"url": "large"}, {"url": "medium"}]',
        "track_uri": f"music:track:{track_id}",
    } | changes


def overwrite_table(store, spec: TableSpec, rows) -> None:
    store.table(spec).replace(make_df(store.spark, spec, rows))
