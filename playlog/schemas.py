"""Schemas, keys and constraints for the raw inputs and the five stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

IMAGES_TYPE = "array<struct<height:int,url:string,width:int>>"
AUDIT_COLUMNS = {"created": "timestamp", "updated": "timestamp"}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints, used by merges and checks since Parquet enforces none.

    ``area`` is the table's folder within a store. ``time_key`` names a key column in epoch
    milliseconds; files are sorted by it so merges can skip files outside their time range. A
    ``summed`` table holds appended partial aggregates, which are summed per key on read.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    foreign_keys: Mapping[str, TableSpec] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    time_key: str | None = None
    summed: bool = False
    area: str = "tables"

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def required(self) -> tuple[str, ...]:
        return self.key + self.not_null

    @property
    def values(self) -> list[str]:
        """The non-key, non-audit columns that an upsert compares and updates."""
        return [
            name
            for name in self.columns
            if name not in self.key and name not in AUDIT_COLUMNS
        ]

    @property
    def updatable(self) -> bool:
        """Whether the table is upserted. Tables without audit columns are insert-only."""
        return "updated" in self.columns

    @property
    def staging(self) -> TableSpec:
        """The spec of the staging table for merges: the same schema without audit columns."""
        columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in AUDIT_COLUMNS
        }
        return replace(self, columns=columns, area="staging")

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the table's columns by name, followed by ``extra_columns``."""
        casts = [
            f"cast(`{name}` as {dtype}) as `{name}`"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*casts, *extra_columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = [
            f"cast(null as {dtype}) as `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.range(0).selectExpr(*null_exprs).filter("false")


TRACK = TableSpec(
    "track",
    {
        "id": "string",
        "name": "string",
        "popularity": "int",
        "duration_ms": "int",
        "album_id": "string",
        "album_name": "string",
        "album_images": IMAGES_TYPE,
        "uri": "string",
        **AUDIT_COLUMNS,
    },
    key=("id",),
    not_null=("name", "popularity", "duration_ms", "album_id", "album_name", "uri"),
)

ARTIST = TableSpec(
    "artist",
    {
        "id": "string",
        "name": "string",
        "followers": "int",
        "genres": "array<string>",
        "popularity": "int",
        "uri": "string",
        "images": IMAGES_TYPE,
        **AUDIT_COLUMNS,
    },
    key=("id",),
    not_null=("name", "followers", "popularity", "uri"),
)

TRACK_ARTIST = TableSpec(
    "track_artist",
    {"track_id": "string", "artist_id": "string", "artist_position": "int"},
    key=("track_id", "artist_id"),
    not_null=("artist_position",),
    foreign_keys={"track_id": TRACK, "artist_id": ARTIST},
)

PLAYED = TableSpec(
    "played",
    {
        "listener_id": "bigint",
        "unix_timestamp": "bigint",
        "played_at": "timestamp",
        "track_id": "string",
    },
    key=("listener_id", "unix_timestamp"),
    not_null=("track_id",),
    foreign_keys={"track_id": TRACK},
    time_key="unix_timestamp",
)

AUDIO_FEATURES = TableSpec(
    "audio_features",
    {
        "track_id": "string",
        "danceability": "double",
        "energy": "double",
        "key": "int",
        "loudness": "double",
        "mode": "int",
        "speechiness": "double",
        "acousticness": "double",
        "instrumentalness": "double",
        "liveness": "double",
        "valence": "double",
        "tempo": "double",
        "time_signature": "int",
        "analysis_url": "string",
        **AUDIT_COLUMNS,
    },
    key=("track_id",),
    foreign_keys={"track_id": TRACK},
)

STORED_TABLES = (TRACK, PLAYED, ARTIST, TRACK_ARTIST, AUDIO_FEATURES)

AUDIO_MEASURE_COLUMNS = [
    name for name, dtype in AUDIO_FEATURES.columns.items() if dtype == "double"
]

_LOOKUP_PAGE_COLUMNS = {
    "page_id": "bigint",
    "fetched_at": "timestamp",
    "body": "string",
}

TRACK_PAGES = TableSpec("track_pages", _LOOKUP_PAGE_COLUMNS, key=("page_id",))
ARTIST_PAGES = TableSpec("artist_pages", _LOOKUP_PAGE_COLUMNS, key=("page_id",))
FEATURE_PAGES = TableSpec("feature_pages", _LOOKUP_PAGE_COLUMNS, key=("page_id",))

PLAY_PAGES = TableSpec(
    "play_pages",
    {
        "page_id": "bigint",
        "listener_id": "bigint",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("page_id",),
)

HISTORY_FILES = TableSpec(
    "history_files",
    {
        "file_id": "bigint",
        "listener_id": "bigint",
        "file_name": "string",
        "body": "string",
    },
    key=("file_id",),
)

ARTIST_CSV = TableSpec(
    "artist_csv", {"record_id": "bigint", "csv_text": "string"}, key=("record_id",)
)

_WIDE_PLAY_COLUMNS = {
    "listener_id": "bigint",
    "unix_timestamp": "bigint",
    "played_at": "string",
    "track_id": "string",
    "track_name": "string",
    "popularity": "int",
    "duration_ms": "int",
    "artist_ids": "array<string>",
    "artist_names": "array<string>",
    "album_id": "string",
    "album_name": "string",
    "album_images": IMAGES_TYPE,
    "track_uri": "string",
}

# Maps each track column to its name in a denormalized play row.
TRACK_TO_PLAY_COLUMNS = {
    "id": "track_id",
    "name": "track_name",
    "popularity": "popularity",
    "duration_ms": "duration_ms",
    "artist_ids": "artist_ids",
    "artist_names": "artist_names",
    "album_id": "album_id",
    "album_name": "album_name",
    "album_images": "album_images",
    "uri": "track_uri",
}

# A handoff table holds denormalized plays pending load; its key also defines the row order.
# The scheduled load writes NEW_PLAYS. PLAYED_RAW is the flat format provided by upstream tasks.
NEW_PLAYS = TableSpec(
    "new_plays",
    {"page_id": "bigint", "item_index": "int", **_WIDE_PLAY_COLUMNS},
    key=("page_id", "item_index"),
    area="handoff",
)
PLAYED_RAW = TableSpec(
    "played_raw",
    {"row_id": "bigint", **_WIDE_PLAY_COLUMNS, "album_images": "string"},
    key=("row_id",),
    area="handoff",
)
HANDOFF_TABLES = {spec.name: spec for spec in (NEW_PLAYS, PLAYED_RAW)}
