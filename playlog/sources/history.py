"""Read and parse the listening history files that listeners export from the music service."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    when,
)

from playlog.files import FileSystemClient
from playlog.functions.json_text import parse_json
from playlog.functions.times import epoch_ms
from playlog.schemas import HISTORY_FILES
from playlog.sources.inputs import get_input_path, read_input

HISTORY_PLAY_COLUMNS = [
    "file_id",
    "entry_index",
    "listener_id",
    "unix_timestamp",
    "played_at",
    "track_id",
]


@dataclass(frozen=True)
class ExportFormat:
    """Track URI field, URI prefix and file name pattern of a history export format."""

    name: str = "music"
    uri_field: str = "track_uri"
    uri_prefix: str = "music:track:"
    file_pattern: str = r"\AStreaming_History_Audio_[^/]*\.json\z"

    def track_of(self, entry: Column) -> Column:
        """Return a track struct (``uri``, ``id``, ``format``), or null if the URI doesn't match."""
        uri = entry[self.uri_field]
        track_id = substr(uri, lit(len(self.uri_prefix) + 1))
        track = struct(
            uri.alias("uri"), track_id.alias("id"), lit(self.name).alias("format")
        )
        return when(uri.startswith(self.uri_prefix) & (track_id != ""), track)


DEFAULT_FORMATS = (ExportFormat(),)


def read_history_files(
    spark: SparkSession, folder: str, listener_id: int | None = None
) -> DataFrame:
    """Read the history exports in ``folder``, returning one row per file.

    The folder may contain the ``history_files.parquet`` table, the given listener's export, or one
    export per subfolder, named by listener ID. A missing folder yields an empty DataFrame.
    """
    fs = FileSystemClient(spark, folder)
    if not fs.exists(folder):
        return HISTORY_FILES.empty(spark)
    if fs.exists(get_input_path(folder, HISTORY_FILES)):
        return read_input(spark, folder, HISTORY_FILES)

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    relative_path = substr("path", lit(len(fs.absolute(folder)) + 2))
    listener_id_col = lit(listener_id)
    if listener_id is None:
        listener_id_col = regexp_extract(relative_path, r"\A(\d+)/", 1)
        relative_path = regexp_replace(relative_path, r"\A\d+/", "")
    history_files = reader.load(folder).select(
        listener_id_col.try_cast("bigint").alias("listener_id"),
        relative_path.alias("file_name"),
        col("content").cast("string").alias("body"),
    )
    return history_files.filter("listener_id is not null").selectExpr(
        "xxhash64(listener_id, file_name) as file_id", "*"
    )


def parse_history_entries(
    history_files: DataFrame, formats: Sequence[ExportFormat] = DEFAULT_FORMATS
) -> DataFrame:
    """Parse history files into one row per entry.

    A file without entries yields one row with a null ``entry_index``.

    ``status`` describes the file: ``read``, ``ignored`` (file name mismatch) or ``unreadable``.
    Only unreadable files keep their ``body``. ``outcome`` describes the entry: ``play``,
    ``missing_uri`` (e.g. podcast episodes), or rejected as ``bad_uri`` or ``bad_time``.
    ``format`` is the first of ``formats`` that matches the entry.
    """
    uri_fields = list(dict.fromkeys(fmt.uri_field for fmt in formats))
    uri_ddl = ", ".join(f"`{name}`:string" for name in uri_fields)
    entry_schema = f"""struct<
        ts:string, {uri_ddl}, ms_played:bigint, platform:string,
        reason_start:string, shuffle:boolean, skipped:boolean>"""
    name_matches = col("file_name").rlike(
        "|".join(f"(?:{fmt.file_pattern})" for fmt in formats)
    )
    parsed_files = history_files.withColumns(
        {
            "wanted": name_matches,
            "entries": when(name_matches, parse_json("body", f"array<{entry_schema}>")),
        }
    ).selectExpr(
        "file_id",
        "listener_id",
        "file_name",
        "entries",
        "if(wanted, if(entries is null, 'unreadable', 'read'), 'ignored') as status",
        "if(wanted and entries is null, body, null) as body",
    )
    track = coalesce(*(fmt.track_of(col("entry")) for fmt in formats))
    fallback_uri = coalesce(
        *(nullif(col("entry")[name], lit("")) for name in uri_fields)
    )
    entries = parsed_files.selectExpr(
        "* except (entries)", "posexplode_outer(entries) as (entry_index, entry)"
    ).withColumns(
        {
            "played_at": col("entry.ts"),
            "unix_timestamp": epoch_ms(col("entry.ts")),
            "track_uri": coalesce(track["uri"], fallback_uri),
            "track_id": track["id"],
            "format": track["format"],
        }
    )
    return entries.selectExpr(
        "* except (entry)",
        "entry.ms_played",
        "entry.platform",
        "entry.reason_start",
        "entry.shuffle",
        "entry.skipped",
        """case when entry_index is null then null
                when track_uri is null then 'missing_uri'
                when track_id is null then 'bad_uri'
                when unix_timestamp is null then 'bad_time'
                else 'play'
           end as outcome""",
    )


def filter_history_plays(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the entries that are track plays with a valid timestamp, including duplicates."""
    return entries.filter("outcome = 'play'").select(
        *HISTORY_PLAY_COLUMNS, *extra_columns
    )


# SQL predicate for each entry count, evaluated on the output of parse_history_entries.
ENTRY_OUTCOMES = {
    "entries": "outcome is not null",
    "plays": "outcome = 'play'",
    "missing_uri": "outcome = 'missing_uri'",
    "rejected": "outcome in ('bad_uri', 'bad_time')",
}


def build_file_report(entries: DataFrame) -> DataFrame:
    """Return each file's status and its entry counts by outcome."""
    counts = [
        expr(f"count_if({predicate}) as {name}")
        for name, predicate in ENTRY_OUTCOMES.items()
    ]
    return entries.groupBy("file_id", "listener_id", "status").agg(*counts)
