"""A store of versioned Parquet tables with atomic commits.

Spark cannot overwrite a folder it is reading, and readers must never see a partial merge. Each
write therefore goes to a new folder, and a numbered JSON manifest then lists the table's folders::

    <store>/tables/played/write=w<id>/part-*.parquet
    <store>/tables/played/_versions/00000007.json

Changed rows are written to a *patch* folder and merged on read by key until the next compaction,
so write cost scales with the number of changed rows rather than the table size.

Superseded folders are retained for in-flight readers; see :meth:`Store.unused_folders`.
Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from playlog.files import FileSystemClient
from playlog.operators.ranking import first_per_group
from playlog.schemas import STORED_TABLES, TableSpec

WRITES_PER_COMPACTION = 48

# Hive-style partition naming lets Spark read the partitions of multiple writes in one scan.
_WRITE_PREFIX = "write=w"
_PATCH_PREFIX = f"{_WRITE_PREFIX}patch"


def _is_patch(folder: str) -> bool:
    return folder.rpartition("/")[2].startswith(_PATCH_PREFIX)


@dataclass(frozen=True)
class Version:
    """A table snapshot. Jobs commit progress metadata to ``notes`` atomically with the data."""

    number: int = 0
    folders: tuple[str, ...] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def folders_not_in(self, other: Version) -> list[str]:
        return sorted(set(self.folders) - set(other.folders))


class VersionLog:
    """A commit log with versions numbered from 1. Version 0 means nothing has been committed."""

    def __init__(self, files: FileSystemClient, folder: str):
        self._files = files
        self.folder = folder

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"

    def _is_free(self, number: int) -> bool:
        return not self._files.exists(self._path(number))

    def at(self, number: int) -> Version:
        if number == 0:
            return Version()
        manifest = json.loads(self._files.read_text(self._path(number)))
        return Version(number, tuple(manifest["folders"]), manifest["notes"])

    def latest(self) -> Version:
        """Find the latest version by binary search, as listing years of hourly versions is slow."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return self.at(
            bisect_left(
                range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_free
            )
        )

    def add(self, base: Version, folders: Sequence[str] = (), **notes: Any) -> None:
        """Commit the version after ``base``. Fails if another writer has already committed it."""
        manifest = {"folders": list(folders), "notes": {**base.notes, **notes}}
        self._files.publish_text(
            self._path(base.number + 1), json.dumps(manifest, indent=1)
        )


def _find_unreferenced_folders(files: FileSystemClient, table_folder: str) -> list[str]:
    current_folders = VersionLog(files, f"{table_folder}/_versions").latest().folders
    referenced_folders = {folder.split("/")[0] for folder in current_folders}
    write_paths = files.matching(f"{table_folder}/{_WRITE_PREFIX}*")
    return [
        path for path in write_paths if path.rsplit("/", 1)[1] not in referenced_folders
    ]


class Table:
    """A versioned Parquet table in a store."""

    def __init__(
        self, spark: SparkSession, files: FileSystemClient, folder: str, spec: TableSpec
    ):
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self.versions = VersionLog(files, f"{folder}/_versions")
        self._files = files

    def exists(self) -> bool:
        return self.versions.latest().number > 0

    def is_empty(self) -> bool:
        return not self.versions.latest().folders

    def create(self, paths: Sequence[str] = ()) -> None:
        """Create the table if it is missing, either empty or referencing Parquet data in place."""
        if not self.exists():
            self.versions.add(Version(), paths, schema=self.spec.ddl, key=self.spec.key)

    def paths(self, folders: Sequence[str] | None = None) -> list[str]:
        """Return the full paths of ``folders``, defaulting to those of the current version."""
        if folders is None:
            folders = self.versions.latest().folders
        return [
            f"{self.folder}/{f}" if f.startswith(_WRITE_PREFIX) else f for f in folders
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot or the given folders. Later writes do not affect the result."""
        paths = self.paths(folders)
        key_columns = list(self.spec.key)
        base_df = self._scan([path for path in paths if not _is_patch(path)])
        if self.spec.summed:
            sum_exprs = [F.sum(name).alias(name) for name in self.spec.values]
            return self.spec.conform(base_df.groupBy(*key_columns).agg(*sum_exprs))
        if patch_paths := list(filter(_is_patch, paths)):
            reader = self.spark.read.schema(
                f"{self.spec.ddl}, action string, patch_no int"
            )
            changes = reader.parquet(*patch_paths)
            upserts = first_per_group(changes, key_columns, "patch_no desc").filter(
                "action != 'deleted'"
            )
            unchanged_df = base_df.join(changes, key_columns, "left_anti")
            return self.spec.conform(unchanged_df).union(self.spec.conform(upserts))
        return base_df

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spec.empty(self.spark)
        reader = self.spark.read.schema(self.spec.ddl)
        if not self.spec.partition_by:
            return reader.parquet(*paths)
        return (
            reader.option("basePath", self.folder)
            .parquet(*paths)
            .select(*self.spec.columns)
        )

    def can_read(self, folders: Sequence[str]) -> bool:
        """Return whether all superseded folders in ``folders`` still exist."""
        superseded = sorted(set(folders) - set(self.versions.latest().folders))
        return all(
            FileSystemClient(self.spark, path).exists(path)
            for path in self.paths(superseded)
        )

    def read_appended(self, from_version: int, to_version: int) -> DataFrame | None:
        """Return the rows appended between two versions, or None if any were changed or expired."""
        new_folders = []
        for previous, current in pairwise(
            map(self.versions.at, range(from_version, to_version + 1))
        ):
            if current.notes.get("compacted") != current.number:
                if previous.folders_not_in(current):
                    return None
                new_folders += current.folders_not_in(previous)
        can_read_incrementally = self.can_read(new_folders) and not any(
            map(_is_patch, new_folders)
        )
        return self.read(new_folders) if can_read_incrementally else None

    def write(self, rows: DataFrame, *extra_columns: str) -> tuple[list[str], int]:
        """Write rows to new, uncommitted folders and return the folders and the row count."""
        return self._write(rows, _WRITE_PREFIX, extra_columns)

    def write_patch(self, changes: DataFrame, base: Version) -> tuple[list[str], int]:
        """Like :meth:`write`, for rows with an ``action``: ``deleted`` deletes, others upsert."""
        patch_df = changes.withColumn("patch_no", lit(len(base.folders)))
        prefix = _PATCH_PREFIX if base.folders else _WRITE_PREFIX
        return self._write(patch_df, prefix, ["action", "patch_no"])

    def _write(
        self, rows: DataFrame, prefix: str, extra_columns: Sequence[str]
    ) -> tuple[list[str], int]:
        spec = self.spec
        rows = spec.conform(rows, *extra_columns)
        if spec.partition_by:
            rows = rows.hint("rebalance", *spec.partition_by)
        elif spec.time_key:
            rows = rows.sortWithinPartitions(spec.time_key)
        observation = Observation()
        output_path = self._files.new_folder(self.folder, prefix)
        rows = rows.observe(observation, expr("count(*) as row_count"))
        rows.write.partitionBy(*spec.partition_by).parquet(output_path)
        row_count = observation.get["row_count"]
        if row_count == 0:
            self._files.discard(output_path)
            return [], 0
        leaf_paths = self._files.matching(
            output_path + "".join(f"/{c}=*" for c in spec.partition_by)
        )
        if not leaf_paths:
            raise OSError(
                f"Cannot find {output_path}. A store's path may hold no glob characters."
            )
        return [path.removeprefix(f"{self.folder}/") for path in leaf_paths], row_count

    def replace(
        self, rows: DataFrame, only: Sequence[str] | None = None, **notes: Any
    ) -> int:
        """Overwrite the table, or the folders in ``only``, and return the written row count."""
        base = self.versions.latest()
        retained_folders = (
            []
            if only is None
            else [folder for folder in base.folders if folder not in only]
        )
        new_folders, row_count = self.write(rows)
        self.versions.add(base, retained_folders + new_folders, **notes)
        return row_count

    def append(self, rows: DataFrame, **notes: Any) -> int:
        return self.replace(rows, only=[], **notes)

    def patch(self, changes: DataFrame, **notes: Any) -> None:
        """Commit upserts and deletes, which must have unique keys; see :meth:`write_patch`."""
        base = self.versions.latest()
        self.versions.add(
            base, [*base.folders, *self.write_patch(changes, base)[0]], **notes
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the current folders of the partitions that ``rows`` belong to."""
        partitions = rows.select(*self.spec.partition_by).distinct().collect()
        partition_paths = {
            "/".join(f"{k}={v}" for k, v in row.asDict().items()) for row in partitions
        }
        return [
            f
            for f in self.versions.latest().folders
            if f.partition("/")[2] in partition_paths
        ]

    def recent_writes(self) -> list[str]:
        """Return the folders written since the last compaction."""
        base = self.versions.latest()
        recent_folders = base.folders_not_in(
            self.versions.at(base.notes.get("compacted", 0))
        )
        return [folder for folder in recent_folders if folder.startswith(_WRITE_PREFIX)]

    def compact(self) -> int:
        """Compact the small writes since the last compaction into one and return the row count.

        If there are patches, applying them rewrites the whole table. Tables with a time key are
        range-partitioned on it so that merges can skip most files.
        """
        base = self.versions.latest()
        time_key = self.spec.time_key
        folders = (
            base.folders if any(map(_is_patch, base.folders)) else self.recent_writes()
        )
        rows = self.read(folders)
        rows = rows.repartitionByRange(time_key) if time_key else rows.hint("rebalance")
        return self.replace(rows, only=folders, compacted=base.number + 1)

    def compact_if_due(self) -> None:
        """Compact once the write threshold is reached, so recurring jobs do not pile up folders."""
        if len(self.recent_writes()) >= WRITES_PER_COMPACTION:
            self.compact()

    def discard_superseded(self) -> list[str]:
        """Delete unreferenced folders written by the current run and return the remaining ones."""
        for path in _find_unreferenced_folders(self._files, self.folder):
            self._files.discard(path)
        return _find_unreferenced_folders(self._files, self.folder)

    def clear(self) -> None:
        """Truncate the table, deleting only the data files written by the current run."""
        base = self.versions.latest()
        if base.folders:
            self.versions.add(base)
            for path in self.paths(base.folders):
                self._files.discard(path)


class Store:
    """A root folder containing the core, staging, hand-off, quarantine and statistics tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = FileSystemClient(spark, folder)
        self.folder = self._files.absolute(folder)
        self.load_journal = VersionLog(self._files, f"{self.folder}/staging/_journal")

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> Store:
        """Open an existing store, raising if missing so downstream jobs fail fast on a bad path."""
        store = cls(spark, folder)
        if not store._files.exists(f"{store.folder}/tables"):
            raise FileNotFoundError(f"There is no store in {store.folder}.")
        return store

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark, self._files, f"{self.folder}/{spec.area}/{spec.name}", spec
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create_tables(self) -> None:
        """Create any of the five core tables that do not exist yet."""
        for spec in STORED_TABLES:
            self.table(spec).create()

    def unused_folders(self) -> list[str]:
        """List folders of superseded or failed writes for a retention job to purge between runs."""
        log_paths = self._files.matching(f"{self.folder}/*/*/_versions")
        table_paths = [log_path.rsplit("/", 1)[0] for log_path in log_paths]
        return [
            path
            for table_path in table_paths
            for path in _find_unreferenced_folders(self._files, table_path)
        ]
