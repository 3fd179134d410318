"""Read input tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from playlog.files import FileSystemClient
from playlog.functions.times import UTC
from playlog.operators.joins import union_all
from playlog.schemas import STORED_TABLES, TableSpec
from playlog.sources.store import Store


def get_input_path(folder: str, spec: TableSpec) -> str:
    """Return the path of a table's Parquet file or directory in a data or landing folder."""
    return f"{folder}/{spec.name}.parquet"


def _get_paths_by_format(
    spark: SparkSession, folder: str, spec: TableSpec
) -> dict[str, str]:
    """Return the table's existing input paths, keyed by file format.

    Tasks that cannot write Parquet may land a table as JSON Lines, in ``<table>.jsonl``.
    """
    fs = FileSystemClient(spark, folder)
    paths = {
        "parquet": get_input_path(folder, spec),
        "json": f"{folder}/{spec.name}.jsonl",
    }
    if existing_paths := {fmt: path for fmt, path in paths.items() if fs.exists(path)}:
        return existing_paths
    raise FileNotFoundError(f"There is no table {spec.name} in {folder}.")


def open_input(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    spec: TableSpec,
    file_filter: str = "true",
) -> DataFrame:
    """Load a table with a batch or stream reader. ``file_filter`` may reference ``_metadata``."""
    reader = reader.schema(spec.ddl).options(timeZone=UTC, mode="FAILFAST")
    paths = _get_paths_by_format(spark, folder, spec).items()
    return union_all(reader.load(path, fmt).filter(file_filter) for fmt, path in paths)


def list_input_files(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """List each input file's ``path``, ``length`` and ``modified_ms`` without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    input_files = reader.load(list(_get_paths_by_format(spark, folder, spec).values()))
    return input_files.selectExpr(
        "path", "length", "unix_millis(modificationTime) as modified_ms"
    )


def read_input(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table from a data or landing folder, or its current version from a store."""
    table = Store(spark, folder).table(spec)
    return (
        table.read() if table.exists() else open_input(spark, spark.read, folder, spec)
    )


def read_inputs(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    return [read_input(spark, folder, spec) for spec in specs]


def shallow_clone_tables(
    store: Store, folder: str, specs: Iterable[TableSpec] = STORED_TABLES
) -> None:
    """Create a store's missing tables as shallow clones from a data folder or another store.

    The source files are referenced in place and are never copied, modified or deleted.
    """
    source_store = Store(store.spark, folder)
    fs = FileSystemClient(store.spark, folder)
    for spec in specs:
        source_table = source_store.table(spec)
        path = get_input_path(source_store.folder, spec)
        if source_table.exists():
            store.table(spec).create(source_table.paths())
        elif fs.exists(path):
            store.table(spec).create([path])
        else:
            raise FileNotFoundError(
                f"There is no table {spec.name} in {source_store.folder}."
            )
