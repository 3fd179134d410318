"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from playlog.files import FileSystemClient

# A function that writes a DataFrame once and reads it back: materialize or ScratchFolder.keep.
Keep = Callable[[DataFrame], DataFrame]


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="playlog-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_folder()


def _written(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def create_app_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted on application exit."""
    parent = shared_folder(spark)
    fs = FileSystemClient(spark, parent)
    folder = fs.new_folder(parent, "playlog-")
    fs.discard_at_exit(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. The files are deleted on application exit.

    This truncates the lineage and gives the optimizer accurate size statistics for join planning.
    """
    return _written(rows, f"{create_app_temp_folder(rows.sparkSession)}/rows")


class ScratchFolder:
    """A temporary folder in shared storage, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        parent = shared_folder(spark)
        self._files = FileSystemClient(spark, parent)
        self.folder = self._files.new_folder(parent, "playlog-")

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._files.discard(self.folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the files are deleted along with this folder."""
        return _written(rows, self._files.new_folder(self.folder, "rows-"))
