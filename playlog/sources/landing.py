"""Incremental ingestion from a landing folder.

The store tracks which files and play pages have been consumed. A job writes a pending checkpoint
when it reads its input. The checkpoint takes effect only when the job finishes and commits it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set

from playlog.functions.times import as_utc
from playlog.operators.merge import get_rows_to_insert
from playlog.schemas import PLAY_PAGES, TableSpec
from playlog.sources.inputs import list_input_files, open_input
from playlog.sources.store import Store

_FILE_COLUMNS = {"path": "string", "length": "bigint", "modified_ms": "bigint"}
_PAGE_COLUMNS = {"page_id": "bigint", "fetched_ms": "bigint"}

CONSUMED_FILES = TableSpec(
    "consumed_files", _FILE_COLUMNS, key=tuple(_FILE_COLUMNS), area="state"
)
CONSUMED_PAGES = TableSpec(
    "consumed_pages",
    _PAGE_COLUMNS,
    key=tuple(_PAGE_COLUMNS),
    time_key="fetched_ms",
    area="state",
)

# Uncommitted folders, keyed by table name. Can be stored in a version's ``notes``.
PendingCheckpoint = dict[str, list[str]]


@dataclass(frozen=True)
class InputBatch:
    """New ``rows`` and their pending checkpoint, ``receipt`` (empty if there are no new files)."""

    rows: DataFrame
    receipt: PendingCheckpoint


def read_new_files(store: Store, landing_folder: str, spec: TableSpec) -> InputBatch:
    """Read an input's new or modified files. Consumed files are listed but not opened.

    Files are selected by modification time, so a consumed file may be read again if it has the same
    timestamp as a new one.
    """
    spark = store.spark
    state_table = store.table(CONSUMED_FILES)
    observation = Observation()
    new_files = list_input_files(spark, landing_folder, spec).join(
        state_table.read(), list(_FILE_COLUMNS), "left_anti"
    )
    folders, _ = state_table.write(
        new_files.observe(observation, collect_set("modified_ms").alias("times"))
    )
    if not folders:
        return InputBatch(spec.empty(spark), {})
    modified_times = ", ".join(map(str, observation.get["times"]))
    file_filter = f"unix_millis(_metadata.file_modification_time) in ({modified_times})"
    df = open_input(spark, spark.read, landing_folder, spec, file_filter)
    return InputBatch(df, {CONSUMED_FILES.name: folders})


def read_new_pages(
    store: Store, landing_folder: str, since: datetime | None = None
) -> InputBatch:
    """Read the play pages not consumed by an earlier load, allowing for late or repeated delivery.

    Pages fetched before ``since``, and any files that may contain them, are not checkpointed and
    remain available to a later run.
    """
    batch = read_new_files(store, landing_folder, PLAY_PAGES)
    pages = batch.rows
    checkpoint = batch.receipt
    state_table = store.table(CONSUMED_PAGES)
    if not checkpoint:
        return batch
    if since is not None:
        pages = pages.filter(col("fetched_at") >= as_utc(since))
        checkpoint = {}
    page_keys = pages.selectExpr(
        "page_id", "unix_millis(fetched_at) as fetched_ms"
    ).distinct()
    if state_table.is_empty():
        folders, _ = state_table.write(page_keys)
    else:
        folders, _ = state_table.write(
            get_rows_to_insert(state_table.read(), page_keys, CONSUMED_PAGES)
        )
        pages = pages.join(state_table.read(folders), "page_id", "left_semi")
    return InputBatch(pages, checkpoint | {CONSUMED_PAGES.name: folders})


def commit_checkpoint(store: Store, checkpoint: PendingCheckpoint) -> None:
    """Mark an input batch as consumed. This operation is idempotent."""
    for table in map(store.table, (CONSUMED_PAGES, CONSUMED_FILES)):
        base = table.versions.latest()
        if new_folders := [
            f for f in checkpoint.get(table.spec.name, []) if f not in base.folders
        ]:
            table.versions.add(base, [*base.folders, *new_folders])
            table.compact_if_due()
