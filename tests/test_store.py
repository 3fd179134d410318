from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from playlog.schemas import PLAYED, STORED_TABLES, TableSpec
from playlog.scratch import ScratchFolder, shared_folder
from playlog.sources.inputs import shallow_clone_tables, read_input
from playlog.sources.store import Store
from tests.helpers import (
    overwrite_table,
    make_df,
    make_play_row,
    to_sorted_tuples,
    values,
    write_tables,
)

YEARLY_SPEC = TableSpec(
    "yearly", {"id": "int", "year": "int"}, key=("id",), partition_by=("year",)
)


def path_exists(path: str) -> bool:
    return Path(path.removeprefix("file:")).exists()


def test_create_tables_is_idempotent(store):
    store.create_tables()
    for spec in STORED_TABLES:
        assert dict(store.read(spec).dtypes) == spec.columns
    overwrite_table(store, PLAYED, [make_play_row(1, 5, "t1")])
    store.create_tables()
    assert store.read(PLAYED).count() == 1


def test_reader_keeps_snapshot_when_table_is_overwritten(store):
    overwrite_table(store, PLAYED, [make_play_row(1, 5, "old")])
    snapshot_df = store.read(PLAYED)
    old_paths = store.table(PLAYED).paths()
    overwrite_table(store, PLAYED, [make_play_row(1, 5, "new")])
    assert values(snapshot_df, "track_id") == ["old"]
    assert values(store.read(PLAYED), "track_id") == ["new"]
    assert store.unused_folders() == old_paths


def test_failed_write_leaves_table_unchanged(spark, store):
    overwrite_table(store, YEARLY_SPEC, [(1, 2024)])
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), id) id", "2025 year"
    )
    with pytest.raises(Exception, match="lost"):
        store.table(YEARLY_SPEC).replace(failing_df)
    assert to_sorted_tuples(store.read(YEARLY_SPEC)) == [(1, 2024)]


def test_second_commit_from_same_base_version_fails(store):
    versions = store.table(PLAYED).versions
    base_version = versions.latest()
    versions.add(base_version, writer="first")
    with pytest.raises(FileExistsError):
        versions.add(base_version, writer="second")
    assert versions.latest().notes == {"writer": "first"}


def test_latest_returns_highest_version_number(store):
    versions = store.table(PLAYED).versions
    for version_number in range(1, 19):
        versions.add(versions.latest())
        assert versions.latest().number == version_number


def test_partition_overwrite_preserves_files_of_other_partitions(spark, tmp_path):
    table = Store(spark, str(tmp_path / "a folder=with blanks")).table(YEARLY_SPEC)
    table.replace(make_df(spark, YEARLY_SPEC, [(1, 2023), (2, 2024), (3, None)]))
    previous_version = table.versions.latest()
    updates_df = make_df(spark, YEARLY_SPEC, [(4, 2024), (5, 2025)])
    table.replace(updates_df, only=table.partitions_of(updates_df))
    assert to_sorted_tuples(table.read()) == [
        (1, 2023),
        (3, None),
        (4, 2024),
        (5, 2025),
    ]
    new_folders = table.versions.latest().folders_not_in(previous_version)
    assert [folder.split("/")[1] for folder in new_folders] == [
        "year=2024",
        "year=2025",
    ]


def test_clear_deletes_only_files_written_by_current_run(spark, store, tmp_path):
    shallow_clone_tables(
        store, write_tables(tmp_path / "data", played=[make_play_row(1, 5, "t1")])
    )
    table = store.table(PLAYED)
    (cloned_path,) = table.paths()
    table.clear()
    overwrite_table(Store(spark, store.folder), PLAYED, [make_play_row(1, 6, "t1")])
    (other_run_path,) = table.paths()
    table.clear()
    overwrite_table(store, PLAYED, [make_play_row(1, 7, "t1")])
    (current_run_path,) = table.paths()
    table.clear()
    assert table.read().isEmpty()
    assert [
        path_exists(path) for path in (cloned_path, other_run_path, current_run_path)
    ] == [True, True, False]


def test_store_can_be_used_as_input_directory(spark, store, tmp_path):
    overwrite_table(store, PLAYED, [make_play_row(1, 5, "t1")])
    cloned_store = Store(spark, str(tmp_path / "copy"))
    shallow_clone_tables(cloned_store, store.folder, [PLAYED])
    assert values(cloned_store.read(PLAYED), "track_id") == ["t1"]
    overwrite_table(cloned_store, PLAYED, [])
    assert values(read_input(spark, store.folder, PLAYED), "track_id") == ["t1"]


def test_compaction_rewrites_recent_appends_once_and_adds_no_rows(spark, store):
    table = store.table(PLAYED)
    plays = [make_play_row(1, millis, "t1") for millis in range(4)]
    for pair in (plays[:2], plays[2:]):
        for play in pair:
            table.replace(make_df(spark, PLAYED, [play]), only=[])
        assert table.compact() == 2
    assert to_sorted_tuples(table.read()) == plays
    assert len(table.read().inputFiles()) == 2
    assert (
        to_sorted_tuples(table.read_appended(1, table.versions.latest().number))
        == plays[1:]
    )
    overwrite_table(store, PLAYED, plays)
    assert table.read_appended(1, table.versions.latest().number) is None


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_exit(spark):
    with ScratchFolder(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch.folder.startswith(shared_folder(spark)) and path_exists(
            scratch.folder
        )
    assert not path_exists(scratch.folder)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    conf = {"spark.checkpoint.dir": "hdfs:///jobs"}
    assert (
        shared_folder(SimpleNamespace(conf=conf, sparkContext=spark_context))
        == "hdfs:///jobs"
    )
