"""Utilities for streaming from a landing directory and running micro-batch jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playlog.files import FileSystemClient
from playlog.plans.load import get_load_state
from playlog.schemas import PLAYED, TableSpec
from playlog.scratch import ScratchFolder
from playlog.sources.inputs import get_input_path, open_input, read_input
from playlog.sources.store import Store, Table


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over an input table's files in the landing directory."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return open_input(spark, reader, landing_dir, spec)


def start_job(
    stream: DataFrame,
    store: Store,
    job_name: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming job, checkpointing in the store alongside its tables.

    With an ``interval`` such as "1 hour" it runs indefinitely; otherwise it stops once all available
    data is processed. After a failure, Spark retries the last batch with the same batch number.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", f"{store.folder}/progress/{job_name}"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def is_batch_committed(table: Table, batch_no: int) -> bool:
    """Return whether a batch is already committed. Writers record ``batch_no`` with each commit."""
    return table.versions.latest().notes.get("batch_no", -1) >= batch_no


def start_plays_consumer(
    store: Store,
    job_name: str,
    target: TableSpec,
    add_plays: Callable[[Store, DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a job that consumes plays as loads commit them to the store.

    The stream source is the load journal, and play table versions serve as batch numbers, so
    uncommitted and compacted files are not counted. Processing is deferred while a load is merging,
    since its track-artist links commit after its plays. If plays were deleted, ``target`` is rebuilt.
    """
    plays_table = store.table(PLAYED)
    target_table = store.table(target)
    journal = store.load_journal

    def process_new_plays(_entries: DataFrame, _batch_no: int) -> None:
        source_version = plays_table.versions.latest()
        target_version = target_table.versions.latest()
        if get_load_state(store) == "staged":
            return
        last_processed = (
            target_version.notes["batch_no"]
            if target_version.notes.get("follows_store")
            else 0
        )
        new_plays = (
            plays_table.read_appended(last_processed, source_version.number)
            if last_processed
            else None
        )
        if new_plays is None:
            target_table.versions.add(target_version, batch_no=0, follows_store=True)
            new_plays = plays_table.read(source_version.folders)
        add_plays(store, new_plays, source_version.number)

    plays_table.create()
    if not journal.latest().number:
        journal.add(journal.latest())
    journal_stream = store.spark.readStream.text(f"{journal.folder}/*.json")
    return start_job(
        journal_stream, store, f"{job_name}-from-store", process_new_plays, interval
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay a full table through a streaming job to test it before running on live input.

    Rows are hash-partitioned into batches and landed unchanged, regardless of event time. The job
    processes each batch and stops, so every subsequent batch resumes from the checkpoint.
    """
    df = read_input(spark, data_dir, spec)
    with ScratchFolder(spark) as scratch:
        fs = FileSystemClient(spark, scratch.folder)
        staging_dir = f"{scratch.folder}/waiting"
        partition_expr = (
            f"pmod(xxhash64({', '.join(spec.key)}), {num_batches}) as delivery"
        )
        df.selectExpr("*", partition_expr).write.partitionBy("delivery").parquet(
            staging_dir
        )
        for index, partition_dir in enumerate(fs.matching(f"{staging_dir}/delivery=*")):
            fs.move(partition_dir, f"{get_input_path(scratch.folder, spec)}/{index}")
            start_query(read_landing(spark, scratch.folder, spec)).awaitTermination()
