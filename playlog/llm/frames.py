"""Shared Spark helpers for the operators: row keys, Arrow batch slicing and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from playlog.scratch import ScratchFolder

# Target bytes of text per batch processed in Python. A single long text may exceed this.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> Column:
    """Build the ``key`` for joining results back to documents, even with null or duplicate ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("key")


def with_row_key(documents: DataFrame) -> DataFrame:
    """Add ``key`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return documents.select(row_key(), struct("*").alias("row"))


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` appears in ``rejected``."""
    return (
        with_row_key(documents)
        .join(rejected.select("key"), "key", "left_anti")
        .select("row.*")
    )


def null_safe_key(column: str) -> Column:
    """Build a null-safe join key from a string column, so nulls match only other nulls."""
    return coalesce(concat(lit("+"), column), lit(""))


def sanitise_utf8(column: str = "text") -> Column:
    """Return the column as ``text``, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(column).alias("text")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into even slices of about ``max_bytes`` of ``text``."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = np.linspace(
            0, end_offsets[-1], end_offsets[-1] // max_bytes + 2
        )[1:-1]
        for start, end in pairwise(
            np.unique([0, *np.searchsorted(end_offsets, split_points), len(batch)])
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to ``text``, replacing it with the columns declared in ``output_ddl``."""
    schema = StructType(
        df.drop("text").schema.fields + StructType.fromDDL(output_ddl).fields
    )
    column_names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            columns = [*batch.drop_columns("text").columns, *func(batch["text"])]
            yield pa.record_batch(columns, names=column_names)

    return df.mapInArrow(map_batches, schema)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a scratch folder for an operator's intermediate results, and delete it on exit.

    Each step's output is written to the folder, so its shuffle files are not needed for recovery.
    Shuffle cleanup is enabled to release them when the step ends, without waiting for garbage
    collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchFolder(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
