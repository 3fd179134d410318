"""Sort-based exact text deduplication, using only built-in Spark functions.

Spark samples range boundaries, range-partitions the texts and sorts each partition, spilling to
disk if needed. Duplicates end up adjacent, and each text is compared byte for byte with the
previous one. Hashes only affect partitioning and sort order; they never determine equality.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    first,
    lag,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    substring,
    trim,
    xxhash64,
)

from playlog.llm.frames import workspace
from playlog.scratch import ScratchFolder, materialize
from playlog.session import get_shuffle_partitions

# Range keys are sampled to the driver, so they use a short prefix and a hash, not the full text.
_SPLITTER_BYTES = 32
_ROW_BYTES = 100
_RUNS_PER_PARTITION = 4


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def _find_skewed_hashes(contents: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return each skewed ``hash`` and the number of salted ``runs`` to split it into.

    The target run size is a fixed fraction of the total bytes, so there are at most four skewed
    hashes per partition.
    """
    size = F.sum(length("content") + _ROW_BYTES).alias("bytes")
    sizes = scratch.keep(contents.groupBy("hash").agg(size))
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 1
    run_bytes = total_bytes / (
        _RUNS_PER_PARTITION * get_shuffle_partitions(contents.sparkSession)
    )
    return sizes.select("hash", ceil(col("bytes") / run_bytes).alias("runs")).filter(
        "runs > 1"
    )


def _sorted_runs(
    contents: DataFrame, skewed_hashes: DataFrame, id_order: Column
) -> DataFrame:
    """Sort rows into runs of identical content, adding each run's preferred id and size."""
    salted = contents.join(broadcast(skewed_hashes), "hash", "left").withColumns(
        {
            "opening": substring("content", 1, _SPLITTER_BYTES),
            "salt": pmod(xxhash64("doc_id"), col("runs")),
        }
    )
    partition_cols = ["opening", "hash", "salt"]
    sort_window = Window.partitionBy(*partition_cols).orderBy("content", id_order)
    cumulative_window = sort_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_run_starts = salted.repartitionByRange(*partition_cols).withColumn(
        "opens", ~col("content").eqNullSafe(lag("content").over(sort_window))
    )
    with_run_numbers = with_run_starts.select(
        *partition_cols,
        "doc_id",
        "opens",
        count_if("opens").over(cumulative_window).alias("run"),
        sha2("content", 256).alias("text_sha256"),
        expr("if(opens and salt is not null, content, null) as split_content"),
    )
    run_window = Window.partitionBy(*partition_cols, "run")
    return with_run_numbers.withColumns(
        {
            "run_id": F.max(expr("if(opens, doc_id, null)")).over(run_window),
            "run_size": count("*").over(run_window),
        }
    ).drop("opening")


def find_exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group documents with identical text after ``normalise`` and pick one id to keep per group.

    Returns one row per input row, with ``doc_id``, the group's ``keep_id``, ``group_size``,
    ``kept`` and the ``text_sha256`` of the normalised text. Heavily duplicated texts are salted
    into several runs, which are then merged by comparing the full text of their first rows.

    A null text is treated as empty, and texts are never truncated. Exactly one row per group is
    kept, even if the input has duplicate rows. A null id is kept only if its group has no other id.
    Other columns are ignored, and empty input returns an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("Keep either the 'smallest' or the 'largest' id.")
    id_order = (
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")
    )
    text = coalesce("text", lit(""))
    content = (normalise(text) if normalise else text).cast("binary")
    contents = documents.select("doc_id", content.alias("content"))
    contents = contents.withColumn("hash", xxhash64("content"))
    with workspace(documents.sparkSession) as scratch:
        runs = materialize(
            _sorted_runs(contents, _find_skewed_hashes(contents, scratch), id_order)
        )

    content_window = Window.partitionBy("split_content")
    merged_runs = runs.filter("split_content is not null").select(
        "hash",
        "salt",
        "run",
        first("doc_id").over(content_window.orderBy(id_order)).alias("best_id"),
        F.sum("run_size").over(content_window).alias("total"),
    )
    # Safe to broadcast: only skewed texts were salted, totalling at most eight runs per partition.
    return (
        runs.join(broadcast(merged_runs), ["hash", "salt", "run"], "left")
        .withColumn("keep_id", coalesce("best_id", "run_id"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "coalesce(total, run_size) as group_size",
            "opens and doc_id <=> keep_id as kept",
            "text_sha256",
        )
    )
