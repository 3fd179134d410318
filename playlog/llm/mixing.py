"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
the cumulative word count of its source up to that document, divided by the source's target. All
queues are range-sorted by finish time and truncated at the word budget (Demers, Keshav and Shenker,
"Analysis and Simulation of a Fair Queueing Algorithm", 1989). Any prefix of the result is also a
fair mix.

Only ids and sizes are sorted, and no step collects a whole source, or the list of sources, on a
single node.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from playlog.llm.frames import null_safe_key, workspace
from playlog.operators.joins import salted_join
from playlog.operators.ranking import assign_row_numbers
from playlog.scratch import ScratchFolder, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    sum_cols: dict[str, str],
    scratch: ScratchFolder,
) -> DataFrame:
    """Add cumulative sum columns over the global ordering ``order_by``.

    ``sum_cols`` maps each output column to the input column to sum. The rows are range-partitioned
    and written out to fix the partition boundaries. Each partition computes its own running sum
    and adds the totals of the preceding partitions, which takes only one offset row per partition.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "part", spark_partition_id()
    )
    persisted = scratch.keep(partitioned)
    sums = persisted.groupBy("part").agg(
        *(F.sum(col).alias(name) for name, col in sum_cols.items())
    )
    sums = sums.toArrow().sort_by("part")
    prefix_sums = {
        name: np.append(0, sums[name].to_numpy().cumsum())[:-1] for name in sum_cols
    }
    offsets = df.sparkSession.createDataFrame(
        pa.table({"part": sums["part"], **prefix_sums})
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        persisted.join(broadcast(offsets), "part")
        .withColumns(
            {
                name: F.col(name) + F.sum(col).over(window)
                for name, col in sum_cols.items()
            }
        )
        .drop("part")
    )


def cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, with null last.
    """
    sources = documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    weight = lit([float(value) for value in pattern])[F.col("number") % len(pattern)]
    return assign_row_numbers(sources, "number").select(
        "source", weight.alias("weight")
    )


def _entry_key() -> Column:
    """Build a composite key that distinguishes queued documents even with null or duplicate ids."""
    return struct("doc_id", "source", xxhash64("text").alias("text_hash")).alias(
        "entry"
    )


def _queue_key(source_col: str) -> Column:
    return null_safe_key(source_col).alias("queue")


def _with_sources(entries: DataFrame, sources: DataFrame) -> DataFrame:
    keyed_entries = entries.select("*", _queue_key("entry.source"))
    return salted_join(
        keyed_entries,
        sources.select("*", _queue_key("source")),
        "queue",
        spread_by="entry",
    )


def _water_filling_level(
    sources: DataFrame, budget: float, scratch: ScratchFolder
) -> float:
    """Compute the words per unit weight that fill the budget, capping each source at its supply.

    Each candidate level assumes that the k sources with the least supply per weight are exhausted.
    No candidate overestimates the true level and one is exact, so the result is their maximum.
    """
    weighted = sources.filter("weight > 0").withColumn(
        "dry_at", expr("supply / weight")
    )
    sum_cols = {"supplied": "supply", "weighed": "weight"}
    ranked = weighted.withColumn("rank", -F.col("dry_at"))
    cumulative = running_total(ranked, ["rank", "source"], sum_cols, scratch)
    total_supply = weighted.agg(F.sum("supply")).first()[0] or 0
    level = (budget - total_supply + F.col("supplied")) / F.col("weighed")
    return cumulative.agg(F.max(level)).first()[0] or 0.0


def _source_targets(
    entries: DataFrame,
    weights: DataFrame,
    budget: float,
    epochs: int,
    scratch: ScratchFolder,
) -> DataFrame:
    source_sizes = entries.groupBy("entry.source").agg(
        F.sum("words").alias("source_size")
    )
    source_weights = weights.groupBy(_queue_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = scratch.keep(
        source_sizes.select("*", _queue_key("source"))
        .join(source_weights, "queue", "left")
        .select("source", "source_size", greatest("weight", lit(0.0)).alias("weight"))
        .withColumn("supply", F.col("source_size") * epochs)
    )
    target = least(
        F.col("weight") * _water_filling_level(sources, budget, scratch),
        F.col("supply"),
    )
    with_offsets = running_total(sources, ["source"], {"queue_end": "supply"}, scratch)
    return materialize(with_offsets.withColumn("target", target))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``sources`` has one row per ``source`` with its ``source_size``, ``weight`` and ``target``.
    ``schedule`` has one row per sampled ``entry`` and ``epoch``, with its ``finish`` time and the
    cumulative word count ``mixed``. ``entries`` has each entry's ``size`` and the number of
    identical input ``rows`` it represents.
    """

    entries: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def _times_taken(self) -> DataFrame:
        return self.schedule.groupBy("entry").agg(count("*").alias("times"))

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id, size, source_size, target``, ``taken`` (words sampled) and
        ``times`` (number of times sampled).
        """
        return (
            _with_sources(self.entries, self.sources)
            .join(self._times_taken(), "entry", "left")
            .withColumn("times", coalesce("times", lit(0)))
            .withColumn("copy", explode(sequence(lit(1), "rows")))
            .selectExpr(
                "entry.doc_id",
                "size",
                "source_size",
                "target",
                "size * times as taken",
                "times",
            )
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, each repeated as often as it is sampled."""
        keyed_rows = documents.select(_entry_key(), struct("*").alias("row"))
        sampled = keyed_rows.join(self._times_taken(), "entry")
        return sampled.select("row", explode(sequence(lit(1), "times"))).select("row.*")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted mix with a budget of ``share`` times the total word count.

    ``documents`` has columns ``doc_id, source, text``, and ``weights`` has ``source, weight``.

    No document is sampled more than ``epochs`` times. A source's shortfall is redistributed to the
    others by weight. A source stops once it exceeds its target, so it deviates from it by at most
    its longest document, and the whole mix never exceeds the budget. Words are delimited by ASCII
    whitespace.

    A null or empty text has size 0, and texts are never truncated. A null source is treated like
    any other. Sources without words or without a positive weight contribute nothing; multiple
    weights for a source are summed. Rows with the same id, source and text are sampled together,
    including those with null ids. Ties in finish time are broken by epoch and id. Other columns
    are ignored, and empty input yields an empty mix.
    """
    if share < 0 or epochs < 1:
        raise ValueError(
            "The share must not be negative, and there must be at least one epoch."
        )
    word_count = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast(
        "long"
    )
    with workspace(documents.sparkSession) as scratch:
        entries = materialize(
            documents.groupBy(_entry_key(), word_count.alias("size"))
            .agg(count("*").alias("rows"))
            .withColumn("words", expr("size * rows"))
        )
        budget = float(share) * (entries.agg(F.sum("words")).first()[0] or 0)
        sources = _source_targets(entries, weights, budget, epochs, scratch)

        shuffled = entries.select(
            "entry", "words", explode(sequence(lit(1), lit(epochs))).alias("epoch")
        ).withColumn("draw", xxhash64(lit(seed), "epoch", "entry"))
        # Concatenate all queues so that one running sum handles every source regardless of skew.
        order_by = ["entry.source", "epoch", "draw", "entry"]
        with_offsets = scratch.keep(
            running_total(shuffled, order_by, {"end": "words"}, scratch)
        )
        with_finish_times = (
            _with_sources(with_offsets, sources.filter("target > 0"))
            .withColumn("sent", expr("end - queue_end + supply"))
            .filter("sent - words <= target")
            .selectExpr("entry", "epoch", "words", "sent / target as finish")
        )
        schedule = running_total(
            with_finish_times, ["finish", "epoch", "entry"], {"mixed": "words"}, scratch
        )
        return MixPlan(
            entries, sources, materialize(schedule.filter(F.col("mixed") <= budget))
        )
