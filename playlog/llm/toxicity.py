"""Toxic document detection using a convolutional classifier and per-language thresholds.

A single task trains the network on a bounded sample of the labelled documents. Scoring covers every
word of every document, and the thresholds are calibrated on all labelled documents.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    xxhash64,
)

from playlog.llm.convolution import (
    ConvolutionalClassifier,
    HashedTexts,
    NetworkSettings,
    train,
)
from playlog.llm.frames import (
    map_texts,
    null_safe_key,
    row_key,
    slice_text_batches,
    sanitise_utf8,
    drop_rejected,
    workspace,
)
from playlog.operators.joins import salted_join
from playlog.operators.ranking import first_per_group
from playlog.scratch import materialize

DEFAULT_THRESHOLD = 0.3

# Candidate thresholds are multiples of 1 / _STEPS.
_STEPS = 20


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the training sample. Texts are sampled in hash order and never truncated."""

    documents: int = 5000
    text_bytes: int = 12 << 20


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic in (0, 1)"
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _sample_keys(labelled: DataFrame, limits: SampleLimits) -> list[tuple]:
    """Return the key and label of each document, in hash order, that fits the remaining budget."""
    sampled, remaining_bytes = [], limits.text_bytes
    for row in (
        labelled.orderBy(xxhash64("key"), "key").limit(limits.documents).collect()
    ):
        if row.bytes <= remaining_bytes:
            sampled.append((row.key, row.toxic))
            remaining_bytes -= row.bytes
    return sampled


def draw_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[DataFrame, float]:
    """Return a stratified ``key, text, toxic`` sample and the log-odds offset that corrects its bias."""
    spark = documents.sparkSession
    sizes = documents.select(
        row_key(), coalesce(octet_length("text"), lit(0)).alias("bytes")
    )
    with workspace(spark) as scratch:
        with_labels = sizes.select("*", "key.doc_id").join(
            _clean_labels(labels), "doc_id"
        )
        labelled = scratch.keep(with_labels.distinct())
        totals = labelled.agg(
            expr("count_if(toxic = 0)"), expr("count_if(toxic = 1)")
        ).first()
        clean, toxic = (
            _sample_keys(labelled.filter(col("toxic") == label), limits)
            for label in (0, 1)
        )
    sampled_keys = spark.createDataFrame(
        clean + toxic, labelled.select("key", "toxic").schema
    )
    texts = (
        documents.select(row_key(), sanitise_utf8())
        .join(broadcast(sampled_keys), "key")
        .distinct()
    )
    return texts, (
        np.log(totals[1] / len(toxic) * len(clean) / totals[0])
        if clean and toxic
        else 0
    )


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> ConvolutionalClassifier:
    """Train on a stratified sample, then adjust the bias to the class prior of all labelled rows."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_batches, targets = [], []
        for batch in slice_text_batches(batches):
            feature_batches.append(HashedTexts.of(batch["text"], settings.stem_letters))
            targets += batch["toxic"].to_pylist()
        weights = vars(train(feature_batches, np.array(targets, int), settings))
        yield pa.record_batch({"weights": [pickle.dumps(weights)]})

    sample, log_odds_offset = draw_sample(documents, labels, limits)
    fitted = (
        sample.repartition(1)
        .sortWithinPartitions("key")
        .mapInArrow(fit, "weights binary")
    )
    if not (rows := fitted.collect()):
        return train([], np.empty(0, int), settings)
    model = ConvolutionalClassifier(**pickle.loads(rows[0].weights))
    model.output_bias += log_odds_offset
    return model


def score_documents(documents: DataFrame, model: ConvolutionalClassifier) -> DataFrame:
    """Return each row's ``key``, ``lang`` and ``score``. The score depends only on the text."""
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> list[np.ndarray]:
        return [ConvolutionalClassifier(**broadcast_weights.value).scores(texts)]

    return map_texts(
        documents.select(row_key(), "lang", sanitise_utf8()), score, "score double"
    )


def calibrate_thresholds(
    scored: DataFrame, default: float = DEFAULT_THRESHOLD, min_examples: int = 20
) -> DataFrame:
    """Find the ``threshold`` that maximises F1 for each language, given ``lang, score, toxic``.

    Ties go to the threshold closest to ``default``. Languages with fewer than ``min_examples`` of
    either label are omitted.
    """
    binned = scored.groupBy(
        "lang", floor(col("score") * _STEPS).alias("bin"), "toxic"
    ).count()
    threshold_stats = (
        binned.withColumn("step", explode(sequence(lit(1), lit(_STEPS - 1))))
        .groupBy("lang", (col("step") / _STEPS).alias("threshold"))
        .agg(
            expr("sum(count * toxic) as positives"),
            expr("sum(count * (1 - toxic)) as negatives"),
            expr("sum(if(bin >= step, count, 0)) as flagged"),
            expr("sum(if(bin >= step, count * toxic, 0)) as caught"),
        )
        .filter(least("positives", "negatives") >= max(min_examples, 1))
    )
    order_by = f"caught / (positives + flagged) desc, abs(threshold - {float(default)}), threshold"
    return first_per_group(threshold_stats, ["lang"], order_by).select(
        "lang", "threshold"
    )


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id, toxic``) and classify every ``doc_id, lang, text`` row.

    Returns ``doc_id``, ``key``, a ``score`` from 0 to 1, the language's ``threshold`` and
    ``rejected`` (``score >= threshold``). Case and punctuation are ignored.

    Null texts are scored as empty strings, and texts are never truncated. A null language is
    calibrated like any other; languages with too few labels use the default threshold. Labels that
    are null or match no document are ignored, and conflicting labels resolve to toxic. If there are
    no toxic labels, nothing is rejected. Duplicate rows are kept in the output but deduplicated for
    training. Other columns are ignored, and empty input produces an empty result.
    """
    model = fit_classifier(documents, labels, limits, settings)
    scored = materialize(score_documents(documents, model)).select("key.doc_id", "*")
    thresholds = calibrate_thresholds(scored.join(_clean_labels(labels), "doc_id"))
    join_inputs = (
        df.withColumn("lang", null_safe_key("lang")) for df in (scored, thresholds)
    )
    return (
        salted_join(*join_inputs, "lang", "left", spread_by="key")
        .withColumn("threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD)))
        .selectExpr(
            "doc_id", "key", "score", "threshold", "score >= threshold as rejected"
        )
    )


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter out documents rejected by :func:`classify_toxicity`, preserving all columns."""
    return drop_rejected(
        documents, classify_toxicity(documents, labels).filter("rejected")
    )
