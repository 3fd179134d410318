"""Substring deduplication: remove passages that already appear in an earlier document.

Every fixed-size word window gets a Rabin-Karp hash, and Spark finds the minimum ``doc_id`` for each
hash. Occurrences in later documents are duplicates, and overlapping or adjacent duplicates are
merged into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import size, struct

from playlog.llm.frames import row_key, slice_text_batches, workspace
from playlog.llm.window_counts import (
    BLOCK_BYTES,
    Block,
    CountedCorpus,
    WindowAggregation,
    WindowTotals,
)
from playlog.llm.words import Windows, as_lists, lengths_to_offsets, split_words
from playlog.scratch import materialize

_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
_MAX_DOC_ID = 2**63 - 1


def _doc_ids(block: Block) -> np.ndarray:
    return block.rows.field("doc_id").fill_null(_MAX_DOC_ID).to_numpy()


def _windows_with_doc_ids(block: Block, width: int) -> tuple[Windows, np.ndarray]:
    windows = Windows(block.tokens, width)
    return windows, np.repeat(_doc_ids(block), windows.counts)


def _merged_spans(block: Block, totals: Iterator[WindowTotals]) -> pa.Table:
    (min_doc_ids,) = totals
    windows = min_doc_ids.windows
    is_duplicate = min_doc_ids.by_window() < _doc_ids(block)[windows.owners]
    text_indices = windows.owners[is_duplicate]
    starts = (
        windows.starts[is_duplicate]
        - lengths_to_offsets(block.tokens.lengths)[text_indices]
    )

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(text_indices) != 0) | (np.diff(starts) > windows.width)
    is_span_start = is_boundary[:-1]
    is_span_end = is_boundary[1:]
    bounds = [starts[is_span_start], starts[is_span_end] + windows.width]
    span_offsets = lengths_to_offsets(
        np.bincount(text_indices[is_span_start], minlength=len(block.rows))
    )
    spans = as_lists(pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets)
    return pa.Table.from_struct_array(block.rows).append_column("spans", spans)


def repeated_spans(
    documents: DataFrame, window: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``key`` and word ``spans`` of each document that duplicates an earlier one's windows."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    aggregation = WindowAggregation(
        [window], _windows_with_doc_ids, np.minimum, sweeps=2
    )
    texts = documents.select(row_key(), "text").select("key.*", "text")
    with workspace(documents.sparkSession) as scratch:
        corpus = CountedCorpus(texts, aggregation, scratch, block_bytes, lower=False)
        doc_spans = corpus.map_blocks(
            _merged_spans, f"doc_id long, text_hash long, {_SPANS_SCHEMA}"
        )
        key_col = struct("doc_id", "text_hash").alias("key")
        return materialize(
            doc_spans.filter(size("spans") > 0).select(key_col, "spans").distinct()
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        spans = batch["spans"].flatten()
        offsets = words.offsets.to_numpy().astype(np.int64)
        base_offsets = np.repeat(
            offsets[:-1], pc.list_value_length(batch["spans"]).to_numpy()
        )
        deltas = np.zeros(offsets[-1] + 1, np.int8)
        deltas[base_offsets + spans.field("start").to_numpy()] += 1
        deltas[base_offsets + spans.field("end").to_numpy()] -= 1
        keep_mask = deltas[:-1].cumsum() == 0
        filtered_offsets = lengths_to_offsets(keep_mask)[offsets]
        filtered_words = as_lists(words.flatten().filter(keep_mask), filtered_offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.binary_join(
                    filtered_words, pa.scalar(" ", filtered_words.type.value_type)
                ),
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - filtered_offsets),
                "spans": batch["spans"],
            }
        )


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also appears under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words joined by single
    spaces), ``n_words``, ``n_removed`` and the removed ``spans`` (zero-based word indexes, end
    exclusive). Text is split on ASCII whitespace and compared without normalisation. Duplicates are
    detected on the input, before any removal.

    Null or empty texts have no words, and nothing is removed from texts shorter than the window.
    Texts are never truncated. Duplicates within a document, or among rows with the same ID, are
    kept. Null IDs sort last. Other columns are ignored, and empty input produces an empty result.
    """
    spans = repeated_spans(documents, window, block_bytes)
    with_spans = documents.select(row_key(), "text").join(spans, "key", "left")
    return with_spans.selectExpr(
        "key.doc_id", "text", "coalesce(spans, array()) as spans"
    ).mapInArrow(
        _remove_spans,
        f"doc_id long, text string, n_words long, n_removed long, {_SPANS_SCHEMA}",
    )
