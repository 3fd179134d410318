"""Text scoring with an n-gram language model smoothed by deleted interpolation.

A token's probability mixes a uniform estimate with the maximum-likelihood estimates of each order
(Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse Data", 1980).
The weights are bucketed by the longest context seen in training and the log2 of its count.

The weights are fitted by leave-one-out estimation: each training document is subtracted from the
counts and predicted from the rest. Spark counts these held-out tokens by bucket and by their
estimates, rounded to a power of two, and expectation-maximisation runs on that histogram. Its size
depends on the quantisation grid, not on the corpus. The n-gram counts themselves are never pruned,
collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from playlog.llm.frames import workspace
from playlog.llm.window_counts import (
    BLOCK_BYTES,
    Block,
    CountedCorpus,
    WindowAggregation,
    WindowTotals,
)
from playlog.llm.words import Windows, lengths_to_offsets, run_offsets
from playlog.scratch import materialize

MAX_ORDER = 4

# Number of log2 buckets for counts and estimates. For estimates, the last bucket represents zero.
_NUM_LOG2_BUCKETS = 64
_TOLERANCE_NATS_PER_TOKEN = 1e-7

_SCORES_SCHEMA = """doc_id long, training boolean, n_tokens long, n_known long,
             base_score double, score double"""


@dataclass(frozen=True)
class TrainingSize:
    documents: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """The uniform token probability, treating all out-of-vocabulary tokens as one token."""
        return 1 / (self.vocabulary + 1)


def _training_mask(block: Block) -> np.ndarray:
    return block.rows.field("training").to_numpy(zero_copy_only=False)


def _n_grams(block: Block, width: int) -> tuple[Windows, np.ndarray]:
    """Return the n-gram ending at each token and its contribution to the training counts."""
    windows = Windows(block.tokens.padded(width - 1, 1), width)
    return windows, np.repeat(_training_mask(block).astype(np.int64), windows.counts)


def _in_document_counts(totals: WindowTotals) -> np.ndarray:
    """Count the occurrences of each window within its own document."""
    sorted_keys = np.sort(
        totals.ranks.astype(np.int64) << 32 | np.arange(len(totals.ranks))
    )
    indices = sorted_keys & 0xFFFFFFFF
    run_lengths = np.diff(
        run_offsets(sorted_keys >> 32, totals.windows.owners[indices])
    )
    counts = np.empty(len(indices), np.int64)
    counts[indices] = np.repeat(run_lengths, run_lengths)
    return counts


def _estimate_probabilities(
    counts: list[np.ndarray],
    lengths: np.ndarray,
    documents: int,
    tokens: int | np.ndarray,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each token's bucket and per-order estimates from the n-grams ending at that token."""
    buckets = np.zeros(len(counts[0]), np.int64)
    estimates = []
    context_counts = np.broadcast_to(tokens, buckets.shape)
    for order, ngram_counts in enumerate(counts, 1):
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            order * _NUM_LOG2_BUCKETS + np.frexp(context_counts)[1],
            buckets,
        )
        # A token follows every n-gram but the last, so its count is the next token's context count.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[lengths_to_offsets(lengths)[:-1]] = documents
    return buckets, estimates


def _held_out_cells(
    block: Block, totals: Iterator[WindowTotals], size: TrainingSize
) -> pa.Table:
    doc_mask = _training_mask(block)
    lengths = block.tokens.lengths + 1
    token_mask = np.repeat(doc_mask, lengths)
    lengths = lengths[doc_mask]
    counts = [
        (ngrams.by_window() - _in_document_counts(ngrams))[token_mask]
        for ngrams in totals
    ]
    remaining_tokens = size.tokens - np.repeat(lengths, lengths)
    cells, estimates = _estimate_probabilities(
        counts, lengths, size.documents - 1, remaining_tokens
    )
    for estimate in estimates:
        neg_log_probs = -np.log2(np.maximum(estimate, 2.0 ** (1 - _NUM_LOG2_BUCKETS)))
        cells = cells * _NUM_LOG2_BUCKETS + np.rint(neg_log_probs).astype(np.int64)
    cells, token_counts = np.unique(cells, return_counts=True)
    return pa.table({"cell": cells, "tokens": token_counts})


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit mixture weights per component and bucket using expectation-maximisation.

    ``estimates`` has one row per component. For each of its columns, ``buckets`` gives the bucket
    and ``tokens`` the held-out token count. Every component whose context was seen gets a
    pseudocount of one, so no weight falls to zero. Each iteration increases a bounded objective,
    so the loop terminates.
    """
    n_components = len(estimates)
    active = (
        np.arange(n_components)[:, None]
        <= np.arange(n_components * _NUM_LOG2_BUCKETS) // _NUM_LOG2_BUCKETS
    )
    weights = active / active.sum(axis=0)
    prev_objective = -np.inf
    while True:
        joint = weights[:, buckets] * estimates
        marginal = joint.sum(axis=0)
        objective = (tokens * np.log(marginal)).sum() + np.log(weights[active]).sum()
        if not objective - prev_objective > _TOLERANCE_NATS_PER_TOKEN * max(
            tokens.sum(), 1
        ):
            return weights
        expected_counts = [
            np.bincount(buckets, row, active.shape[1])
            for row in joint * (tokens / marginal)
        ]
        smoothed_counts = np.array(expected_counts) + active
        weights = smoothed_counts / smoothed_counts.sum(axis=0)
        prev_objective = objective


def _learn_weights(corpus: CountedCorpus, size: TrainingSize, order: int) -> np.ndarray:
    def count_cells(block: Block, totals: Iterator[WindowTotals]) -> pa.Table:
        return _held_out_cells(block, totals, size)

    histogram = (
        corpus.map_blocks(count_cells, "cell long, tokens long")
        .groupBy("cell")
        .sum("tokens")
    )
    cells, token_counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("cell").columns
    )
    estimates = np.full((order + 1, len(cells)), size.uniform)
    for component in range(order, 0, -1):
        cells, neg_log_probs = np.divmod(cells, _NUM_LOG2_BUCKETS)
        estimates[component] = np.where(
            neg_log_probs == _NUM_LOG2_BUCKETS - 1, 0, 2.0**-neg_log_probs
        )
    return fit_weights(cells, estimates, token_counts)


def _score_block(
    block: Block,
    totals: Iterator[WindowTotals],
    size: TrainingSize,
    weights: np.ndarray,
) -> pa.Table:
    lengths = block.tokens.lengths + 1
    counts = [ngrams.by_window() for ngrams in totals]
    buckets, estimates = _estimate_probabilities(
        counts, lengths, size.documents, size.tokens
    )
    mixture_probs = sum(
        row[buckets] * estimate
        for row, estimate in zip(weights, [size.uniform, *estimates])
    )
    baseline_probs = (counts[0] + 0.5) / (size.tokens + 0.5 * (size.vocabulary + 1))
    doc_offsets = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": block.rows.field("doc_id"),
            "training": block.rows.field("training"),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts[0] > 0, doc_offsets, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(baseline_probs), doc_offsets),
            "score": np.add.reduceat(np.log10(mixture_probs), doc_offsets),
        }
    )


def score_texts(
    documents: DataFrame,
    training: Column,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where ``training`` is true, and score all rows with it.

    Texts are tokenised by splitting on ASCII whitespace, lowercasing A-Z and appending an end token.
    Each input row yields ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (corpus-wide total), ``score`` (the text's log10 probability),
    ``perplexity``, and the ``base_score`` of a unigram baseline with add-half smoothing.

    A null or empty text consists of just the end token, and texts are never truncated. Duplicate
    rows are counted separately, and ids are only passed through. A null ``training`` is treated as
    false. Without training rows every token is out of vocabulary, so both scores are 0. Other
    columns are ignored, and empty input yields an empty result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")

    aggregation = WindowAggregation(range(1, order + 1), _n_grams, np.add)
    is_training = coalesce(training, lit(False)).alias("training")
    texts = documents.select(col("doc_id").cast("long"), is_training, "text")
    with workspace(documents.sparkSession) as scratch:
        corpus = CountedCorpus(texts, aggregation, scratch, block_bytes, lower=True)
        n_docs, n_words = (
            corpus.lengths().filter("training").agg(count("*"), F.sum("length")).first()
        )
        size = TrainingSize(n_docs, n_docs + (n_words or 0), corpus.distinct_windows(1))
        weights = _learn_weights(corpus, size, order)
        scores = corpus.map_blocks(
            lambda *args: _score_block(*args, size, weights), _SCORES_SCHEMA
        )
        return materialize(scores).withColumns(
            {
                "train_tokens": lit(size.tokens).cast("long"),
                "perplexity": expr("pow(10, -score / n_tokens)"),
            }
        )
