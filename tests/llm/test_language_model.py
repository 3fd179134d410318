from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from playlog.llm import language_model
from playlog.llm.language_model import fit_weights, score_texts
from playlog.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    tokenize_lowercase,
    generate_text,
    read_sample_rows,
)

START, END = object(), object()


def extract_token_contexts(text):
    """Yield each token with its contexts of zero, one and two preceding tokens."""
    tokens = [START, START, *tokenize_lowercase(text), END]
    for end in range(2, len(tokens)):
        yield tokens[end], [tuple(tokens[end - length : end]) for length in range(3)]


class BruteForceLanguageModel:
    def __init__(self, texts):
        ngrams = [
            (token, context)
            for text in texts
            for token, contexts in extract_token_contexts(text)
            for context in contexts
        ]
        self.counts = Counter(ngrams)
        self.contexts = Counter(context for _, context in ngrams)
        self.classes = sum(context == () for _, context in self.counts) + 1

    def base(self, text):
        counts = [self.counts[token, ()] for token, _ in extract_token_contexts(text)]
        total = self.contexts[()] + self.classes / 2
        score = sum(log10((count + 0.5) / total) for count in counts)
        return len(counts), np.count_nonzero(counts), self.contexts[()], score

    def score(self, text, weights):
        total = 0
        for token, contexts in extract_token_contexts(text):
            seen_contexts = [context for context in contexts if self.contexts[context]]
            estimates = [
                self.counts[token, context] / self.contexts[context]
                for context in seen_contexts
            ]
            bucket = (
                64 * len(seen_contexts) + self.contexts[seen_contexts[-1]].bit_length()
            )
            total += log10(
                weights[: len(seen_contexts) + 1, bucket]
                @ [1 / self.classes, *estimates]
            )
        return total


@pytest.fixture
def fits(monkeypatch):
    """Record the arguments and result of each fit_weights call."""
    calls = []

    def fit_weights_spy(*args):
        calls.append((*args, fit_weights(*args)))
        return calls[-1][-1]

    monkeypatch.setattr(language_model, "fit_weights", fit_weights_spy)
    return calls


def test_edge_cases_across_blocks_match_brute_force(spark, fits):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + n, generate_text(n, n, vocabulary=8)) for n in range(60)
    ]
    scored_df = score_texts(
        documents(spark, rows), col("doc_id") % 3 != 0, block_bytes=400
    )
    model = BruteForceLanguageModel(
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    )
    expected = sorted(
        (*model.base(text), model.score(text, fits[0][-1])) for _, text in rows
    )
    actual = scored_df.select(
        "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    assert np.array(sorted(actual)) == pytest.approx(np.array(expected), rel=1e-9)


def test_weights_are_fitted_on_leave_one_document_out_estimates(spark, fits):
    rows = [(1, "a a a"), (2, "b"), (3, "a a a")]
    score_texts(documents(spark, rows), col("doc_id") < 3, order=2)
    _, estimates, token_counts, _ = fits[0]
    # The training documents share no words, so only their two end tokens have nonzero estimates.
    assert token_counts.sum() == 6
    assert token_counts[estimates[1] > 0].sum() == 2
    assert not estimates[2].any()


def test_expectation_maximisation_recovers_per_bucket_weights():
    components = np.array([[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0, 0]])
    true_weights = {70: [0.2, 0.8], 75: [0.6, 0.4]}
    token_counts = np.concatenate(
        [
            1e6 * (bucket_weights @ components)
            for bucket_weights in true_weights.values()
        ]
    )
    weights = fit_weights(
        np.repeat(list(true_weights), 4), np.tile(components, 2), token_counts
    )
    assert weights.sum(axis=0) == pytest.approx(1)
    assert weights[:, list(true_weights)].T == pytest.approx(
        np.array(list(true_weights.values())), abs=0.01
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    scored_df = score_texts(
        documents(spark, [(1, "a b"), (2, None)]), lit(None).cast("boolean")
    )
    actual = scored_df.select(
        "n_tokens", "n_known", "train_tokens", "base_score", "score"
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0)]


def test_empty_table(spark):
    assert score_texts(documents(spark, []), lit(True)).count() == 0


def test_query_baseline_matches_brute_force_and_model_outperforms_it_on_held_out_text(
    spark, sample_dir
):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    model = BruteForceLanguageModel(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row.held_out == (row.doc_id in held_out_ids)
        actual = (row.n_tokens, row.n_known, row.train_tokens, row.base_score)
        assert actual == pytest.approx(model.base(texts[row.doc_id]), rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
