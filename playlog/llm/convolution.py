"""A small convolutional text classifier in NumPy.

The model embeds hashed words, convolves them with filters of several widths, and feeds the globally
max-pooled activations to a logistic output (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014). Max pooling is not diluted by text length, so a single offensive phrase in a
long document is still detected.

A word vector concatenates the embeddings of the word's *forms*: the full word and a few stems
(fixed-length prefixes). This lets the model generalise to inflections not seen in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from playlog.llm.words import Tokens, normalise_texts, lengths_to_offsets, word_hashes

_WINDOW_BATCH_SIZE = 8192
_ATTRIBUTION_STEPS = 60


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Word forms are hashed into 2**32 buckets. Only buckets that occur in at least ``min_texts``
    training texts get an embedding, so model size is bounded by the training sample. All other
    buckets map to the zero vector.
    """

    stem_letters: tuple[int, ...] = (5,)
    min_texts: int = 2
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    weight_decay: float = 0.003
    seed: int = 0


@dataclass(frozen=True)
class HashedTexts:
    """Tokenised texts, ignoring case and punctuation, with hash ``buckets`` per distinct word."""

    tokens: Tokens
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, stem_letters: Sequence[int]) -> HashedTexts:
        tokens, words = Tokens.spelled(normalise_texts(texts))
        stem_hashes = [
            word_hashes(pc.utf8_slice_codeunits(words, 0, end)) for end in stem_letters
        ]
        hashes = np.column_stack([tokens.vocabulary, *stem_hashes])
        # Offset each form so a short word does not collide with an identically spelled stem.
        form_offsets = np.arange(hashes.shape[1], dtype=np.uint32)
        return cls(tokens, (hashes >> 32).astype(np.uint32) + form_offsets)

    def held_buckets(self) -> list[np.ndarray]:
        """Return the distinct buckets in each text."""
        codes_by_text = np.split(self.tokens.codes, self.tokens.lengths.cumsum())[:-1]
        return [np.unique_counts(self.buckets[codes]).values for codes in codes_by_text]


def _embedding_indices(buckets: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each bucket's 1-based index in the sorted vocabulary, or 0 if out of vocabulary."""
    indices = vocabulary.searchsorted(buckets, "right")
    return indices * (indices > vocabulary.searchsorted(buckets))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits.astype(np.float64)))


@dataclass
class ConvolutionalClassifier:
    """A binary CNN text classifier over hashed word embeddings.

    Row 0 of ``embeddings`` is the zero vector, and row n + 1 corresponds to ``buckets[n]``. Each
    row of ``filters`` is zero-padded to the maximum filter width.
    """

    stem_letters: tuple[int, ...]
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def windows(self, texts: HashedTexts) -> list[np.ndarray]:
        """Return embedding indices for every window overlapping each text, plus an empty window."""
        num_forms = texts.buckets.shape[1]
        width = self.filters.shape[1] // self.embeddings.shape[1] // num_forms
        indices = np.pad(
            _embedding_indices(texts.buckets, self.buckets).astype(np.int32),
            [(0, 1), (0, 0)],
        )
        padded = texts.tokens.padded(width, width - 1)
        if not len(padded.codes):
            return []
        flat_indices = indices.take(padded.codes, axis=0).ravel()
        windows = sliding_window_view(flat_indices, width * num_forms)[::num_forms]
        offsets = lengths_to_offsets(padded.lengths)
        return [
            windows[start : end - width + 1] for start, end in zip(offsets, offsets[1:])
        ]

    def _embedded(self, windows: np.ndarray) -> np.ndarray:
        shape = (*windows.shape[:-1], self.filters.shape[1])
        return self.embeddings.take(windows, axis=0).reshape(shape)

    def _strongest(self, windows: np.ndarray) -> np.ndarray:
        """Return the window with the highest activation for each filter (max pooling)."""
        if len(windows) > _WINDOW_BATCH_SIZE:
            batches = np.array_split(windows, len(windows) // _WINDOW_BATCH_SIZE + 1)
            return self._strongest(
                np.concatenate([self._strongest(batch) for batch in batches])
            )
        return windows[(self.filters @ self._embedded(windows).T).argmax(axis=1)]

    def _forward(self, text_windows: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        argmax_windows = np.array(
            [self._strongest(windows) for windows in text_windows]
        )
        inputs = self._embedded(argmax_windows)
        pooled = np.maximum((inputs * self.filters).sum(axis=2) + self.filter_biases, 0)
        scores = _sigmoid((pooled * self.output).sum(axis=1) + self.output_bias)
        return argmax_windows, inputs, pooled, scores

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return self._forward(self.windows(HashedTexts.of(texts, self.stem_letters)))[-1]

    def gradients(
        self, text_windows: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients for :meth:`dense_weights`, the indices of the embedding rows used,
        and the gradients for those rows.
        """
        argmax_windows, inputs, pooled, scores = self._forward(text_windows)
        logit_grads = ((scores - labels) / len(labels)).astype(pooled.dtype)
        conv_grads = logit_grads[:, None] * self.output * (pooled > 0)
        dense_grads = [
            (conv_grads[:, :, None] * inputs).sum(axis=0),
            conv_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]
        embedding_grads = (conv_grads[:, :, None] * self.filters).reshape(
            -1, self.embeddings.shape[1]
        )
        return dense_grads, argmax_windows.ravel(), embedding_grads

    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_biases, self.output, self.output_bias]


def _word_label_scores(
    positives: list[np.ndarray], doc_freqs: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute two scores of each word's association with label 1, to initialise the embeddings.

    ``positives`` holds the distinct words of each positive text. With purely random initialisation,
    max pooling locks onto arbitrary words and overfits a training set of a few hundred labels. The
    first score is the probability that the word alone makes a text positive under a noisy-OR model.
    The second is based on how far the word's positive rate exceeds the base rate.
    """
    word_ids = np.concatenate([np.empty(0, int), *positives])
    vocab_size = len(doc_freqs)
    text_ids = np.repeat(np.arange(len(positives)), list(map(len, positives)))
    word_probs = np.full(vocab_size, 1e-3)
    for _ in range(_ATTRIBUTION_STEPS):
        log_prob_negative = np.bincount(text_ids, np.log1p(-word_probs[word_ids]))
        prob_positive = 1 - 0.99 * np.exp(log_prob_negative)
        expected_counts = np.bincount(
            word_ids, word_probs[word_ids] / prob_positive[text_ids], vocab_size
        )
        word_probs = expected_counts / (doc_freqs + 1)
    # Discount evidence from only one or two texts: any of their rare words could explain the label.
    positive_rate = (np.bincount(word_ids, minlength=vocab_size) - 1) / (doc_freqs + 2)
    excess_rate = np.maximum(positive_rate - base_rate, 0)
    return np.column_stack(
        [np.maximum(expected_counts - 2, 0) / doc_freqs, 2 * excess_rate**2]
    )


def _init_classifier(
    chunks: Sequence[HashedTexts],
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> ConvolutionalClassifier:
    buckets_by_text = [buckets for chunk in chunks for buckets in chunk.held_buckets()]
    buckets, doc_freqs = np.unique_counts(
        np.concatenate([np.empty(0, np.uint32), *buckets_by_text])
    )
    buckets, doc_freqs = (
        array[doc_freqs >= settings.min_texts] for array in (buckets, doc_freqs)
    )
    indices_by_text = (
        _embedding_indices(words, buckets)
        for words in compress(buckets_by_text, labels)
    )
    positives = [indices[indices > 0] - 1 for indices in indices_by_text]

    embeddings = (
        rng.standard_normal((len(buckets) + 1, settings.dimensions), np.float32) / 100
    )
    embeddings[1:, :2] = _word_label_scores(
        positives, doc_freqs, len(positives) / max(len(labels), 1)
    )
    embeddings[0] = 0
    widths = np.repeat(settings.widths, settings.filters_per_width)
    num_forms = 1 + len(settings.stem_letters)
    filters = rng.normal(
        0, 0.1, (len(widths), widths.max(), num_forms, settings.dimensions)
    )
    filters[::2, 0, :, 0] += 1
    filters[1::2, 0, :, 1] += 1 / num_forms
    filters[np.arange(widths.max()) >= widths[:, None]] = 0
    prior_odds = (labels.sum() + 0.01) / (len(labels) - labels.sum() + 1)
    weights = [
        embeddings,
        filters.reshape(len(widths), -1),
        np.zeros(len(widths)),
        rng.normal(10 / len(widths), 0.2, len(widths)),
        np.log([prior_odds]),
    ]
    weights = [param.astype(np.float32) for param in weights]
    return ConvolutionalClassifier(settings.stem_letters, buckets, *weights)


def train(
    chunks: Sequence[HashedTexts],
    labels: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
) -> ConvolutionalClassifier:
    """Train the classifier, using Adam for the dense weights and SGD for the embeddings.

    Texts are passed in ``chunks`` to limit memory use. SGD updates each word in proportion to its
    evidence, whereas Adam would overweight rare words. If either class has no examples, the model
    predicts the smoothed base rate of label 1 for every text.
    """
    rng = np.random.default_rng(settings.seed)
    model = _init_classifier(chunks, labels, settings, rng)
    if len(np.unique(labels)) < 2:
        model.output[:] = 0
        return model
    text_windows = [windows for chunk in chunks for windows in model.windows(chunk)]
    filter_mask = model.filters != 0
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in model.dense_weights()
    ]
    for step in range(1, settings.steps + 1):
        batch = rng.integers(len(text_windows), size=settings.batch_size)
        dense_grads, indices, embedding_grads = model.gradients(
            [text_windows[i] for i in batch], labels[batch]
        )
        dense_grads[0] = (
            dense_grads[0] + settings.weight_decay * model.filters / len(filter_mask)
        ) * filter_mask
        lr_decay = 1 - (step - 1) / settings.steps
        step_size = (
            lr_decay
            * settings.learning_rate
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (exp_avg, exp_avg_sq) in zip(
            model.dense_weights(), dense_grads, moments
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad**2 - exp_avg_sq)
            weights -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-4)
        np.subtract.at(
            model.embeddings,
            indices,
            lr_decay * settings.embedding_rate * embedding_grads,
        )
        model.embeddings[0] = 0
    return model
