"""Tests for toxicity classification. The "insults" are synthetic nonsense words."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from playlog.llm.convolution import (
    ConvolutionalClassifier,
    HashedTexts,
    NetworkSettings,
    train,
)
from playlog.llm.queries import toxicity_scores
from playlog.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    classify_toxicity,
    draw_sample,
    drop_toxic,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnik", "snarfle", "blatherskink"]

EXAMPLES = [
    (
        1000 + n,
        f"{generate_text(n, 20, 300)} {INSULTS[n % 3] * (n % 4 == 0)} {generate_text(-n, 9, 300)}",
        "en",
    )
    for n in range(400)
]
EXAMPLE_LABELS = [(1000 + n, int(n % 4 == 0)) for n in range(400)]


def hash_texts(texts):
    return HashedTexts.of(pa.array(texts, pa.string()), NetworkSettings().stem_letters)


def test_gradients_match_finite_differences():
    texts = ["a b c a", "c b", "b a a c", ""]
    sample = hash_texts(texts)
    labels = np.array([1, 0, 1, 0])
    weights = vars(train([sample], labels, NetworkSettings(steps=3)))
    float64_weights = {
        name: param.astype(float) for name, param in list(weights.items())[2:]
    }
    model = ConvolutionalClassifier(**weights | float64_weights)
    dense_gradients, row_indices, row_gradients = model.gradients(
        model.windows(sample), labels
    )
    embedding_gradient = np.zeros_like(model.embeddings)
    np.add.at(embedding_gradient, row_indices, row_gradients)

    def compute_loss():
        return -np.log(abs(1 - labels - model.scores(pa.array(texts)))).mean()

    for param, gradient in zip(
        [*model.dense_weights(), model.embeddings],
        [*dense_gradients, embedding_gradient],
    ):
        # Do not perturb weights fixed at zero, since they produce ties between windows.
        step = 1e-8 * np.random.default_rng(1).normal(size=param.shape) * (param != 0)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-14
        )


def test_wide_filters_learn_word_order():
    phrases = ["fizz buzz", "buzz fizz"]
    texts = [
        f"{generate_text(n, 6, 30)} {phrases[n % 2]} {generate_text(n + 0.5, 6, 30)}"
        for n in range(600)
    ]
    model = train([hash_texts(texts[:400])], np.arange(400) % 2)
    assert (
        np.mean((model.scores(pa.array(texts[400:])) > 0.5) == np.arange(200) % 2)
        > 0.95
    )


def test_unseen_inflections_are_classified_by_stem():
    texts = [
        f"{generate_text(n, 20, 300)} {('pléasant', 'gröbnik')[n % 2]}{n}"
        for n in range(300)
    ]
    model = train([hash_texts(texts[:200])], np.arange(200) % 2)
    assert ((model.scores(pa.array(texts[200:])) > 0.5) == np.arange(100) % 2).all()


def test_scores_edge_cases_and_detects_insult_at_end_of_long_text(spark):
    toxic_rows = [
        (20, f"{generate_text(5, 50_000)} SNARFLE!!", "xx"),
        (None, "you...grobnik", None),
    ]
    edge_case_rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCUMENTS]
    labels_df = documents(
        spark,
        [*EXAMPLE_LABELS, EXAMPLE_LABELS[0], (1004, 0), (1, None), (None, 1), (77, 1)],
        LABELS_SCHEMA,
    )
    docs_df = documents(spark, EXAMPLES + toxic_rows + edge_case_rows, DOCUMENTS_SCHEMA)
    predictions = classify_toxicity(docs_df, labels_df).collect()
    assert len(predictions) == docs_df.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len({row.score for row in predictions if row.doc_id in (1, 2, 3)}) == 1

    filtered_df = drop_toxic(docs_df, labels_df)
    non_toxic_rows = [
        row for row, (_, toxic) in zip(EXAMPLES, EXAMPLE_LABELS) if not toxic
    ]
    assert filtered_df.columns == docs_df.columns
    assert collect_row_counts(filtered_df, "doc_id", "text", "lang") == Counter(
        non_toxic_rows + edge_case_rows
    )


@pytest.mark.parametrize(
    ("bound", "size"), [({"documents": 30}, 30), ({"text_bytes": 200}, 1)]
)
def test_training_sample_respects_limits(spark, bound, size):
    input_dfs = documents(spark, EXAMPLES * 2, DOCUMENTS_SCHEMA), documents(
        spark, EXAMPLE_LABELS, LABELS_SCHEMA
    )
    sample_df, log_odds_offset = draw_sample(*input_dfs, SampleLimits(**bound))
    assert collect_row_counts(sample_df, "toxic") == {(0,): size, (1,): size}
    assert log_odds_offset == pytest.approx(np.log(1 / 3))


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"loud": (0.62, 0.9), "quiet": (0.01, 0.12), None: (0.1, 0.9)}
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1)
    ] * 20
    rows.append(("rare", 0.9, 1))
    scored_df = spark.createDataFrame(rows, "lang string, score double, toxic int")
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "loud": 0.65,
        "quiet": 0.1,
        None: 0.3,
    }


def test_empty_tables(spark):
    docs_df = documents(spark, EXAMPLES, DOCUMENTS_SCHEMA)
    empty_labels_df = documents(spark, [], LABELS_SCHEMA)
    assert drop_toxic(docs_df, empty_labels_df).count() == len(EXAMPLES)
    assert (
        classify_toxicity(
            docs_df.limit(0), documents(spark, EXAMPLE_LABELS, LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_query_has_high_f1_on_held_out_labels(spark, data_root):
    labels = dict(read_sample_rows(data_root / "sf0.1", "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        > 0.9
    )
