"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    run_corpus_sql,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, shared_tables_path
from throngmeter.llm import attention
from throngmeter.llm.quality import (
    passage_features,
    predict_quality,
    run_quality_classifier,
    train_quality,
)
from throngmeter.schemas import INT, LONG, schema

# Synthetic spam, one passage long.
SPAM = "BUY!!! $$$ NOW!!! " * 16


def labels(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, schema(doc_id=LONG, quality=INT))
    )


def collect_predictions(weights, docs):
    return dict(docs.select("doc_id", predict_quality(weights)).collect())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape) / 3
        for name, value in attention.initial_weights(5, rng).items()
    }
    passages = rng.normal(size=(8, 5))
    sizes = np.array([3, 1, 4])
    targets = np.array([1.0, 0.0, 0.5])

    def loss(overrides):
        scores = attention.forward(weights | overrides, passages, sizes).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log1p(-scores))

    for name, gradient in attention.gradients(
        weights, passages, sizes, targets
    ).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + perturbation}) - loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta == pytest.approx(
            2 * np.sum(gradient * perturbation), rel=1e-4
        )


def test_features_are_independent_of_batching():
    texts = ["", random_text(1, 100), " \n", "a a", "a", "", SPAM, ""]
    batch_features, sizes = passage_features(pa.array(texts))
    assert sizes.tolist() == [1, 3, 1, 1, 1, 1, 1, 1]
    assert np.array_equal(
        batch_features,
        np.vstack([passage_features(pa.array([text]))[0] for text in texts]),
    )


def test_predicts_held_out_labels(spark):
    sf_dir = shared_tables_path("sf0.01")
    true_labels = dict(run_corpus_sql(sf_dir, "SELECT doc_id, quality FROM labels"))
    rows = run_quality_classifier(spark, sf_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_attention_locates_spam_passage_with_edge_case_labels(large_spark):
    clean = [
        (doc_id, random_text(doc_id, 48 * (2 + doc_id % 9))) for doc_id in range(120)
    ]
    rows = [
        (doc_id, f"{text} {SPAM}" if doc_id % 2 else text) for doc_id, text in clean
    ]
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
        (200, 0),
    ]
    weights = train_quality(
        documents(large_spark, [*rows, rows[0], (200, None)]),
        labels(large_spark, label_rows),
    )
    test_rows = [
        (1, random_text(500, 480)),
        (2, f"{random_text(501, 240)} {SPAM}{random_text(502, 192)}"),
        (3, None),
        (4, ""),
    ]
    predictions = collect_predictions(
        weights, documents(large_spark, [*test_rows, (None, random_text(503, 96_000))])
    )
    assert (
        predictions[2].score < 0.2
        and predictions[1].score > 0.8
        and predictions[None].score > 0.8
    )
    assert (
        np.argmax(predictions[2].attention) == 5
        and len(predictions[None].attention) == 2000
    )
    assert predictions[3].score == pytest.approx(predictions[4].score) and predictions[
        3
    ].attention == [1.0]


def test_training_sample_is_capped_and_may_be_empty(spark):
    docs = documents(spark, [(1, random_text(1, 500))])
    for label_rows in ([], [(1, 1)]):
        weights = train_quality(docs, labels(spark, label_rows), max_passages=5)
        assert collect_predictions(weights, docs)[1].score == 0.5
    assert collect_predictions(weights, documents(spark, [])) == {}
