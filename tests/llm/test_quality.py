from __future__ import annotations

import random

import numpy as np
import pytest

from changelake.llm.quality import QualityClassifier
from changelake.llm.queries import quality_scores
from changelake.llm.weak_labels import LabelModel
from tests.llm.corpora import (
    documents,
    junk,
    make_document_rows,
    make_edge_case_rows,
    prose,
)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    votes = labels[:, None] * np.where(rng.random((len(labels), 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert ((model.posterior(votes) > 0.5) == (labels > 0)).mean() > (
        (votes.sum(axis=1) >= 0) == (labels > 0)
    ).mean()


def test_corpus_predictions_match_ground_truth(spark, corpus_dir, is_good):
    is_kept = {
        row.doc_id: row.kept for row in quality_scores(spark, corpus_dir).collect()
    }

    assert (
        np.mean([is_kept[doc_id] for doc_id, label in is_good.items() if label]) >= 0.99
    )
    assert (
        np.mean([is_kept[doc_id] for doc_id, label in is_good.items() if not label])
        <= 0.04
    )


def test_classifier_generalizes_from_small_sample_despite_duplicated_junk(spark):
    rng = random.Random(6)
    texts = [
        (junk if i % 5 == 0 else prose)(rng, rng.randint(20, 300)) for i in range(800)
    ]

    classifier = QualityClassifier.fit(
        documents(spark, make_document_rows(texts[:600] + texts[:1] * 2000)),
        sample_size=300,
    )
    predictions = classifier.classify(
        documents(spark, make_document_rows(texts[600:]))
    ).collect()

    assert all(row.kept == (row.doc_id % 5 != 0) for row in predictions)


def test_edge_case_rows_are_classified_by_text_only(spark):
    docs = documents(
        spark, make_edge_case_rows(), "votes quality_score _fields text_hash"
    )
    classifier = QualityClassifier.fit(docs)

    predictions = classifier.classify(docs).collect()

    assert [row[:4] for row in predictions] == make_edge_case_rows()
    assert all(
        row.quality_score == 0 and not row.kept
        for row in predictions
        if not (row.text or "").strip()
    )
    assert all(row.kept for row in predictions if row.doc_id in (9001, 9004, 9005))
    assert classifier.drop_rejected(docs).schema == docs.schema
