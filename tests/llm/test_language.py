from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from changelake.llm.language import LanguageModel, viterbi_decode_spans
from changelake.llm.queries import language_predictions
from changelake.llm.words import counts_to_offsets
from tests.llm.corpora import documents, make_document_rows, make_edge_case_rows


def test_viterbi_finds_highest_scoring_label_sequence():
    rng, penalty = np.random.default_rng(9), 1.0
    offsets = counts_to_offsets(rng.integers(0, 7, 60))
    scores = rng.normal(size=(offsets[-1], 3))

    span_starts, labels = viterbi_decode_spans(scores, offsets, penalty)

    def score_path(start: int, path: tuple) -> float:
        switches = np.count_nonzero(np.diff(path))
        return (
            sum(scores[start + i, label] for i, label in enumerate(path))
            - penalty * switches
        )

    word_labels = np.repeat(labels, np.diff(span_starts, append=len(scores)))
    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(start, path) for path in product(range(3), repeat=stop - start)
        )
        assert score_path(start, tuple(word_labels[start:stop])) == pytest.approx(
            best_score
        )


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    expected_langs = {doc_id: lang for doc_id, _, lang, _ in corpus}

    predictions = language_predictions(spark, corpus_dir).collect()

    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert all(0 < row.score <= 1 for row in predictions)


def test_segments_multilingual_text_at_language_or_script_changes(spark, corpus):
    model = LanguageModel.fit(
        documents(spark, [*corpus[:500], (0, "один два три", "ru", "web")])
    )
    passages = {
        lang: text[300:700]
        for _, text, lang, _ in corpus[500:]
        if text.count(". ") > 30
    }
    text = f"\U0001f600{passages['de']} {passages['fr']} слово {passages['de']}"

    [prediction] = model.identify(
        documents(spark, make_document_rows([text]))
    ).collect()

    assert [span.lang for span in prediction.spans] == ["de", "fr", "ru", "de"]
    assert prediction.spans[1].start == pytest.approx(402, abs=20)
    assert text[prediction.spans[2].start : prediction.spans[2].end] == "слово"
    assert (prediction.lang_pred, prediction.score) == (
        "de",
        pytest.approx(2 / 3, abs=0.05),
    )


def test_edge_case_rows_are_undetermined_only_without_letters(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3 \u0301 ½", "digits", "web"),
        (2, "ᚠᚢᚦ", None, "web"),
    ]
    docs = documents(spark, rows, "score spans feature count")

    predictions = LanguageModel.fit(docs).identify(docs).collect()

    expected = [
        ("en", 1) if any(map(str.isalpha, row[1] or "")) else ("und", 0) for row in rows
    ]
    assert [(row.lang_pred, row.score) for row in predictions] == expected


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [(1, "some words", None, "web")])

    assert LanguageModel.fit(docs).identify(docs).first()[-3:] == ("und", 0, [])
