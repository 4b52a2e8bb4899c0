"""All addresses, numbers, keys and passwords in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from changelake.frames import create_small_dataframe
from changelake.llm.boosting import BoostedTrees
from changelake.llm.pii import PiiDetector
from changelake.llm.pii_examples import generate_synthetic_examples
from changelake.llm.queries import personal_data
from tests.llm.corpora import documents, make_document_rows, make_edge_case_rows


def digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(reversed(digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def brute_force_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return PiiDetector.fit(generate_synthetic_examples(spark))


def test_corpus_spans_match_reference_rules_and_include_secrets(
    spark, corpus_dir, corpus
):
    results = {row.doc_id: row for row in personal_data(spark, corpus_dir).collect()}

    for doc_id, text, *_ in corpus:
        expected_spans, row = brute_force_pii_spans(text), results[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected_spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected_spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert re.sub(r",?secret:[0-9:]+", "", row.spans) == serialized_spans
        assert row.spans.count("secret") == len(
            re.findall(r'AKIA|ghp_|password=|token = "', text)
        )


def test_certain_spans_match_reference_rules_on_fuzzed_text(spark, detector):
    rng = random.Random(10)
    fragments = [*"a_@.-+ (1é\n\U0001f600", "a@b.c", "1.2.", "255.", "256"]
    fragments += ["0" * 12, "4111 1111 1111 1111", "+49 30 12345"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]

    for row in detector.detect(documents(spark, make_document_rows(texts))).collect():
        assert sorted(span[:3] for span in row.spans if span.is_certain) == sorted(
            brute_force_pii_spans(row.text)
        )


def test_precision_and_recall_on_held_out_examples(spark, detector):
    examples = generate_synthetic_examples(spark, 2000, seed=1).withColumnRenamed(
        "spans", "truth"
    )

    rows = [
        row
        for row in detector.detect(examples).collect()
        if not any(span.is_certain for span in row.spans)
    ]

    true_positives = sum(
        span[:3] in map(tuple, row.truth) for row in rows for span in row.spans
    )
    assert true_positives / sum(len(row.spans) for row in rows) >= 0.97
    assert true_positives / sum(len(row.truth) for row in rows) >= 0.95


def test_context_disambiguates_values_with_the_same_format(spark, detector):
    redactions = {
        "Please call 020 7946 0018 soon": "Please call [PHONE] soon",
        "Your order 202-555-0143 shipped on 2024-05-17": "Your order 202-555-0143 shipped on 2024-05-17",
        "\ufeff\U0001f600 202-555-0143, +1 (202) 555-0143.": "\ufeff\U0001f600 [PHONE], [PHONE].",
        "token=0123456789abcdef0123 in commit 0123456789abcdef0123": "token=[SECRET] in commit 0123456789abcdef0123",
        "jo [at] example [dot] org or 10.0.0.1@example.org": "[EMAIL] or [EMAIL]",
        "from 2001:db8::17 at 12:30:45": "from [IP] at 12:30:45",
        None: None,
    }

    redacted = detector.redact(
        documents(spark, make_document_rows(redactions))
    ).collect()

    assert [row.text for row in redacted] == list(redactions.values())


def test_redacts_edge_case_and_adversarial_texts_without_shuffle_or_python_udf(
    spark, detector
):
    adversarial = [
        "1" * 200_000,
        "1 " * 100_000,
        "a@" + "b." * 100_000,
        "+1" + " " * 200_000,
        "jo@example.org " * 20_000,
    ]
    redacted_df = detector.redact(
        documents(
            spark,
            make_edge_case_rows() + make_document_rows(adversarial),
            "spans c features kind",
        )
    )

    counts = [
        sum(span.is_certain for span in row.spans) for row in redacted_df.collect()
    ]

    assert counts == [0] * len(make_edge_case_rows()) + [0, 0, 1, 0, 20_000]
    assert not re.search(
        "Python|Exchange", redacted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_boosted_trees_learn_interaction_and_calibrated_probabilities_match_in_sql(
    spark,
):
    rng = np.random.default_rng(11)
    features = rng.integers(0, 10, (6000, 3))
    true_probs = np.where((features[:, 0] > 2) == (features[:, 1] > 5), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs

    model = BoostedTrees.fit(features[:4000], labels[:4000], 10, 2).calibrated(
        features[4000:], labels[4000:]
    )

    features_df = create_small_dataframe(
        spark, [(row,) for row in features[:50].tolist()], "features array<int>"
    )
    sql_probs = [
        row[0] for row in features_df.selectExpr(model.sql("features")).collect()
    ]
    assert sql_probs == pytest.approx(model.probabilities(features[:50]))
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03
