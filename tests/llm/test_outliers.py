from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from changelake.frames import create_small_dataframe
from changelake.llm.outliers import flag_outliers
from changelake.llm.queries import quality_outliers
from changelake.llm.robust_covariance import chi_squared_quantile, fit_robust_covariance
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    documents,
    make_edge_case_rows,
    prose,
)
from tests.support import spark_settings


def brute_force_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 10 or 5 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_corpus_metrics_match_brute_force_and_flags_match_ground_truth(
    spark, corpus_dir, corpus, is_good
):
    results = {row.doc_id: row for row in quality_outliers(spark, corpus_dir).collect()}

    assert {doc_id: row[1:7] for doc_id, row in results.items()} == {
        row[0]: brute_force_quality_metrics(row[1]) for row in corpus
    }
    outcomes = [
        (results[doc_id].kept, label)
        for doc_id, label in is_good.items()
        if not results[doc_id].base_failed
    ]
    assert np.mean([kept for kept, label in outcomes if label]) >= 0.99
    assert np.mean([kept for kept, label in outcomes if not label]) <= 0.04


def test_edge_case_rows_get_exact_metrics_and_no_distance_when_sample_is_too_small(
    spark,
):
    results = flag_outliers(
        documents(spark, make_edge_case_rows(), "vector group mean n_words kept")
    ).collect()

    assert Counter((*row[:6], row.base_failed) for row in results) == Counter(
        (row[0], *brute_force_quality_metrics(row[1])) for row in make_edge_case_rows()
    )
    assert all(row.distance is None and row.kept != row.base_failed for row in results)


def test_outliers_are_flagged_relative_to_their_group(spark):
    rng = random.Random(7)

    def make_tabular_text() -> str:
        return " | ".join(prose(rng, 100).split())

    rows = [(doc_id, prose(rng, 100), "en", None) for doc_id in range(400)]
    rows += [
        (doc_id, make_tabular_text(), "en", "tables") for doc_id in range(400, 460)
    ]
    rows += [(460, make_tabular_text(), "en", None)] * 300
    rows += [
        (461, make_tabular_text(), "en", "rare"),
        (462, make_tabular_text(), "la", "rare"),
    ]

    with spark_settings(spark, NO_BROADCAST_SETTINGS):
        rejected = flag_outliers(documents(spark, rows)).where("not kept").collect()

    assert {row.doc_id for row in rejected} == {460, 461, 462}


def test_robust_covariance_tolerates_20_percent_contamination(spark):
    rng = np.random.default_rng(8)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    clean = rng.multivariate_normal([5, -3], covariance, 8000)
    contaminated = np.vstack([clean, rng.normal([3, 2], 0.3, (2000, 2))])
    rows = [
        (name, vector)
        for name, data in (("clean", clean), ("spoilt", contaminated))
        for vector in data.tolist()
    ]

    estimates = fit_robust_covariance(
        create_small_dataframe(spark, rows, "group string, vector array<double>"),
        [1e-3, 1e-3],
        50,
    )

    for (_, mean, whitening), tolerance in zip(
        sorted(estimates.collect()), (0.1, 0.6), strict=True
    ):
        covariance_factor = np.linalg.inv(np.reshape(whitening, (2, 2)))
        assert mean == pytest.approx([5, -3], abs=0.1)
        assert covariance_factor @ covariance_factor.T == pytest.approx(
            covariance, rel=tolerance
        )


def test_chi_squared_quantiles_match_reference_values():
    assert [
        chi_squared_quantile(0.95, 1),
        chi_squared_quantile(0.999, 6),
    ] == pytest.approx([3.841, 22.458], abs=0.002)
