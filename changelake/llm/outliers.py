"""Adaptive quality filter that rejects texts whose statistics are outliers for their language and source."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    sqrt,
    to_json,
    when,
    zeroifnull,
)

from changelake.llm.execution import join_lookup, apply_text_udf, expand_struct
from changelake.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from changelake.llm.words import Words, byte_class, segment_sums
from changelake.scratch import materialize

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
_UTF8_CONTINUATIONS = byte_class(bytes(range(0x80, 0xC0)))

_REPEAT_WINDOW = 5
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20

# Maps each variance-stabilized statistic to the spread below which differences are negligible.
_STATISTICS = {
    "ln(word_chars / n_words)": 0.04,
    "sqrt(n_symbols / n_words)": 0.04,
    "sqrt(n_dup_lines / (n_lines + 2))": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.15,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_marks / word_chars)": 0.04,
}

# Word count at which sampling noise adds as much variance to the statistics as real differences do.
_NOISY_WORDS = 30


def text_statistics(texts: pa.Array) -> dict:
    """Compute word, character and line counts for each text.

    ``word_chars`` counts code points. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    words = Words.of(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.to_pylist()
    ]
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.ends - words.starts, words.offsets)
        - words.count_bytes(_UTF8_CONTINUATIONS),
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
        ),
        "n_repeat_words": words.count_words(
            words.repeated(words.hashes(), _REPEAT_WINDOW)
        ),
        "n_lines": np.array([len(lines) for lines in lines_per_text], np.int64),
        "n_capitals": words.count_bytes(_CAPITALS),
        "n_marks": words.count_bytes(_PUNCTUATION),
    }


def flag_outliers(
    docs: DataFrame, confidence: float = 0.9999, min_group: int = 50
) -> DataFrame:
    """Return ``doc_id``, the :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept`` for each row.

    A text fails the base rules if it is null, has fewer than ten words, or over 20% of its words are
    repeated. Its distance is then null. Any other text is rejected if its Mahalanobis distance from the robust
    estimate for its ``lang`` and ``source`` exceeds the ``confidence`` quantile under a normal distribution.

    A null language or source is treated like any other value, and duplicates count once in an estimate.
    A language and source with fewer than ``min_group`` texts falls back to the estimate for the language,
    then for the whole corpus. If the corpus is also too small, only the base rules apply.
    """
    counts = apply_text_udf(
        docs.sparkSession,
        text_statistics,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
    base_failed = expr(
        f"n_words < {_MIN_WORDS} or 100 * n_repeat_words > {_MAX_REPEAT_PERCENT} * n_words"
    )
    lang = col("lang").cast("string")
    source = col("source").cast("string")
    doc_stats = expand_struct(
        docs.select("doc_id", "text", "lang", "source"), counts
    ).select(
        "doc_id",
        *_COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        when(~base_failed, array([expr(statistic) for statistic in _STATISTICS])).alias(
            "vector"
        ),
        to_json(array(lang, source)).alias("source_group"),
        to_json(array(lang)).alias("language_group"),
    )
    doc_stats = materialize(doc_stats)
    groups = posexplode(array("source_group", "language_group", lit("[]"))).alias(
        "breadth", "group"
    )
    distinct_vectors = (
        doc_stats.where("not base_failed")
        .select("source_group", "language_group", "vector")
        .distinct()
    )
    group_vectors = materialize(distinct_vectors).select(
        "source_group", "vector", groups
    )
    estimates = fit_robust_covariance(
        group_vectors.select("group", "vector"), list(_STATISTICS.values()), min_group
    )

    estimates_by_source = join_lookup(
        group_vectors.drop("vector").distinct(), estimates, "group"
    ).groupBy("source_group")
    most_specific_estimates = estimates_by_source.agg(
        *[min_by(name, "breadth").alias(name) for name in ("mean", "whitening")]
    )
    scored = join_lookup(
        doc_stats, materialize(most_specific_estimates), "source_group", how="left"
    )
    distance = sqrt(
        squared_mahalanobis_distance(len(_STATISTICS))
        * col("n_words")
        / (col("n_words") + _NOISY_WORDS)
    )
    is_inlier = (
        zeroifnull("distance")
        <= chi_squared_quantile(confidence, len(_STATISTICS)) ** 0.5
    )
    scored = scored.select(
        "doc_id", *_COUNT_COLUMNS, "base_failed", distance.alias("distance")
    )
    return scored.withColumn("kept", ~col("base_failed") & is_inlier)
