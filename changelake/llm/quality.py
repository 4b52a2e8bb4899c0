"""A weakly supervised text quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document, and a label model aggregates their votes. Its
posteriors are the soft labels for a logistic regression on hashed words, word shapes and shape bigrams,
which generalises to texts on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from changelake.llm.execution import apply_text_udf, expand_struct
from changelake.llm.logistic import sigmoid
from changelake.llm.weak_labels import LABELLERS, Labeller, LabelModel, Shape, Signals
from changelake.llm.words import list_array, mix64, concat_ranges
from changelake.scratch import materialize

_WORD_BUCKETS = 4096
_SHAPE_BUCKETS = 4096
_BUCKETS = _WORD_BUCKETS + _SHAPE_BUCKETS

# Hash bucket lookup for shape bigrams, indexed by [previous shape, shape]. The last row is for unigrams.
_NUM_SHAPES = 2 * int(max(Shape))
_PAIR_BUCKETS = (
    _WORD_BUCKETS + mix64(np.arange((_NUM_SHAPES + 1) * _NUM_SHAPES)) % _SHAPE_BUCKETS
).astype(np.int16)
_PAIR_BUCKETS = _PAIR_BUCKETS.reshape(-1, _NUM_SHAPES)

_STEPS = 1000
_BATCH = 64
_LEARNING_RATE = 2.0
_MOMENTUM = 0.9
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic model of text quality: the log-odds are ``bias`` plus the mean feature weight per word."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[Labeller] = LABELLERS,
        sample_size: int = 10_000,
    ) -> QualityClassifier:
        """Fit on the distinct texts with at least one word, so duplicates count only once.

        The label model is fitted on vote pattern counts over all of them. The logistic regression is trained
        on the ``sample_size`` texts with the smallest hashes; only their features are collected to the driver.
        """
        spark = docs.sparkSession
        text_hash = xxhash64("text").alias("text_hash")
        votes_struct = apply_text_udf(
            spark,
            partial(_label_texts, labellers),
            "n_words long, votes array<tinyint>",
        )
        votes_df = (
            expand_struct(docs.select("text"), votes_struct)
            .where("n_words > 0")
            .select(text_hash, "votes")
        )
        votes_df = materialize(votes_df.distinct())
        patterns = votes_df.groupBy("votes").count().toArrow()
        counts = patterns["count"].to_numpy()
        label_model = LabelModel.fit(
            _flatten_column(patterns, "votes").reshape(-1, len(labellers)), counts
        )

        hash_threshold = _sample_hash_threshold(
            votes_df, int(counts.sum()), sample_size
        )
        if hash_threshold is None:
            return cls(label_model, np.zeros(_BUCKETS), 0.0)
        schema = "votes array<tinyint>, buckets array<smallint>, shares array<float>"
        sample = docs.select("text").where(text_hash <= hash_threshold).distinct()
        sample = expand_struct(
            sample,
            apply_text_udf(spark, partial(_build_training_examples, labellers), schema),
        ).where("size(buckets) > 0")
        sample = (
            sample.select(text_hash, "votes", "buckets", "shares")
            .toArrow()
            .sort_by("text_hash")
        )
        labels = label_model.posterior(
            _flatten_column(sample, "votes").reshape(-1, len(labellers))
        )
        return cls(label_model, *_train(sample, labels))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``quality_score`` from 0 to 1 and a ``kept`` flag for scores at or above ``threshold``.

        The score depends only on the text, so duplicates get the same result. Null or blank text scores 0.
        """
        scored_df = expand_struct(
            docs,
            apply_text_udf(docs.sparkSession, self._scores, "quality_score double"),
        )
        return scored_df.withColumn("kept", col("quality_score") >= threshold)

    def drop_rejected(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that :meth:`classify` flags as ``kept``, without adding columns."""
        return docs.where(
            apply_text_udf(
                docs.sparkSession, self._scores, "quality_score double"
            ).quality_score
            >= threshold
        )

    def _scores(self, texts: pa.Array) -> dict:
        signals = Signals(texts)
        word_weights = sum(
            self.weights.take(buckets) for buckets in _feature_buckets(signals)
        )
        log_odds = (
            self.bias
            + np.bincount(signals.words.owners, word_weights, len(texts))
            / signals.padded_counts
        )
        return {
            "quality_score": np.where(signals.words.counts > 0, sigmoid(log_odds), 0.0)
        }


def _sample_hash_threshold(
    votes_df: DataFrame, num_texts: int, sample_size: int
) -> int | None:
    """Return the largest of the ``sample_size`` smallest hashes. Hashes are uniform, so few need sorting."""
    upper_bound = (
        min(2**64 * (2 * sample_size + 100) // (num_texts + 1), 2**64 - 1) - 2**63
    )
    sample_df = (
        votes_df.where(col("text_hash") <= upper_bound)
        .orderBy("text_hash")
        .limit(sample_size)
    )
    return sample_df.agg(F.max("text_hash")).first()[0]


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()


def _feature_buckets(signals: Signals) -> list[np.ndarray]:
    shapes = signals.shapes
    word_buckets = (signals.hashes % _WORD_BUCKETS).astype(np.int16)
    return [
        word_buckets,
        _PAIR_BUCKETS[-1].take(shapes),
        _PAIR_BUCKETS[signals.previous(shapes), shapes],
    ]


def _compute_votes(labellers: Sequence[Labeller], signals: Signals) -> pa.Array:
    votes = np.stack([labeller(signals) for labeller in labellers], axis=1).astype(
        np.int8
    )
    return list_array(votes.ravel(), len(labellers) * np.arange(len(votes) + 1))


def _label_texts(labellers: Sequence[Labeller], texts: pa.Array) -> dict:
    signals = Signals(texts)
    return {
        "n_words": signals.words.counts,
        "votes": _compute_votes(labellers, signals),
    }


def _build_training_examples(labellers: Sequence[Labeller], texts: pa.Array) -> dict:
    signals = Signals(texts)
    flat_indices = [
        signals.words.owners * _BUCKETS + buckets
        for buckets in _feature_buckets(signals)
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices, buckets = np.divmod(flat_indices, _BUCKETS)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    return {
        "votes": _compute_votes(labellers, signals),
        "buckets": list_array(buckets.astype(np.int16), offsets),
        "shares": list_array(
            (counts / signals.padded_counts[row_indices]).astype(np.float32), offsets
        ),
    }


def _train(sample: pa.Table, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by mini-batch gradient descent with momentum and linear learning rate decay."""
    buckets = _flatten_column(sample, "buckets")
    frequencies = _flatten_column(sample, "shares")
    sizes = sample["buckets"].combine_chunks().value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    rng = np.random.default_rng(0)
    # The bias is the last weight.
    weights = np.zeros(_BUCKETS + 1)
    velocity = np.zeros(_BUCKETS + 1)
    for step in range(_STEPS):
        batch = rng.integers(len(labels), size=_BATCH)
        entry_indices = concat_ranges(starts[batch], sizes[batch])
        row_indices = np.repeat(np.arange(_BATCH), sizes[batch])
        batch_buckets = buckets[entry_indices]
        values = frequencies[entry_indices]
        errors = (
            sigmoid(
                weights[-1]
                + np.bincount(row_indices, weights[batch_buckets] * values, _BATCH)
            )
            - labels[batch]
        )
        gradient = (
            np.append(
                np.bincount(batch_buckets, errors[row_indices] * values, _BUCKETS),
                errors.sum(),
            )
            / _BATCH
        )
        velocity = _MOMENTUM * velocity + gradient + _WEIGHT_DECAY * weights
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * velocity
    return weights[:-1], float(weights[-1])
