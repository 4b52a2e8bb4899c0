"""Span-level language identification for mixed-language text.

Each word's candidate languages are limited to those that use its script. Naive Bayes over character
n-grams scores the word in each candidate language, and Viterbi decoding finds the best label sequence
for the text, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from changelake.llm.execution import (
    chunk_slices,
    apply_text_udf,
    prepare_workers,
    utf8_text,
    expand_struct,
)
from changelake.llm.scripts import NUM_SCRIPTS, ScriptWords
from changelake.llm.words import list_array, counts_to_offsets

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Fibonacci hashing multiplier: about 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A language uses a script if at least this share of its words is written in it.
_MIN_SCRIPT_SHARE = 0.02
# Smoothing weight: the share of a language's n-grams that may come from any language, e.g. names and loanwords.
_FOREIGN_SHARE = 0.02
_EXCLUDED_SCORE = -1e9
# Scoring budget per chunk, as bytes of text times the number of languages.
_CHUNK_CELLS = 1 << 25
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier that stores hashed n-gram log-probabilities and script usage for each language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Train on the n-gram counts of all texts with a non-null ``lang``. The model takes 0.5 MB per language."""
        prepare_workers(docs.sparkSession)
        labelled = docs.where(col("lang").isNotNull()).select(
            col("lang").cast("string"), utf8_text().alias("text")
        )
        partition_counts = labelled.mapInArrow(
            _count_features, "lang string, feature long, count long"
        )
        totals = (
            partition_counts.groupBy("lang", "feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = pc.unique(totals["lang"]).sort()
        counts = np.zeros((len(languages), _BUCKETS + NUM_SCRIPTS), np.float32)
        counts[
            pc.index_in(totals["lang"], languages).to_numpy(),
            totals["feature"].to_numpy(),
        ] = totals["count"]

        ngram_probs, script_shares = (
            part / part.sum(axis=1, keepdims=True)
            for part in np.hsplit(counts, [_BUCKETS])
        )
        background_probs = (ngram_probs.sum(axis=0) + 1 / _BUCKETS) / (
            len(languages) + 1
        )
        uses_script = script_shares >= _MIN_SCRIPT_SHARE
        # If no language uses a script, treat every language as a candidate for it.
        uses_script |= ~uses_script.any(axis=0)
        return cls(
            tuple(languages.to_pylist()),
            np.log(ngram_probs + _FOREIGN_SHARE * (background_probs - ngram_probs)),
            uses_script,
        )

    def identify(self, docs: DataFrame, switch_penalty: float = 15.0) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans`` columns to ``docs``, predicted from the text alone.

        Spans are aligned to word boundaries and use code point offsets with exclusive ends. ``lang_pred``
        is the language with the most letters, with ties broken by name. ``score`` is its share of the
        letters, weighted by each span's confidence. Null texts and texts without letters are labelled
        ``und`` with score 0, as are all texts if the model has no languages.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        chunk_bytes = min(_CHUNK_BYTES, _CHUNK_CELLS // (len(self.languages) + 1))

        def predict_batch(texts: pa.Array) -> dict:
            return broadcast_model.value.label(texts, switch_penalty)

        return expand_struct(
            docs,
            apply_text_udf(
                docs.sparkSession, predict_batch, _PREDICTION_SCHEMA, chunk_bytes
            ),
        )

    def label(self, texts: pa.Array, switch_penalty: float) -> dict:
        """Compute the output columns of :meth:`identify` for a batch of UTF-8 texts."""
        words = ScriptWords(
            texts if self.languages else pa.array([b""] * len(texts), pa.binary())
        )
        scores = self.word_scores(words)
        first_words, labels = viterbi_decode_spans(
            scores, words.offsets, switch_penalty
        )
        text_indices = np.searchsorted(words.offsets, first_words, side="right") - 1

        span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
        relative_likelihoods = np.exp(
            span_scores - span_scores.max(axis=1, keepdims=True)
        )
        confidence = relative_likelihoods[
            np.arange(len(first_words)), labels
        ] / relative_likelihoods.sum(axis=1)
        span_letters = np.add.reduceat(words.lengths, first_words)
        letter_counts = np.zeros((len(texts), scores.shape[1]))
        np.add.at(letter_counts, (text_indices, labels), span_letters)
        predictions = np.where(
            letter_counts.any(axis=1), letter_counts.argmax(axis=1), len(self.languages)
        )
        weighted_counts = np.bincount(
            text_indices,
            span_letters * confidence * (labels == predictions[text_indices]),
            len(texts),
        )

        language_names = pa.array([*self.languages, UNDETERMINED])
        text_starts = words.text_offsets[text_indices]
        last_words = np.append(first_words, len(scores))[1:] - 1
        starts = words.starts[first_words] - text_starts
        ends = words.ends[last_words] - text_starts
        spans = pa.StructArray.from_arrays(
            [starts, ends, language_names.take(labels)], ["start", "end", "lang"]
        )
        return {
            "lang_pred": language_names.take(predictions),
            "score": weighted_counts / np.maximum(letter_counts.sum(axis=1), 1),
            "spans": list_array(spans, np.searchsorted(first_words, words.offsets)),
        }

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return each word's log-likelihood per language. Only languages that use the word's script are scored."""
        ngrams = _ngram_buckets(words)
        word_starts = counts_to_offsets(words.lengths)[:-1]
        scores = np.full(
            (len(words.starts), max(len(self.languages), 1)),
            _EXCLUDED_SCORE,
            np.float32,
        )
        for language, log_probs in enumerate(self.log_probabilities):
            is_candidate = self.uses_script[language].take(words.scripts)
            if is_candidate.any():
                # The n-grams at each letter overlap, so average them into a single observation.
                letter_scores = sum(
                    log_probs.take(buckets) for buckets in ngrams
                ) / len(ngrams)
                scores[:, language] = np.where(
                    is_candidate,
                    np.add.reduceat(letter_scores, word_starts),
                    _EXCLUDED_SCORE,
                )
        return scores


def viterbi_decode_spans(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi decoding on a batch of texts and return the first word index and label of each span."""
    word_counts = np.diff(offsets)
    starts_by_length = offsets[np.argsort(-word_counts, kind="stable")]
    active_counts = len(word_counts) - np.cumsum(np.bincount(word_counts))
    # The score of the best path ending in each label at each word, relative to the best path up to that word.
    path_scores = np.empty_like(scores)
    step_scores = np.zeros((len(word_counts), scores.shape[1]), scores.dtype)
    for step, num_active in enumerate(active_counts[:-1].tolist()):
        word_indices = starts_by_length[:num_active] + step
        step_scores = np.maximum(
            step_scores[:num_active], -switch_penalty
        ) + scores.take(word_indices, axis=0)
        step_scores -= step_scores.max(axis=1, keepdims=True)
        path_scores[word_indices] = step_scores

    # Backtrack: a span starts after the last word where its label trailed the best by more than the switch penalty.
    positions = np.arange(len(scores), dtype=np.int32)[:, None]
    backpointers = np.maximum.accumulate(
        np.where(path_scores < -switch_penalty, positions, -1)
    )
    labels = np.full(len(scores), -1)
    text_starts, span_ends = offsets[:-1], offsets[1:]
    while (is_active := span_ends > text_starts).any():
        text_starts = text_starts[is_active]
        last_words = span_ends[is_active] - 1
        best_labels = path_scores[last_words].argmax(axis=1)
        span_ends = np.maximum(backpointers[last_words, best_labels] + 1, text_starts)
        labels[span_ends] = best_labels
    return np.flatnonzero(labels >= 0), labels[labels >= 0]


def _ngram_buckets(words: ScriptWords) -> list[np.ndarray]:
    """Return the hash buckets of the character 1- to 4-grams around each letter, without crossing word boundaries."""
    next_codes = np.roll(words.codes, -1)
    letter_indices = np.flatnonzero(words.codes)
    hashes = np.zeros(len(letter_indices), np.uint32)
    buckets = []
    for codes in (
        words.codes,
        next_codes,
        np.roll(words.codes, 1),
        np.roll(next_codes, -1) * (next_codes > 0),
    ):
        hashes = (
            (hashes ^ hashes >> np.uint32(15))
            + codes.take(letter_indices)
            + np.uint32(1)
        ) * _HASH_MULTIPLIER
        buckets.append((hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp))
    return buckets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's features by language. N-gram buckets come first, followed by word counts per script."""
    counts = defaultdict(lambda: np.zeros(_BUCKETS + NUM_SCRIPTS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
                words = ScriptWords(texts[chunk])
                for features in (
                    *_ngram_buckets(words),
                    _BUCKETS + words.scripts.astype(np.intp),
                ):
                    counts[language.as_py()] += np.bincount(
                        features, minlength=_BUCKETS + NUM_SCRIPTS
                    )
    for language, feature_counts in counts.items():
        feature_ids = np.flatnonzero(feature_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "count": feature_counts[feature_ids],
            }
        )
