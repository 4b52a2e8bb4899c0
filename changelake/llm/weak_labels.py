"""Weak supervision for text quality: labelling functions, and a model that learns their accuracies from agreement."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from enum import IntFlag
from functools import cached_property

import numpy as np
import pyarrow as pa

from changelake.llm.logistic import logit, sigmoid
from changelake.llm.words import Words, byte_class

# Added to the word count when computing ratios, so that one unusual word in a short text has little effect.
_SMOOTHING_WORDS = 5


class Shape(IntFlag):
    """Word shape flags: the character classes in a word, and whether it repeats the previous word."""

    LOWER = 1
    UPPER = 2
    INNER_UPPER = 4
    DIGIT = 8
    SYMBOL = 16
    EXCLAMATION = 32
    STOP = 64
    BEYOND_ASCII = 128
    ECHO = 256


_SHAPE_BYTES = {
    Shape.LOWER: string.ascii_lowercase.encode(),
    Shape.UPPER | Shape.INNER_UPPER: string.ascii_uppercase.encode(),
    Shape.DIGIT: string.digits.encode(),
    Shape.SYMBOL: b"#*$%&|<>{}~^\\",
    Shape.EXCLAMATION: b"!",
    Shape.STOP: b".?",
    Shape.BEYOND_ASCII: bytes(range(0x80, 0x100)),
}
_PUNCTUATION = byte_class(string.punctuation.encode())
_BYTE_SHAPES = sum(
    int(shape) * byte_class(members) for shape, members in _SHAPE_BYTES.items()
).astype(np.uint8)


class Signals:
    """Per-word hashes and :class:`Shape` flags, and per-text quality metrics, for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words.of(texts)
        self.hashes = words.hashes(fold_case=True)
        self.padded_counts = words.counts + _SMOOTHING_WORDS
        byte_shapes = _BYTE_SHAPES.take(words.data)
        byte_shapes[words.starts] &= 0xFF ^ int(Shape.INNER_UPPER)
        repeats_previous = self.hashes == self.previous(self.hashes)
        self.shapes = (
            np.bitwise_or.reduceat(byte_shapes, words.starts)
            + np.uint16(Shape.ECHO) * repeats_previous
        )

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value for each word, or 0 at the start of a text."""
        shifted = np.roll(values, 1)
        shifted[self.words.offsets[:-1][self.words.counts > 0]] = 0
        return shifted

    def share(self, shape: Shape) -> np.ndarray:
        """Return the fraction of each text's words that have any of the flags in ``shape``."""
        return self.words.count_words(self.shapes & int(shape) > 0) / self.padded_counts

    @cached_property
    def odd_share(self) -> np.ndarray:
        """The fraction of words whose shape is unusual in prose."""
        return self.share(
            Shape.INNER_UPPER
            | Shape.DIGIT
            | Shape.SYMBOL
            | Shape.EXCLAMATION
            | Shape.ECHO
        )

    @cached_property
    def repeated_share(self) -> np.ndarray:
        """The fraction of words covered by trigrams that occur more than once in the text."""
        return (
            self.words.count_words(self.words.repeated(self.hashes, 3))
            / self.padded_counts
        )

    @cached_property
    def single_words(self) -> np.ndarray:
        """The number of words that occur exactly once in the text."""
        return self.words.count_words(~self.words.repeated(self.hashes, 1))


# A labelling function votes on each text: 1 for good, -1 for bad or 0 to abstain.
Labeller = Callable[[Signals], np.ndarray]


def _encode_votes(bad: np.ndarray, good: np.ndarray | bool = False) -> np.ndarray:
    return np.where(bad, -1, good)


def strewn_with_symbols(text: Signals) -> np.ndarray:
    return _encode_votes(bad=text.share(Shape.SYMBOL) > 0.15)


def in_capitals(text: Signals) -> np.ndarray:
    return _encode_votes(bad=text.share(Shape.INNER_UPPER) > 0.25)


def exclaiming(text: Signals) -> np.ndarray:
    return _encode_votes(bad=text.share(Shape.EXCLAMATION) > 0.2)


def stuttering(text: Signals) -> np.ndarray:
    return _encode_votes(bad=text.share(Shape.ECHO) > 0.2)


def repeating_phrases(text: Signals) -> np.ndarray:
    return _encode_votes(bad=text.repeated_share > 0.6)


def heavy_with_marks(text: Signals) -> np.ndarray:
    return _encode_votes(
        bad=text.words.count_bytes(_PUNCTUATION) / text.padded_counts > 1
    )


def broken_by_separators(text: Signals) -> np.ndarray:
    is_separator = (
        text.shapes & int(Shape.LOWER | Shape.UPPER | Shape.DIGIT | Shape.BEYOND_ASCII)
        == 0
    )
    return _encode_votes(
        bad=text.words.count_words(is_separator) / text.padded_counts > 0.2
    )


def plain_words(text: Signals) -> np.ndarray:
    return _encode_votes(bad=text.odd_share > 0.3, good=text.odd_share < 0.1)


def running_sentences(text: Signals) -> np.ndarray:
    sentence_end_ratio = text.share(Shape.STOP)
    is_prose = (
        (sentence_end_ratio > 0.02)
        & (sentence_end_ratio < 0.25)
        & (text.odd_share < 0.2)
    )
    return _encode_votes(
        bad=(sentence_end_ratio == 0) & (text.words.counts > 80), good=is_prose
    )


def varied_vocabulary(text: Signals) -> np.ndarray:
    """Vote on lexical diversity. In prose, the number of words used once far exceeds the square root of the length."""
    diversity = text.single_words / np.sqrt(text.padded_counts)
    return _encode_votes(
        bad=(diversity < 1) & (text.words.counts > 10),
        good=(diversity > 3) & (text.odd_share < 0.2),
    )


LABELLERS: tuple[Labeller, ...] = (
    strewn_with_symbols,
    in_capitals,
    exclaiming,
    stuttering,
    repeating_phrases,
    heavy_with_marks,
    broken_by_separators,
    plain_words,
    running_sentences,
    varied_vocabulary,
)

# Prior on each labelling function's accuracy, as pseudo-counts: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20


@dataclass(frozen=True)
class LabelModel:
    """Generative label model with the class prior ``good_share`` and one accuracy per labelling function."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> LabelModel:
        """Fit by expectation-maximisation, given the distinct rows of ``votes`` and the number of texts per row.

        Accuracies are floored at 0.5; otherwise an outvoted labelling function would have its votes inverted.
        """
        model = cls(0.5, np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
        for _ in range(max_iterations):
            p_good = model.posterior(votes)
            correct_votes = (counts * p_good) @ (votes > 0) + (
                counts * (1 - p_good)
            ) @ (votes < 0)
            accuracies = np.maximum(
                (correct_votes + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
                0.5,
            )
            previous_model = model
            model = cls((counts @ p_good + 1) / (counts.sum() + 2), accuracies)
            if np.abs(accuracies - previous_model.accuracies).max() < 1e-7:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of ``votes``."""
        return sigmoid(logit(self.good_share) + votes @ logit(self.accuracies))
