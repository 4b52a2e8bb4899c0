"""Vectorized word splitting and word and shingle hashing for batches of texts, using numpy."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


_WHITESPACE = byte_class(b" \t\n\v\f\r")
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ mixed >> np.uint64(31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at ``starts`` and have lengths ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment delimited by ``offsets``."""
    return np.diff(counts_to_offsets(values)[offsets])


def binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def append_newline(texts: pa.Array) -> pa.Array:
    """Append a newline to each text so that no word spans a text boundary."""
    return pc.binary_join_element_wise(
        texts, pa.scalar(b"", texts.type), pa.scalar(b"\n", texts.type)
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_offsets[t]`` and
    at word ``offsets[t]``.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_offsets = binary_buffers(append_newline(texts))
        boundaries = np.flatnonzero(np.diff(_WHITESPACE.take(data), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def count_bytes(self, lookup_table: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a :func:`byte_class` lookup table."""
        return np.diff(
            np.searchsorted(
                np.flatnonzero(lookup_table.take(self.data)), self.text_offsets
            )
        )

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each whole word. With ``fold_case``, ASCII letters are lowercased first."""
        data = np.concatenate(
            [
                _LOWER_CASE.take(self.data) if fold_case else self.data,
                np.zeros(8, np.uint8),
            ]
        )
        uint64_view = np.ndarray(len(self.data), "<u8", data, strides=(1,))
        lane_counts = (self.ends - self.starts + 7) >> 3
        lane_offsets = counts_to_offsets(lane_counts)
        byte_offsets = 8 * np.arange(lane_offsets[-1]) + np.repeat(
            self.starts - 8 * lane_offsets[:-1], lane_counts
        )
        remaining_bytes = np.repeat(self.ends, lane_counts) - byte_offsets
        lane_values = uint64_view[byte_offsets] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return np.add.reduceat(
            mix64(mix64(lane_values) + remaining_bytes.view(np.uint64)),
            lane_offsets[:-1],
        )

    def shingles(
        self, hashes: np.ndarray, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every ``width``-word shingle within a text.

        With ``keep_short``, a text with fewer than ``width`` words yields one shingle of all its words.
        """
        word_indices = np.arange(len(hashes))
        # Zeros after each text pad the short shingles.
        padded_indices = word_indices + (width - 1) * self.owners
        padded = np.zeros(len(hashes) + (width - 1) * (len(self.counts) + 1), np.uint64)
        padded[padded_indices] = hashes
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            rolling_hashes *= _GOLDEN_GAMMA
            rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        is_shingle_start = word_indices + width <= self.offsets[1:][self.owners]
        if keep_short:
            is_shingle_start[self.offsets[:-1][self.counts > 0]] = True
        return word_indices[is_shingle_start], mix64(
            rolling_hashes[padded_indices[is_shingle_start]]
        )

    def repeated(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any ``width``-word shingle that repeats within its text."""
        start_indices, shingles = self.shingles(hashes, width)
        keys = shingles + self.owners[start_indices].view(np.uint64)
        order = np.argsort(keys)
        duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
        start_indices = start_indices[
            order[np.concatenate([duplicates, duplicates + 1])]
        ]
        is_repeated = np.zeros(len(hashes), bool)
        for offset in range(width):
            is_repeated[start_indices + offset] = True
        return is_repeated
