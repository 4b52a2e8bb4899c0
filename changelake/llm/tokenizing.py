"""Tokenizes texts with the ``tokenizers`` library, caching token ids so each distinct word is encoded once."""

from __future__ import annotations

import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from changelake.llm.words import (
    binary_array,
    byte_class,
    binary_buffers,
    list_array,
    counts_to_offsets,
)

_REMEMBERED_PIECES = 2_000_000
_PIECES_PER_CALL = 1000

_ASCII_LETTERS = byte_class(string.ascii_letters.encode())
_VISIBLE = byte_class(bytes(range(0x21, 0x7F)))
# No UTF-8 whitespace character starts with one of these bytes.
_WORD_STARTS = _ASCII_LETTERS | byte_class(
    bytes([*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


class Encoder:
    """Produces the same token ids as tokenizing each full text, without adding special tokens.

    A byte-level BPE tokenizer splits text with a regex and encodes each part independently. Texts can
    therefore be split into pieces at guaranteed regex boundaries, and the ids cached per piece. Other
    tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        # A byte-level token has one character per byte, so its string length is its byte length.
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._by_pieces = self._splits_by_pattern() and vocabulary.keys() >= set(
            pre_tokenizers.ByteLevel.alphabet()
        )
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _splits_by_pattern(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(
                token.content.isascii() and token.content.startswith("<")
                for token in added_tokens
            )
            and all(set(token.content).isdisjoint(" \n.,") for token in added_tokens)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids with per-text offsets."""
        if not self._by_pieces:
            ids = [self._encode(text.decode()) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_offsets(
                np.fromiter(map(len, ids), np.int64)
            )
        data, text_offsets = binary_buffers(texts)
        split_offsets = _find_safe_splits(data, text_offsets)
        pieces = binary_array(data, split_offsets).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(split_offsets, text_offsets)
        ].astype(np.int64)

    def _encode(self, text: str | list[str]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, encoding only the cache misses."""
        if len(self._pieces) > _REMEMBERED_PIECES:
            # Frequent pieces tend to be cached first, so evict the newer half.
            self._pieces, self._ids = (
                self._pieces[: _REMEMBERED_PIECES // 2],
                self._ids[: _REMEMBERED_PIECES // 2],
            )
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._learn(pieces.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, pieces: pa.Array) -> None:
        words = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            self._encode(words[start : start + _PIECES_PER_CALL])
            for start in range(0, len(words), _PIECES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(batches), np.uint32)
        offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), binary_buffers(pieces)[1]
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays([self._ids, list_array(ids, offsets)])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in each Python worker."""
    return Encoder(definition)


def _find_safe_splits(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the byte offsets where splitting does not change the tokenization."""
    is_split = np.zeros(len(data) + 1, bool)
    inner = data[1:-1]
    spaces = np.flatnonzero(inner == ord(" ")) + 1
    is_split[spaces] = _WORD_STARTS[data[spaces + 1]]
    punctuation = np.flatnonzero((inner == ord(".")) | (inner == ord(","))) + 1
    is_split[punctuation] = _ASCII_LETTERS[data[punctuation - 1]]
    newlines = np.flatnonzero(inner == ord("\n")) + 1
    single_newlines = newlines[
        _VISIBLE[data[newlines - 1]] & _WORD_STARTS[data[newlines + 1]]
    ]
    is_split[np.concatenate([single_newlines, single_newlines + 1, text_offsets])] = (
        True
    )
    return np.flatnonzero(is_split)
