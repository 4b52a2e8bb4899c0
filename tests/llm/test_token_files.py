from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changelake.llm import tokenizing, varbyte
from changelake.llm.queries import TOKENIZER, token_checksums
from changelake.llm.token_files import (
    read_token_file,
    read_tokens,
    resolve_tokenizer_path,
    write_tokens,
)
from tests.llm.corpora import documents, make_document_rows, make_edge_case_rows

FRAGMENTS = [
    *" \n\t\r.,'!<\u00a0\u0085\u2003\u3000\x1c\x00aZé日1",
    "  ",
    "'s",
    " the",
    "...",
]
FRAGMENTS += ["<|endoftext|>", "\U0001f600"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> tokenizing.Encoder:
    return tokenizing.Encoder(
        Path(resolve_tokenizer_path(TOKENIZER)).read_text("utf-8")
    )


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_all(encoder: tokenizing.Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.binary()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encode_all(encoder, texts) == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(
    tokenizer, encoder, corpus, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 50)

    for _, text, *_ in corpus[:10]:
        assert encode_all(encoder, [text]) == [encode_text(tokenizer, text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = ["Hello,  World.\nAgain", ""]

    actual = encode_all(tokenizing.Encoder(Path(path).read_text("utf-8")), texts)

    assert actual == [encode_text(Tokenizer.from_file(path), text) for text in texts]


def test_varbyte_encodes_each_value_as_low_bytes_and_two_control_bits():
    control, data = varbyte.encode(np.array([0xFF, 0x100, 0x10000, 0x01020304]))

    assert (control.tolist(), data.tobytes().hex(" ")) == (
        [0b11_10_01_00],
        "ff 00 01 00 00 01 04 03 02 01",
    )


@settings(database=None)
@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_varbyte_round_trip(groups):
    numbers = np.array(groups, np.uint32).ravel()

    assert varbyte.decode(*varbyte.encode(numbers)).tolist() == numbers.tolist()


def test_stored_corpus_tokens_match_reference_tokenizer(
    spark, corpus_dir, corpus, tokenizer
):
    encoded = [
        np.array([*encode_text(tokenizer, text), 0], "<u4")
        for _, text, *_ in sorted(corpus)
    ]
    starts = accumulate(map(len, encoded), initial=0)

    assert sorted(map(tuple, token_checksums(spark, corpus_dir).collect())) == [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(sorted(corpus), starts, encoded)
    ]


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, tmp_path, tokenizer, corpus
):
    rows = make_edge_case_rows() + corpus[:200]
    path = tmp_path / "my tokens"
    docs = documents(spark, rows, "ids part data")

    manifest = write_tokens(
        docs, str(path), resolve_tokenizer_path(TOKENIZER), 70_000, 50_000
    )
    (path / "left-by-a-failed-task.tokens").write_bytes(b"half")
    stored = read_tokens(spark, str(path)).orderBy("start").collect()

    assert manifest.count() > 3
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ) == Counter(
        (doc_id, *encode_text(tokenizer, text), 70_000) for doc_id, text, *_ in rows
    )


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    docs = documents(spark, [(1, "the same", "en", "web")] * 3000)

    manifest = write_tokens(
        docs, str(tmp_path), resolve_tokenizer_path(TOKENIZER), tokens_per_task=1000
    )

    assert max(row.n_tokens for row in manifest.collect()) <= 1100


def test_frequent_tokens_use_one_byte_and_overwrite_or_truncation_raises(
    spark, tmp_path
):
    docs = documents(spark, make_document_rows([" government" * 3999]))
    write_tokens(docs, str(tmp_path), resolve_tokenizer_path(TOKENIZER))
    [file] = tmp_path.glob("*.tokens")

    assert 5000 < file.stat().st_size < 5100
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path), resolve_tokenizer_path(TOKENIZER))
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(ValueError, match="bytes instead of"):
        list(read_token_file(tmp_path.as_uri(), file.name))
