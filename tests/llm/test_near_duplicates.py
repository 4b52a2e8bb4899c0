from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from changelake.llm import near_duplicates
from changelake.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from changelake.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    documents,
    make_document_rows,
    make_edge_case_rows,
    sample_words,
)
from tests.support import spark_settings


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        b" ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_near_duplicates(rows: list[tuple]) -> Counter:
    doc_shingles = [(row[0], shingle_set(row[1])) for row in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [doc for doc in doc_shingles if doc[0] is not None and doc[1]], 2
    ):
        if 0.7 < len(left_set) / len(right_set) < 1.4 and 175 * len(
            left_set & right_set
        ) >= 75 * (len(left_set) + len(right_set)):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return Counter(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in doc_shingles
    )


def edited(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_corpus_groups_match_brute_force(spark, corpus_dir, corpus):
    assert Counter(
        map(tuple, near_duplicate_groups(spark, corpus_dir).collect())
    ) == brute_force_near_duplicates(corpus)


def test_large_connected_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_EDGES_PER_TASK", 500)
    rng = random.Random(1)
    variants = [sample_words(rng, 150)]
    for _ in range(400):
        variants.append(edited(rng, rng.choice(variants[:40]), rng.randint(1, 7)))
    rng.shuffle(variants)
    rows = (
        make_document_rows(
            [*map(" ".join, variants), *["The same text again and again"] * 200]
        )
        + make_edge_case_rows()
    )

    with spark_settings(spark, NO_BROADCAST_SETTINGS):
        results = find_near_duplicates(
            documents(spark, rows, "node root bucket kept"), MinHash(block_size=8)
        ).collect()

    assert Counter(map(tuple, results)) == brute_force_near_duplicates(rows)


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    template = " ".join(sample_words(random.Random(2), 80))
    texts = [
        template + "".join(f" page{page}word{i}" for i in range(16))
        for page in range(3000)
    ]
    original_tiles = near_duplicates._tiles
    tiled_row_counts = []

    def spy_on_tiles(*args):
        tiled = original_tiles(*args)
        tiled_row_counts.append(tiled.count())
        return tiled

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    results = find_near_duplicates(
        documents(spark, make_document_rows([*texts, texts[7] + " more"])),
        MinHash(block_size=32),
    )

    assert [
        (row.doc_id, row.component_id) for row in results.where("not kept").collect()
    ] == [(3000, 7)]
    # Each text hashes to about 15 buckets of 40 blocks each.
    assert tiled_row_counts[0] < 100 * len(texts)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d e f g h", "A B\tc d  e f g", "i j k l m n o", "i j k l m n"]
    texts += ["école", "École", "x y", "X\ny", "", ""]

    results = (
        find_near_duplicates(documents(spark, make_document_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.component_id for row in results] == [0, 0, 2, 3, 4, 5, 6, 6, 8, 9]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_document_rows(["twice", "Twice", "once", None, None]) + [
        (0, "twice", "en", "web"),
        (None, "once", "en", "web"),
    ]
    docs = documents(spark, rows, "kept _doc_id count")

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [0, 2, 3, 4, None]
    )


@pytest.mark.parametrize("length", [12, 60, 1000])
def test_minhash_signatures_estimate_jaccard_similarity(length):
    rng, minhash = random.Random(length), MinHash()
    originals = [sample_words(rng, length) for _ in range(200)]
    texts = [
        " ".join(words)
        for original in originals
        for words in (original, edited(rng, original, 1 + length // 30))
    ]
    shingle_sets = list(map(shingle_set, texts))

    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts, pa.binary())))

    similarity = np.mean(
        [
            len(a & b) / len(a | b)
            for a, b in zip(shingle_sets[0::2], shingle_sets[1::2])
        ]
    )
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        similarity, abs=0.015
    )


def test_bitmap_filter_prunes_dissimilar_pairs_without_false_negatives():
    rng, minhash = random.Random(2), MinHash()
    original = sample_words(rng, 310)
    texts = [
        " ".join(edited(rng, original, rng.randint(0, 8))[: rng.randint(200, 310)])
        for _ in range(100)
    ]
    members = pa.table(minhash.full_sets(pa.array(texts, pa.binary()))).to_pylist()
    shingle_sets = list(map(shingle_set, texts))

    is_candidate = minhash.may_be_linked(members, np.arange(len(texts)))

    similarity = np.array(
        [[len(a & b) / len(a | b) for a in shingle_sets] for b in shingle_sets]
    )
    assert (
        is_candidate[similarity >= 0.75].all()
        and not is_candidate[similarity < 0.68].any()
    )
