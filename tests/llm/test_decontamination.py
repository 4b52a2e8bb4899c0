from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from changelake.frames import create_small_dataframe
from changelake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    measure_contamination,
)
from changelake.llm.execution import BROADCAST_BYTES_KEY
from changelake.llm.queries import benchmark_contamination
from tests.llm.corpora import (
    NO_BROADCAST_SETTINGS,
    documents,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import spark_settings

ITEM_SCHEMA = "item_id long, text string"

parametrize_join_plans = pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_BYTES_KEY: "1000"}, NO_BROADCAST_SETTINGS],
    ids=["broadcast", "sieved", "full sieve, salted"],
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text, *_ in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(item_ids)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_ids - {None})),
                bool(matched_positions),
            )
        )
    return results


def test_corpus_contamination_matches_brute_force(spark, corpus_dir, corpus):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, ids, contaminated in brute_force_contamination(
            corpus, items
        )
    ]

    assert sorted(
        map(tuple, benchmark_contamination(spark, corpus_dir).collect())
    ) == sorted(expected)
    assert any(row[-1] for row in expected)


@parametrize_join_plans
def test_edge_case_rows_and_short_items_match_brute_force(spark, settings):
    rng = random.Random(3)
    rows = (
        make_document_rows(
            " ".join(rng.choices(["a", "B,", "b"], k=rng.randint(1, 60)))
            for _ in range(80)
        )
        + make_edge_case_rows()
    )
    items = list(
        enumerate(" ".join(rng.choices("ab", k=rng.randint(9, 14))) for _ in range(12))
    )
    items += [(20, "ONE!"), (21, "é"), (22, "\U0001f600 日本語\u2003end")]
    items += [(23, "..."), (24, None), (None, "a a a a"), items[0]]
    docs = documents(spark, rows, "words window start row text_hash")

    with spark_settings(spark, settings):
        results = measure_contamination(
            docs, create_small_dataframe(spark, items, ITEM_SCHEMA)
        ).collect()

    actual = [(*row[:3], tuple(row.item_ids), row.contaminated) for row in results]
    assert Counter(actual) == Counter(brute_force_contamination(rows, items))


@parametrize_join_plans
def test_fuzzy_matching_allows_one_substituted_word(spark, settings):
    ngram = list("abcdefghij")
    texts = [
        " ".join(["pre", *ngram[:i], "other", *ngram[i + 1 :]]) for i in range(10)
    ] + ["a b c x e f g h x j"]
    benchmark = create_small_dataframe(spark, [(1, " ".join(ngram))], ITEM_SCHEMA)

    with spark_settings(spark, settings):
        results = measure_contamination(
            documents(spark, make_document_rows(texts)),
            benchmark,
            MatchConfig(max_substitutions=1),
        )

    assert [row.n_hit for row in results.orderBy("doc_id").collect()] == [10] * 10 + [0]


def test_drops_only_contaminated_rows(spark):
    rows = [
        (doc_id, text, "en", "web")
        for doc_id in (1, None)
        for text in ("the Secret answer", "clean", None)
    ]
    docs = documents(spark, rows, "_doc_id text_hash")

    clean_docs = drop_contaminated(
        docs, create_small_dataframe(spark, [(1, "secret answer")], ITEM_SCHEMA)
    )

    assert clean_docs.columns == docs.columns
    assert Counter(row.text for row in clean_docs.collect()) == {"clean": 2, None: 2}
