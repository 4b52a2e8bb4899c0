from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    """Path to a dataset with 1,000 documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[tuple]:
    """The corpus documents as ``(doc_id, text, lang, source)`` tuples."""
    table = pq.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text", "lang", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def is_good(corpus_dir: str) -> dict[int, bool]:
    """Ground-truth quality labels for a subset of the corpus, never exposed to the operators."""
    return {
        row["doc_id"]: row["quality"] == 1
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
