"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from changelake.frames import create_small_dataframe
from changelake.llm.execution import BROADCAST_BYTES_KEY
from changelake.settings import ROWS_PER_TASK

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Force small tables to use the query plans meant for large ones.
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK: "20",
}

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi".split()
_VOCABULARY = [
    *_SYLLABLES,
    *(a + b + c for c in ("", *_SYLLABLES) for a in _SYLLABLES for b in _SYLLABLES),
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 5) for rank in range(len(_VOCABULARY))))


def sample_words(chance: random.Random, count: int) -> list[str]:
    return chance.choices(_VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=count)


def prose(chance: random.Random, count: int) -> str:
    """Generate sentences totaling about ``count`` words, with occasional line breaks."""
    sentences = []
    while count > 0:
        words = sample_words(chance, chance.randint(4, 18))
        sentences.append(
            " ".join(words).capitalize() + chance.choice([". ", ". ", ".\n"])
        )
        count -= len(words)
    return "".join(sentences).strip()


def junk(chance: random.Random, count: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(chance, count).split()
    return chance.choice(
        [
            " ".join(word + 3 * chance.choice("#*$%&") for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " | ".join(words),
            " ".join(word for word in words[:4] for _ in range(count // 4)),
        ]
    )


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, blank and very long texts, duplicate rows and duplicate IDs."""
    rng = random.Random(0)
    duplicate_row = (9001, prose(rng, 40), "en", "web")
    return [
        (9000, None, "en", "web"),
        duplicate_row,
        duplicate_row,
        (9002, "", None, None),
        (9003, " \t\r\n\v\f", "en", None),
        (9004, prose(rng, 30), None, "web"),
        (9004, prose(rng, 30), "en", "web"),
        (None, prose(rng, 30), "en", "web"),
        (None, None, None, None),
        (9005, prose(rng, 250_000), "en", "web"),
        (9006, "x" * 200_000, "en", "web"),
        (-(1 << 63), "É é\u00a0İ \U0001f600 \x00 日本語\u2003end", "en", "web"),
        ((1 << 63) - 1, "one", "en", "web"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], conflicting_columns: str = ""
) -> DataFrame:
    """Create a documents DataFrame, adding a non-comparable map column for each name in ``conflicting_columns``."""
    map_column = create_map(lit("extra"), lit(1))
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns.split(), map_column)
    )
