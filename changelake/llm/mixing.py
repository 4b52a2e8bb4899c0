"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting (raking) scales the token counts to each margin in turn, producing one
factor per source, language and topic. A document's sampling probability is the product of its factors,
capped at 1, so documents are never oversampled.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from changelake.llm.execution import (
    apply_text_udf,
    unique_column_name,
    with_lookup_struct,
    expand_struct,
)
from changelake.llm.raking import MAX_FACTOR, Raking
from changelake.llm.words import Words
from changelake.scratch import materialize


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of a column.

    Values not listed in ``shares`` split the remainder in proportion to their token counts raised to
    ``exponent``: 1 preserves their proportions and 0 makes them uniform. Each distinct value, including
    null, is a separate stratum, regardless of cardinality.
    """

    column: str
    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError(
                f"The shares of {self.column} must not be negative or add up to more than 1"
            )


# Temperature sampling: downweight the largest sources, languages and topics in favour of the smaller ones.
TEMPERED_MARGINS = (
    Margin("source", exponent=0.5),
    Margin("lang", exponent=0.8),
    Margin("topic", exponent=0.8),
)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling factors, stored as one DataFrame of ``stratum`` and ``factor`` per margin column."""

    factors: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        margins: Sequence[Margin] = TEMPERED_MARGINS,
        token_share: float = 0.5,
        raking: Raking = Raking(),
    ) -> Mixture:
        """Fit sampling factors by raking ``n_tokens`` to the margins, targeting ``token_share`` of all tokens.

        A stratum with fewer tokens than its target is kept in full, and the shortfall is redistributed to
        the others. If margins conflict, later ones are matched more closely. A null ``n_tokens`` counts as
        zero, and an empty DataFrame produces no strata.
        """
        aliases = [f"margin_{i}" for i in range(len(margins))]
        strata = [
            _stratum(margin.column).alias(alias)
            for alias, margin in zip(aliases, margins)
        ]
        cells = materialize(
            docs.groupBy(strata).agg(
                F.sum(greatest("n_tokens", lit(0))).alias("n_tokens")
            )
        )
        targets = {
            alias: _compute_token_targets(cells, alias, margin, token_share)
            for alias, margin in zip(aliases, margins)
        }
        return cls(
            {
                margin.column: factors
                for margin, factors in zip(
                    margins, raking.factors(cells, targets), strict=True
                )
            }
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add the sampling ``probability`` and a ``kept`` flag to ``docs``.

        Sampling uses a seeded hash of the id and text, so task retries and duplicate rows get the same
        result. Documents without tokens are sampled like any others in their strata. Strata not seen
        during fitting have probability 0.
        """
        lookup_columns = []
        for column, factors in self.factors.items():
            lookup_columns.append(unique_column_name(docs, "_stratum"))
            docs = with_lookup_struct(
                docs,
                lookup_columns[-1],
                factors,
                _stratum(column),
                spread_by=col("doc_id"),
            )
        probability = least(
            prod(zeroifnull(col(name).factor) for name in lookup_columns), lit(1.0)
        )
        uniform_draw = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 11
        ) / float(1 << 53)
        return docs.withColumns(
            {"probability": probability, "kept": uniform_draw < probability}
        ).drop(*lookup_columns)


def with_tokens_and_topic(docs: DataFrame, topic_bits: int = 3) -> DataFrame:
    """Add proxy ``n_tokens`` and ``topic`` columns for a corpus that has no token counts or topic labels.

    ``n_tokens`` is the word count. ``topic`` is a SimHash (random hyperplane hash) of the text's bag of
    long words, so texts with similar vocabulary tend to share a topic.
    """
    return expand_struct(
        docs,
        apply_text_udf(
            docs.sparkSession,
            partial(_compute_tokens_and_topic, topic_bits),
            "n_tokens long, topic long",
        ),
    )


def _compute_tokens_and_topic(topic_bits: int, texts: pa.Array) -> dict:
    words = Words.of(texts)
    is_long = words.ends - words.starts > 5
    hashes = words.hashes(fold_case=True) * is_long
    long_word_counts = words.count_words(is_long)
    simhash_bits = (
        (2 * words.count_words(hashes & np.uint64(1 << bit) > 0) > long_word_counts)
        << bit
        for bit in range(topic_bits)
    )
    return {
        "n_tokens": words.counts,
        "topic": sum(simhash_bits, np.zeros(len(texts), np.int64)),
    }


def _stratum(column: str) -> Column:
    """Encode the column's value as a non-null join key."""
    return coalesce(concat(lit("="), col(column).cast("string")), lit(""))


def _compute_token_targets(
    cells: DataFrame, margin_col: str, margin: Margin, token_share: float
) -> DataFrame:
    """Return the ``target`` token count and initial ``factor`` for each ``stratum`` in ``margin_col``."""
    strata = cells.groupBy(col(margin_col).alias("stratum")).agg(
        F.sum("n_tokens").cast("double").alias("available")
    )
    shares_json = json.dumps(
        {f"={value}": share for value, share in margin.shares.items()}
    )
    explicit_share = from_json(lit(shares_json), "map<string, double>")[col("stratum")]
    available = col("available")
    weight = when(
        explicit_share.isNull() & (available > 0), available**margin.exponent
    ).otherwise(0.0)
    total_tokens, total_weight = strata.agg(F.sum(available), F.sum(weight)).first()
    share = coalesce(
        explicit_share,
        weight * (max(1 - sum(margin.shares.values()), 0) / (total_weight or 1)),
    )

    target = least(
        share * _tokens_per_share(strata, share, token_share * (total_tokens or 0)),
        available,
    )
    # Start fully sampled strata at the maximum factor, since raking would need many iterations to saturate all their cells.
    factor = when((target == available) & (available > 0), MAX_FACTOR).otherwise(1.0)
    return strata.select("stratum", target.alias("target"), factor.alias("factor"))


def _tokens_per_share(strata: DataFrame, share: Column, token_budget: float) -> float:
    """Find the scale at which the shares exhaust the budget, capping each stratum at its ``available`` tokens."""
    scale = token_budget
    while True:
        is_capped = scale * share >= col("available")
        aggregates = F.sum(when(is_capped, col("available"))), F.sum(
            when(~is_capped, share)
        )
        capped_tokens, uncapped_share = strata.agg(*aggregates).first()
        next_scale = (
            (token_budget - (capped_tokens or 0)) / uncapped_share
            if uncapped_share
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return scale
        scale = next_scale
