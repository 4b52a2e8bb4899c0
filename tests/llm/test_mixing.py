from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from changelake.llm.mixing import Margin, Mixture, with_tokens_and_topic
from changelake.llm.queries import mixture_sample
from changelake.llm.raking import Raking
from tests.llm.corpora import NO_BROADCAST_SETTINGS, documents, make_edge_case_rows
from tests.support import largest_task_share, spark_settings


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Documents skewed toward one source, with length and language correlated with source."""
    return spark.range(60_000).selectExpr(
        "id as doc_id",
        "'' as text",
        "case when id % 10 < 6 then 'web' when id % 10 < 9 then 'books' else 'code' end as source",
        "if(pmod(hash(id), 10) < 8 - id % 10 / 2, 'en', 'de') as lang",
        "pmod(hash(id, 1), 3) as topic",
        "200 - 10 * (id % 10) as n_tokens",
    )


@pytest.fixture
def long_tailed(spark) -> DataFrame:
    """Documents split evenly between one hot source and a long tail of over 1,000 others."""
    return spark.range(6000).selectExpr(
        "id as doc_id",
        "'' as text",
        "case when id % 2 = 0 then 'web' when id = 1 then '' when id > 3 then string(id % 2400) end as source",
        "if(pmod(hash(id), 10) < 7, 'en', 'de') as lang",
        "10 + id % 97 as n_tokens",
    )


def shares(sampled: DataFrame, column: str, weight_expr: str) -> dict:
    token_counts = dict(
        sampled.groupBy(column)
        .agg(expr(f"sum(n_tokens * double({weight_expr}))"))
        .collect()
    )
    return {
        value: count / sum(token_counts.values())
        for value, count in token_counts.items()
    }


def expected_token_fraction(sampled: DataFrame) -> float:
    return sampled.selectExpr("sum(n_tokens * probability) / sum(n_tokens)").first()[0]


def test_sample_matches_all_three_target_margins(skewed):
    targets = {
        "source": {"web": 0.45, "books": 0.45, "code": 0.1},
        "lang": {"en": 0.5, "de": 0.5},
        "topic": {0: 0.5, 1: 0.3, 2: 0.2},
    }
    margins = [
        Margin(column, {str(value): share for value, share in target.items()})
        for column, target in targets.items()
    ]

    sampled = Mixture.fit(skewed, margins, token_share=0.4).sample(skewed)

    assert expected_token_fraction(sampled) == pytest.approx(0.4)
    assert sampled.agg(F.max("probability")).first()[0] == 1
    for column, target in targets.items():
        assert shares(sampled, column, "probability") == pytest.approx(target, abs=1e-4)
        assert shares(sampled, column, "kept") == pytest.approx(target, abs=0.01)


def test_undersized_source_is_fully_sampled_and_shortfall_is_redistributed(skewed):
    sampled = Mixture.fit(
        skewed, [Margin("source", {"code": 0.9, "absent": 0.05})]
    ).sample(skewed)

    probabilities = dict(sampled.select("source", "probability").distinct().collect())
    assert probabilities["code"] == 1
    # The code source accounts for 110 of every 1,550 tokens.
    assert [probabilities["web"], probabilities["books"]] == pytest.approx(
        [(775 - 110) / 1440] * 2, rel=1e-12
    )
    assert expected_token_fraction(sampled) == pytest.approx(0.5)


def test_high_cardinality_margin_has_target_per_source_including_null(long_tailed):
    sampled = Mixture.fit(
        long_tailed, [Margin("source", exponent=0)], token_share=0.01
    ).sample(long_tailed)

    source_shares = shares(sampled, "source", "probability")
    assert {None, "", "web"} < source_shares.keys() and len(source_shares) > 1000
    assert source_shares == pytest.approx(
        dict.fromkeys(source_shares, 1 / len(source_shares))
    )


def test_distributed_raking_matches_in_memory_and_avoids_skew(spark, long_tailed):
    def fit_and_sample() -> DataFrame:
        margins = [
            Margin("lang", {"en": 0.5, "de": 0.5}),
            Margin("source", exponent=0.5),
        ]
        return Mixture.fit(long_tailed, margins, 0.3, Raking(max_sweeps=2)).sample(
            long_tailed
        )

    in_memory = dict(fit_and_sample().select("doc_id", "probability").collect())
    with spark_settings(spark, NO_BROADCAST_SETTINGS):
        distributed = fit_and_sample()

        assert dict(
            distributed.select("doc_id", "probability").collect()
        ) == pytest.approx(in_memory, rel=1e-9)
        assert largest_task_share(distributed) < 0.3
    assert min(in_memory.values()) < max(in_memory.values()) == 1


def test_source_unseen_during_fit_is_not_sampled(skewed):
    sampled = Mixture.fit(
        skewed.where("source != 'code'"), [Margin("source")], token_share=1
    ).sample(skewed)

    assert dict(sampled.select("source", "kept").distinct().collect()) == {
        "web": True,
        "books": True,
        "code": False,
    }


def test_samples_half_the_tokens_and_upweights_low_resource_languages(
    spark, corpus_dir
):
    sampled = mixture_sample(spark, corpus_dir)

    assert expected_token_fraction(sampled) == pytest.approx(0.5, abs=1e-3)
    assert (
        shares(sampled, "lang", "probability")["es"]
        > shares(sampled, "lang", "1")["es"]
    )


def test_edge_case_rows_get_valid_probabilities_and_duplicates_sample_identically(
    spark,
):
    docs = with_tokens_and_topic(
        documents(spark, make_edge_case_rows(), "topic n_tokens probability kept")
    )

    sampled = Mixture.fit(docs).sample(docs).collect()

    assert [row[:4] for row in sampled] == make_edge_case_rows()
    assert all(0 <= row.probability <= 1 and row.kept is not None for row in sampled)
    assert sampled[1] == sampled[2]


def test_rejects_shares_summing_to_more_than_one():
    with pytest.raises(ValueError, match="more than 1"):
        Margin("source", {"web": 0.7, "books": 0.7})
