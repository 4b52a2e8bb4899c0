from __future__ import annotations

import inspect
import random

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from changelake.frames import create_small_dataframe
from changelake.llm import queries
from changelake.scratch import materialize
from tests.llm.corpora import (
    documents,
    junk,
    make_document_rows,
    make_edge_case_rows,
    prose,
)

REPORTS = [
    report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__ and not name.startswith("_")
]


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, tmp_path):
    rng = random.Random(12)
    clean = [prose(rng, 150) for _ in range(200)]
    benchmark_text = prose(rng, 20)
    low_quality = [junk(rng, 100) for _ in range(40)]
    rows = (
        make_document_rows(
            [
                *clean,
                *low_quality,
                clean[0],
                clean[1] + " And more.",
                f"{prose(rng, 99)} {benchmark_text}",
            ]
        )
        + make_edge_case_rows()
    )
    create_small_dataframe(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    stage_dfs = [
        documents(
            spark, rows, "kept topic probability document quality_score component_id"
        )
    ]

    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))

    ids = [
        {row.doc_id for row in df.where(col("doc_id").between(0, 999)).collect()}
        for df in stage_dfs
    ]
    quality_drops, dedup_drops, leakage_drops, mixing_drops, sharding_drops = (
        before - after for before, after in zip(ids, ids[1:])
    )
    assert (quality_drops, dedup_drops, leakage_drops, sharding_drops) == (
        set(range(200, 240)),
        {240, 241},
        {242},
        set(),
    )
    assert 0 < len(mixing_drops) < 200
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert stage_dfs[-1].columns == [*stage_dfs[0].columns, "size", "shard", "slot"]


def test_cli_writes_each_retained_text_to_one_of_40_shards(
    spark, corpus_dir, is_good, tmp_path
):
    corpus_pipeline.main([corpus_dir, str(tmp_path / "shards")])

    output_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {row.shard for row in output_rows} == set(range(40))
    assert len({row.text for row in output_rows}) == len(output_rows)
    assert all(is_good.get(row.doc_id, True) for row in output_rows)


@pytest.fixture(scope="module")
def empty_dir(spark, corpus_dir, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "pages", "benchmark"):
        spark.read.parquet(f"{corpus_dir}/{name}.parquet").limit(0).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


@pytest.mark.parametrize(
    "report", [*REPORTS, corpus_pipeline.run], ids=lambda report: report.__name__
)
def test_empty_input_returns_empty_result(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
