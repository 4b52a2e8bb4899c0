"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage filters the output of the previous stage and leaves its columns unchanged. The final stage
adds each document's ``size``, ``shard`` and ``slot``. Empty input produces empty output.

    python corpus_pipeline.py DATASET OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from changelake.llm.decontamination import drop_contaminated
from changelake.llm.mixing import Mixture, with_tokens_and_topic
from changelake.llm.near_duplicates import drop_near_duplicates
from changelake.llm.quality import QualityClassifier
from changelake.llm.queries import NUM_SHARDS
from changelake.llm.sharding import shard_documents, write_shards
from changelake.scratch import materialize, scratch_scope
from changelake.session import build_session
from changelake.sources.datasets import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop the rows it rejects, including null and blank texts."""
    return QualityClassifier.fit(docs).drop_rejected(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group. Rows with no words or a null ID are not grouped."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a passage from the dataset's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens with temperature-scaled shares by source, language and topic. Null is its own stratum."""
    profiled = with_tokens_and_topic(
        docs.select("doc_id", "text", "source", "lang", struct("*").alias("document"))
    )
    return Mixture.fit(profiled).sample(profiled).where("kept").select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all rows, including duplicates and rows with nulls, to shards balanced by byte size."""
    return shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        write_shards(run(spark, args.dataset), args.output)


if __name__ == "__main__":
    main()
