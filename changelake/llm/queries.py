"""Report queries that run each corpus operator on a dataset directory with production parameters.

A dataset has the Parquet tables ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url)
and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from changelake.functions.evaluation import with_pushdown_barrier
from changelake.llm.decontamination import measure_contamination
from changelake.llm.language import LanguageModel
from changelake.llm.mixing import Mixture, with_tokens_and_topic
from changelake.llm.near_duplicates import find_near_duplicates
from changelake.llm.outliers import flag_outliers
from changelake.llm.pii import PiiDetector
from changelake.llm.pii_candidates import PII_KINDS
from changelake.llm.pii_examples import generate_synthetic_examples
from changelake.llm.quality import QualityClassifier
from changelake.llm.sharding import shard_documents
from changelake.llm.token_files import read_tokens, resolve_tokenizer_path, write_tokens
from changelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    SPAM_WORDS,
    Rule,
    has_word,
    classify_urls,
    match_rule,
)
from changelake.scratch import new_scratch_path
from changelake.sources.datasets import read_table

NUM_SHARDS = 40
TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. URL templates are learned from block rules and spam words."""
    url = col("url")
    is_bad = match_rule(url, URL_RULES).verdict.eqNullSafe(BLOCK) | has_word(
        url, SPAM_WORDS
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), is_bad, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-sample half the tokens and return each document's sampling probability and ``kept`` flag."""
    docs = with_tokens_and_topic(_read_documents(spark, data_dir))
    return (
        Mixture.fit(docs)
        .sample(docs)
        .select("doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and ``kept`` flag from a classifier trained on the corpus's weak labels."""
    docs = _read_documents(spark, data_dir)
    return (
        QualityClassifier.fit(docs)
        .classify(docs)
        .select("doc_id", "quality_score", "kept")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    contamination = measure_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    summary_cols = [
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
    ]
    return contamination.select(
        "doc_id", "n_words", "n_hit", *summary_cols, "contaminated"
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical of its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return flag_outliers(_read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, length and checksum."""
    corpus_path = new_scratch_path(spark, "tokens")
    write_tokens(
        _read_documents(spark, data_dir), corpus_path, resolve_tokenizer_path(TOKENIZER)
    )
    return read_tokens(spark, corpus_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in size-balanced shards, with a checksum of its text after the shuffle."""
    return shard_documents(_read_documents(spark, data_dir), NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "crc32(cast(coalesce(text, '') as binary)) as text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = LanguageModel.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans in each document, with counts and a digest of those marked ``is_certain``."""
    detections = PiiDetector.fit(generate_synthetic_examples(spark)).detect(
        _read_documents(spark, data_dir)
    )
    certain_spans = F.filter("spans", lambda span: span.is_certain)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id", with_pushdown_barrier(col("spans")).alias("spans")
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then position."""

    def to_sortable_struct(span: Column) -> Column:
        rank = array_position(lit(list(PII_KINDS)), span.kind)
        text = concat_ws(":", span.kind, span.start, span.end)
        return struct(
            rank.alias("rank"),
            span.start.alias("start"),
            span.end.alias("end"),
            text.alias("text"),
        )

    return array_join(sort_array(transform(spans, to_sortable_struct))["text"], ",")
