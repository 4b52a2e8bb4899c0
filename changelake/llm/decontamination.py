"""Detect benchmark contamination with a prefix-filtered set join, using only built-in Spark functions.

Each benchmark item is split into sliding windows of words, and each window is a set of shingles. A
passage that contains a window must contain its rarest shingle, so only that prefix of the set is joined
with the document shingles. The position of a match determines the window's alignment. Candidates that
are longer than the document or extend beyond its bounds are dropped, and the rest are verified word
by word.

The search scans the documents twice, regardless of benchmark size, and never shuffles them. If the
prefix table is too large to broadcast, only a short excerpt around each likely match is shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc_nulls_first,
    bit_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    md5,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from changelake.frames import union_all
from changelake.llm.execution import (
    join_lookup,
    get_broadcast_threshold,
    broadcast_if_small,
    fits_broadcast,
    unique_column_name,
)
from changelake.operators.joins import salted_lookup_join
from changelake.scratch import materialize

# A word is a run of ASCII letters, digits and any non-ASCII characters. Separators are listed individually
# because Java's regex engine matches listed characters with one lookup but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"

_BYTES_PER_BLOOM_BLOCK = 32


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark windows of ``window_words`` words.

    Up to ``max_substitutions`` words may differ, capped so that at least one shingle stays intact.
    Without substitutions, ``shingle_words`` affects only performance.
    """

    window_words: int = 10
    shingle_words: int = 3
    max_substitutions: int = 0


def find_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return every occurrence of a benchmark window in ``docs``.

    The columns are ``doc_id``, ``text_hash``, ``window_id``, and the window's ``start`` and ``length``
    in words. Matching is case-insensitive for ASCII letters. An item shorter than a window is treated
    as a single window, and items with no words are skipped.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, config)
        .select("window_id", "window")
        .distinct()
    )
    length = size("window")
    windows = windows.withColumns(
        {"length": length, "width": least(length, lit(config.shingle_words))}
    )
    widths = windows.agg(collect_set("width")).first()[0] or [config.shingle_words]
    doc_shingles = _document_shingles(docs, widths, config)
    candidates = _find_candidates(
        doc_shingles,
        materialize(_select_prefix_shingles(windows, doc_shingles, config)),
        config,
    )

    start = col("place") - col("offset")
    in_bounds = (col("length") <= size("words")) & start.between(
        0, size("words") - col("length")
    )
    matches = candidates.where(
        when(in_bounds, _window_matches_at(start, config))
    ).withColumn("start", col("skipped") + start)
    return materialize(
        matches.select("doc_id", "text_hash", "window_id", "start", "length")
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each row of ``docs``.

    ``n_hit`` counts the words covered by any match. ``item_ids`` lists the distinct matched items;
    an item with a null id counts towards ``n_hit`` but is not listed. A null text has zero words. Each
    row is evaluated on its own text, even if its id is null or duplicated.
    """
    matches = find_occurrences(docs, benchmark, config)
    key_columns = ["doc_id", "text_hash"]
    matched_positions = matches.select(
        *key_columns,
        explode(expr("sequence(start, start + length - 1)")).alias("place"),
    )
    window_items = materialize(
        _build_benchmark_windows(benchmark, config)
        .select("window_id", "item_id")
        .distinct()
    )
    matched_items = join_lookup(
        matches.select(*key_columns, "window_id").distinct(), window_items, "window_id"
    ).drop("window_id")
    hits = (
        union_all([matched_positions, matched_items])
        .distinct()
        .groupBy(struct(*key_columns).alias("row"))
    )
    hits = hits.agg(
        count("place").alias("n_hit"),
        array_sort(collect_list("item_id")).alias("item_ids"),
    )

    n_words = zeroifnull(regexp_count(col("text").cast("string"), lit(_WORD))).cast(
        "long"
    )
    word_counts = docs.select(
        struct("doc_id", _text_hash()).alias("row"), n_words.alias("n_words")
    )
    return word_counts.join(hits, "row", "left").selectExpr(
        "row.doc_id",
        "n_words",
        "coalesce(n_hit, 0) as n_hit",
        "coalesce(item_ids, array()) as item_ids",
        "n_hit is not null as contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of ``docs`` whose text contains a benchmark window. Null and empty texts are kept."""
    doc_id = unique_column_name(docs, "_doc_id")
    text_hash = unique_column_name(docs, "_text_hash")
    matched_keys = (
        find_occurrences(docs, benchmark, config)
        .select("doc_id", "text_hash")
        .distinct()
    )
    matched_keys = broadcast_if_small(materialize(matched_keys.toDF(doc_id, text_hash)))
    return docs.join(
        matched_keys,
        col("doc_id").eqNullSafe(col(doc_id)) & (_text_hash() == col(text_hash)),
        "left_anti",
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _extract_words() -> Column:
    lowercase_text = translate(
        col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercase_text, lit(_WORD), 0).alias("words")


def _shingle_hash(
    words_col: str, start_col: str, width: Column, config: MatchConfig
) -> Column:
    """Hash ``width`` words starting at ``start_col``. A collision only costs an extra comparison."""
    offsets = range(config.shingle_words)
    return xxhash64(
        *[
            when(width > offset, get(words_col, col(start_col) + offset))
            for offset in offsets
        ]
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    items = benchmark.select("item_id", _extract_words()).where(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - config.window_words + 1, lit(1)))
    windows = items.withColumn("start", explode(starts))
    windows = windows.select(
        "item_id", F.slice("words", col("start"), config.window_words).alias("window")
    )
    return windows.withColumn("window_id", unhex(md5(array_join("window", " "))))


def _apply_bloom_filter(
    doc_shingles: DataFrame, benchmark_shingles: DataFrame
) -> DataFrame:
    """Filter ``doc_shingles`` with a blocked Bloom filter built from ``benchmark_shingles``.

    The broadcast threshold limits the number of blocks. The false positive rate rises as the filter fills.
    """
    num_blocks = (
        1 + get_broadcast_threshold(doc_shingles.sparkSession) // _BYTES_PER_BLOOM_BLOCK
    )
    block_index = pmod(shiftright("shingle", 18), lit(num_blocks))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = benchmark_shingles.groupBy(block_index.alias("cell")).agg(
        bit_or(bitmask).alias("bits")
    )
    probed = doc_shingles.withColumn("cell", block_index).join(
        broadcast(bloom_filter), "cell"
    )
    return probed.where(col("bits").bitwiseAND(bitmask) == bitmask).drop("cell", "bits")


def _find_candidates(
    doc_shingles: DataFrame, prefixes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join document shingles with the prefixes. ``words`` and ``place`` are relative to word offset ``skipped``."""
    if fits_broadcast(prefixes):
        return doc_shingles.join(broadcast(prefixes), "shingle").withColumn(
            "skipped", lit(0)
        )
    context_words = config.window_words - 1
    excerpt_start = greatest(col("place") - context_words, lit(0))
    excerpts = _apply_bloom_filter(doc_shingles, prefixes).select(
        "doc_id",
        "text_hash",
        "shingle",
        excerpt_start.alias("skipped"),
        F.slice("words", excerpt_start + 1, 2 * context_words + 1).alias("words"),
        (col("place") - excerpt_start).alias("place"),
    )
    return salted_lookup_join(materialize(excerpts), prefixes, "shingle", how="inner")


def _window_matches_at(start: Column, config: MatchConfig) -> Column:
    if not config.max_substitutions:
        return F.slice("words", start + 1, col("length")) == col("window")
    mismatches = (
        get("window", offset) != get("words", start + offset)
        for offset in range(config.window_words)
    )
    return sum(when(mismatch, 1).otherwise(0) for mismatch in mismatches) <= col(
        "allowed"
    )


def _document_shingles(
    docs: DataFrame, widths: list[int], config: MatchConfig
) -> DataFrame:
    """Return each document ``shingle`` and its position, ``place``. Within a stage, rows share the ``words`` array."""
    # With an inner explode, Spark would tokenize each text two more times to filter out texts without words.
    exploded_words = posexplode_outer("words").alias("place", "word")
    word_positions = docs.select("doc_id", _text_hash(), _extract_words()).select(
        "*", exploded_words
    )
    shingles = [
        _shingle_hash("words", "place", lit(width), config) for width in sorted(widths)
    ]
    return word_positions.withColumn(
        "shingle", shingles[0] if len(shingles) == 1 else explode_outer(array(shingles))
    )


def _select_prefix_shingles(
    windows: DataFrame, doc_shingles: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, taking one more than substitutions can alter."""
    shingles = windows.withColumn(
        "offset", explode(expr("sequence(0, length - width)"))
    )
    shingles = shingles.withColumn(
        "shingle", _shingle_hash("window", "offset", col("width"), config)
    ).drop("window")
    corpus_counts = materialize(
        _apply_bloom_filter(doc_shingles.select("shingle"), shingles)
        .groupBy("shingle")
        .count()
    )
    ranked = join_lookup(shingles, corpus_counts, "shingle", how="left")
    by_frequency = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    allowed_substitutions = least(
        expr("(length - width) div width"), lit(config.max_substitutions)
    )
    ranked = ranked.withColumns(
        {"rank": row_number().over(by_frequency), "allowed": allowed_substitutions}
    )
    # Shingles absent from the corpus count towards the prefix length, but are dropped because they cannot match.
    prefixes = ranked.where("rank <= 1 + allowed * width and count is not null")
    return prefixes.select("shingle", "offset", "window_id", "allowed").join(
        windows.drop("width"), "window_id"
    )
