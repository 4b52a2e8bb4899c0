"""Classifies URLs with explicit rules, falling back to a per-host tree of path templates.

The tree is built one path segment at a time. Numbers and ids are replaced with wildcards by pattern, and
segments too rare under their parent to be site sections also become wildcards. Sibling branches whose
labels do not differ significantly are merged, so that their subtrees pool their labels. The purity of a
template is its fraction of bad URLs, smoothed towards the fraction among the nearest nodes in the tree.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from changelake.frames import union_all
from changelake.llm.execution import (
    join_lookup,
    unique_column_name,
    with_lookup_struct,
    expand_struct,
)
from changelake.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_RARE, _MERGED = "{var}", "*"
_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_ID_SEGMENT = r"(?<=/)(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{16,}+(?![^/.])"
_COUNT_COLUMNS = ("urls", "labelled", "bad")

# Keywords found in the URLs of gambling, drug, adult and advertising pages.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class Rule:
    """Applies ``verdict`` to URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and rejecting path templates.

    A segment needs ``min_urls`` URLs to get its own branch, regardless of its parent's count. It is merged
    if its labels are within ``merge_within`` standard errors of its median sibling's. ``smoothing`` is the
    weight of the prior purity as a pseudo-count. At ``max_depth``, the rest of a path is one segment.
    """

    reject_purity: float = 0.8
    smoothing: float = 2.0
    min_urls: int = 5
    merge_within: float = 3.0
    max_depth: int = 8


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to the path, query or fragment, lowercasing only ASCII letters."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query and fragment."""
    return _url_part(url, 2)


def has_word(url: Column, words: Sequence[str]) -> Column:
    """Check whether any of the lowercase ``words`` appears as a whole word in the URL's host or path."""
    return arrays_overlap(split(lower(_url_part(url, 0)), "[^a-z]+"), lit(list(words)))


def match_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    dotted_host = concat(lit("."), url_host(url))
    path = url_path(url)
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify ``pages`` by ``url``, adding ``host``, ``path``, ``template``, ``purity``, ``rule`` and ``verdict``.

    ``is_bad`` is the label, and is null for unlabelled pages. A matching rule takes precedence; otherwise
    a URL is blocked if its template's purity reaches the threshold. Rows are not deduplicated. URLs
    that are null or lack ``://`` get an empty host and path, and are classified as one group.
    """
    url = col("url")
    path_pattern = regexp_replace(
        regexp_replace(url_path(url), _ID_SEGMENT, "{id}"), "[0-9]+", "{n}"
    )
    pattern_counts = pages.groupBy(
        url_host(url).alias("host"), path_pattern.alias("form")
    ).agg(
        count("*").alias("urls"),
        count(is_bad).alias("labelled"),
        count_if(is_bad).alias("bad"),
    )
    templates = materialize(_build_templates(materialize(pattern_counts), settings))

    leaf_col = unique_column_name(pages, "_leaf")
    joined = with_lookup_struct(
        pages, leaf_col, templates, concat(url_host(url), path_pattern), spread_by=url
    )
    rule_match = match_rule(url, rules)
    purity = col(leaf_col).purity
    classification = struct(
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        col(leaf_col).template.alias("template"),
        purity.alias("purity"),
        rule_match.rule.alias("rule"),
        coalesce(
            rule_match.verdict,
            when(purity >= settings.reject_purity, BLOCK),
            lit(ALLOW),
        ).alias("verdict"),
    )
    return expand_struct(joined, classification).drop(leaf_col)


def apply_rule_table(classified: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply a ``rules`` table of any size, such as a public blocklist, to the output of :func:`classify_urls`.

    The table has the fields of :class:`Rule` as columns; rows with nulls are ignored. The longest rule from
    either source wins. Rules are joined on each host suffix and on the path prefix lengths used by that
    suffix's rules, which avoids a Cartesian product for hosts with many rules and many pages.
    """
    rules = rules.select("verdict", "host", "path").dropna()
    rules = materialize(
        rules.groupBy(col("host").alias("domain"), col("path").alias("prefix")).agg(
            _strictest_verdict()
        )
    )
    prefix_lengths = materialize(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths"))
    )

    host_labels = split("host", r"\.")
    max_labels = prefix_lengths.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = expr(
        "transform(label_counts, count -> substring_index(host, '.', -count))"
    )
    host_paths = materialize(classified.select("host", "path").distinct())
    host_paths = host_paths.withColumn(
        "label_counts", sequence(lit(1), least(size(host_labels), lit(max_labels)))
    )
    domain_matches = join_lookup(
        host_paths.select("host", "path", explode(suffixes).alias("domain")),
        prefix_lengths,
        "domain",
    )
    prefixes = expr(
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    candidates = domain_matches.select(
        "host", "path", "domain", explode(prefixes).alias("prefix")
    )
    matches = join_lookup(candidates, rules, "domain", "prefix").groupBy(
        concat("host", "path").alias("address")
    )
    longest_matches = matches.agg(
        F.max(_rule_priority(concat("domain", "prefix"), col("verdict"))).alias("best")
    )

    match_col = unique_column_name(classified, "_listed")
    rule_lookup = materialize(longest_matches.select("address", "best.*"))
    table_match = col(match_col)
    best_match = greatest(
        _rule_priority(col("rule"), col("verdict")),
        _rule_priority(table_match.rule, table_match.verdict),
    )
    joined = with_lookup_struct(
        classified, match_col, rule_lookup, concat("host", "path"), spread_by=col("url")
    )
    return joined.withColumns(
        {"rule": best_match.rule, "verdict": best_match.verdict}
    ).drop(match_col)


def _strictest_verdict() -> Column:
    return max_by("verdict", col("verdict") == BLOCK).alias("verdict")


def _rule_priority(rule: Column, verdict: Column) -> Column:
    """Build a struct that orders matches by rule length, then block over allow. A null rule sorts lowest."""
    sort_keys = length(rule).alias("length"), (verdict == BLOCK).alias("blocks")
    return struct(*sort_keys, rule.alias("rule"), verdict.alias("verdict"))


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url.cast("string"), lit("")), _URL_PARTS, group)


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _smoothed_purity(
    bad: Column, labelled: Column, prior: Column, settings: TreeSettings
) -> Column:
    return (bad + settings.smoothing * prior) / (labelled + settings.smoothing)


def _build_templates(pattern_counts: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``template`` and ``purity`` for each ``address``, which is a host plus a path pattern."""
    hosts = materialize(pattern_counts.groupBy("host").agg(*_sum_counts()))
    # Weight hosts equally so one huge site cannot dominate the prior. Cap it so no host is presumed bad without labels.
    prior = lit(
        min(hosts.agg(avg(try_divide("bad", "labelled"))).first()[0] or 0.0, 0.5)
    )
    node = struct(*_COUNT_COLUMNS, prior.alias("prior"))
    roots = hosts.select("host", col("host").alias("template"), node.alias("node"))

    segments = split("form", "/", settings.max_depth + 1)
    active_paths = join_lookup(pattern_counts, roots, "host")
    completed_paths = []
    for depth in range(1, pattern_counts.agg(F.max(size(segments))).first()[0] or 0):
        active_paths = materialize(active_paths).withColumn(
            "segment", get(segments, depth)
        )
        completed_paths.append(active_paths.where("segment is null"))
        active_paths = _descend(active_paths.where("segment is not null"), settings)
    purity = _smoothed_purity(
        col("node.bad"), col("node.labelled"), col("node.prior"), settings
    ).alias("purity")
    return union_all([*completed_paths, active_paths]).select(
        concat("host", "form").alias("address"), "template", purity
    )


def _descend(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Advance each path from its current node to the child that matches its next ``segment``."""
    branches = materialize(_build_branches(paths, settings))
    branch_keys = branches.select("template", "segment", lit(True).alias("is_named"))
    paths = join_lookup(paths, branch_keys, "template", "segment", how="left")
    paths = paths.withColumn(
        "segment", when(col("is_named"), col("segment")).otherwise(_RARE)
    )
    joined = join_lookup(
        paths.select("host", "form", *_COUNT_COLUMNS, "template", "segment"),
        branches,
        "template",
        "segment",
    )
    return joined.withColumn("template", concat_ws("/", "template", "child")).drop(
        "segment", "child"
    )


def _build_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``child`` and its ``node`` per ``template`` and ``segment``, grouping rare segments together."""
    segments = paths.groupBy("template", "node", "segment").agg(*_sum_counts())
    segment = (
        when(col("urls") >= settings.min_urls, col("segment"))
        .otherwise(_RARE)
        .alias("segment")
    )
    branches = _flag_similar_branches(
        materialize(segments.groupBy("template", "node", segment).agg(*_sum_counts())),
        settings,
    )

    # A literal segment equal to the merge wildcard gets the same template, so it must share the merged node.
    is_mergeable = col("is_similar") | (col("segment") == _MERGED)
    totals = [F.sum(name).alias(f"merged_{name}") for name in _COUNT_COLUMNS]
    merged = (
        branches.where(is_mergeable)
        .groupBy("template")
        .agg(count_if("is_similar").alias("similar"), *totals)
    )
    branches = join_lookup(
        branches, materialize(merged.where("similar > 1")), "template", how="left"
    )
    is_merged = is_mergeable & col("similar").isNotNull()
    child = when(is_merged, _MERGED).otherwise(col("segment"))

    urls, labelled, bad = (
        when(is_merged, col(f"merged_{name}")).otherwise(col(name))
        for name in _COUNT_COLUMNS
    )
    # Exclude the child's own labels from its prior, or a single path would gain confidence with every segment.
    prior = _smoothed_purity(
        col("node.bad") - bad,
        col("node.labelled") - labelled,
        col("node.prior"),
        settings,
    )
    node = struct(
        urls.alias("urls"),
        labelled.alias("labelled"),
        bad.alias("bad"),
        prior.alias("prior"),
    )
    return branches.select(
        "template", "segment", child.alias("child"), node.alias("node")
    )


def _flag_similar_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add ``is_similar`` to materialized ``branches``: whether the bad rate is close to the sibling median."""
    # The exact median keeps one count per distinct rate, so partial aggregation reduces the data shuffled.
    median = expr(
        "percentile_disc(0.5) within group (order by try_divide(bad, labelled))"
    )
    medians = materialize(branches.groupBy("template").agg(median.alias("typical")))
    median_rate = col("typical")
    # Floor the variance so that one noisy label does not separate a branch from uniformly labelled siblings.
    std_error = sqrt(
        col("labelled") * greatest(median_rate * (1 - median_rate), lit(0.05))
    )
    is_similar = (
        F.abs(col("bad") - col("labelled") * median_rate)
        <= settings.merge_within * std_error
    )
    return join_lookup(branches, medians, "template").withColumn(
        "is_similar", is_similar & (col("labelled") > 0)
    )
