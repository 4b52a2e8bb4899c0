"""All hosts in these tests are fictitious."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import astuple

import pytest
from pyspark.sql.functions import col, lit

from changelake.frames import create_small_dataframe
from changelake.llm.queries import URL_RULES, url_verdicts
from changelake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    TreeSettings,
    apply_rule_table,
    classify_urls,
)
from tests.llm.corpora import NO_BROADCAST_SETTINGS
from tests.support import largest_task_share, spark_settings

PAGE_SCHEMA = "url string, is_bad boolean"


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "http://É.example.com:80/de/\nx": (
            "É.example.com:80",
            "/de/\nx",
            None,
            "allow",
        ),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.net"
        + "/a" * 20_000: ("example.net", "/a" * 20_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = create_small_dataframe(
        spark, [(url, None) for url in expected] * 2, PAGE_SCHEMA
    )
    pages = pages.withColumns(
        dict.fromkeys(["host", "form", "verdict", "_leaf", "address"], lit(1))
    )

    classified_df = classify_urls(
        pages, col("is_bad"), URL_RULES, TreeSettings(max_depth=2)
    )

    results = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, results)) == {
        (url, *parts): 2 for url, parts in expected.items()
    }


def test_templates_propagate_labels_to_unlabelled_pages(spark):
    slugs = [first + second for first in "ghijk" for second in "pqrstuvw"]
    rows = [(f"http://a.example/tag/{slug}", True) for slug in slugs]
    rows += [
        (f"http://a.example/{section}/{i}", i == 0)
        for section in ("news", "sport", "arts")
        for i in range(30)
    ]
    # Each section has too few labelled pages on its own, but there are enough once the sections are merged.
    rows += [
        (f"http://a.example/{section}/print", True)
        for section in ("news", "sport")
        for _ in range(4)
    ]
    rows += [("http://b.example/tag/one", True)]
    expected = {
        "http://a.example/tag/unseen": ("a.example/tag/{var}", "block"),
        "http://a.example/arts/777": ("a.example/*/{n}", "allow"),
        "http://a.example/arts/print": ("a.example/*/print", "block"),
        "http://b.example/tag/unseen": ("b.example/{var}/{var}", "allow"),
    }
    pages = create_small_dataframe(
        spark, rows + [(url, None) for url in expected], PAGE_SCHEMA
    )

    with spark_settings(spark, NO_BROADCAST_SETTINGS):
        results = classify_urls(pages, col("is_bad")).where("is_bad is null").collect()

    assert {row.url: (row.template, row.verdict) for row in results} == expected


def test_small_bad_section_is_blocked_regardless_of_host_size(spark):
    def make_site_pages(host, num_sections):
        # Use alphabetic section names, since numeric ones would collapse into a single wildcard.
        section_expr = "if(id < 20, 'casino', translate(string(id div 20), '0123456789', 'ghijklmnop'))"
        url_expr = (
            f"concat_ws('/', 'http://{host}', {section_expr}, string(id % 20)) as url"
        )
        return spark.range(20 * num_sections).selectExpr(url_expr, "id < 20 as is_bad")

    classified_df = classify_urls(
        make_site_pages("small.example", 10).union(
            make_site_pages("huge.example", 15_000)
        ),
        col("is_bad"),
    )

    assert set(
        map(
            tuple,
            classified_df.groupBy("template", "is_bad", "verdict").count().collect(),
        )
    ) == {
        ("small.example/casino/{n}", True, BLOCK, 20),
        ("small.example/*/{n}", False, ALLOW, 180),
        ("huge.example/casino/{n}", True, BLOCK, 20),
        ("huge.example/*/{n}", False, ALLOW, 299_980),
    }


def test_literal_asterisk_segment_shares_the_wildcard_node(spark):
    rows = [
        (f"http://a.example/{section}/{i}", section == "*")
        for section in ("news", "sport", "*")
        for i in range(10)
    ]

    results = classify_urls(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), col("is_bad")
    ).collect()

    assert Counter(row.url for row in results) == Counter(url for url, _ in rows)
    assert len({(row.template, row.purity) for row in results}) == 1


def test_skewed_path_is_distributed_across_tasks(spark):
    url_expr = "if(id % 2 = 0, 'http://hot.example/item?' || id, 'http://' || id || '.example/about') as url"
    pages = spark.range(2000).selectExpr(
        url_expr, "map(id, id) as _salt", "id as `key.of.page`", "id as key"
    )
    rules_df = create_small_dataframe(
        spark,
        [(BLOCK, "hot.example", "/item")],
        "verdict string, host string, path string",
    )

    with spark_settings(spark, NO_BROADCAST_SETTINGS):
        classified_df = classify_urls(pages, lit(False))
        result_df = apply_rule_table(classified_df, rules_df)

        assert (
            max(largest_task_share(classified_df), largest_task_share(result_df)) < 0.3
        )
        assert result_df.columns[:4] == pages.columns
        assert dict(result_df.groupBy("verdict").count().collect()) == {
            ALLOW: 1000,
            BLOCK: 1000,
        }


def test_pages_without_a_matching_rule_are_blocked_only_on_spam_sites(spark, data_root):
    unmatched_rows = (
        url_verdicts(spark, str(data_root / "sf0.1")).where("rule is null").collect()
    )

    assert {("-" in row.host, row.verdict) for row in unmatched_rows} == {
        (True, "block"),
        (False, "allow"),
    }


@pytest.mark.parametrize(
    ("rule_count", "settings"), [(0, {}), (30, {}), (30, NO_BROADCAST_SETTINGS)]
)
def test_rule_table_verdicts_match_brute_force(spark, rule_count, settings):
    rng = random.Random(1)
    hosts = [
        "org",
        "example.org",
        "a.example.org",
        "b.a.example.org",
        "notexample.org",
        "example.com",
        "example.net",
    ]
    paths = ["/", "/e", "/en/", "/en/1", "/en/12", "/es/", "/de/é", "/fr/x"]
    sampled_fields = (
        map(rng.choice, ([ALLOW, BLOCK], hosts[:-1], paths)) for _ in range(rule_count)
    )
    rules = [Rule(*fields) for fields in sampled_fields]
    rules_df = create_small_dataframe(
        spark,
        [*map(astuple, rules), (BLOCK, None, "/")],
        "verdict string, host string, path string",
    )
    urls = [
        None,
        "",
        *(f"http://{host}{path}" for host in hosts for path in ["", *paths]),
    ] * 2
    pages = create_small_dataframe(spark, [(url, None) for url in urls], PAGE_SCHEMA)
    pages = pages.withColumns(dict.fromkeys(["_listed", "address", "domain"], lit(1)))
    classified_df = classify_urls(
        pages, col("is_bad"), URL_RULES, TreeSettings(max_depth=1)
    )

    with spark_settings(spark, settings):
        results = apply_rule_table(classified_df, rules_df).collect()

    assert Counter(row.url for row in results) == Counter(urls)
    for row in results:
        host_rules = [
            rule
            for rule in (*rules, *URL_RULES)
            if f".{row.host}".endswith(f".{rule.host}")
        ]
        matches = [
            (len(str(rule)), rule.verdict, str(rule))
            for rule in host_rules
            if row.path.startswith(rule.path)
        ]
        assert (row.verdict, row.rule) == max(matches, default=(0, ALLOW, None))[1:]
