"""Compare the graph operators with brute-force implementations that materialize every edge."""

from collections import Counter, defaultdict
from itertools import pairwise, permutations
from random import Random

import pytest

from changelake.frames import create_small_dataframe
from changelake.operators.baskets import (
    build_basket_items,
    find_frequent_pairs,
    neighbour_counts,
)
from changelake.operators.components import find_connected_components
from changelake.plans.products import product_copurchase_rank
from tests.support import assert_same_rows, collect_rows


def brute_force_rank(order_lines):
    baskets = defaultdict(set)
    edges = defaultdict(Counter)
    for order, product in order_lines:
        if order is not None and product is not None:
            baskets[order].add(product)
    for basket in baskets.values():
        for product, other in permutations(basket, 2):
            edges[product][other] += 1
    scores = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(20):
        contribs = {
            product: scores[product] / edges[product].total() for product in edges
        }
        scores = {
            product: 0.15 / len(edges)
            + 0.85
            * sum(contribs[other] * weight for other, weight in neighbours.items())
            for product, neighbours in edges.items()
        }
    return {product: len(neighbours) for product, neighbours in edges.items()}, scores


def test_copurchase_rank_matches_brute_force_pagerank(spark, dataset):
    degrees, scores = brute_force_rank(
        dataset.query("select salesorderid, productid from src_salesorder")
    )

    ranked = collect_rows(product_copurchase_rank(spark, dataset.path))

    assert_same_rows(
        [(product, degree) for product, degree, _ in ranked], degrees.items()
    )
    assert {product: score for product, _, score in ranked} == pytest.approx(
        scores, rel=1e-9
    )


def test_large_order_is_counted_without_materializing_pairs(spark):
    """An order of 100,000 products has five billion pairs, so this only finishes if they are never materialized."""
    large_order_df = spark.range(100_000).selectExpr(
        "0L as order_id", "id as product_id"
    )
    small_order_df = create_small_dataframe(
        spark, [(1, 5), (1, 6), (1, -1)], large_order_df.schema
    )

    items_df = build_basket_items(large_order_df.union(small_order_df))

    assert collect_rows(find_frequent_pairs(items_df)) == [(5, 6, 2, 2, 2)]
    degree_distribution = neighbour_counts(items_df).groupBy("neighbour_count").count()
    assert_same_rows(degree_distribution, [(2, 1), (100_000, 2), (99_999, 99_998)])


def test_identical_and_overlapping_large_orders_do_not_materialize_pairs(spark):
    bounds_df = create_small_dataframe(
        spark,
        [(1, 1, 100_000), (2, 1, 100_000), (3, 60_001, 170_000)],
        "id long, lo long, hi long",
    )

    degrees_df = neighbour_counts(
        build_basket_items(
            bounds_df.selectExpr("id order_id", "explode(sequence(lo, hi)) product_id")
        )
    )

    degree_distribution = degrees_df.groupBy("neighbour_count").count()
    assert_same_rows(
        degree_distribution, [(99_999, 60_000), (169_999, 40_000), (109_999, 70_000)]
    )


def test_connected_components_handle_long_chains_and_large_stars(spark, as_if_large):
    chain = Random(0).sample(range(100, 164), 64)
    star = [(999, node) for node in range(500, 700)]
    edges = [*pairwise(chain), *star, *star, (7, 7), (8, None), (-2, -1)]

    components_df = find_connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )

    nodes_by_root = {100: range(101, 164), 500: [*range(501, 700), 999], -2: [-1]}
    assert_same_rows(
        components_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )
