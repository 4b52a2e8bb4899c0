"""Tests for how often the pairs and edges of the product graph are shuffled or written."""

from collections import defaultdict
from random import Random

import pytest

from changelake.frames import create_small_dataframe
from changelake.operators.baskets import build_basket_items, neighbour_counts, page_rank
from changelake.settings import ROWS_PER_TASK
from tests.costs import measured
from tests.support import collect_rows, spark_settings


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_basket_items(spark, baskets):
    lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    return build_basket_items(
        create_small_dataframe(spark, lines, "order_id bigint, product_id bigint")
    )


def brute_force_counts(baskets):
    co_purchased = defaultdict(set)
    for basket in baskets:
        for product in basket:
            co_purchased[product].update(basket)
    return {
        product: len(products) - 1
        for product, products in co_purchased.items()
        if len(products) > 1
    }


def test_pairs_from_small_orders_are_shuffled_once(spark):
    rng = Random(0)
    baskets = [rng.sample(range(2000), 30) for _ in range(200)]
    items = make_basket_items(spark, baskets)

    with measured(spark) as costs:
        counts = dict(collect_rows(neighbour_counts(items)))

    assert counts == brute_force_counts(baskets)
    assert costs.rows_moved < 1.5 * sum(len(basket) ** 2 for basket in baskets)


def test_neighbours_in_small_and_large_orders_are_counted_once(spark):
    rng = Random(1)
    baskets = [
        rng.sample(range(150), rng.choice([1, 2, 3, 4, 5, 6, 12])) for _ in range(120)
    ]
    baskets = [
        [*basket, *(-product for product in basket if product % 5 == 1)]
        for basket in baskets
    ]

    with spark_settings(spark, {ROWS_PER_TASK: "25"}):
        assert dict(
            collect_rows(neighbour_counts(make_basket_items(spark, baskets)))
        ) == brute_force_counts(baskets)


def test_additional_page_rank_iterations_do_not_reshuffle_edges(spark):
    items = make_basket_items(spark, [range(200)] * 100)
    rows_moved = []

    for iterations in (5, 6):
        with measured(spark) as costs:
            assert dict(collect_rows(page_rank(items, iterations))) == pytest.approx(
                dict.fromkeys(range(200), 1 / 200)
            )
        rows_moved.append(costs.rows_moved)

    assert 0 < rows_moved[1] - rows_moved[0] < items.count() / 2
