"""Market basket analysis of products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changelake.concurrency import run_concurrently
from changelake.entities import ORDER_LINE
from changelake.jobs import job
from changelake.operators.baskets import (
    build_basket_items,
    find_frequent_pairs,
    neighbour_counts,
    page_rank,
)
from changelake.sources.datasets import read_source_rows


def compute_pair_lift(order_lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return frequent product pairs with ``lift``, the ratio of observed co-occurrence to that expected by chance."""
    items = build_basket_items(order_lines)
    order_count = items.select("order_id").distinct().count()
    support_product = col("orders_a").cast("double") * col("orders_b")
    return find_frequent_pairs(items, min_orders).withColumn(
        "lift", col("pair_orders") * float(order_count) / support_product
    )


def compute_centrality(order_lines: DataFrame) -> DataFrame:
    """Return the ``neighbour_count`` and PageRank ``score`` of each product that shares an order with another."""
    items = build_basket_items(order_lines)
    neighbours, scores = run_concurrently(
        order_lines.sparkSession,
        lambda metric_fn: metric_fn(items),
        [neighbour_counts, page_rank],
    )
    return neighbours.join(scores, "product_id")


@job
def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Find frequently co-purchased product pairs and compute their lift."""
    return compute_pair_lift(read_source_rows(spark, data_dir, ORDER_LINE), min_orders)


@job
def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return compute_centrality(read_source_rows(spark, data_dir, ORDER_LINE))
