"""Market basket metrics, computed without enumerating product pairs in the largest orders.

An order with n products yields n^2 pairs, so one huge order could dominate the cost. Each product's
largest order is therefore excluded from pair generation and handled by lookup joins instead. A huge
order is the largest for nearly all of its products, so its cost is linear and results remain exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from changelake.operators.joins import salted_lookup_join
from changelake.operators.sizing import estimate_task_count
from changelake.scratch import cached, materialize
from changelake.settings import max_splits, rows_per_task

_ITERATIONS_PER_STAGE = 5

# Approximate in-memory size of one pair or edge row.
_ROW_BYTES = 64


def build_basket_items(order_lines: DataFrame) -> DataFrame:
    """Return the distinct ``order_id`` and ``product_id`` pairs, materialised.

    Each row includes the order's ``size``, the product's order count (``orders``) and the product's
    ``largest`` order as a struct of size and id.
    """
    items = materialize(
        order_lines.select("order_id", "product_id").dropna().distinct()
    )
    items_with_size = materialize(
        salted_lookup_join(
            items, items.groupBy("order_id").agg(count("*").alias("size")), "order_id"
        )
    )
    product_stats = items_with_size.groupBy("product_id").agg(
        count("*").alias("orders"), F.max(struct("size", "order_id")).alias("largest")
    )
    return materialize(salted_lookup_join(items_with_size, product_stats, "product_id"))


def _exclude_largest_order(items: DataFrame) -> DataFrame:
    return items.where("order_id != largest.order_id")


def _salts(items: DataFrame, row_count: Column) -> Column:
    spark = items.sparkSession
    return ceil(least(row_count / rows_per_task(spark), lit(max_splits(spark)))).cast(
        "int"
    )


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _salted_join_on_order(
    left: DataFrame, right: DataFrame, item: Column, *extra_keys: str
) -> DataFrame:
    """Pair ``item`` structs from the same order as ``a`` and ``b``, salting large orders across tasks."""
    num_salts = _salts(left, F.pow("size", 2))
    join_keys = ["order_id", *extra_keys]
    salted = left.select(
        *join_keys, pmod(F.hash("product_id"), num_salts).alias("salt"), item.alias("a")
    )
    replicated = right.select(
        *join_keys, _explode_salts(num_salts).alias("salt"), item.alias("b")
    )
    return salted.hint("merge").join(replicated, [*join_keys, "salt"]).select("a", "b")


def find_frequent_pairs(items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their order counts.

    At most one shared order can be the largest of either product, so every frequent pair also co-occurs
    in another order. One lookup per pair then checks whether the excluded order contains both products.
    """
    if min_orders < 2:
        raise ValueError("A frequent pair shares at least two orders")
    remaining_items = _exclude_largest_order(items)
    item = struct("product_id", "orders", "largest")
    pair_counts = (
        _salted_join_on_order(remaining_items, remaining_items, item)
        .where("a.product_id < b.product_id")
        .groupBy("a", "b")
        .count()
    )
    candidates = pair_counts.where(col("count") >= min_orders - 1).selectExpr(
        "a.product_id as product_a",
        "b.product_id as product_b",
        "count",
        "a.orders as orders_a",
        "b.orders as orders_b",
        "least(a.largest, b.largest).order_id as order_id",
        "if(a.largest < b.largest, b.product_id, a.product_id) as product_id",
    )
    item_lookup = items.select("order_id", "product_id", lit(1).alias("found"))
    joined = salted_lookup_join(
        materialize(candidates), item_lookup, "order_id", "product_id"
    )
    pairs = joined.selectExpr(
        "product_a",
        "product_b",
        "count + nvl(found, 0) as pair_orders",
        "orders_a",
        "orders_b",
    )
    return pairs.where(col("pair_orders") >= min_orders)


def _pairs_in_small_orders(items: DataFrame, item: Column) -> DataFrame:
    """Generate all ``(a, b)`` pairs per order, collecting each order into one row to avoid shuffling pairs."""
    repartitioned = items.repartition(
        estimate_task_count(items, col("size") * _ROW_BYTES), "order_id"
    )
    orders = repartitioned.groupBy("order_id").agg(collect_list(item).alias("items"))
    return orders.select(explode("items").alias("a"), "items").select(
        "a", explode("items").alias("b")
    )


def _pairs_in_large_orders(items: DataFrame, item: Column) -> DataFrame:
    """Generate ``(a, b)`` pairs that co-occur outside the largest order of ``a`` and whose largest orders differ."""
    grouped = items.withColumn("group", col("largest.order_id"))
    groups = grouped.select("order_id", "group").distinct()
    probe_items = salted_lookup_join(
        _exclude_largest_order(items), groups, "order_id", how="inner"
    ).where("group != largest.order_id")
    return _salted_join_on_order(probe_items, grouped, item, "group")


def neighbour_counts(items: DataFrame) -> DataFrame:
    """Count each product's distinct co-purchased products, omitting products that have none.

    An order is small if its pairs fit in one task. Products with only small orders count neighbours directly.
    Other products count the rest of their largest order, plus neighbours found only in their other orders.
    Products with identical order sets are collapsed into one weighted representative.
    """
    order_hashes = [bit_xor(xxhash64(lit(seed), "order_id")) for seed in (1, 2)]
    products = materialize(
        items.groupBy("product_id", "largest").agg(
            array(order_hashes).alias("order_set")
        )
    )
    representatives = products.groupBy("order_set").agg(
        F.min("product_id").alias("product_id"), count("*").alias("twins")
    )
    deduplicated = materialize(
        salted_lookup_join(
            items.drop("orders"),
            representatives.drop("order_set"),
            "product_id",
            how="inner",
        )
    )

    size_threshold = isqrt(rows_per_task(items.sparkSession))
    item = struct("product_id", "twins", "largest")
    small_order_items = deduplicated.where(col("size") <= size_threshold)
    large_order_items = deduplicated.where(col("size") > size_threshold)
    pairs = _pairs_in_small_orders(small_order_items, item).union(
        _pairs_in_large_orders(large_order_items, item)
    )
    pair_columns = ("a.product_id as seeker", "b.product_id", "b.twins")
    has_only_small_orders = col("a.largest.size") <= size_threshold
    # If b.largest < a.largest, b cannot be in a's largest order, so only the opposite case needs a lookup.
    confirmed = (
        pairs.where(has_only_small_orders | expr("b.largest < a.largest"))
        .selectExpr(*pair_columns)
        .distinct()
    )
    candidates = pairs.where(
        ~has_only_small_orders & expr("b.largest > a.largest")
    ).selectExpr(*pair_columns, "a.largest.order_id")
    join_keys = ("order_id", "product_id")
    unmatched = salted_lookup_join(
        materialize(candidates.distinct()),
        large_order_items.select(*join_keys),
        *join_keys,
        how="anti",
    )
    neighbours = confirmed.unionByName(unmatched.drop("order_id")).groupBy(
        col("seeker").alias("product_id")
    )
    paired_counts = (
        neighbours.agg(F.sum("twins").alias("further"))
        .join(representatives, "product_id")
        .select("order_set", "further")
    )

    unpaired_count = when(
        col("largest.size") > size_threshold, col("largest.size")
    ).otherwise(0)
    neighbour_count = (unpaired_count + coalesce("further", lit(0)) - 1).alias(
        "neighbour_count"
    )
    return (
        salted_lookup_join(products, paired_counts, "order_set")
        .select("product_id", neighbour_count)
        .where("neighbour_count > 0")
    )


@contextmanager
def _cache_sorted_by_key(
    links: DataFrame, tasks: int, key: list[str]
) -> Iterator[DataFrame]:
    """Cache ``links`` partitioned and sorted by ``key``, so joins on it shuffle and sort only the other side."""
    with cached(
        links.repartition(tasks, *key).sortWithinPartitions(*key)
    ) as cached_links:
        # Populate the cache first; Spark does not know its partitioning and ordering until then.
        cached_links.count()
        yield cached_links.hint("merge")


def page_rank(
    items: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each connected product's PageRank ``score``, weighting edges by the number of shared orders.

    Product-to-product edges are never built. Scores propagate from products to pools (their orders) and
    back, which is linear in the number of order lines. This also returns a product's own contribution once
    per order, so each product has an extra pool with negative weight to cancel it. Edges are shuffled once
    per direction, and each iteration shuffles only aggregated scores.
    """
    basket_items = items.where("size > 1")
    products = materialize(
        basket_items.groupBy("product_id").agg(
            count("*").alias("pools"), F.sum(col("size") - 1).alias("edge_weight")
        )
    )
    node_count = max(products.count(), 1)
    edges = materialize(_build_pool_edges(basket_items, products))

    node_columns = ("product_salts", "product_id")
    tasks = estimate_task_count(edges, lit(_ROW_BYTES))
    product_keys = ["product_id", "product_salt"]
    pool_keys = ["pool", "is_own", "pool_salt"]
    inbound_edges = edges.select(
        *product_keys, "edge_weight", "pool", "is_own", "pool_salts"
    )
    outbound_edges = edges.select(*pool_keys, "weight", *node_columns)
    product_salt = _explode_salts(col("product_salts")).alias("product_salt")
    pool_salt = _explode_salts(col("pool_salts")).alias("pool_salt")
    score = (
        (1 - damping) / node_count + damping * F.sum(col("weight") * col("flow"))
    ).alias("score")

    scores = edges.where("is_own").select(
        *node_columns, lit(1 / node_count).alias("score")
    )
    with _cache_sorted_by_key(
        inbound_edges, tasks, product_keys
    ) as cached_inbound, _cache_sorted_by_key(
        outbound_edges, tasks, pool_keys
    ) as cached_outbound:
        for iteration in range(1, iterations + 1):
            contributions = (
                scores.select("product_id", product_salt, "score")
                .join(cached_inbound, product_keys)
                .groupBy("is_own", "pool_salts", "pool")
                .agg(expr("sum(score / edge_weight) as flow"))
                .select("is_own", pool_salt, "pool", "flow")
            )
            scores = (
                contributions.join(cached_outbound, pool_keys)
                .groupBy(*node_columns)
                .agg(score)
            )
            if iteration % _ITERATIONS_PER_STAGE == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.select("product_id", "score")


def _build_pool_edges(basket_items: DataFrame, products: DataFrame) -> DataFrame:
    """Build edges from each product to its orders and its own pool, salted for joins on either endpoint."""
    order_edges = salted_lookup_join(basket_items, products, "product_id").selectExpr(
        *products.columns, "order_id as pool", "false as is_own", "size", "1L as weight"
    )
    self_edges = products.selectExpr(
        "*", "product_id as pool", "true as is_own", "1L as size", "-pools as weight"
    )
    edges = order_edges.unionByName(self_edges)
    salt_counts = {
        "product_salts": _salts(edges, col("pools")),
        "pool_salts": _salts(edges, col("size")),
    }
    return edges.withColumns(salt_counts).selectExpr(
        "* except (pools, size)",
        "pmod(hash(pool), product_salts) as product_salt",
        "pmod(hash(product_id), pool_salts) as pool_salt",
    )
