"""Product recommendations based on product popularity and each customer's category affinity.

The model estimates the probability that a customer's next purchase is a given product::

    P(product | customer) = P(category | customer) * P(product | category)

A customer's category distribution is smoothed towards the global one, so customers with few
purchases mostly get best sellers. The ranking within a category is the same for every customer.
A customer's top ten can therefore only come from the top of a few ranked lists, which gives exact
results without scoring every customer-product pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from changelake.jobs import job
from changelake.operators.joins import salted_lookup_join
from changelake.operators.ordered import OrderedRows, running_count
from changelake.plans.star import live_products, get_live_sales
from changelake.scratch import materialize
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log

# Smoothing strength: the global category distribution counts as this many purchases per customer.
PRIOR_PURCHASES = 5

# Every product is ranked in two groups (the ``shelf`` column): its category and this global group.
_GLOBAL_GROUP = "shop"

_RANKS_PER_ROW = 1024
_MODEL_DIR = "models/recommender"


@dataclass(frozen=True)
class Recommender:
    """Recommendation model backed by three lake tables."""

    purchases: DataFrame
    """Distinct purchases: ``customer_id``, ``product_id`` and the product's category group (``shelf``)."""
    shelves: DataFrame
    """Each product's rank (``place``) and ``share`` of purchases within each group (``shelf``)."""
    tastes: DataFrame
    """Number of distinct products (``bought``) per customer and group (``shelf``)."""

    @classmethod
    def fit(cls, sales: DataFrame, products: DataFrame, lake: Lake) -> Recommender:
        """Fit the model on sales of the given products and save it under ``models/recommender``."""
        category_group = coalesce(
            concat(lit("category:"), "category"), lit("no category")
        ).alias("shelf")
        customer_products = (
            sales.select("customer_id", "product_id").dropna().distinct()
        )
        purchases = salted_lookup_join(
            customer_products,
            products.select("product_id", category_group),
            "product_id",
            how="inner",
        )
        purchases = lake.table(f"{_MODEL_DIR}/purchases").replace(purchases)
        group_purchases = purchases.withColumn(
            "shelf", explode(array("shelf", lit(_GLOBAL_GROUP)))
        )
        affinities = group_purchases.groupBy("customer_id", "shelf").agg(
            count("*").alias("bought")
        )
        model_tables = lake.replace_tables(
            {
                f"{_MODEL_DIR}/shelves": _rank_products_by_group(group_purchases),
                f"{_MODEL_DIR}/tastes": affinities,
            }
        )
        return cls(purchases, *model_tables.values())

    @classmethod
    def load(cls, lake: Lake) -> Recommender:
        return cls(
            *(
                lake.table(f"{_MODEL_DIR}/{name}").read()
                for name in ("purchases", "shelves", "tastes")
            )
        )

    def recommend(self, top_n: int = 10) -> DataFrame:
        """Return each customer's ``top_n`` products, excluding those already purchased.

        ``score`` is the unnormalised probability, so it is only comparable within a customer.
        """
        weight = when(col("shelf") == _GLOBAL_GROUP, 0).otherwise(col("bought"))
        candidates = salted_lookup_join(
            self._places_in_reach(top_n), self.shelves, "shelf", "place", how="inner"
        )
        # If a product is a candidate in both groups, keep the score that includes category affinity.
        scored = candidates.groupBy("customer_id", "product_id").agg(
            F.max(weight * col("share") + PRIOR_PURCHASES * col("shop_share")).alias(
                "score"
            )
        )
        unpurchased = scored.join(self.purchases, ["customer_id", "product_id"], "anti")
        rank_window = Window.partitionBy("customer_id").orderBy(
            desc("score"), "product_id"
        )
        ranked = unpurchased.select(
            "customer_id",
            row_number().over(rank_window).alias("rank_no"),
            "product_id",
            "score",
        )
        return ranked.where(col("rank_no") <= top_n)

    def _places_in_reach(self, top_n: int) -> DataFrame:
        """Generate enough candidate ranks per customer and group to leave ``top_n`` after excluding purchases.

        Long rank ranges are split into chunks and exploded in separate tasks to avoid skew from wholesale customers.
        """
        chunk_start = col("first_place")
        max_rank = col("bought") + top_n
        chunks = self.tastes.withColumn(
            "first_place", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        rank = explode(
            sequence(chunk_start, least(chunk_start + _RANKS_PER_ROW - 1, max_rank))
        )
        return (
            chunks.repartition("customer_id", "shelf", "first_place")
            .withColumn("place", rank)
            .drop("first_place")
        )


def _rank_products_by_group(group_purchases: DataFrame) -> DataFrame:
    buyer_counts = materialize(
        group_purchases.groupBy("shelf", "product_id")
        .count()
        .withColumn("descending", -col("count"))
    )
    ranked = (
        OrderedRows.by(buyer_counts, ["shelf"], ["descending", "product_id"])
        .annotate(place=running_count())
        .rows
    )
    group_totals = buyer_counts.groupBy("shelf").agg(F.sum("count").alias("total"))
    global_total = (
        buyer_counts.where(col("shelf") == _GLOBAL_GROUP).agg(F.sum("count")).scalar()
    )
    return salted_lookup_join(
        ranked, group_totals, "shelf", counted_in=buyer_counts
    ).select(
        "shelf",
        "place",
        "product_id",
        (col("count") / col("total")).alias("share"),
        (col("count") / global_total).alias("shop_share"),
    )


@job
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    cutoff: date = date(2024, 10, 1),
) -> DataFrame:
    """Train on purchases before ``cutoff`` and return the top ten recommendations per customer."""
    records = read_log(spark, data_dir)
    training_sales = get_live_sales(records).where(col("order_date") < cutoff)
    return Recommender.fit(
        training_sales, live_products(records), Lake.at(spark, lake_dir)
    ).recommend()
