"""Star schema over the current state: sales facts joined to the customer and product dimensions.

The append-only Gold tables hold every version of a row, so joining them would fan out the facts. These
joins use the current state instead, and keep facts whose customer or product is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, trunc, when

from changelake.entities import CUSTOMER, ORDER_LINE, PRODUCT, keys_only
from changelake.functions.values import (
    MONEY_TOTAL_TYPE,
    to_money,
    sum_money,
    parse_date,
    total,
)
from changelake.jobs import job
from changelake.operators.changes import (
    get_current_state,
    last_change,
    latest_changes,
    live_rows,
    read_changes,
)
from changelake.operators.joins import as_of_join, salted_lookup_join
from changelake.sources.datasets import read_log


def prepare_sales(order_lines: DataFrame) -> DataFrame:
    """Parse ``order_date`` as a date (null if invalid), and add ``order_month`` and exact decimal ``revenue``."""
    sales = order_lines.withColumns(
        {"order_date": parse_date(col("order_date")), "revenue": to_money("line_total")}
    )
    return sales.withColumn("order_month", trunc("order_date", "month"))


def get_live_sales(records: DataFrame) -> DataFrame:
    """Return the current order lines, transformed by :func:`prepare_sales`."""
    return prepare_sales(get_current_state(records, ORDER_LINE).drop("changed_at"))


def live_products(records: DataFrame) -> DataFrame:
    """Return the product dimension, with one row per current product."""
    return get_current_state(records, PRODUCT).drop("changed_at")


def live_customers(records: DataFrame) -> DataFrame:
    """Return the customer dimension, with one row per current customer."""
    return get_current_state(records, CUSTOMER).drop("changed_at")


def sales_measures() -> list[Column]:
    """Return the aggregate expressions for sales: ``line_count``, ``units`` and ``revenue``."""
    return [
        count("*").alias("line_count"),
        total("quantity").alias("units"),
        sum_money("revenue").alias("revenue"),
    ]


def aggregate_product_sales(
    sales: DataFrame, products: DataFrame, *group_by: Column | str, how: str = "left"
) -> DataFrame:
    """Aggregate :func:`sales_measures` by product and ``group_by``, then join the product columns.

    Aggregating before the join avoids skew: a best seller contributes one row per group, not one per order line.
    """
    return (
        sales.groupBy("product_id", *group_by)
        .agg(*sales_measures())
        .join(products, "product_id", how)
    )


def rollup_measures() -> list[Column]:
    """Return the aggregate expressions that roll up the output of :func:`aggregate_product_sales`.

    ``list_value`` is units multiplied by the current price, before discounts.
    """
    return [
        total("line_count").alias("line_count"),
        total("units").alias("units"),
        sum_money(col("units") * to_money("price")).alias("list_value"),
        sum_money("revenue").alias("revenue"),
    ]


def sales_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate line count, units, list value and revenue by category and order month."""
    return (
        aggregate_product_sales(sales, products, "order_month")
        .groupBy("category", "order_month")
        .agg(*rollup_measures())
    )


def join_star(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join sales to customers and products, flagging matches in ``has_customer`` and ``has_product``."""
    joined_df = salted_lookup_join(
        sales, customers.withColumn("has_customer", lit(True)), "customer_id"
    )
    joined_df = salted_lookup_join(
        joined_df,
        products.withColumn("has_product", lit(True)),
        "product_id",
        counted_in=sales,
    )
    return joined_df.fillna(False, ["has_customer", "has_product"]).select(
        *ORDER_LINE.key,
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "line_total",
        "has_customer",
        *CUSTOMER.value_columns,
        "has_product",
        *PRODUCT.value_columns,
    )


def join_star_point_in_time(records: DataFrame) -> DataFrame:
    """Join each current sale to its customer and product as of its first upsert, and compute the discount."""
    booked_at = F.min(when(~col("is_delete"), col("event_time"))).alias("booked_at")
    sales = live_rows(
        latest_changes(read_changes(records, ORDER_LINE), ORDER_LINE, booked_at),
        ORDER_LINE,
        "booked_at",
    )
    sales = sales.drop("order_date", "changed_at")
    for entity, value_columns in (
        (CUSTOMER, ["email"]),
        (PRODUCT, ["category", "price"]),
    ):
        changes = read_changes(records, entity.only(*value_columns))
        sales = as_of_join(
            sales, changes, entity.key[0], "booked_at", ORDER_LINE.key, value_columns
        )
    list_value = col("quantity") * to_money("price")
    return sales.select(
        *ORDER_LINE.key,
        "booked_at",
        "customer_id",
        col("email").alias("email_then"),
        "product_id",
        col("category").alias("category_then"),
        col("price").alias("price_then"),
        "quantity",
        list_value.cast(MONEY_TOTAL_TYPE).alias("list_value"),
        (list_value - to_money("line_total")).cast(MONEY_TOTAL_TYPE).alias("discount"),
    )


def find_orphan_facts(records: DataFrame) -> DataFrame:
    """Return customer and product IDs in current sales that have no current dimension row, with the ``cause``."""
    foreign_keys = get_live_sales(records).selectExpr(
        "stack(2, 'customer', customer_id, 'product', product_id) as (entity, row_id)",
        "order_id",
        "revenue",
    )
    sales_by_key = foreign_keys.groupBy("entity", "row_id").agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        sum_money("revenue").alias("revenue"),
    )
    dimension_changes = read_changes(records, *keys_only([CUSTOMER, PRODUCT]))
    latest_df = dimension_changes.groupBy("entity", "row_id").agg(
        last_change([]).alias("last")
    )
    return (
        sales_by_key.join(latest_df, ["entity", "row_id"], "left")
        .where("last is null or last.is_delete")
        .selectExpr(
            "entity as dimension",
            "row_id as missing_id",
            "case when row_id is null then 'no_id' when last is null then 'never_seen' else 'deleted' end as cause",
            "line_count",
            "order_count",
            "revenue",
        )
    )


@job
def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current sales facts to the current customer and product dimensions."""
    records = read_log(spark, data_dir)
    return join_star(
        get_live_sales(records), live_customers(records), live_products(records)
    )


@job
def star_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, units, list value and revenue by product category and month from raw CDC messages."""
    records = read_log(spark, data_dir)
    return sales_rollup(get_live_sales(records), live_products(records))


@job
def point_in_time_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sales fact to the customer and product versions that were valid when it was booked."""
    return join_star_point_in_time(read_log(spark, data_dir))


@job
def orphan_fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that are referenced by current facts but missing from the dimensions."""
    return find_orphan_facts(read_log(spark, data_dir))
