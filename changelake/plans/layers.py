"""Builds individual Silver and Gold tables from a stored log, using the same transforms as the stream."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import ORDER_LINE
from changelake.jobs import job
from changelake.operators import layers
from changelake.operators.envelope import (
    FIELD_NAMES,
    extract_after_images,
    parse_envelopes,
)
from changelake.operators.layers import deduplicate_messages
from changelake.records import RECORD_IDENTITY, filter_by_subscription
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log


def build_envelope_index(records: DataFrame) -> DataFrame:
    """Return each distinct record's envelope fields and the field counts of its before and after images."""
    index = parse_envelopes(records, FIELD_NAMES, with_source=True).selectExpr(
        *RECORD_IDENTITY,
        "has_envelope",
        "op",
        "event_time",
        "source_table",
        "tx_id",
        "array_size(array_distinct(map_keys(before))) as before_fields",
        "array_size(array_distinct(map_keys(after))) as after_fields",
    )
    return index.distinct()


@job
def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from subscribed topics into a searchable index for debugging Bronze."""
    return build_envelope_index(filter_by_subscription(read_log(spark, data_dir)))


@job
def silver_customer(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Append the typed customer after images to Silver."""
    return Lake.at(spark, lake_dir).append_layer(
        layers.SILVER_CUSTOMER, read_log(spark, data_dir), processed_at
    )


@job
def silver_product(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Append the typed product after images to Silver, accepting either field naming convention."""
    return Lake.at(spark, lake_dir).append_layer(
        layers.SILVER_PRODUCT, read_log(spark, data_dir), processed_at
    )


@job
def silver_salesorder(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Append the typed order-line after images to Silver."""
    return Lake.at(spark, lake_dir).append_layer(
        layers.SILVER_SALESORDER, read_log(spark, data_dir), processed_at
    )


@job
def gold_dim_customer(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append the customer after images to the Gold dimension, using the source column names."""
    return Lake.at(spark, lake_dir).append_layer(
        layers.DIM_CUSTOMER, read_log(spark, data_dir)
    )


@job
def gold_dim_product(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append the product after images to the Gold dimension, using the source column names."""
    return Lake.at(spark, lake_dir).append_layer(
        layers.DIM_PRODUCT, read_log(spark, data_dir)
    )


@job
def gold_fact_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append one sales fact per order-line after image to Gold."""
    return Lake.at(spark, lake_dir).append_layer(
        layers.FACT_SALES, read_log(spark, data_dir)
    )


@job
def silver_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the Silver order lines, deduplicating redelivered and resent messages."""
    columns = (
        "order_id",
        "line_item",
        "customer_id",
        "product_id",
        "quantity",
        "order_date",
    )
    messages = deduplicate_messages(
        extract_after_images(read_log(spark, data_dir), ORDER_LINE.only(*columns)),
        columns,
    )
    return (
        Lake.at(spark, lake_dir).table("silver/salesorder_distinct").replace(messages)
    )
