"""Reconstructs row and table history from the change log alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when

from changelake.entities import (
    CUSTOMER,
    ENTITIES,
    ORDER_LINE,
    PRODUCT,
    Entity,
    keys_only,
)
from changelake.functions.times import utc_day
from changelake.jobs import job
from changelake.operators.calendar import fill_gaps
from changelake.operators.changes import ROW_KEY, read_changes
from changelake.operators.history import order_changes, build_version_history
from changelake.operators.ordered import (
    last_non_null,
    next_row,
    previous_row,
    running_count,
)
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log


def build_price_history(records: DataFrame) -> DataFrame:
    """Collapse each product's consecutive upserts at the same price into periods. A delete ends a period.

    A period's first upsert is forward-filled to its last, which then represents the whole period. This
    avoids grouping by period, so a period can contain any number of upserts.
    """
    changes = order_changes(
        read_changes(records, PRODUCT.only("price")), PRODUCT.key, "price"
    ).annotate(
        change_no=running_count(),
        previous=previous_row("is_delete", "price"),
        next=next_row("is_delete", "price", "event_time"),
    )
    is_start = expr(
        "previous is null or previous.is_delete or not previous.price <=> price"
    )
    is_end = expr("next is null or next.is_delete or not next.price <=> price")
    boundaries = changes.where(~col("is_delete") & (is_start | is_end)).annotate(
        period_no=running_count(is_start),
        first=last_non_null(when(is_start, struct("change_no", "event_time"))),
    )
    periods = boundaries.where(is_end).annotate(period_before=previous_row("price"))
    return periods.rows.selectExpr(
        "product_id",
        "period_no",
        "price",
        "period_before.price as previous_price",
        "first.event_time as valid_from",
        "next.event_time as valid_to",
        "change_no - first.change_no + 1 as upsert_count",
    )


def compute_table_growth(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Compute the rows added, rows removed and end-of-day row count for each table and day.

    A row counts as added or removed when it starts or stops being live, regardless of the message's ``op``.
    """
    changes = order_changes(read_changes(records, *keys_only(entities)), ROW_KEY)
    changes = changes.annotate(previous=previous_row("is_delete"))
    was_live = expr("previous.is_delete <=> false")
    is_live = ~col("is_delete")
    daily_counts = changes.rows.groupBy(
        "entity", utc_day("event_time").alias("event_day")
    ).agg(
        count_if(is_live & ~was_live).alias("rows_added"),
        count_if(was_live & ~is_live).alias("rows_removed"),
    )
    gap_filled = fill_gaps(
        daily_counts, "entity", "event_day", ["rows_added", "rows_removed"]
    )
    running_window = Window.partitionBy("entity").orderBy("event_day")
    return gap_filled.withColumn(
        "live_rows", F.sum(col("rows_added") - col("rows_removed")).over(running_window)
    )


@job
def customer_version_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write every version of each customer with its validity interval (SCD Type 2)."""
    history = build_version_history(read_log(spark, data_dir), CUSTOMER)
    return Lake.at(spark, lake_dir).table("gold/customer_history").replace(history)


@job
def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each product's changes into periods of constant list price."""
    return build_price_history(read_log(spark, data_dir))


@job
def daily_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day row counts of each source table."""
    return compute_table_growth(read_log(spark, data_dir))


@job
def cdc_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order line with its validity interval (SCD Type 2)."""
    return build_version_history(read_log(spark, data_dir), ORDER_LINE)
