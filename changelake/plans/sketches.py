"""Approximate aggregations using mergeable sketches, where exact results would need a row per value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from changelake.entities import ENTITIES, ORDER_LINE, Entity, FieldType, keys_only
from changelake.functions.times import millis_between, utc_month
from changelake.jobs import job
from changelake.operators.changes import once, read_changes
from changelake.operators.envelope import extract_after_images, by_entity
from changelake.plans.star import prepare_sales
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log, read_source_rows

# A theta sketch keeps the 2^14 smallest hashes (128 KB): exact up to 16,384 values, then about 0.8% error.
_SKETCH_BITS = 14

# The relative rank error of percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# With this many counters, a frequent-items sketch has a count error below 0.1% of the total row count.
_MAX_ITEMS_TRACKED = 4096
_COUNT_ERROR = 0.001

LAG_TARGET_MS = 100


def daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Return the line count and theta sketches of distinct ``buyers`` and ``orders`` for each order date."""
    return (
        sales.where("order_date is not null")
        .groupBy("order_date")
        .agg(
            count("*").alias("line_count"),
            theta_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
            theta_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders per day, month, year and overall by merging the daily sketches."""
    periods = sketches.selectExpr(
        "*",
        """stack(4,
            'day', order_date, 'month', trunc(order_date, 'month'), 'year', trunc(order_date, 'year'), 'all', null
        ) as (grain, period_start)""",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("line_count").alias("line_count"),
        theta_sketch_estimate(theta_union_agg("buyers", _SKETCH_BITS)).alias(
            "approx_buyers"
        ),
        theta_sketch_estimate(theta_union_agg("orders", _SKETCH_BITS)).alias(
            "approx_orders"
        ),
    )


def summarize_delivery_lag(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Summarize the source-to-broker latency of changes by entity and arrival month."""
    timestamped_changes = read_changes(records, *keys_only(entities)).where(
        "source_time is not null"
    )
    changes = once(timestamped_changes, "entity", "record_ts")
    lags = changes.withColumn("lag", millis_between("event_time", "record_ts"))
    percentiles = percentile_approx("lag", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY)
    return lags.groupBy("entity", utc_month("record_ts").alias("record_month")).agg(
        count("*").alias("change_count"),
        count_if(col("lag") <= LAG_TARGET_MS).alias(f"within_{LAG_TARGET_MS}ms"),
        F.max("lag").alias("max_lag_ms"),
        percentiles[0].alias("p50_ms"),
        percentiles[1].alias("p95_ms"),
        percentiles[2].alias("p99_ms"),
    )


def _id_fields(entity: Entity) -> dict[str, str]:
    """Map source field names to lake column names for the entity's own ID and its foreign keys."""
    return {
        field.name: field.column
        for field in entity.fields
        if field.kind is FieldType.LONG
    }


def _named_ids(entity: Entity) -> Column:
    id_fields = _id_fields(entity).items()
    return array(
        *[
            struct(lit(name).alias("field_name"), col(column).alias("id"))
            for name, column in id_fields
        ]
    )


def find_heavy_hitters(
    records: DataFrame, share: float, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Find ID values that occur in at least a ``share`` fraction of an entity's after images, in one pass.

    There are no false negatives, but values up to 0.2 percentage points below the threshold may be included.
    """
    projected_entities = [
        entity.only(*_id_fields(entity).values()) for entity in entities
    ]
    ids = extract_after_images(records, *projected_entities).select(
        "entity", inline(by_entity(entities, _named_ids))
    )
    top_k_df = ids.groupBy("entity", "field_name").agg(
        expr(
            f"approx_top_k(id, {_MAX_ITEMS_TRACKED}, {_MAX_ITEMS_TRACKED}) as leaders"
        ),
        count("*").alias("entity_rows"),
    )
    id_counts = top_k_df.selectExpr(
        "entity",
        "field_name",
        "inline(leaders) as (id_value, approx_count)",
        "entity_rows",
    )
    is_heavy_hitter = col("approx_count") >= (share - _COUNT_ERROR) * col("entity_rows")
    return id_counts.where(col("id_value").isNotNull() & is_heavy_hitter)


@job
def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store daily sketches of buyers and orders, and merge them to estimate distinct counts per period."""
    sketches = daily_buyer_sketches(
        prepare_sales(read_source_rows(spark, data_dir, ORDER_LINE))
    )
    return estimate_buyers_by_period(
        Lake.at(spark, lake_dir).table("gold/daily_buyer_sketches").replace(sketches)
    )


@job
def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate source-to-broker latency percentiles and count the changes that meet the 100 ms target."""
    return summarize_delivery_lag(read_log(spark, data_dir))


@job
def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot keys in the stream that would skew merges and joins."""
    return find_heavy_hitters(read_log(spark, data_dir), share)
