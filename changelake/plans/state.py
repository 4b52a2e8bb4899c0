"""Current state, point-in-time state and net changes of the source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from changelake.entities import CUSTOMER, ORDER_LINE, PRODUCT, SHIPMENT, Entity
from changelake.functions.times import utc
from changelake.jobs import job
from changelake.operators.changes import (
    get_current_state,
    latest_changes,
    live_rows,
    read_changes,
    get_state_as_of,
    get_old_and_new_states,
)
from changelake.sinks.lake import Lake
from changelake.sources.datasets import read_log


def net_changes(
    records: DataFrame, entity: Entity, start: datetime, end: datetime
) -> DataFrame:
    """Return the net changes from the table at ``start`` to the table at ``end``, labelled by ``change_type``.

    An update produces two rows, the before and after images. Changes that cancel out produce no rows.
    """
    event_time = col("event_time")
    changes = read_changes(records, entity).where(event_time <= max(start, end))
    diff_df = get_old_and_new_states(
        changes, entity, event_time <= start, event_time <= end
    ).where("not old <=> new")
    images = diff_df.selectExpr(
        *entity.key,
        """stack(2,
            if(new is null, 'delete', 'update_before'), old,
            if(old is null, 'insert', 'update_after'), new
        ) as (change_type, image)""",
    )
    return images.where("image is not null").select(
        "change_type", *entity.key, "image.*"
    )


def backfill_entity(lake: Lake, entity: Entity) -> DataFrame:
    """Build ``gold/current_<entity>`` for a newly declared entity, reading only its topic in Bronze."""
    entity = lake.entity(entity)
    latest_df = latest_changes(
        read_changes(lake.records(), entity),
        entity,
        F.min("event_time").alias("first_seen"),
    )
    current_df = live_rows(latest_df, entity, "first_seen").select(
        *entity.columns, "first_seen", "changed_at"
    )
    return lake.table(f"gold/current_{entity.name}").replace(current_df)


@job
def current_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of current customers, with all inserts, updates and deletes applied."""
    current_df = get_current_state(read_log(spark, data_dir), CUSTOMER)
    return Lake.at(spark, lake_dir).table("gold/current_customer").replace(current_df)


@job
def current_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of current products, including each product's change count."""
    changes = read_changes(read_log(spark, data_dir), PRODUCT)
    change_count = count_distinct("partition_no", "record_offset").alias("change_count")
    current_df = live_rows(
        latest_changes(changes, PRODUCT, change_count), PRODUCT, "change_count"
    )
    return Lake.at(spark, lake_dir).table("gold/current_product").replace(current_df)


@job
def current_order_lines(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of current order lines, with all inserts, updates and deletes applied."""
    current_df = get_current_state(read_log(spark, data_dir), ORDER_LINE)
    return Lake.at(spark, lake_dir).table("gold/current_salesorder").replace(current_df)


@job
def order_lines_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = utc("2024-05-15 12:00")
) -> DataFrame:
    """Return a point-in-time snapshot of the order lines as of ``moment``."""
    return get_state_as_of(read_log(spark, data_dir), ORDER_LINE, moment)


@job
def order_line_net_changes(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc("2024-04-01"),
    end: datetime = utc("2024-06-01"),
) -> DataFrame:
    """Return the net changes to the order lines between ``start`` and ``end`` for downstream consumers."""
    return net_changes(read_log(spark, data_dir), ORDER_LINE, start, end)


@job
def shipment_backfill(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load the log into Bronze, then backfill the shipment table using only Bronze."""
    lake = Lake.unfilled(spark, lake_dir)
    lake.append_bronze(read_log(spark, data_dir, spread=False))
    return backfill_entity(lake, SHIPMENT)
