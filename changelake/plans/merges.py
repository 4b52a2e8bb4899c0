"""Incremental merges and point-in-time restores for stored tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    trunc,
    when,
)

from changelake.entities import CUSTOMER, ORDER_LINE, PRODUCT, Entity
from changelake.frames import union_all
from changelake.functions.times import utc
from changelake.functions.values import parse_date, total
from changelake.jobs import job
from changelake.operators.changes import (
    CHANGE_DDL,
    CHANGE_ORDER,
    get_current_state,
    read_changes,
    get_state_as_of,
)
from changelake.operators.ordered import OrderedRows, running_count
from changelake.records import split_by_arrival
from changelake.scratch import cached
from changelake.sinks.lake import Lake
from changelake.sinks.mirror import Mirror
from changelake.sinks.versions import BucketedTable, VersionedTable
from changelake.sources.datasets import DUMP_TIME, read_log, read_source_rows


def bootstrap_from_dump(
    mirror: Mirror, dump: DataFrame, dumped_at: datetime, records: DataFrame
) -> DataFrame:
    """Initialize a mirror from a dump that uses the lake's column names, then merge changes made after the dump.

    Dump rows with a null key are dropped, and duplicate keys resolve to the maximum row by column order.
    Returns the live rows, with ``origin`` indicating whether each came from the ``dump`` or the ``log``.
    """
    entity = mirror.entity
    deduped = (
        dump.dropna(subset=entity.key)
        .groupBy(*entity.key)
        .agg(F.max(struct(*dump.columns)).alias("row"))
    )
    # Treat each dump row as an upsert at the dump timestamp with a null offset.
    upserts = deduped.selectExpr(
        "row.*",
        "bigint(null) record_offset",
        "int(null) partition_no",
        "false is_delete",
    )
    mirror.merge(upserts.withColumn("event_time", lit(dumped_at)), version=0)
    mirror.merge(
        read_changes(records, entity).where(col("event_time") > dumped_at),
        mirror.versions.latest() + 1,
    )
    origin = "if(record_offset is null, 'dump', 'log') as origin"
    return mirror.read("record_offset").selectExpr(*entity.columns, origin)


def restore(
    table: VersionedTable, records: DataFrame, entity: Entity, moment: datetime
) -> DataFrame:
    """Write a new version with the table's state as of ``moment``; the previous version stays readable.

    Returns every row in either version with its restored values and the ``action`` applied to it.
    """
    previous_version = table.latest()
    table.write(get_state_as_of(records, entity, moment), previous_version + 1)
    old, new = (
        table.read(version).select(
            *entity.key, struct(*entity.value_columns).alias(name)
        )
        for name, version in (("old", previous_version), ("new", previous_version + 1))
    )
    action = """case
        when new is null then 'removed' when old is null then 'reinserted' when old = new then 'kept' else 'reverted'
    end as action"""
    return old.join(new, list(entity.key), "full").selectExpr(
        *entity.key, action, "new.*"
    )


def _order_month() -> Column:
    return trunc(parse_date(col("order_date")), "month")


class MonthlyFacts:
    """Live order lines partitioned by order month, so a refresh rewrites only the changed partitions.

    A mirror table tracks each line's latest change. It determines whether a late-arriving change still
    applies, and which partition a moved or deleted line must be removed from.
    """

    def __init__(self, lake: Lake) -> None:
        self._month_name = coalesce(_order_month().cast("string"), lit("undated"))
        self._mirror = Mirror(
            lake.spark, lake.path("state/monthly_fact_lines"), ORDER_LINE
        )
        self.table = VersionedTable(
            lake.spark,
            lake.path("gold/fact_sales_by_month"),
            ORDER_LINE.schema,
            self._month_name,
            "order_month",
        )

    def refresh(self, records: DataFrame) -> list[str]:
        """Apply new records and return the rewritten months. Partitions left empty are dropped."""
        months = set()
        version = self._mirror.versions.latest()
        if version > self.table.latest():
            # Recover from a refresh that updated the mirror but failed before writing the fact table.
            months.update(self._publish(version))
        self._mirror.merge(read_changes(records, ORDER_LINE), version + 1)
        return sorted(months.union(self._publish(version + 1)))

    def _publish(self, version: int) -> list[str]:
        with cached(self._mirror.net_changes(version)) as changes:
            old, new = (
                changes.dropna(subset=side).select(*ORDER_LINE.key, f"{side}.*")
                for side in ("old", "new")
            )
            months = self.table.parts_of(old.unionByName(new))
            unchanged = self.table.read(version - 1, months).join(
                old, list(ORDER_LINE.key), "anti"
            )
            self.table.write(unchanged.unionByName(new), version, months)
        return months

    def compare(self, earlier_version: int, rewritten_months: list[str]) -> DataFrame:
        """Compare row counts per order month between an earlier and the latest version, flagging rewritten months."""
        rows = union_all(
            [
                self.table.read(earlier_version).select(
                    "order_date", lit(False).alias("is_after")
                ),
                self.table.read().select(
                    "order_date", lit(True).alias("is_after"), "quantity"
                ),
            ]
        )
        return rows.groupBy(_order_month().alias("order_month")).agg(
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
            total("quantity").alias("units_after"),
            bool_or(self._month_name.isin(rewritten_months)).alias("rewritten"),
        )


class CustomerDimension:
    """Customer dimension with stable surrogate keys.

    Customers are soft-deleted. A customer seen only in an order gets a placeholder row (an inferred
    member) that is populated when their own change arrives.
    """

    def __init__(self, lake: Lake) -> None:
        change_type = f"struct<{CHANGE_DDL}, email string>"
        schema = f"customer_id bigint, customer_sk bigint, last_change {change_type}, last_upsert {change_type}"
        self.table = BucketedTable(
            lake.spark, lake.path("gold/dim_customer_keyed"), schema, "customer_id"
        )

    def merge(self, records: DataFrame) -> int:
        """Merge new records and return the new version. New surrogate keys continue from the current maximum."""
        previous_version = self.table.latest()
        max_key = (
            self.table.read(previous_version).agg(F.max("customer_sk")).first()[0] or 0
        )
        with cached(self._mentions(records)) as updates:
            buckets = self.table.parts_of(updates)
            combined = union_all([self.table.read(previous_version, buckets), updates])
            max_exprs = [
                F.max(name).alias(name)
                for name in ("customer_sk", "last_change", "last_upsert")
            ]
            with cached(combined.groupBy("customer_id").agg(*max_exprs)) as merged:
                self.table.write(
                    self._with_keys(merged, max_key), previous_version + 1, buckets
                )
        return previous_version + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Return each customer's surrogate key, last known email and status: ``live``, ``deleted`` or ``inferred``."""
        status = """case
            when last_change is null then 'inferred' when last_change.is_delete then 'deleted' else 'live'
        end as status"""
        return self.table.read(version).selectExpr(
            "customer_id", "customer_sk", status, "last_upsert.email"
        )

    @staticmethod
    def _mentions(records: DataFrame) -> DataFrame:
        """Return every customer id referenced in the records, with its latest change and latest upsert, if any."""
        is_customer = col("entity") == CUSTOMER.name
        is_upsert = ~col("is_delete")
        changes = read_changes(
            records, CUSTOMER.only("email"), ORDER_LINE.only("customer_id")
        )
        change = struct(*CHANGE_ORDER, "is_delete", "email")
        return (
            changes.where(is_customer | is_upsert)
            .dropna(subset="customer_id")
            .groupBy("customer_id")
            .agg(
                F.max(when(is_customer, change)).alias("last_change"),
                F.max(when(is_customer & is_upsert, change)).alias("last_upsert"),
            )
        )

    @staticmethod
    def _with_keys(customers: DataFrame, max_key: int) -> DataFrame:
        """Assign surrogate keys to new customers in id order, so the keys are deterministic across task retries."""
        numbered = OrderedRows.by(
            customers.where("customer_sk is null"), [], ["customer_id"]
        ).annotate(no=running_count())
        new_customers = numbered.rows.withColumn(
            "customer_sk", col("no") + max_key
        ).drop("no")
        return customers.where("customer_sk is not null").unionByName(new_customers)


@job
def snapshot_bootstrap_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Bootstrap the order-line table from the database dump and merge subsequent changes."""
    mirror = Mirror(
        spark, Lake.at(spark, lake_dir).path("gold/bootstrapped_salesorder"), ORDER_LINE
    )
    dump = read_source_rows(spark, data_dir, ORDER_LINE)
    return bootstrap_from_dump(mirror, dump, DUMP_TIME, read_log(spark, data_dir))


@job
def product_table_restore(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    moment: datetime = utc("2024-06-01"),
) -> DataFrame:
    """Write the current products, then roll the table back to ``moment``, as when recovering from a bad price load."""
    records = read_log(spark, data_dir)
    table = BucketedTable(
        spark,
        Lake.at(spark, lake_dir).path("gold/product_versions"),
        PRODUCT.schema,
        "product_id",
    )
    table.write(get_current_state(records, PRODUCT), table.latest() + 1)
    return restore(table, records, PRODUCT, moment)


@job
def fact_month_refresh(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    loaded_until: datetime = utc("2024-12-01"),
) -> DataFrame:
    """Load the facts known at ``loaded_until`` into monthly partitions, apply later records, and report by month."""
    facts = MonthlyFacts(Lake.at(spark, lake_dir))
    initial_records, incremental_records = split_by_arrival(
        read_log(spark, data_dir), loaded_until
    )
    facts.refresh(initial_records)
    initial_version = facts.table.latest()
    return facts.compare(initial_version, facts.refresh(incremental_records))


@job
def dim_customer_surrogate_merge(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    loaded_until: datetime = utc("2024-07-01"),
) -> DataFrame:
    """Build the surrogate-keyed customer dimension in two loads and return its state after each."""
    dimension = CustomerDimension(Lake.at(spark, lake_dir))
    versions = [
        dimension.merge(records)
        for records in split_by_arrival(read_log(spark, data_dir), loaded_until)
    ]
    return union_all(
        dimension.read(version).select(lit(load_no).alias("load_no"), "*")
        for load_no, version in enumerate(versions, 1)
    )
