"""Incrementally maintains sales totals per category as order lines and products change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from changelake.entities import ORDER_LINE, PRODUCT
from changelake.frames import union_all
from changelake.functions.values import to_money, sum_money, total
from changelake.jobs import job
from changelake.operators.changes import CHANGE_DDL, CHANGE_ORDER, read_changes
from changelake.records import filter_by_entities
from changelake.scratch import cached
from changelake.sinks.folded_log import BucketedLog
from changelake.sinks.lake import Lake
from changelake.sinks.mirror import Mirror
from changelake.sinks.versions import STREAM_RETAINED_VERSIONS, VersionedTable
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.base import StreamJob

_PRODUCT_TOTALS_DDL = f"""product_id bigint, last_change struct<{CHANGE_DDL}, category string, price double>,
    line_count bigint, units bigint, revenue decimal(38,4)"""
_CATEGORY_TOTALS_DDL = "category string, line_count bigint, units bigint, list_value decimal(38,4), revenue decimal(38,4)"


def _compute_net_deltas(retracted: DataFrame, added: DataFrame) -> DataFrame:
    """Union the added rows with the negated retracted rows. The first column is the key and the rest are measures."""
    return added.unionByName(
        retracted.withColumns({name: -col(name) for name in retracted.columns[1:]})
    )


def _line_contributions(lines: DataFrame) -> DataFrame:
    return lines.where("not is_delete").select(
        "product_id",
        lit(1).alias("line_count"),
        col("quantity").cast("bigint").alias("units"),
        to_money("line_total").alias("revenue"),
    )


def _product_contributions(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "live", expr("if(last_change.is_delete, null, last_change)")
    ).select(
        "live.category",
        "line_count",
        "units",
        (col("units") * to_money("live.price")).alias("list_value"),
        "revenue",
    )


def _aggregate_by_product(*parts: DataFrame) -> DataFrame:
    return (
        union_all(parts)
        .groupBy("product_id")
        .agg(
            F.max("last_change").alias("last_change"),
            total("line_count").alias("line_count"),
            total("units").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
    )


class CategorySales(StreamJob):
    """Aggregates line count, units, list value and revenue of non-deleted order lines by current product category.

    Changes propagate through three tables: order lines, product totals and category totals. Each is updated
    from the upstream deltas for the keys the batch touched. A price or category change therefore affects
    one row of product totals, regardless of how many order lines reference the product.
    """

    name = "gold/category_sales"

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake)
        self._lines = Mirror(self.spark, self._state_path("lines"), ORDER_LINE)
        products_path = self._state_path("products")
        self._products = BucketedLog(
            self.spark,
            products_path,
            _PRODUCT_TOTALS_DDL,
            "product_id",
            fold=_aggregate_by_product,
        )
        self._categories = VersionedTable(
            self.spark,
            self.path,
            _CATEGORY_TOTALS_DDL,
            keep_versions=STREAM_RETAINED_VERSIONS,
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        changes = read_changes(
            records, self.lake.entity(ORDER_LINE), self.lake.entity(PRODUCT)
        )
        return changes.select(
            "entity",
            *ORDER_LINE.columns,
            "category",
            "price",
            *CHANGE_ORDER,
            "is_delete",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._lines.merge(batch.where(col("entity") == ORDER_LINE.name), batch_id)
            if not self._products.has(batch_id):
                self._update_products(
                    batch.where(col("entity") == PRODUCT.name), batch_id
                )
        if not self._categories.has(batch_id):
            self._update_categories(batch_id)

    def read(self) -> DataFrame:
        return self._categories.read()

    def _update_products(self, changes: DataFrame, batch_id: int) -> None:
        change = struct(*CHANGE_ORDER, "is_delete", "category", "price")
        product_updates = changes.select("product_id", change.alias("last_change"))
        sales_deltas = _compute_net_deltas(
            *map(
                _line_contributions,
                self._lines.versions.effect(ORDER_LINE.key, batch_id),
            )
        )
        has_changes = (
            "last_change is not null or line_count != 0 or units != 0 or revenue != 0"
        )
        self._products.append(
            _aggregate_by_product(product_updates, sales_deltas).where(has_changes),
            batch_id,
        )

    def _update_categories(self, batch_id: int) -> None:
        deltas = _compute_net_deltas(
            *map(_product_contributions, self._products.effect(PRODUCT.key, batch_id))
        )
        contributions = self._categories.read(batch_id - 1).unionByName(deltas)
        totals = contributions.groupBy("category").agg(
            total("line_count").alias("line_count"),
            total("units").alias("units"),
            sum_money("list_value").alias("list_value"),
            sum_money("revenue").alias("revenue"),
        )
        self._categories.write(totals.where("line_count > 0"), batch_id)


@job
def stream_category_sales(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain sales totals per category from the order line and product change streams."""
    stream_job = CategorySales(Lake.at(spark, lake_dir))
    stream_job.play(
        Playback.by_arrival(
            filter_by_entities(
                read_log(spark, data_dir, spread=False), ORDER_LINE, PRODUCT
            )
        )
    )
    return stream_job.read()
