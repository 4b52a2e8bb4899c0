"""Append-only Silver and Gold tables, with one row per message that has an after image."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import StructField, StructType, TimestampType

from changelake.entities import CUSTOMER, ORDER_LINE, PRODUCT, Entity
from changelake.operators.envelope import extract_after_images


@dataclass(frozen=True)
class LayerTable:
    """A projection of an entity's columns, optionally ``renamed``. Silver tables add a processing timestamp."""

    name: str
    entity: Entity
    columns: tuple[str, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_silver(self) -> bool:
        return self.name.startswith("silver/")

    @property
    def id_column(self) -> str:
        return self._stored_name(self.entity.key[0])

    @property
    def schema(self) -> StructType:
        fields = [
            StructField(self._stored_name(name), self.entity.field(name).data_type)
            for name in self.columns
        ]
        return StructType(
            fields + [StructField("processed_at", TimestampType())]
            if self.is_silver
            else fields
        )

    def project(
        self,
        images: DataFrame,
        processed_at: datetime | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Select this table's rows from the output of :func:`parse_typed_images`, appending the ``keep`` columns."""
        columns = [col(name).alias(self._stored_name(name)) for name in self.columns]
        if self.is_silver:
            columns.append(
                (lit(processed_at) if processed_at else current_timestamp()).alias(
                    "processed_at"
                )
            )
        return images.where(col("entity") == self.entity.name).select(*columns, *keep)

    def _stored_name(self, column: str) -> str:
        return self.renamed.get(column, column)


def _source_names(entity: Entity) -> dict[str, str]:
    return {source_field.column: source_field.name for source_field in entity.fields}


_SALES_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "order_date")

SILVER_CUSTOMER = LayerTable("silver/customer", CUSTOMER, CUSTOMER.columns)
SILVER_PRODUCT = LayerTable("silver/product", PRODUCT, PRODUCT.columns)
SILVER_SALESORDER = LayerTable("silver/salesorder", ORDER_LINE, _SALES_COLUMNS)
DIM_CUSTOMER = LayerTable(
    "gold/dim_customer", CUSTOMER, CUSTOMER.columns, _source_names(CUSTOMER)
)
DIM_PRODUCT = LayerTable(
    "gold/dim_product", PRODUCT, PRODUCT.columns, _source_names(PRODUCT)
)
FACT_SALES = LayerTable("gold/fact_sales", ORDER_LINE, _SALES_COLUMNS)

# Listed in micro-batch write order.
LAYER_TABLES = (
    SILVER_CUSTOMER,
    SILVER_PRODUCT,
    SILVER_SALESORDER,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
)


def parse_typed_images(
    records: DataFrame, tables: Sequence[LayerTable], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the after images once, pruned to the columns ``tables`` need so the result is small enough to cache."""
    columns = dict.fromkeys(column for table in tables for column in table.columns)
    entities = dict.fromkeys(table.entity.only(*columns) for table in tables)
    return extract_after_images(records, *entities).select("entity", *columns, *keep)


def deduplicate_messages(images: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct message value, with its first partition and offset, ``columns`` and ``deliveries``.

    This removes both redeliveries and byte-identical messages re-sent under a new offset. Values are
    compared by SHA-256 digest, so only 32 bytes are shuffled instead of the full message.
    """
    digest = unhex(sha2("record_value", 256))
    messages = images.groupBy(digest, *columns).agg(
        F.min(struct("record_ts", "record_offset", "partition_no")).alias("first"),
        count("*").alias("deliveries"),
    )
    return messages.select(
        "first.partition_no", "first.record_offset", *columns, "deliveries"
    )
