"""Definitions of the source tables that the lake ingests through CDC.

Every operator is driven by these definitions, so capturing another table only requires a new
:class:`Entity`.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The CDC connector's topic naming convention and the lake's subscription pattern.
TOPIC_PREFIX = "dbserver1"
SOURCE_SCHEMA = "public"
TOPIC_PATTERN = "dbserver1.public.*"


class FieldType(Enum):
    """The logical type used to parse a field. ``DAY`` remains a string but is expected to contain a date."""

    LONG = auto()
    INT = auto()
    NUMBER = auto()
    TEXT = auto()
    DAY = auto()

    @property
    def data_type(self) -> DataType:
        numeric_types = {
            FieldType.LONG: LongType(),
            FieldType.INT: IntegerType(),
            FieldType.NUMBER: DoubleType(),
        }
        return numeric_types.get(self, StringType())


@dataclass(frozen=True)
class Field:
    """A mapping from a source field to a lake column, with the field's previous name if it was renamed."""

    name: str
    column: str
    kind: FieldType
    older_name: str | None = None

    @property
    def data_type(self) -> DataType:
        return self.kind.data_type

    @property
    def spellings(self) -> tuple[str, ...]:
        """The field names to look up in a row image, in order of precedence."""
        return (self.name, self.older_name) if self.older_name else (self.name,)


@dataclass(frozen=True)
class Entity:
    """A source table definition: its topic, typed fields and primary key columns in the lake.

    The key is an integer ID, or a composite of ID and line number when several rows share an ID.
    """

    name: str
    topic: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        integer_columns = {
            field.column
            for field in self.fields
            if field.kind in (FieldType.LONG, FieldType.INT)
        }
        if not 1 <= len(self.key) <= 2 or not integer_columns.issuperset(self.key):
            raise ValueError(
                f"The key of {self.name} must be one or two of its integer columns, not {self.key}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.column for field in self.fields)

    @property
    def source_names(self) -> tuple[str, ...]:
        """All accepted source field names, including previous names."""
        return tuple(name for field in self.fields for name in field.spellings)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.column, field.data_type) for field in self.fields]
        )

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.key)

    @property
    def key_fields(self) -> tuple[Field, ...]:
        return tuple(self.field(column) for column in self.key)

    @property
    def source_key(self) -> list[str]:
        """The primary key column names in the source table."""
        return [field.name for field in self.key_fields]

    def field(self, column: str) -> Field:
        """Return the field mapped to ``column``."""
        return self.fields[self.columns.index(column)]

    def under(self, prefix: str) -> Entity:
        """Return this entity with the given topic prefix. A non-default topic is left unchanged."""
        return (
            replace(self, topic=topic_name(self.name, prefix))
            if self.topic == topic_name(self.name)
            else self
        )

    def only(self, *columns: str) -> Entity:
        """Return a copy of this entity pruned to its key and ``columns``.

        Spark cannot prune the schema of a JSON parse used by several columns, so readers prune it explicitly.
        """
        return replace(
            self,
            fields=tuple(
                field for field in self.fields if field.column in (*self.key, *columns)
            ),
        )


def keys_only(entities: Iterable[Entity]) -> tuple[Entity, ...]:
    """Prune ``entities`` to their key fields, for readers that do not need value columns."""
    return tuple(entity.only() for entity in entities)


def topic_name(table: str, prefix: str = TOPIC_PREFIX) -> str:
    """Return the CDC topic name for a source table."""
    return f"{prefix}.{SOURCE_SCHEMA}.{table}"


CUSTOMER = Entity(
    name="customer",
    topic=topic_name("customer"),
    key=("customer_id",),
    fields=(
        Field("customerid", "customer_id", FieldType.LONG),
        Field("firstname", "first_name", FieldType.TEXT),
        Field("lastname", "last_name", FieldType.TEXT),
        Field("emailaddress", "email", FieldType.TEXT),
    ),
)

PRODUCT = Entity(
    name="product",
    topic=topic_name("product"),
    key=("product_id",),
    fields=(
        Field("productid", "product_id", FieldType.LONG),
        Field("name", "product_name", FieldType.TEXT, older_name="productname"),
        Field("category", "category", FieldType.TEXT),
        Field("price", "price", FieldType.NUMBER, older_name="listprice"),
    ),
)

ORDER_LINE = Entity(
    name="salesorder",
    topic=topic_name("salesorder"),
    key=("order_id", "line_item"),
    fields=(
        Field("salesorderid", "order_id", FieldType.LONG),
        Field("lineitem", "line_item", FieldType.INT),
        Field("customerid", "customer_id", FieldType.LONG),
        Field("productid", "product_id", FieldType.LONG),
        Field("orderqty", "quantity", FieldType.INT),
        Field("orderdate", "order_date", FieldType.DAY),
        Field("lineitemtotal", "line_total", FieldType.NUMBER),
    ),
)

SHIPMENT = Entity(
    name="shipment",
    topic=topic_name("shipment"),
    key=("shipment_id",),
    fields=(
        Field("shipmentid", "shipment_id", FieldType.LONG),
        Field("salesorderid", "order_id", FieldType.LONG),
        Field("carrier", "carrier", FieldType.TEXT),
        Field("status", "status", FieldType.TEXT),
    ),
)

# Entities loaded into Silver and Gold. Shipments stay in Bronze until they are backfilled.
ENTITIES = (CUSTOMER, PRODUCT, ORDER_LINE)
