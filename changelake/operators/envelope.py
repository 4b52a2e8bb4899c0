"""Decode raw records into CDC envelopes and typed row images.

An envelope is a JSON object containing the before and after row images, the operation (``r`` snapshot
read, ``c`` insert, ``u`` update, ``d`` delete) and the change timestamp. All transforms in this module
are narrow and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_millis, when
from pyspark.sql.types import (
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from changelake.entities import Entity, Field
from changelake.functions.json_text import json_object_reader
from changelake.functions.values import read_as
from changelake.records import filter_by_entities

_MAX_EPOCH_MILLIS = 253_402_300_799_999


@dataclass(frozen=True)
class ImageProjection:
    """Projection of a row image: a struct of selected fields, or a map of all fields as strings."""

    data_type: StructType | MapType
    needs_values: bool = True


ALL_FIELDS = ImageProjection(MapType(StringType(), StringType()))

# Cheaper than ALL_FIELDS, for callers that only check which fields are present and which are null.
FIELD_NAMES = ImageProjection(ALL_FIELDS.data_type, needs_values=False)


def project_mapped_fields(*entities: Entity) -> ImageProjection:
    """Project only declared fields so the parser skips the rest. Fields with conflicting types stay strings."""
    types: dict[str, DataType] = {}
    for entity in entities:
        for field in entity.fields:
            for name in field.spellings:
                types_match = types.get(name, field.data_type) == field.data_type
                types[name] = field.data_type if types_match else StringType()
    return ImageProjection(_build_struct_type(**types))


def _build_struct_type(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def envelope_schema(images: ImageProjection, with_source: bool = False) -> StructType:
    """Return the schema of the envelope fields to parse, using their expected types."""
    types = {
        "before": images.data_type,
        "after": images.data_type,
        "op": StringType(),
        "ts_ms": LongType(),
    }
    if with_source:
        types |= {
            "source": _build_struct_type(table=StringType(), txId=LongType()),
            "transaction": StringType(),
        }
    return _build_struct_type(**types)


def parse_envelopes(
    records: DataFrame, images: ImageProjection = ALL_FIELDS, with_source: bool = False
) -> DataFrame:
    """Add ``op``, ``before``, ``after`` and the change timestamp to each record. Unparseable values are null.

    ``has_envelope`` is false for tombstones and any payload that is not a single UTF-8 JSON object.
    ``before_sent`` and ``after_sent`` hold the images as strings if a value did not match its declared type.
    ``source_time`` is the envelope's timestamp; ``event_time`` falls back to ``record_ts``.
    ``with_source`` also extracts source metadata: ``source_table``, ``tx_id`` and ``transaction``.
    """
    parsed = records.transform(_build_envelope_parser(images, with_source))
    return parsed.withColumns(_envelope_columns(with_source)).drop("typed", "sent")


@cache
def _build_envelope_parser(
    images: ImageProjection, with_source: bool
) -> Callable[[DataFrame], DataFrame]:
    """Build the parser. Cached, like the expressions below, to avoid rebuilding it for every micro-batch."""
    return json_object_reader(
        "record_value", envelope_schema(images, with_source), images.needs_values
    )


@cache
def _envelope_columns(with_source: bool) -> dict[str, Column]:
    envelope = col("typed")
    millis = col("typed.ts_ms")
    source_time = when(
        (millis >= 0) & (millis <= _MAX_EPOCH_MILLIS), timestamp_millis(millis)
    )
    columns = {
        "has_envelope": envelope.isNotNull(),
        "op": envelope["op"],
        "before": envelope["before"],
        "after": envelope["after"],
        "before_sent": col("sent.before"),
        "after_sent": col("sent.after"),
        "source_time": source_time,
        "event_time": coalesce(source_time, col("record_ts")),
    }
    if with_source:
        columns["source_table"] = envelope["source"]["table"]
        columns["tx_id"] = envelope["source"]["txId"]
        columns["transaction"] = envelope["transaction"]
    return columns


def by_entity(
    entities: Sequence[Entity], build_expr: Callable[[Entity], Column]
) -> Column:
    """Return ``build_expr(entity)`` for the entity matching the record's topic, or null if none matches."""
    return coalesce(
        *[when(col("topic") == entity.topic, build_expr(entity)) for entity in entities]
    )


def entity_name(entities: Sequence[Entity]) -> Column:
    """Return the record's entity name, or null if no entity matches its topic."""
    return by_entity(entities, lambda entity: lit(entity.name))


def field_text(image: str, field: Field) -> Column:
    """Return an image field as a string, even if unparseable, using its current or legacy name."""
    typed, raw = col(image), col(f"{image}_sent")
    return coalesce(
        *[coalesce(raw[name], typed[name].cast("string")) for name in field.spellings]
    )


def _field_value(image: str, image_type: StructType | MapType, field: Field) -> Column:
    """Read a typed field, falling back to its legacy name if the value is absent but not if it is unparseable."""
    typed, raw = col(image), col(f"{image}_sent")

    def read_field(name: str) -> Column:
        is_typed = (
            isinstance(image_type, StructType)
            and image_type[name].dataType == field.data_type
        )
        return typed[name] if is_typed else read_as(typed[name], field.data_type)

    if field.older_name is None:
        return read_field(field.name)
    is_absent = typed[field.name].isNull() & raw[field.name].isNull()
    return when(is_absent, read_field(field.older_name)).otherwise(
        read_field(field.name)
    )


def typed_columns(
    envelopes: DataFrame, image: str, entities: Sequence[Entity]
) -> dict[str, Column]:
    """Extract the lake columns of ``entities`` from an image. Columns the record's entity lacks are null."""
    return _typed_columns(image, envelopes.schema[image].dataType, tuple(entities))


@cache
def _typed_columns(
    image: str, image_type: StructType | MapType, entities: tuple[Entity, ...]
) -> dict[str, Column]:
    topics_by_field: dict[Field, list[str]] = {}
    for entity in entities:
        for field in entity.fields:
            topics_by_field.setdefault(field, []).append(entity.topic)
    exprs_by_column: dict[str, list[Column]] = {}
    for field, topics in topics_by_field.items():
        value = _field_value(image, image_type, field)
        is_common = len(topics) == len(entities)
        exprs_by_column.setdefault(field.column, []).append(
            value if is_common else when(col("topic").isin(topics), value)
        )
    return {column: coalesce(*exprs) for column, exprs in exprs_by_column.items()}


def extract_after_images(records: DataFrame, *entities: Entity) -> DataFrame:
    """Return records whose after image has a parseable id, with ``entity`` and the typed columns added.

    The operation is ignored. Deletes, tombstones and malformed payloads have no after image and are dropped.
    """
    parsed = parse_envelopes(
        filter_by_entities(records, *entities), project_mapped_fields(*entities)
    )
    typed = parsed.withColumns(
        {"entity": entity_name(entities), **typed_columns(parsed, "after", entities)}
    )
    return typed.where(
        by_entity(entities, lambda entity: col(entity.key[0])).isNotNull()
    )
