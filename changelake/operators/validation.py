"""Detects messages that Silver would silently drop or load with nulls, and repairs them where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    from_json,
    map_filter,
    map_keys,
    to_json,
    to_variant_object,
    transform_keys,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from changelake.entities import Entity, Field, FieldType
from changelake.functions.evaluation import with_pushdown_barrier
from changelake.functions.json_text import quote_decimals, unquote_decimals
from changelake.functions.names import ascii_lower, names_where
from changelake.functions.values import parse_date
from changelake.operators.changes import classify
from changelake.operators.envelope import by_entity, field_text
from changelake.records import RECORD_SCHEMA, filter_by_entities

# The original record plus the rejection details.
REJECTED_SCHEMA = StructType(
    [
        *RECORD_SCHEMA,
        *(StructField(name, StringType()) for name in ("reason", "bad_fields")),
    ]
)

_FIELD_MAP_TYPE = "map<string,variant>"


def is_unreadable(field: Field, image_column: str = "image") -> Column:
    """Return whether the image has a value for ``field`` that cannot be parsed as the field's type."""
    value = (
        parse_date(col(field.column))
        if field.kind is FieldType.DAY
        else col(field.column)
    )
    return value.isNull() & field_text(image_column, field).isNotNull()


def _bad_fields(entity: Entity) -> Column:
    """Return the names of missing or invalid key fields or, if there are none, an upsert's unparseable fields."""
    is_upsert = col("is_change") & ~col("is_delete")
    value_checks = {
        field.name: is_upsert & is_unreadable(field)
        for field in entity.fields
        if field.kind is not FieldType.TEXT
    }
    return names_where(
        value_checks
        | {field.name: col(field.column).isNull() for field in entity.key_fields}
    )


def validate(records: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Classify the records of ``entities``, setting ``reason`` and ``bad_fields`` on rejected records.

    The reason is the first match of ``malformed`` (no envelope), ``no_image``, ``bad_key`` and, for
    upserts, ``bad_value`` (a number or date that is present but unparseable). Tombstones are never rejected.
    """
    classified = classify(filter_by_entities(records, *entities), *entities)
    bad_fields = with_pushdown_barrier(
        when(col("image").isNotNull(), by_entity(entities, _bad_fields))
    )
    reason = """case
        when record_value is null then null
        when not has_envelope then 'malformed'
        when image is null then 'no_image'
        when not is_change then 'bad_key'
        when bad_fields is not null then 'bad_value'
    end"""
    return classified.withColumn("bad_fields", bad_fields).withColumn(
        "reason", expr(reason)
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`validate`, projected to :data:`REJECTED_SCHEMA`."""
    return validated.where("reason is not null").select(REJECTED_SCHEMA.names)


def _lower_field_names(image: Column) -> Column:
    """Lowercase an image's field names. On a collision, keep the field whose original name sorts last."""
    fields = try_variant_get(image, "$", _FIELD_MAP_TYPE)

    def has_precedence(name: Column, _: Column) -> Column:
        return ~exists(
            map_keys(fields),
            lambda other: (other > name) & (ascii_lower(other) == ascii_lower(name)),
        )

    lowercased = transform_keys(
        map_filter(fields, has_precedence), lambda name, _: ascii_lower(name)
    )
    return coalesce(to_variant_object(lowercased), image)


def repair(records: DataFrame) -> DataFrame:
    """Unwrap each record value from ``payload`` and lowercase the field names of its before and after images.

    Record values must be JSON objects. The ``repair`` column is ``unwrapped`` if there was a wrapper and
    ``renamed`` otherwise. Field values are preserved.
    """
    parsed_value = from_json(
        quote_decimals(col("record_value").cast("string")), _FIELD_MAP_TYPE
    )
    parsed = records.withColumn("_sent", parsed_value)
    parsed = parsed.withColumn(
        "_payload", try_variant_get(col("_sent")["payload"], "$", _FIELD_MAP_TYPE)
    )
    envelope = transform_values(
        coalesce("_payload", "_sent"),
        lambda name, value: when(
            name.isin("before", "after"), _lower_field_names(value)
        ).otherwise(value),
    )
    repaired_json = unquote_decimals(to_json(envelope))
    repair_type = when(col("_payload").isNull(), "renamed").otherwise("unwrapped")
    return parsed.withColumns(
        {"record_value": repaired_json.cast("binary"), "repair": repair_type}
    ).drop("_sent", "_payload")
