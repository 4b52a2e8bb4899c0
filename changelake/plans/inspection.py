"""Dry runs that show what loading would do to the data, without writing anything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
)

from changelake.entities import ENTITIES, ORDER_LINE, Entity, Field, FieldType
from changelake.jobs import job
from changelake.operators.capture import build_diff_events
from changelake.operators.envelope import (
    by_entity,
    entity_name,
    field_text,
    project_mapped_fields,
    parse_envelopes,
    typed_columns,
)
from changelake.operators.validation import is_unreadable, validate
from changelake.plans.ingest import cast_export_rows
from changelake.records import is_subscribed, filter_by_entities
from changelake.sources.csv_archive import unpack_exports
from changelake.sources.csv_files import EXTENSION, read_export
from changelake.sources.datasets import read_log, read_table


def summarize_topic_routing(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Summarize each topic's traffic, whether it is ingested into Bronze, and the entity it is routed to."""
    topics = records.groupBy("topic").agg(
        count("*").alias("record_count"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )
    return topics.withColumns(
        {"is_subscribed": is_subscribed(), "entity": entity_name(entities)}
    )


def _classify_coercion(field: Field) -> Column:
    """Classify how type coercion changed the raw value of an after-image field, if at all."""
    raw_value = field_text("after", field)
    effect = when(is_unreadable(field, "after"), "unreadable")
    if field.kind in (FieldType.LONG, FieldType.INT):
        effect = effect.when(raw_value.rlike(r"\.0*[1-9]"), "truncated")
        effect = effect.when(raw_value != col(field.column).cast("string"), "respelled")
    return struct(
        lit(field.name).alias("field_name"),
        effect.alias("effect"),
        raw_value.alias("sent"),
    )


def count_coercions(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count the ``unreadable``, ``truncated`` and ``respelled`` (reformatted) values per field, with an example."""

    def classify_fields(entity: Entity) -> Column:
        return array(
            *[
                _classify_coercion(field)
                for field in entity.fields
                if field.kind is not FieldType.TEXT
            ]
        )

    parsed = parse_envelopes(
        filter_by_entities(records, *entities), project_mapped_fields(*entities)
    )
    typed = parsed.withColumns(typed_columns(parsed, "after", entities))
    coercions = typed.select(
        entity_name(entities).alias("entity"),
        inline(by_entity(entities, classify_fields)),
    )
    return (
        coercions.where("effect is not null")
        .groupBy("entity", "field_name", "effect")
        .agg(count("*").alias("value_count"), F.min("sent").alias("example"))
    )


def summarize_validation(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count each entity's distinct records by ``verdict``: valid, tombstone, or the rejection reason."""
    verdict = expr(
        "coalesce(reason, if(record_value is null, 'tombstone', 'valid')) as verdict"
    )
    record_count = count_distinct("partition_no", "record_offset").alias("record_count")
    return (
        validate(records, entities)
        .groupBy("entity", verdict, "bad_fields")
        .agg(record_count)
    )


@job
def csv_scan_inferred(
    spark: SparkSession, data_dir: str, file_name: str = ORDER_LINE.name + EXTENSION
) -> DataFrame:
    """Read one CSV export's valid records with sanitized column names and inferred types."""
    return cast_export_rows(
        read_export(spark, unpack_exports(spark, data_dir, only=file_name), file_name)
    )


@job
def cdc_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that differ between the two snapshots, with before and after values side by side."""
    old, new = (
        read_table(spark, data_dir, f"{prefix}_{ORDER_LINE.name}")
        for prefix in ("prior", "src")
    )
    key_columns = ORDER_LINE.source_key
    value_columns = [name for name in new.columns if name not in key_columns]
    return build_diff_events(old, new, key_columns).selectExpr(
        *[f"coalesce(after.{name}, before.{name}) as {name}" for name in key_columns],
        "op",
        *[
            f"{image}.{name} as {name}_{image}"
            for name in value_columns
            for image in ("before", "after")
        ],
    )


@job
def topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each topic is routed, exposing similarly named topics that map to no table."""
    return summarize_topic_routing(read_log(spark, data_dir, spread=False))


@job
def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that lenient casting truncates, reformats or converts to null when loading Silver."""
    return count_coercions(read_log(spark, data_dir))


@job
def silver_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that validation would accept or quarantine, with rejection reasons."""
    return summarize_validation(read_log(spark, data_dir))
