"""Change log audits covering completeness, consistency and field-level changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    max_by,
    struct,
    when,
)

from changelake.entities import ENTITIES, Entity, Field, FieldType, keys_only
from changelake.functions.times import millis_between, utc_day
from changelake.jobs import job
from changelake.operators.changes import (
    CHANGE_ORDER,
    ROW_KEY,
    classify,
    classify_records,
    once,
    read_changes,
)
from changelake.operators.envelope import (
    FIELD_NAMES,
    by_entity,
    project_mapped_fields,
    parse_envelopes,
    typed_columns,
)
from changelake.operators.history import order_changes
from changelake.operators.joins import salted_lookup_join
from changelake.operators.ordered import OrderedRows, previous_row
from changelake.records import (
    RECORD_IDENTITY,
    is_subscribed,
    filter_by_entities,
    filter_by_subscription,
)
from changelake.scratch import materialize
from changelake.sources.datasets import read_log


def count_record_outcomes(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count delivered records by topic, arrival date and outcome. Each record has exactly one outcome."""
    outcome = """case
        when not is_subscribed then 'unsubscribed'
        when entity is null then 'unmapped'
        when record_value is null then 'tombstone'
        when not has_envelope then 'malformed'
        when not is_change then 'unusable'
        when is_delete then 'delete'
        else 'upsert'
    end as outcome"""
    classified = classify(records, *keys_only(entities)).withColumn(
        "is_subscribed", is_subscribed()
    )
    deliveries = classified.groupBy(
        *RECORD_IDENTITY, utc_day("record_ts").alias("record_day"), expr(outcome)
    ).count()
    outcome_counts = deliveries.withColumn(
        "copies", expr("if(outcome = 'unsubscribed', 0, count - 1)")
    ).selectExpr(
        "topic",
        "record_day",
        "stack(2, outcome, count - copies, 'copy', copies) as (outcome, share)",
    )
    return (
        outcome_counts.where("share > 0")
        .groupBy("topic", "record_day", "outcome")
        .agg(F.sum("share").alias("row_count"))
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records of each topic partition."""
    offsets = materialize(records.select(*RECORD_IDENTITY, "record_ts").distinct())
    ordered = OrderedRows.by(offsets, ["topic", "partition_no"], ["record_offset"])
    with_previous = ordered.annotate(
        previous=previous_row("record_offset", "record_ts")
    ).rows
    return with_previous.where("record_offset - 1 > previous.record_offset").selectExpr(
        "topic",
        "partition_no",
        "previous.record_offset + 1 as first_missing",
        "record_offset - 1 as last_missing",
        "record_offset - 1 - previous.record_offset as missing_count",
        "previous.record_ts as before_ts",
        "record_ts as after_ts",
    )


def audit_delivery_order(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count each entity's row keys, and how many of them have unreliable delivery order.

    A broker only guarantees order within a partition, which is chosen by message key. A row is ``keyless``
    if any of its changes had no message key, ``scattered`` if its changes span multiple partitions, and
    ``misordered`` if the last change to arrive is not the latest in event order.
    """
    change_order = struct(*CHANGE_ORDER)
    last_delivered = max_by(
        change_order, struct("record_ts", "record_offset", "partition_no")
    )
    checks = {
        "keyless": bool_or(col("record_key").isNull()),
        "scattered": F.min("partition_no") != F.max("partition_no"),
        "misordered": last_delivered != F.max(change_order),
    }
    changes = read_changes(records, *keys_only(entities))
    flags_by_key = changes.groupBy(*ROW_KEY).agg(
        *[check.alias(name) for name, check in checks.items()]
    )
    return flags_by_key.groupBy("entity").agg(
        count("*").alias("row_keys"), *[count_if(name).alias(name) for name in checks]
    )


def find_inconsistent_changes(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the changes that conflict with the row's previous state, each labeled with a ``finding``.

    Null fields in a before image are not compared, since many sources only populate the key.
    """
    changes = read_changes(records, *entities)
    before_columns = typed_columns(changes, "before", entities)
    before_aliases = [
        value.alias(f"claimed_{name}") for name, value in before_columns.items()
    ]
    ordered = order_changes(changes, ROW_KEY, "op", *before_columns, *before_aliases)
    with_previous = ordered.annotate(
        previous=previous_row("is_delete", *before_columns)
    ).rows

    op = col("op")
    existed = col("previous.is_delete").eqNullSafe(False)
    mismatch = " or ".join(
        f"claimed_{name} is not null and not claimed_{name} <=> previous.{name}"
        for name in before_columns
    )
    finding = (
        when(existed & (op == "c"), "insert_on_existing")
        .when(~existed & (op == "u"), "update_on_missing")
        .when(~existed & (op == "d"), "delete_on_missing")
        .when(op.isin("u", "d") & expr(mismatch), "before_mismatch")
    )
    return (
        with_previous.withColumn("finding", finding)
        .where("finding is not null")
        .selectExpr(
            "entity",
            "partition_no",
            "record_offset",
            "row_id",
            "row_line as line_item",
            "event_time",
            "finding",
        )
    )


def _field_diff(field: Field) -> Column:
    """Return a field's name with its old and new values (amounts if numeric, otherwise text), or null if unchanged."""
    values = (f"previous.{field.column}", field.column)
    nulls = ("null", "null")
    texts, amounts = (
        (nulls, values) if field.kind is FieldType.NUMBER else (values, nulls)
    )
    return expr(f"""if({values[0]} <=> {values[1]}, null, named_struct(
            'field_name', '{field.name}',
            'old_text', string({texts[0]}), 'new_text', string({texts[1]}),
            'old_amount', double({amounts[0]}), 'new_amount', double({amounts[1]})
        ))""")


def _field_diffs(entity: Entity) -> Column:
    return array(
        *[_field_diff(entity.field(column)) for column in entity.value_columns]
    )


def get_field_changes(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return one row per field that changed between consecutive upserts of the same row key.

    The old value is taken from the previous upsert, because before images are often missing.
    """
    columns = dict.fromkeys(
        column for entity in entities for column in entity.value_columns
    )
    changes = order_changes(
        read_changes(records, *entities), ROW_KEY, "topic", *columns
    )
    with_previous = changes.annotate(previous=previous_row("is_delete", *columns)).rows
    updates = with_previous.where("not is_delete and not previous.is_delete")
    diffs = updates.withColumn("edit", explode(by_entity(entities, _field_diffs)))
    return diffs.where("edit is not null").selectExpr(
        "entity",
        "partition_no",
        "record_offset",
        "edit.field_name",
        "row_id",
        "row_line as line_item",
        "event_time as changed_at",
        "edit.old_text",
        "edit.new_text",
        "edit.old_amount",
        "edit.new_amount",
    )


def detect_schema_drift(
    records: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Report when and how often each field appears in a topic's after images, and whether it is mapped to Silver."""
    images = (
        parse_envelopes(records, FIELD_NAMES)
        .where("after is not null")
        .selectExpr(
            *RECORD_IDENTITY,
            "record_ts",
            "array_distinct(map_keys(after)) as names",
            "map_keys(map_filter(after, (name, value) -> value is null)) as null_names",
        )
    )
    # Most images have the same fields, so aggregate by schema before exploding the field names.
    schema_counts = (
        images.distinct()
        .groupBy("topic", "names", "null_names")
        .agg(
            count("*").alias("images"),
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
    )
    schema_counts = materialize(schema_counts)
    field_stats = (
        schema_counts.withColumn("field_name", explode("names"))
        .groupBy("topic", "field_name")
        .agg(
            F.sum("images").alias("present_count"),
            expr(
                "sum(if(array_contains(null_names, field_name), images, 0)) as null_count"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    is_mapped = by_entity(
        entities, lambda entity: col("field_name").isin(*entity.source_names)
    )
    return salted_lookup_join(
        field_stats,
        schema_counts.groupBy("topic").agg(F.sum("images").alias("images")),
        "topic",
    ).select(
        "topic",
        "field_name",
        "present_count",
        "null_count",
        expr("images - present_count as absent_count"),
        "first_seen",
        "last_seen",
        is_mapped.eqNullSafe(True).alias("is_mapped"),
    )


def summarize_transactions(records: DataFrame) -> DataFrame:
    """Return each source transaction's size and the time between its first and last change reaching the broker."""
    entities = keys_only(ENTITIES)
    parsed = parse_envelopes(
        filter_by_entities(records, *entities),
        project_mapped_fields(*entities),
        with_source=True,
    )
    changes = once(
        classify_records(parsed, *entities).where("is_change"),
        "tx_id",
        *ROW_KEY,
        "is_delete",
        "record_ts",
    )
    return changes.groupBy("tx_id").agg(
        expr("count_if(entity = 'customer') as customer_changes"),
        expr("count_if(entity = 'product') as product_changes"),
        expr("count_if(entity = 'salesorder') as line_changes"),
        count_if("is_delete").alias("deletes"),
        count_distinct(struct(*ROW_KEY)).alias("rows_touched"),
        F.min("event_time").alias("first_event"),
        F.max("record_ts").alias("last_arrival"),
        millis_between(F.min("record_ts"), F.max("record_ts")).alias("spread_ms"),
    )


@job
def record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered records by outcome to verify that none are silently dropped."""
    return count_record_outcomes(read_log(spark, data_dir))


@job
def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offsets that need to be fetched again."""
    return find_offset_gaps(
        filter_by_subscription(read_log(spark, data_dir, spread=False))
    )


@job
def delivery_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be left stale if a consumer applied messages in arrival order."""
    return audit_delivery_order(read_log(spark, data_dir))


@job
def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that conflict with their row's history, which suggests lost or duplicate messages."""
    return find_inconsistent_changes(read_log(spark, data_dir))


@job
def field_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a field-level audit trail with the row key, timestamp, and old and new values of each change."""
    return get_field_changes(read_log(spark, data_dir))


@job
def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source fields were added, removed or renamed, and which are not mapped to Silver."""
    return detect_schema_drift(filter_by_subscription(read_log(spark, data_dir)))


@job
def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize source transactions across topics."""
    return summarize_transactions(read_log(spark, data_dir))
