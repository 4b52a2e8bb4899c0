"""Publish source tables as CDC messages to a Kafka cluster or to a directory that the change stream reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from changelake.entities import ENTITIES, TOPIC_PREFIX, Entity, keys_only
from changelake.frames import union_all
from changelake.functions.names import names_where
from changelake.jobs import job
from changelake.operators.capture import (
    build_diff_events,
    encode_events,
    build_snapshot_events,
)
from changelake.operators.changes import classify, classify_records, get_state_as_of
from changelake.operators.envelope import project_mapped_fields, parse_envelopes
from changelake.records import RECORD_SCHEMA
from changelake.sinks.lake import Lake
from changelake.sinks.tables import Table
from changelake.sources.change_stream import KAFKA_SCHEME
from changelake.sources.datasets import (
    DUMP_TIME,
    map_to_lake_columns,
    read_dump,
    read_log,
)


def next_offset(records: DataFrame) -> int:
    """Return the maximum offset in ``records`` plus one, or 0 if there are no records."""
    return records.agg(F.max("record_offset") + 1).first()[0] or 0


def _publish(
    events: Mapping[str, DataFrame],
    target: str,
    captured_at: datetime,
    prefix: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Send each table's events to ``kafka://host:port`` or append them to a directory, and return the new records.

    Kafka assigns its own offsets. In a directory, offsets continue from the highest existing one. If
    ``beside`` gives a log that the records supplement, their offsets also start above that log's, and they
    use negative partition numbers, which cannot collide with Kafka partitions.
    """

    def encode_records(first_offset: int) -> DataFrame:
        return union_all(
            encode_events(df, name, captured_at, prefix, first_offset)
            for name, df in events.items()
        )

    if target.startswith(KAFKA_SCHEME):
        writer = (
            encode_records(0)
            .selectExpr("topic", "record_key as key", "record_value as value")
            .write.format("kafka")
        )
        writer.options(
            **{"kafka.bootstrap.servers": target.removeprefix(KAFKA_SCHEME)}
        ).save()
        return encode_records(0)

    message_table = Table(
        next(iter(events.values())).sparkSession, target, RECORD_SCHEMA
    )
    first_offset = next_offset(message_table.read())
    if beside is None:
        message_table.append(encode_records(first_offset))
    else:
        first_offset = max(first_offset, next_offset(beside))
        message_table.append(
            encode_records(first_offset).withColumn(
                "partition_no", -1 - col("partition_no")
            )
        )
    return message_table.read().where(col("record_offset") >= first_offset)


def publish_snapshot(
    tables: Mapping[str, DataFrame],
    target: str,
    captured_at: datetime,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Publish the initial CDC snapshot, with one read event per table row, and return the records."""
    return _publish(
        {name: build_snapshot_events(df) for name, df in tables.items()},
        target,
        captured_at,
        prefix,
    )


def publish_changes(
    old_dump: Mapping[str, DataFrame],
    new_dump: Mapping[str, DataFrame],
    target: str,
    captured_at: datetime,
    prefix: str = TOPIC_PREFIX,
    entities: Sequence[Entity] = ENTITIES,
) -> DataFrame:
    """Publish the inserts, updates and deletes between two database dumps, and return the records.

    A table missing from either dump is treated as empty in that dump. Tables not in ``entities`` are
    compared without a primary key.
    """
    keys_by_table = {entity.name: entity.source_key for entity in entities}
    events = {
        name: build_diff_events(
            old_dump.get(name, df.limit(0)),
            new_dump.get(name, df.limit(0)),
            keys_by_table.get(name, []),
        )
        for name, df in {**old_dump, **new_dump}.items()
    }
    return _publish(events, target, captured_at, prefix)


def publish_corrections(
    records: DataFrame,
    dump: Mapping[str, DataFrame],
    target: str,
    dumped_at: datetime,
    entities: Sequence[Entity] = ENTITIES,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Publish corrections that reconcile the log with a dump without a new snapshot, and return the records.

    Corrections are timestamped at ``dumped_at``, so later source changes still take precedence. Their
    offsets are higher than the log's, so they supersede changes with the same timestamp.
    """

    def build_correction_events(entity: Entity) -> DataFrame:
        source_names = {field.column: field.name for field in entity.fields}
        log_state = get_state_as_of(records, entity.under(prefix), dumped_at).drop(
            "changed_at"
        )
        dump_state = map_to_lake_columns(dump[entity.name], entity)
        return build_diff_events(
            log_state.withColumnsRenamed(source_names),
            dump_state.withColumnsRenamed(source_names),
            entity.source_key,
        )

    events = {entity.name: build_correction_events(entity) for entity in entities}
    return _publish(events, target, dumped_at, prefix, beside=records)


def _describe_changes(records: DataFrame) -> DataFrame:
    projection = project_mapped_fields(*ENTITIES)
    changed_flags = {
        name: expr(f"not before.{name} <=> after.{name}")
        for name in projection.data_type.names
    }
    return classify_records(
        parse_envelopes(records, projection), *keys_only(ENTITIES)
    ).select(
        "topic",
        "row_id",
        col("row_line").alias("line_item"),
        "op",
        when(col("op") == "u", names_where(changed_flags)).alias("changed_columns"),
        col("record_value").cast("string").alias("message"),
    )


@job
def source_snapshot_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish every row of the database dump as a snapshot message and list the messages."""
    records = publish_snapshot(
        read_dump(spark, data_dir), Lake.at(spark, lake_dir).path("messages"), DUMP_TIME
    )
    return classify(records, *keys_only(ENTITIES)).selectExpr(
        "topic",
        "op",
        "row_id",
        "row_line as line_item",
        "string(record_value) as message",
    )


@job
def source_change_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the differences between the two database dumps and list the messages."""
    old_dump = read_dump(spark, data_dir, "prior")
    new_dump = read_dump(spark, data_dir)
    return _describe_changes(
        publish_changes(
            old_dump, new_dump, Lake.at(spark, lake_dir).path("messages"), DUMP_TIME
        )
    )


@job
def source_correction_publish(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish changes that are in the database dump but missing from the log, and list the messages."""
    target = Lake.at(spark, lake_dir).path("messages")
    corrections = publish_corrections(
        read_log(spark, data_dir), read_dump(spark, data_dir), target, DUMP_TIME
    )
    return _describe_changes(corrections)
