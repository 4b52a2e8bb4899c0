"""Republishes a raw log as a clean feed: keyed messages, ordered per key, with a tombstone after each delete.

Consumers do not need to handle duplicates, late arrivals or malformed messages. The latest message for
a key is the row's current state, so the topics are also safe for log compaction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from changelake.entities import ENTITIES, Entity, keys_only, topic_name
from changelake.jobs import job
from changelake.operators.changes import read_changes
from changelake.operators.envelope import by_entity
from changelake.operators.joins import find_hot_keys
from changelake.operators.ordered import OrderedRows, running_count
from changelake.operators.sizing import estimate_task_count
from changelake.plans.publish import next_offset
from changelake.records import RECORD_IDENTITY, RECORD_SCHEMA, filter_by_entities
from changelake.scratch import materialize, new_scratch_path
from changelake.sinks.tables import Table
from changelake.sources.change_stream import KAFKA_SCHEME
from changelake.sources.datasets import read_log

FEED_PREFIX = "clean"
FEED_PARTITIONS = 12

_PASSTHROUGH_COLUMNS = ("record_value", "record_ts", "timestamp_type")
_PUBLISH_ORDER = ("event_time", "logged_offset", "logged_partition", "is_tombstone")

# Approximate sort overhead per message, excluding its value.
_MESSAGE_BYTES = 200

# Prevent producer retries from duplicating or reordering messages.
_ORDERED_DELIVERY_OPTIONS = {"kafka.enable.idempotence": "true", "kafka.acks": "all"}


def _key_json(entity: Entity) -> Column:
    return to_json(
        struct(*[col(field.column).alias(field.name) for field in entity.key_fields])
    )


def _estimate_sort_tasks(records: DataFrame) -> int:
    return estimate_task_count(
        records, coalesce(octet_length("record_value"), lit(0)) + _MESSAGE_BYTES
    )


def _reduce_skewed_duplicates(records: DataFrame) -> DataFrame:
    """Apply map-side deduplication to records that have too many duplicates for one task."""
    hot_keys = broadcast(find_hot_keys(records, RECORD_IDENTITY))
    if hot_keys.isEmpty():
        return records
    is_hot_key = struct(*RECORD_IDENTITY) == col("_hot_key")
    return records.join(hot_keys, is_hot_key, "anti").union(
        records.join(hot_keys, is_hot_key, "semi").distinct()
    )


def _build_messages(
    records: DataFrame,
    prefix: str,
    partitions: int,
    entities: tuple[Entity, ...],
    num_tasks: int,
) -> DataFrame:
    """Return the deduplicated changes plus a tombstone per delete, with their target topic, key and partition."""
    key = by_entity(entities, _key_json).cast("binary").alias("record_key")
    change_columns = ("entity", "event_time", "is_delete", *_PASSTHROUGH_COLUMNS)
    changes = read_changes(_reduce_skewed_duplicates(records), *entities).select(
        *RECORD_IDENTITY, key, *change_columns
    )
    # Repartition first: deduplication needs a sort, which would otherwise buffer a task's entire decompressed input.
    changes = changes.repartition(num_tasks, *RECORD_IDENTITY)
    is_tombstone = expr("explode(if(is_delete, array(false, true), array(false)))")
    return (
        changes.dropDuplicates(list(RECORD_IDENTITY))
        .withColumn("is_tombstone", is_tombstone)
        .select(
            "record_key",
            when(~col("is_tombstone"), col("record_value")).alias("record_value"),
            concat(lit(topic_name("", prefix)), "entity").alias("topic"),
            pmod(xxhash64("record_key"), lit(partitions))
            .cast("int")
            .alias("partition_no"),
            "record_ts",
            "timestamp_type",
            "event_time",
            col("record_offset").alias("logged_offset"),
            col("partition_no").alias("logged_partition"),
            "is_tombstone",
        )
    )


def publish_feed(
    records: DataFrame,
    target: str,
    prefix: str = FEED_PREFIX,
    partitions: int = FEED_PARTITIONS,
    entities: Sequence[Entity] = ENTITIES,
) -> None:
    """Publish the changes in ``records`` to ``kafka://host:port``, or to a folder that the change stream reads.

    Values are preserved byte for byte. The message key is the row key as JSON and determines the partition,
    so keep ``partitions`` constant across runs. Each run appends after the existing messages.
    """
    if partitions < 1:
        raise ValueError(f"A topic has at least one partition, not {partitions}")
    records = filter_by_entities(records, *entities).select(
        *RECORD_IDENTITY, *_PASSTHROUGH_COLUMNS
    )
    num_tasks = _estimate_sort_tasks(records)
    messages = _build_messages(
        records, prefix, partitions, keys_only(entities), num_tasks
    )
    if target.startswith(KAFKA_SCHEME):
        _write_to_kafka(messages, target.removeprefix(KAFKA_SCHEME), num_tasks)
    else:
        _append_to_folder(
            messages, Table(records.sparkSession, target, RECORD_SCHEMA), num_tasks
        )


def _write_to_kafka(messages: DataFrame, servers: str, num_tasks: int) -> None:
    """Write messages to Kafka, ordered per key.

    The broker assigns offsets in arrival order, so one task must send all messages for a key, using a sort
    that can spill to disk. A retried task resends them in order, so the key's latest message is unchanged.
    """
    ordered = messages.repartition(
        num_tasks, "topic", "record_key"
    ).sortWithinPartitions(*_PUBLISH_ORDER)
    kafka_rows = ordered.selectExpr(
        "topic",
        "partition_no as partition",
        "record_key as key",
        "record_value as value",
    )
    kafka_rows.write.format("kafka").options(
        **{"kafka.bootstrap.servers": servers, **_ORDERED_DELIVERY_OPTIONS}
    ).save()


def _append_to_folder(messages: DataFrame, table: Table, num_tasks: int) -> None:
    """Assign offsets to messages and append them to a folder.

    The offsets define the order, so a hot partition can be numbered and written by many tasks.
    """
    by_partition = OrderedRows.by(
        materialize(messages), ("topic", "partition_no"), _PUBLISH_ORDER, num_tasks
    )
    offset = col("place") + (next_offset(table.read()) - 1)
    table.append(
        by_partition.annotate(place=running_count()).rows.withColumn(
            "record_offset", offset
        )
    )


@job
def broker_feed_publish(
    spark: SparkSession,
    data_dir: str,
    prefix: str = FEED_PREFIX,
    partitions: int = FEED_PARTITIONS,
) -> DataFrame:
    """Republish the log as a keyed, ordered feed, and return each message with its per-key sequence number."""
    feed = Table(spark, new_scratch_path(spark, "feed"), RECORD_SCHEMA)
    publish_feed(read_log(spark, data_dir), feed.path, prefix, partitions)
    published = feed.read()
    by_key = OrderedRows.by(
        published,
        ("topic", "record_key"),
        ("record_offset",),
        _estimate_sort_tasks(published),
    )
    return by_key.annotate(sequence_no=running_count()).rows.select(
        "topic",
        "record_key",
        "sequence_no",
        "record_value",
        "record_ts",
        "partition_no",
        "record_offset",
    )
