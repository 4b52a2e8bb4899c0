"""Schema and filters for raw broker records, as delivered by every source and stored in Bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from changelake.entities import TOPIC_PATTERN, Entity

RECORD_SCHEMA = StructType(
    [
        StructField("record_key", BinaryType()),
        StructField("record_value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition_no", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("record_ts", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

# Deduplication key: rows that match on these columns are redeliveries of the same broker record.
RECORD_IDENTITY = ("topic", "partition_no", "record_offset")

# Per-record state for streaming deduplication. Duplicates also share the original record's timestamp.
RECORD_METADATA_DDL = (
    "topic string, partition_no int, record_offset bigint, record_ts timestamp"
)


def is_subscribed(pattern: str = TOPIC_PATTERN) -> Column:
    """Return a predicate that matches the full topic name against ``pattern``, like a broker pattern subscription."""
    return col("topic").rlike(rf"\A(?:{pattern})\z")


def filter_by_subscription(
    records: DataFrame, pattern: str = TOPIC_PATTERN
) -> DataFrame:
    """Return the records whose topic matches the subscription ``pattern``."""
    return records.where(is_subscribed(pattern))


def filter_by_entities(records: DataFrame, *entities: Entity) -> DataFrame:
    """Return the records on the topics of ``entities``. The filter is pushed down and prunes Bronze partitions."""
    return records.where(col("topic").isin([entity.topic for entity in entities]))


def split_by_arrival(
    records: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split records into those that reached the broker before ``cutoff`` and those at or after it."""
    return records.where(col("record_ts") < cutoff), records.where(
        col("record_ts") >= cutoff
    )
