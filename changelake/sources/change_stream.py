"""Streaming reader for change records in a Kafka cluster or a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from changelake.entities import TOPIC_PATTERN
from changelake.files import escape_glob_path
from changelake.records import RECORD_COLUMNS, RECORD_SCHEMA, filter_by_subscription

KAFKA_SCHEME = "kafka://"

# Columns of Spark's Kafka source, ordered to match the record schema.
_KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map rows from Spark's Kafka source, or a stored copy of them, to the record schema."""
    return df.select(*_KAFKA_COLUMNS).toDF(*RECORD_COLUMNS)


def read_change_stream(
    spark: SparkSession,
    source: str,
    subscription: str = TOPIC_PATTERN,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream all records from the subscribed topics, starting at the earliest offset.

    ``source`` is either ``kafka://host:port[,host:port]``, which requires Spark's Kafka package, or a
    landing folder for Parquet files of records. ``options`` are passed to Spark's reader; set
    ``maxOffsetsPerTrigger`` or ``maxBytesPerTrigger`` to avoid processing a backlog as one huge batch.
    """
    if source.startswith(KAFKA_SCHEME):
        defaults = {
            "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
            "subscribePattern": subscription,
            "startingOffsets": "earliest",
        }
        return from_kafka_columns(
            spark.readStream.format("kafka")
            .options(**{**defaults, **(options or {})})
            .load()
        )
    reader = spark.readStream.schema(RECORD_SCHEMA).options(
        recursiveFileLookup=True, **(options or {})
    )
    return filter_by_subscription(
        reader.parquet(escape_glob_path(source)), subscription
    )
