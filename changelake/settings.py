"""Library-specific Spark settings for source ingestion, task sizing and file layout."""

from __future__ import annotations

from pyspark.sql import SparkSession

from changelake.entities import TOPIC_PREFIX

SOURCE_PREFIX = "spark.changelake.topicPrefix"
RECORDS_IN_FIELD = "spark.changelake.csvRecordsInField"
ROWS_PER_TASK = "spark.changelake.rowsPerTask"
BYTES_PER_TASK = "spark.changelake.bytesPerTask"
NEIGHBOURING_IDS = "spark.changelake.neighbouringIds"

_DEFAULTS = {
    SOURCE_PREFIX: TOPIC_PREFIX,
    RECORDS_IN_FIELD: "20",
    ROWS_PER_TASK: "20000",
    BYTES_PER_TASK: str(64 << 20),
    NEIGHBOURING_IDS: "4096",
}
_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 8192


def source_prefix(spark: SparkSession) -> str:
    """Return the prefix of the source's topic names."""
    return spark.conf.get(SOURCE_PREFIX, _DEFAULTS[SOURCE_PREFIX])


def records_in_field(spark: SparkSession) -> int:
    """Return how many record-like lines a quoted CSV field may contain before its quoting is considered suspect."""
    return int(spark.conf.get(RECORDS_IN_FIELD, _DEFAULTS[RECORDS_IN_FIELD]))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, _DEFAULTS[ROWS_PER_TASK]))


def bytes_per_task(spark: SparkSession) -> int:
    """Return the target average uncompressed bytes per task for steps that hold their rows in memory."""
    return int(spark.conf.get(BYTES_PER_TASK, _DEFAULTS[BYTES_PER_TASK]))


def neighbouring_ids(spark: SparkSession) -> int:
    """Return how many consecutive ids share a bucket in a new merged table. Aim for id range / bucket count."""
    return int(spark.conf.get(NEIGHBOURING_IDS, _DEFAULTS[NEIGHBOURING_IDS]))


def max_splits(spark: SparkSession, num_tasks: int | None = None) -> int:
    """Return the maximum split count for a key or table: a few per task or shuffle partition, capped at 8,192."""
    return min(
        _SPLITS_PER_PARTITION
        * (num_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))),
        _MAX_SPLITS,
    )
