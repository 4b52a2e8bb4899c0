"""Collect task I/O, memory and shuffle metrics from Spark's event log, and build change logs for cost tests."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, printf, repeat, timestamp_seconds

from changelake.entities import topic_name
from tests.support import START

MESSAGE_BYTES = 10_000

# A task that outputs at least this many rows is writing bulk data rather than a summary.
BULK_ROWS = 20


@dataclass
class CostMetrics:
    """Peak bytes read and execution memory per task, total rows read, shuffled or written, and scan stage IDs."""

    most_read: int = 0
    most_held: int = 0
    most_held_by_bulk_writer: int = 0
    rows_moved: int = 0
    rows_read: int = 0
    scanning_stages: set[int] = field(default_factory=set)

    def add(self, task_metrics: dict, stage_id: int) -> None:
        shuffle_read = task_metrics["Shuffle Read Metrics"]
        bytes_read = (
            task_metrics["Input Metrics"]["Bytes Read"]
            + shuffle_read["Local Bytes Read"]
            + shuffle_read["Remote Bytes Read"]
        )
        self.most_read = max(self.most_read, bytes_read)
        self.most_held = max(self.most_held, task_metrics["Peak Execution Memory"])
        if task_metrics["Output Metrics"]["Records Written"] >= BULK_ROWS:
            self.most_held_by_bulk_writer = max(
                self.most_held_by_bulk_writer, task_metrics["Peak Execution Memory"]
            )
        self.rows_moved += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        self.rows_moved += task_metrics["Output Metrics"]["Records Written"]
        if rows_read := task_metrics["Input Metrics"]["Records Read"]:
            self.rows_read += rows_read
            self.scanning_stages.add(stage_id)


@contextmanager
def measured(spark: SparkSession) -> Iterator[CostMetrics]:
    """Yield metrics for the tasks run inside the ``with`` block. They are populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = CostMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "log").open() as events:
            for event in map(json.loads, events):
                if "Task Metrics" in event:
                    metrics.add(event["Task Metrics"], event["Stage ID"])


def make_padded_change_log(
    spark: SparkSession, count: int, row_images: dict[str, str]
) -> DataFrame:
    """Generate inserts in one partition, one second apart, round-robin across the tables in ``row_images``.

    ``%1$d`` in a row image is replaced by the per-table row index. Each message has about ``MESSAGE_BYTES``
    of highly compressible padding.
    """
    offset = col("id")
    row_index = expr(f"id div {len(row_images)}")
    table_index = (offset % len(row_images)).cast("int")
    templates = lit(
        [
            f'{{"op":"c","after":{image},"padding":"%2$s"}}'
            for image in row_images.values()
        ]
    )
    return spark.range(count, numPartitions=1).select(
        lit(None).cast("binary").alias("record_key"),
        printf(
            templates[table_index],
            row_index,
            repeat(lit("x"), MESSAGE_BYTES + table_index),
        )
        .cast("binary")
        .alias("record_value"),
        lit([topic_name(table) for table in row_images])[table_index].alias("topic"),
        lit(0).alias("partition_no"),
        offset.alias("record_offset"),
        timestamp_seconds(offset + int(START.timestamp())).alias("record_ts"),
        lit(0).alias("timestamp_type"),
    )
