"""Aggregates traffic metrics per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, length

from changelake.functions.times import utc_hour
from changelake.functions.values import total
from changelake.operators.envelope import project_mapped_fields, parse_envelopes

_OPERATIONS = {"r": "snapshot_reads", "c": "inserts", "u": "updates", "d": "deletes"}

TRAFFIC_COUNTS = (
    "record_count",
    *_OPERATIONS.values(),
    "tombstones",
    "other_records",
    "value_bytes",
)


def aggregate_hourly_traffic(records: DataFrame) -> DataFrame:
    """Compute :data:`TRAFFIC_COUNTS` per ``topic`` and arrival hour (``window_start``), including duplicates."""
    op = col("op")
    is_tombstone = col("record_value").isNull()
    parsed = parse_envelopes(records, project_mapped_fields()).withColumn(
        "window_start", utc_hour("record_ts")
    )
    return parsed.groupBy("topic", "window_start").agg(
        count("*").alias("record_count"),
        *[count_if(op == code).alias(name) for code, name in _OPERATIONS.items()],
        count_if(is_tombstone).alias("tombstones"),
        count_if(~is_tombstone & (op.isNull() | ~op.isin(*_OPERATIONS))).alias(
            "other_records"
        ),
        total(length("record_value")).alias("value_bytes"),
    )
