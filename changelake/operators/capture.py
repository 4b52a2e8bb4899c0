"""Snapshot-based change data capture (CDC) for sources whose change log is unavailable."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    struct,
    to_json,
    unix_millis,
)

from changelake.entities import SOURCE_SCHEMA, TOPIC_PREFIX, topic_name
from changelake.frames import union_all
from changelake.functions.partitions import row_index_in_partition
from changelake.functions.values import finite_or_null
from changelake.records import RECORD_COLUMNS

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# The broker's timestamp type code for producer-assigned timestamps.
_TIMESTAMP_TYPE_CREATE_TIME = 0


def normalize_floats(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities, which JSON cannot represent, with null, and negative zero with 0."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: finite_or_null(col(name)) + 0.0 for name in double_columns}
    )


def build_snapshot_events(df: DataFrame) -> DataFrame:
    """Build one read event (``op``, ``before``, ``after``) per row, including duplicates and null keys."""
    after = struct(*df.columns)
    return normalize_floats(df).select(
        lit("r").alias("op"),
        lit(None).cast(df.schema).alias("before"),
        after.alias("after"),
    )


def _column_differs(column: str, old_df: DataFrame, new_df: DataFrame) -> Column:
    """Test null-safe inequality, treating a missing column as null and comparing as strings if either side is one."""
    types = {
        "before": dict(old_df.dtypes).get(column),
        "after": dict(new_df.dtypes).get(column),
    }
    before, after = (
        col(image)[column] if data_type else lit(None)
        for image, data_type in types.items()
    )
    if "string" in types.values():
        before = before.cast("string")
        after = after.cast("string")
    return ~before.eqNullSafe(after)


def build_diff_events(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Diff two table snapshots into insert, update and delete events.

    ``key_columns`` need not be a primary key: rows with a null in any of them are dropped, and duplicate
    keys keep the greatest row. One aggregation deduplicates and matches both snapshots, avoiding a join.
    Non-key columns may differ in number and type, as schemas inferred from separate exports do.

    If ``key_columns`` is empty, rows are matched on all values, so an update becomes a delete and an insert.
    """

    def to_row_images(df: DataFrame, image: str) -> DataFrame:
        row = struct(*df.columns).alias(image)
        return (
            df.dropna(subset=key_columns).select(*key_columns, row)
            if key_columns
            else df.select(to_json(row).alias("_values"), row)
        )

    row_images = union_all(
        [
            to_row_images(normalize_floats(old_df), "before"),
            to_row_images(normalize_floats(new_df), "after"),
        ]
    )
    paired = row_images.groupBy(*key_columns or ["_values"]).agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    op = "case when before is null then 'c' when after is null then 'd' else 'u' end as op"
    differences = [
        _column_differs(column, old_df, new_df)
        for column in dict.fromkeys(old_df.columns + new_df.columns)
    ]
    return paired.where(reduce(or_, differences)).selectExpr(op, "before", "after")


def encode_events(
    events: DataFrame,
    table: str,
    captured_at: datetime,
    prefix: str = TOPIC_PREFIX,
    first_offset: int = 0,
) -> DataFrame:
    """Encode events as broker records on the table's topic, using JSON envelopes without a schema wrapper.

    Each Spark partition maps to a topic partition with its own offsets starting at ``first_offset``,
    so no shuffle is needed. Record keys are null because the source tables have no primary key.
    """
    capture_ts = lit(captured_at)
    source = struct(
        lit(prefix).alias("name"),
        lit(SOURCE_SCHEMA).alias("schema"),
        lit(table).alias("table"),
    )
    envelope = struct(
        "before",
        "after",
        source.alias("source"),
        "op",
        unix_millis(capture_ts).alias("ts_ms"),
        lit(None).cast("string").alias("transaction"),
    )
    record = {
        "record_key": lit(None).cast("binary"),
        "record_value": to_json(envelope, _KEEP_NULLS_OPTIONS).cast("binary"),
        "topic": lit(topic_name(table, prefix)),
        "partition_no": spark_partition_id(),
        "record_offset": row_index_in_partition() + first_offset,
        "record_ts": capture_ts,
        "timestamp_type": lit(_TIMESTAMP_TYPE_CREATE_TIME),
    }
    return events.withColumns(record).select(*RECORD_COLUMNS)
