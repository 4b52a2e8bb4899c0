"""Compacts the small files that micro-batches write to the append-only tables.

Only eras with new segments since the last compaction are rewritten, so the cost scales with the new
data. These jobs replace files, so stop the stream while they run. Its checkpoint remains valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    input_file_name,
    length,
    lit,
    pmod,
    spark_partition_id,
    substring,
    xxhash64,
)

from changelake.concurrency import run_concurrently
from changelake.functions.times import utc_month
from changelake.functions.values import total
from changelake.jobs import job
from changelake.operators.layers import LayerTable
from changelake.scratch import materialize
from changelake.sinks.lake import SEGMENT_COLUMNS, Lake
from changelake.sinks.tables import Table, file_per_folder
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback

# Uncompressed message bytes per compacted Bronze file; JSON compresses about 10x in Parquet.
MIN_FILE_BYTES = 32 << 20
MAX_FILE_BYTES = 1 << 30

_MAX_BROADCAST_GROUPS = 100_000
_GROUP_COLUMNS = ["topic", *SEGMENT_COLUMNS]
_COMPACTED_SEGMENT_PATTERN = r"\A(?:\d{4}-\d\d|clustered|compacted|replayed)\z"


def _month_name() -> Column:
    return substring(utc_month("record_ts").cast("string"), 1, len("yyyy-MM"))


def _find_uncompacted_eras(table: Table) -> tuple[DataFrame, list[str]]:
    """Return the rows and partition folders of the eras that need compaction."""
    rows = table.read()
    eras = [
        era
        for (era,) in rows.where(~col("segment").rlike(_COMPACTED_SEGMENT_PATTERN))
        .select("era")
        .distinct()
        .collect()
    ]
    return rows.where(col("era").isin(eras)), table.folders("era", eras)


def _segment_sizes(records: DataFrame) -> DataFrame:
    return records.groupBy(_GROUP_COLUMNS).agg(
        count("*").alias("row_count"),
        total(length("record_value")).alias("value_bytes"),
    )


def compact_bronze(lake: Lake, file_bytes: int | None = None) -> None:
    """Compact Bronze by topic and month into files with up to about ``file_bytes`` of messages each.

    The default is the largest size that still gives every core a file. Each file is written by its own
    task, without sorting. The old files are replaced only if the row and byte counts of the new files
    match for every topic and month.
    """
    lake.recover()
    uncompacted, folders = _find_uncompacted_eras(lake.bronze)
    if not folders:
        return
    records = lake.regrouped(uncompacted, segment=_month_name())
    sizes = materialize(_segment_sizes(records))
    group_count, total_bytes = sizes.agg(count("*"), F.sum("value_bytes")).first()
    bytes_per_core = total_bytes // lake.spark.sparkContext.defaultParallelism
    file_bytes = file_bytes or min(max(bytes_per_core, MIN_FILE_BYTES), MAX_FILE_BYTES)

    file_plan = sizes.selectExpr(
        *_GROUP_COLUMNS, f"1 + value_bytes div {file_bytes} as files"
    )
    # Number files consecutively: hash partitioning would give some tasks several files, each with its own buffer.
    file_plan = file_plan.withColumn(
        "first_file",
        F.sum("files").over(Window.orderBy(*_GROUP_COLUMNS)) - col("files"),
    )
    joined = records.join(
        broadcast(file_plan) if group_count <= _MAX_BROADCAST_GROUPS else file_plan,
        _GROUP_COLUMNS,
    )
    # Salt with the input partition id, which spreads a record's duplicates and is stable across task retries.
    file_no = pmod(
        xxhash64("partition_no", "record_offset", spark_partition_id()), "files"
    )
    num_tasks = group_count + total_bytes // file_bytes
    repartitioned = joined.repartitionById(
        num_tasks, (col("first_file") + file_no).cast("int")
    )

    def validate_sizes(staged: DataFrame) -> None:
        combined_sizes = _segment_sizes(staged).unionByName(sizes)
        if (
            not combined_sizes.groupBy(*sizes.columns)
            .count()
            .where("count != 2")
            .isEmpty()
        ):
            raise RuntimeError(
                "Compaction changed the number of rows or bytes, so Bronze was left as it was"
            )

    with file_per_folder(lake.spark):
        lake.bronze.rewrite(repartitioned, validate_sizes, folders)


def compact_layers(lake: Lake) -> None:
    """Compact each era of the Silver and Gold tables into one segment, in files of Spark's advisory partition size.

    Unlike a replay, this does not reparse messages and preserves the processing timestamps.
    """
    lake.recover()

    def compact_table(table: LayerTable) -> None:
        rows, folders = _find_uncompacted_eras(lake.layer(table))

        def validate_row_count(staged: DataFrame) -> None:
            if staged.count() != rows.count():
                raise RuntimeError(
                    f"Compaction changed the number of rows, so {table.name} was left as it was"
                )

        if folders:
            compacted = lake.regrouped(rows, segment=lit("compacted"))
            lake.layer(table).rewrite(
                compacted.hint("rebalance", *SEGMENT_COLUMNS),
                validate_row_count,
                folders,
            )

    run_concurrently(lake.spark, compact_table, lake.layout)


def bronze_inventory(lake: Lake) -> DataFrame:
    """Return the row count, byte count, time range and file count for each topic and month in Bronze."""
    records = lake.bronze.read().withColumn("file", input_file_name())
    return records.groupBy("topic", utc_month("record_ts").alias("record_month")).agg(
        count("*").alias("row_count"),
        total(length("record_value")).alias("value_bytes"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
        count_distinct("file").alias("file_count"),
    )


@job
def bronze_file_compaction(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, appends: int = 12
) -> DataFrame:
    """Load the log into Bronze in many small appends, compact it, and return the monthly inventory."""
    lake = Lake.unfilled(spark, lake_dir)
    playback = Playback.by_arrival(read_log(spark, data_dir, spread=False), appends)
    with file_per_folder(spark):
        run_concurrently(spark, lake.append_bronze, playback.deliveries())
    compact_bronze(lake)
    return bronze_inventory(lake)
