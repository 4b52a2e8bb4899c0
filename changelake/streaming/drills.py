"""Recovery drills that restart the main stream or inject faults into it on real data, then report the lake's state.

Each drill writes to a new lake, by default in the session's shared folder, and never to a live one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from changelake.concurrency import run_concurrently
from changelake.frames import create_small_dataframe, union_all
from changelake.functions.times import utc
from changelake.jobs import job
from changelake.operators.counts import count_table_rows
from changelake.operators.layers import (
    DIM_CUSTOMER,
    FACT_SALES,
    SILVER_PRODUCT,
    SILVER_SALESORDER,
)
from changelake.plans.compaction import compact_layers
from changelake.plans.replay import restore_gaps
from changelake.scratch import new_scratch_path
from changelake.sinks.lake import BRONZE, Lake
from changelake.sources.datasets import read_log
from changelake.sources.playback import Playback
from changelake.streaming.medallion import Medallion, read_stored_ids, table_sizes


class DrillFault(RuntimeError):
    """Raised by a drill to simulate a failure."""


def make_fault_hook(
    table_name: str, batch_id: int | None = None
) -> Callable[[str, int], None]:
    """Return a ``before_write`` or ``after_write`` hook that fails a table's write step in one or all batches."""

    def inject_fault(current_table: str, current_batch_id: int) -> None:
        if current_table == table_name and batch_id in (None, current_batch_id):
            raise DrillFault(
                f"{current_table} is made to fail in batch {current_batch_id}"
            )

    return inject_fault


def _run_until_fault(
    pipeline: Medallion, playback: Playback, checkpoint: str | None = None
) -> None:
    """Run the pipeline until its :func:`make_fault_hook` hook raises. Any other failure is re-raised."""
    try:
        pipeline.play(playback, checkpoint=checkpoint)
    except StreamingQueryException as error:
        if DrillFault.__name__ not in str(error):
            raise
    else:
        raise RuntimeError("The stream went on in spite of its fault")


def _stored_counts(lake: Lake) -> dict[str, int]:
    return dict(count_table_rows(read_stored_ids(lake)).collect())


@job
def medallion_stream_restart(
    spark: SparkSession, data_dir: str, stopped_at: datetime = utc("2024-07-01")
) -> DataFrame:
    """Stop and resume the stream twice, the second time with no new data, and report the rows added per run."""
    lake = Lake.at(spark, None)
    playback = Playback(
        read_log(spark, data_dir, spread=False), col("record_ts"), [stopped_at]
    )
    report, counts_before = [], {}
    for run_no in (1, 2, 3):
        Medallion(lake).play(playback, deliveries=1)
        counts_after = _stored_counts(lake)
        report += [
            (run_no, name, count - counts_before.get(name, 0), count)
            for name, count in counts_after.items()
        ]
        counts_before = counts_after
    return create_small_dataframe(
        spark,
        report,
        "run_no int, table_name string, rows_added bigint, total_rows bigint",
    )


@job
def medallion_stream_crash_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the stream between Silver and Gold, restart it, and count the rows per table and id."""
    lake = Lake.at(spark, None)
    playback = Playback.by_arrival(read_log(spark, data_dir, spread=False))
    _run_until_fault(
        Medallion(lake, before_write=make_fault_hook(DIM_CUSTOMER.name, batch_id=1)),
        playback,
    )
    Medallion(lake).play(playback)
    rows = union_all(
        ids.withColumn("table_name", lit(name))
        for name, ids in read_stored_ids(lake).items()
    )
    return rows.groupBy("table_name", "row_id").agg(F.count("*").alias("row_count"))


@job
def medallion_failure_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail one table per layer in separate ``keep_going`` runs, and report every table's status and row count."""
    records = read_log(spark, data_dir, spread=False)

    def run_with_fault(failing_table: str) -> DataFrame:
        lake = Lake.at(spark, None)
        Medallion(
            lake, keep_going=True, before_write=make_fault_hook(failing_table)
        ).play(Playback.by_arrival(records, 2))
        # min() picks the worst status because they happen to sort alphabetically: failed, skipped, written.
        statuses = (
            lake.batches.read()
            .groupBy("table_name")
            .agg(F.min("status").alias("status"))
        )
        report = statuses.join(count_table_rows(read_stored_ids(lake)), "table_name")
        return report.select(lit(failing_table).alias("failing_table"), "*")

    return union_all(
        run_concurrently(
            spark, run_with_fault, [BRONZE, SILVER_PRODUCT.name, DIM_CUSTOMER.name]
        )
    )


@job
def medallion_gap_restore(
    spark: SparkSession, data_dir: str, broken_from: datetime = utc("2024-10-01")
) -> DataFrame:
    """Fail a Silver table from ``broken_from`` onward without stopping the stream, then backfill the missing rows."""
    lake = Lake.at(spark, None)
    playback = Playback(
        read_log(spark, data_dir, spread=False), col("record_ts"), [broken_from]
    )
    Medallion(
        lake,
        keep_going=True,
        before_write=make_fault_hook(SILVER_PRODUCT.name, batch_id=1),
    ).play(playback)
    counts_before = _stored_counts(lake)
    restore_gaps(lake)
    report = [
        (name, count - counts_before[name], count)
        for name, count in _stored_counts(lake).items()
    ]
    return create_small_dataframe(
        spark, report, "table_name string, rows_restored bigint, row_count bigint"
    )


@job
def layer_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, compact Silver and Gold, and report each table's row count and before/after file counts."""
    lake = Lake.at(spark, None)

    def count_files() -> dict[str, int]:
        return {
            table.name: len(lake.layer(table).read().inputFiles())
            for table in lake.layout
        }

    Medallion(lake).play(Playback.by_arrival(read_log(spark, data_dir, spread=False)))
    files_before = count_files()
    compact_layers(lake)
    row_counts = _stored_counts(lake)
    report = [
        (name, row_counts[name], files_before[name], files_after)
        for name, files_after in count_files().items()
    ]
    return create_small_dataframe(
        spark,
        report,
        "table_name string, row_count bigint, files_before bigint, files_after bigint",
    )


@job
def stream_consistent_star_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the stream between the Gold dimension and fact writes, and report what snapshot readers see.

    For each phase and Gold table, report the snapshot's batch id and the row counts published up to
    that batch, visible to readers, and stored on disk. After the crash the dimensions have more
    stored rows than visible rows; the visible count always equals the published count.
    """
    lake = Lake.at(spark, None)
    playback = Playback.by_arrival(read_log(spark, data_dir, spread=False))
    gold_tables = [table for table in lake.layout if not table.is_silver]

    def collect_counts(phase: str) -> list[tuple]:
        snapshot = lake.snapshot()
        published = dict(
            lake.batches.read().groupBy("table_name").sum("row_count").collect()
        )
        visible = dict(
            count_table_rows(
                {table.name: snapshot.read(table) for table in gold_tables}
            ).collect()
        )
        stored = _stored_counts(lake)
        return [
            (
                phase,
                name,
                snapshot.batch_id,
                published[name],
                visible[name],
                stored[name],
            )
            for name in visible
        ]

    _run_until_fault(
        Medallion(lake, before_write=make_fault_hook(FACT_SALES.name, batch_id=1)),
        playback,
    )
    report = collect_counts("after_crash")
    Medallion(lake).play(playback)
    report += collect_counts("after_recovery")
    schema = """moment string, table_name string, batch_id bigint,
        published_rows bigint, visible_rows bigint, stored_rows bigint"""
    return create_small_dataframe(spark, report, schema)


@job
def object_store_lake_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    checkpoint: str | None = None,
    year: int = 2024,
) -> DataFrame:
    """Stream a year by quarter, fail an append in each layer, and show that readers ignore the uncommitted files.

    The lake and checkpoint can use any Hadoop-compatible URI, such as ``s3a://bucket/lake``.
    Each append writes to its own folder, where files may appear in any order. Readers ignore the folder
    until the batch's single log file exists, so no atomic folder rename or replacement is required.
    """
    lake = Lake.unfilled(spark, lake_dir)
    quarter_starts = [utc(f"{year}-{month:02}-01") for month in (4, 7, 10)]
    playback = Playback(
        read_log(spark, data_dir, spread=False), col("record_ts"), quarter_starts
    )
    counts_at_crash = []
    for batch_id, table_name in enumerate(
        (BRONZE, SILVER_SALESORDER.name, FACT_SALES.name), 1
    ):
        _run_until_fault(
            Medallion(lake, after_write=make_fault_hook(table_name, batch_id)),
            playback,
            checkpoint,
        )
        counts_at_crash.append((table_name, lake.snapshot().ids()[table_name].count()))
    Medallion(lake).play(playback, checkpoint=checkpoint)
    counts_at_crash_df = create_small_dataframe(
        spark, counts_at_crash, "table_name string, rows_at_crash bigint"
    )
    return counts_at_crash_df.join(table_sizes(lake), "table_name", "right")


@job
def checkpoint_loss_recovery(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    lost_at: datetime = utc("2024-07-01"),
    retained_from: datetime = utc("2024-04-01"),
) -> DataFrame:
    """Simulate checkpoint loss, replay the broker's retained records on a new checkpoint, and report the rows added."""
    lake = Lake.unfilled(spark, lake_dir)
    arrival_time = col("record_ts")
    records = read_log(spark, data_dir, spread=False)
    Medallion(lake).play(
        Playback.by_arrival(records.where(arrival_time < lost_at), 1),
        checkpoint=new_scratch_path(spark, "lost"),
    )
    counts_before = count_table_rows(lake.snapshot().ids()).withColumnRenamed(
        "row_count", "rows_before"
    )
    Medallion(lake).take_over().play(
        Playback.by_offset(records.where(arrival_time >= retained_from), 2)
    )
    return counts_before.join(table_sizes(lake), "table_name").selectExpr(
        "table_name",
        "rows_before",
        "row_count - rows_before as rows_added",
        "row_count",
        "distinct_ids",
    )
